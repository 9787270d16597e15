"""Compute connected components by randomized graph contraction.

In each iteration, tasks run union-find on their local edges. Every node is assigned to its local
root with the lowest rank, based on a reseeded hash, and the edges are rewritten to connect the
roots. This is expected to shrink any graph, even a long chain, by a constant factor per iteration.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from envpromote.common.scratch import materialize, materialize_measured
from envpromote.common.skew import join_skewed

# Maximum number of edges a task merges at once (8 MB including their ranks).
MAX_EDGES_PER_BATCH = 250_000


def merge(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union node pairs in place. `roots` maps each node to the smallest node in its component."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def connected_components(
    edges: DataFrame, max_edges: int = MAX_EDGES_PER_BATCH
) -> DataFrame:
    """Map each `node` in the edge list (`a`, `b`: longs) to a `root` identifying its component."""
    mappings = []
    edges, edge_count = materialize_measured(edges.distinct(), count("*"))
    while edge_count > max_edges:
        local_roots = materialize(_find_local_roots(edges, len(mappings), max_edges))
        min_rank_root = min_by("root", struct("rank", "root")).alias("root")
        mappings.append(materialize(local_roots.groupBy("node").agg(min_rank_root)))
        edges = local_roots.select(col("node").alias("a"), col("root").alias("b"))
        for side, other in ("ab", "ba"):
            joined = join_skewed(
                edges, mappings[-1].toDF(side, "root"), [side], [other], "inner"
            )
            edges = joined.select(col("root").alias(side), other).distinct()
        edges = edges.filter("a != b").select(least("a", "b"), greatest("a", "b"))
        edges, edge_count = materialize_measured(
            edges.toDF("a", "b").distinct(), count("*")
        )

    roots = materialize(
        _find_local_roots(edges.coalesce(1), len(mappings), max_edges).drop("rank")
    )
    for mapping in reversed(mappings):
        parents = mapping.toDF("node", "via")
        parent_roots = roots.toDF("via", "root")
        resolved = join_skewed(parents, parent_roots, ["via"], ["node"], "left")
        roots = materialize(
            resolved.select("node", coalesce("root", "via").alias("root"))
        )
    return roots


def _find_local_roots(edges: DataFrame, seed: int, max_edges: int) -> DataFrame:
    """Map each node to the minimum-rank node it reaches in a chunk of about `max_edges` edges."""

    def merge_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= max_edges:
                yield _merge_edge_batch(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield _merge_edge_batch(pa.Table.from_batches(buffer))

    ranked = edges.withColumns(
        {f"rank_{side}": xxhash64(lit(seed), side) for side in "ab"}
    )
    return ranked.mapInArrow(merge_batches, "node long, root long, rank long")


def _merge_edge_batch(edges: pa.Table) -> pa.RecordBatch:
    endpoints = np.concatenate([edges[side].to_numpy() for side in "ab"])
    ranks = np.concatenate([edges[f"rank_{side}"].to_numpy() for side in "ab"])
    nodes, indices = np.unique(
        np.column_stack([ranks, endpoints]), axis=0, return_inverse=True
    )
    roots = np.arange(len(nodes))
    merge(roots, *indices.reshape(2, -1))
    return pa.record_batch(
        {"node": nodes[:, 1], "root": nodes[roots, 1], "rank": nodes[roots, 0]}
    )
