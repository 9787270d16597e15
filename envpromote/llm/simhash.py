"""Near-duplicate detection using SimHash and covering locality-sensitive hashing (LSH).

A fingerprint bit is set if it is set in more than half the hashes (XXH64, seed 42) of a text's word
shingles. Fingerprints within Hamming distance `radius` share an edge, and each connected component
is a cluster of near-duplicates.

Distinct fingerprints are indexed in one hash table per bit mask. The masks form a covering family
(Pagh, "Locality-sensitive hashing without false negatives", 2016): for any `radius` bits in which
two fingerprints differ, some mask excludes them all, so the two land in the same bucket. A bucket
larger than `max_bucket` is split with a new covering family over the bits in which its members can
still differ. Buckets emit spanning edges rather than all pairs, which preserves connectivity.

A text with fewer words than a shingle is treated as one shingle. Null and empty texts have
fingerprint 0 and are clustered like any other. Long texts are hashed without truncation. Rows with
a null id are included, but a cluster's id is null only if all its members have null ids. Duplicate
rows belong to the same cluster. Other columns are ignored.
"""

from collections.abc import Iterator
from itertools import cycle, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    min_by,
    size,
    struct,
    xxhash64,
)

from envpromote.common.frames import typed_literal, create_literal_df, union_all
from envpromote.common.scratch import materialize, materialize_measured
from envpromote.common.skew import join_skewed
from envpromote.llm.components import connected_components, merge
from envpromote.llm.corpus import KEY_COLUMNS, Corpus, get_shuffle_partitions
from envpromote.llm.words import (
    LOWER_CASE,
    TokenizedBatch,
    lengths_to_offsets,
    make_text_udf,
)

SEED = 42
MAX_BUCKET_SIZE = 2048

# Beyond this radius, the 2 ** (radius + 1) - 1 hash tables cost more than they save.
MAX_RADIUS = 7

# Each round of bucket splitting multiplies the number of masks, so the depth is capped. At this
# depth and radius 4, a bucket's members differ in at most 8 bits.
_MAX_COVERINGS = 3


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` (long) and `component_id` (its cluster's lowest id)."""
    fingerprints = _compute_fingerprints(Corpus(docs), shingle_words)
    clusters = _cluster_fingerprints(fingerprints, radius, max_bucket)
    component_ids = materialize(
        clusters.groupBy("root").agg(F.min("first.doc_id").alias("component_id"))
    )
    labelled = join_skewed(
        clusters.drop("first"), component_ids, ["root"], ["fingerprint"], "inner"
    )
    members = join_skewed(
        fingerprints,
        materialize(labelled.drop("root")),
        ["fingerprint"],
        KEY_COLUMNS,
        "inner",
    )
    return members.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    radius: int = 4,
    max_bucket: int = MAX_BUCKET_SIZE,
) -> DataFrame:
    """Keep the row with the lowest id in each cluster, preserving the input columns.

    Ties between rows with the same id are broken by a content hash.
    """
    corpus = Corpus(docs)
    clusters = _cluster_fingerprints(
        _compute_fingerprints(corpus, shingle_words), radius, max_bucket
    )
    representatives = (
        clusters.groupBy("root").agg(F.min("first").alias("first")).select("first.*")
    )
    representatives, max_copies = materialize_measured(
        representatives, F.max("repeats")
    )
    rows = corpus.join(representatives.select(*KEY_COLUMNS), "left_semi")
    if (max_copies or 0) > 1:
        min_hash_row = min_by("given", xxhash64(col("given").cast("string"))).alias(
            "given"
        )
        rows = rows.groupBy(*KEY_COLUMNS, "text").agg(min_hash_row)
    return corpus.documents(rows)


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """Compute the 64-bit SimHash fingerprint of a text as a signed long."""
    return make_text_udf(lambda texts: _simhash_batch(texts, shingle_words), "long")(
        text
    )


def build_covering_masks(radius: int, fixed_bits: int = 0) -> list[int]:
    """Build a covering family of signed 64-bit masks that all include `fixed_bits`.

    For any `radius` free bits, at least one mask excludes them all. Each free bit is assigned a
    binary vector of length radius + 1, and mask v selects the bits whose vector has an odd dot
    product with v. For any `radius` vectors, some non-zero v is orthogonal to all of them.
    """
    free_bits = [
        bit
        for bit in (*(1 << n for n in range(63)), -(1 << 63))
        if not fixed_bits & bit
    ]
    vectors = range(2 ** (radius + 1) - 1, 0, -1)
    return sorted(
        {
            fixed_bits
            | sum(
                bit
                for bit, vector in zip(free_bits, cycle(vectors))
                if (vector & v).bit_count() % 2
            )
            for v in vectors
        }
    )


def build_similarity_edges(
    fingerprints: DataFrame, radius: int = 4, max_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges (`a`, `b`) between distinct `fingerprint` values.

    The edges produce the same connected components as all pairs within `radius` would.
    """
    if not 0 <= radius <= MAX_RADIUS:
        raise ValueError(f"radius must be between 0 and {MAX_RADIUS}")
    bucket_keys = ["mask", "bits"]
    row_keys = ["fingerprint"]
    mask_family = typed_literal(build_covering_masks(radius), "array<long>").alias(
        "family"
    )
    pending = _repartition_for_explode(fingerprints).select("fingerprint", mask_family)
    buckets = []
    for depth in range(1, _MAX_COVERINGS + 1):
        entries, oversized_masks = _assign_buckets(pending), []
        if depth < _MAX_COVERINGS:
            sizes = (
                entries.groupBy(*bucket_keys).count().filter(col("count") > max_bucket)
            )
            oversized_buckets, oversized_masks = materialize_measured(
                sizes, collect_set("mask")
            )
        if not oversized_masks:
            buckets.append(entries)
            break
        buckets.append(
            join_skewed(entries, oversized_buckets, bucket_keys, row_keys, "left_anti")
        )
        refined_masks = [
            (mask, build_covering_masks(radius, mask)) for mask in oversized_masks
        ]
        mask_families = create_literal_df(
            pending.sparkSession, refined_masks, "mask long, family array<long>"
        )
        pending = materialize(
            join_skewed(entries, oversized_buckets, bucket_keys, row_keys, "left_semi")
        )
        # Safe to broadcast: the radius bounds the number of masks, regardless of data size.
        pending = _repartition_for_explode(pending).join(
            broadcast(mask_families), "mask"
        )

    def emit_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_find_spanning_edges(batch["members"], radius) for batch in batches)

    members = (
        union_all(buckets)
        .groupBy(*bucket_keys)
        .agg(collect_set("fingerprint").alias("members"))
    )
    return (
        members.filter(size("members") > 1)
        .select("members")
        .mapInArrow(emit_edges, "a long, b long")
    )


def _repartition_for_explode(df: DataFrame) -> DataFrame:
    """Use more partitions than the input size needs, since the next explode multiplies the rows."""
    return df.repartition(get_shuffle_partitions(df), "fingerprint")


def _assign_buckets(fingerprints: DataFrame) -> DataFrame:
    """Assign each fingerprint to one bucket per mask in its `family`."""
    entries = fingerprints.select("fingerprint", explode("family").alias("mask"))
    return entries.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))


def _compute_fingerprints(corpus: Corpus, shingle_words: int) -> DataFrame:
    fingerprint = simhash(col("text"), shingle_words).alias("fingerprint")
    return materialize(corpus.rows.select(*KEY_COLUMNS, fingerprint))


def _cluster_fingerprints(
    fingerprints: DataFrame, radius: int, max_bucket: int
) -> DataFrame:
    """Return each distinct `fingerprint` with its `first` row and the `root` of its cluster."""
    sort_key = struct(col("doc_id").isNull().alias("no_id"), *KEY_COLUMNS, "repeats")
    row_counts = fingerprints.groupBy("fingerprint", *KEY_COLUMNS).agg(
        count("*").alias("repeats")
    )
    distinct_fingerprints = materialize(
        row_counts.groupBy("fingerprint").agg(F.min(sort_key).alias("first"))
    )
    roots = connected_components(
        build_similarity_edges(distinct_fingerprints, radius, max_bucket)
    )
    clusters = distinct_fingerprints.join(
        roots.toDF("fingerprint", "root"), "fingerprint", "left"
    )
    return materialize(clusters.withColumn("root", coalesce("root", "fingerprint")))


def _simhash_batch(texts: pa.Array, shingle_words: int) -> pa.Int64Array:
    words = TokenizedBatch(texts, LOWER_CASE)
    widths = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(widths > 0, words.counts - widths + 1, 0)
    start_indices = np.flatnonzero(words.room() >= words.per_word(widths))
    starts = words.offsets[start_indices]
    ends = words.offsets[start_indices + np.repeat(widths, n_shingles)] - 1
    shingles = map(
        words.joined.__getitem__, map(slice, memoryview(starts), memoryview(ends))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SEED)),
        np.uint64,
        len(start_indices),
    )

    fingerprints = np.zeros(len(texts), np.uint64)
    has_words = n_shingles > 0
    shingle_offsets = lengths_to_offsets(n_shingles)[:-1][has_words]
    for bit in np.arange(64, dtype=np.uint64):
        votes = np.add.reduceat(hashes >> bit & np.uint64(1), shingle_offsets)
        fingerprints[has_words] |= (2 * votes > n_shingles[has_words]).astype(
            np.uint64
        ) << bit
    return pa.array(fingerprints.view(np.int64))


def _find_spanning_edges(buckets: pa.ListArray, radius: int) -> pa.RecordBatch:
    """Compare all pairs within each bucket, and emit edges from each component's root to its members."""
    members = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    nodes, node_ids = np.unique(members, return_inverse=True)
    roots = np.arange(len(nodes))
    left = np.arange(len(members))
    for offset in range(1, sizes.max(initial=0)):
        left = left[left + offset < bucket_ends[left]]
        differing_bits = (members[left] ^ members[left + offset]).view(np.uint64)
        matches = left[np.bitwise_count(differing_bits) <= radius]
        merge(roots, node_ids[matches], node_ids[matches + offset])
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.record_batch({"a": nodes[roots[non_roots]], "b": nodes[non_roots]})
