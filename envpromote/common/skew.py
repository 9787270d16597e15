"""Join helpers that keep partitions balanced when join keys are skewed.

Skew is typical for this data: one environment holds most of the content, a single placeholder image
or service account is referenced by a tenth of all rows, and null references are even more common.
"""

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    try_element_at,
    xxhash64,
)

from envpromote.common.frames import typed_literal

# A key is hot if it accounts for more than 1 / MAX_HOT_KEYS of all rows.
MAX_HOT_KEYS = 500

# Each broadcast row uses a few hundred bytes of heap, no matter how small it is on disk.
MAX_BROADCAST_ROWS = 100_000


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a table, this is based on file sizes."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast_threshold(rows: DataFrame) -> bool:
    """Return True if the estimated size of `rows` is within the session's broadcast threshold."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def is_broadcastable(rows: DataFrame) -> bool:
    """Return True if both the estimated size and the row count are small enough to broadcast.

    Environment and table names compress to a few bytes per row, so Spark can treat millions of rows
    as small. Rows are therefore counted, unless the files are too small to exceed the row limit.
    """
    return fits_broadcast_threshold(rows) and (
        estimate_size_bytes(rows) < MAX_BROADCAST_ROWS // 4
        or rows.count() <= MAX_BROADCAST_ROWS
    )


def hint_shuffle_join(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that neither side is broadcast."""
    return rows.hint("merge")


def broadcast_if_few_rows(rows: DataFrame) -> DataFrame:
    """Hint a broadcast join if `is_broadcastable`, else a sort-merge join. Assumes no hot keys."""
    return broadcast(rows) if is_broadcastable(rows) else hint_shuffle_join(rows)


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores so expensive work does not run in one task."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(parallelism) if fits_broadcast_threshold(rows) else rows


def scatter_before_broadcast(
    rows: DataFrame, other: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Repartition `rows` before a high fan-out join if `other` is small enough to broadcast.

    A broadcast join does not shuffle `rows`, so the task that reads a high fan-out key would
    otherwise produce a large share of the output.
    """
    return rows.repartition(*by) if fits_broadcast_threshold(other) else rows


def join_skewed(
    rows: DataFrame,
    other: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str,
    spread_other_by: Sequence[str] = (),
) -> DataFrame:
    """Join `rows`, which may have skewed join keys, with `other`.

    If either side is small, Spark broadcasts it and avoids shuffling the large side. Otherwise, hot
    keys are salted with a hash of `spread_by`, which is deterministic across task retries, and only
    their matching rows in `other` are replicated for each salt value.

    `how` must be `inner`, `left`, `left_semi` or `left_anti`. For an inner join where `other` may
    also have hot keys, pass `spread_other_by` to salt that side as well.
    """
    join_keys = list(join_keys)
    if fits_broadcast_threshold(other):
        return rows.join(other, join_keys, how)
    if fits_broadcast_threshold(rows):
        return rows.join(
            other.join(rows.select(join_keys), join_keys, "left_semi"), join_keys, how
        )
    return join_salted(rows, other, join_keys, spread_by, how, spread_other_by)


def join_skewed_by_row_count(
    rows: DataFrame,
    other: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str,
    spread_other_by: Sequence[str] = (),
) -> DataFrame:
    """Like `join_skewed`, but broadcast only `other`, and only if it passes `is_broadcastable`."""
    if is_broadcastable(other):
        return rows.join(broadcast(other), list(join_keys), how)
    return join_salted(
        rows, hint_shuffle_join(other), join_keys, spread_by, how, spread_other_by
    )


def join_salted(
    rows: DataFrame,
    other: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str,
    spread_other_by: Sequence[str] = (),
) -> DataFrame:
    """Like `join_skewed`, but salt hot keys regardless of input size."""
    # Cast join keys to the same types before hashing so both sides agree on which keys are hot.
    key_hash = xxhash64(
        *(col(key).try_cast(rows.schema[key].dataType) for key in join_keys)
    )
    left, right = _salt(
        rows, other, spread_by, _estimate_salt_buckets(rows, key_hash), "_salt"
    )
    salt_cols = ["_salt"]
    if spread_other_by and how == "inner":
        num_buckets = _estimate_salt_buckets(other, key_hash)
        right, left = _salt(right, left, spread_other_by, num_buckets, "_other_salt")
        salt_cols.append("_other_salt")
    return left.join(right, [*join_keys, *salt_cols], how).drop(*salt_cols)


def with_group_size(
    rows: DataFrame, keys: Sequence[str], spread_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add each group's row count without a window, which would move the group to one partition."""
    group_sizes_df = rows.groupBy(*keys).agg(count("*").cast("int").alias(output_col))
    return join_skewed(rows, group_sizes_df, keys, spread_by, "inner")


def _estimate_salt_buckets(rows: DataFrame, key_hash: Column) -> Column:
    """Estimate the number of salt buckets per key in a single pass with a fixed-size sketch.

    Buckets are hash partitioned, so many are needed to balance the load, but each one replicates
    the key's matching rows on the other side. Scaling with the square root of the key's row count
    keeps both bucket size and replication low.
    """
    top_keys = expr(f"approx_top_k(key, {MAX_HOT_KEYS})")
    key_counts, total_rows = (
        rows.select(key_hash.alias("key")).select(top_keys, count("*")).first()
    )
    hot_key_buckets = {
        key: min(8 * isqrt(n), n // 4)
        for key, n in key_counts
        if n * MAX_HOT_KEYS > total_rows
    }
    hashes, bucket_counts = (
        typed_literal(list(values), "array<bigint>")
        for values in (hot_key_buckets, hot_key_buckets.values())
    )
    return greatest(
        try_element_at(map_from_arrays(hashes, bucket_counts), key_hash), lit(1)
    )


def _salt(
    rows: DataFrame,
    other: DataFrame,
    spread_by: Sequence[str],
    num_buckets: Column,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign each row in `rows` a salt bucket and replicate `other` across each key's buckets."""
    return (
        rows.withColumn(salt_col, pmod(xxhash64(*spread_by), num_buckets)),
        other.withColumn(salt_col, explode(sequence(lit(0), num_buckets - 1))),
    )
