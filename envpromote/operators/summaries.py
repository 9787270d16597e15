"""Fingerprints and sketches for comparing tables across environments without a row-level diff.

Each needs one scan. Only the aggregates are shuffled, so this scales to large environments.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    least,
    lit,
    sha2,
)

from envpromote.common.frames import Tables, union_tables
from envpromote.common.scratch import materialize
from envpromote.common.skew import join_skewed
from envpromote.functions.hashing import row_hash
from envpromote.model import ENV
from envpromote.operators.pairs import PAIR_KEY

# 2^14 registers: at most 16 KiB per sketch, and a standard error of 0.8 percent.
SKETCH_PRECISION = 14

_SEEDS = (1, 2)


def compute_fingerprints(tables: Tables) -> DataFrame:
    """Fingerprint each non-empty table per `env`; `same_as` is the minimum `env` that matches it.

    A fingerprint combines the row count with the exact sums of two independent row hashes. Sums
    ignore row order and file layout, and unlike XOR they do not let duplicate rows cancel out.
    """

    def hash_rows(df: DataFrame) -> DataFrame:
        hashes = (
            row_hash(df.schema, [ENV], seed).alias(f"hash_{seed}") for seed in _SEEDS
        )
        return df.select(ENV, *hashes)

    hash_sums = (F.sum(col(f"hash_{seed}").cast("decimal(28,0)")) for seed in _SEEDS)
    fingerprints_df = materialize(
        union_tables(tables, hash_rows)
        .groupBy(ENV, "table_name")
        .agg(
            count("*").alias("row_count"),
            sha2(concat_ws(":", count("*"), *hash_sums), 256).alias("fingerprint"),
        )
    )
    join_keys = ["table_name", "fingerprint"]
    canonical_envs_df = fingerprints_df.groupBy(*join_keys).agg(
        F.min(ENV).alias("same_as")
    )
    return join_skewed(
        fingerprints_df, canonical_envs_df, join_keys, [ENV], "inner"
    ).select(ENV, "table_name", "row_count", "same_as", "fingerprint")


def row_sketches(tables: Tables, ignore: Collection[str] = ()) -> DataFrame:
    """Compute the `row_count` and a HyperLogLog `sketch` of each non-empty table per `env`."""

    def hash_rows(df: DataFrame) -> DataFrame:
        return df.select(ENV, row_hash(df.schema, [ENV, *ignore]).alias("hash"))

    return (
        union_tables(tables, hash_rows)
        .groupBy(ENV, "table_name")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("hash", SKETCH_PRECISION).alias("sketch"),
        )
    )


def estimate_drift(
    sketches: DataFrame, pairs: DataFrame, table_names: Sequence[str]
) -> DataFrame:
    """Estimate the union and intersection row counts for each environment pair and table."""
    comparison_df = pairs.withColumn("table_name", explode(lit(list(table_names))))
    for side in ("source", "target"):
        side_df = sketches.withColumnsRenamed(
            {
                ENV: f"{side}_env",
                "row_count": f"{side}_rows",
                "sketch": f"{side}_sketch",
            }
        )
        comparison_df = join_skewed(
            comparison_df, side_df, [f"{side}_env", "table_name"], PAIR_KEY, "left"
        )
    total_rows = col("source_rows") + col("target_rows")
    # If one side has no sketch, the estimate is null and the other side's exact count is used.
    estimate = hll_sketch_estimate(hll_union("source_sketch", "target_sketch"))
    distinct_rows = least(greatest(estimate, "source_rows", "target_rows"), total_rows)
    return (
        comparison_df.fillna(0, ["source_rows", "target_rows"])
        .select(
            *PAIR_KEY,
            "table_name",
            "source_rows",
            "target_rows",
            distinct_rows.alias("distinct_rows"),
        )
        .withColumn("shared_rows", total_rows - col("distinct_rows"))
    )
