"""Build source/target environment pairs and align their data for comparison."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, lit, posexplode, struct, when

from envpromote.common.frames import distinct_for_join
from envpromote.common.scratch import materialize_if_large
from envpromote.common.skew import (
    fits_broadcast_threshold,
    join_skewed,
    scatter_before_broadcast,
)
from envpromote.model import ENV
from envpromote.operators.catalog import environments, is_listed, get_public_tables
from envpromote.operators.run_history import latest_runs
from envpromote.policies import Policies

PAIR_KEY = ("source_env", "target_env")


def filter_valid_pairs(pairs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep pairs whose `source_env` and `target_env` differ and both exist in the catalog.

    Pairs and environments are far smaller than the inputs they are derived from. Materializing
    them lets the broadcast decision use their actual size.
    """
    envs = materialize_if_large(environments(catalog))
    valid_pairs = materialize_if_large(
        pairs.filter(col("source_env") != col("target_env"))
    )
    for side in PAIR_KEY:
        valid_pairs = join_skewed(
            valid_pairs,
            envs.withColumnRenamed(ENV, side),
            [side],
            PAIR_KEY,
            "left_semi",
        )
    return materialize_if_large(valid_pairs.select(pairs.columns))


def get_promotion_pairs(runs: DataFrame, catalog: DataFrame) -> DataFrame:
    """Return the distinct pairs of known environments with at least one promotion request."""
    return filter_valid_pairs(runs.select(*PAIR_KEY).distinct(), catalog)


def get_latest_requests(
    runs: DataFrame, catalog: DataFrame, modes: Sequence[str]
) -> DataFrame:
    """Return the latest run per `target_env` among runs in `modes` between known environments."""
    detail_columns = ("run_mode", "confirmation")
    latest_per_pair = latest_runs(
        runs.filter(col("run_mode").isin(*modes)), PAIR_KEY, *detail_columns
    )
    valid_runs = filter_valid_pairs(latest_per_pair, catalog)
    return latest_runs(valid_runs, ["target_env"], "source_env", *detail_columns).drop(
        "started_at"
    )


def align_source_and_target(
    facts: DataFrame, pairs: DataFrame, keys: Sequence[str], stored: bool = False
) -> DataFrame:
    """Full outer join each pair's source and target facts on `keys`.

    `facts` has one row per `env` and keys. The result has the columns of `pairs`, the keys,
    `in_source` and `in_target`, and the remaining columns in `source` and `target` structs.

    Set `stored` when the facts are read directly from a table. They are then deduplicated, and
    rescanned rather than shuffled.
    """
    value_columns = [name for name in facts.columns if name not in (ENV, *keys)]
    join_keys = [*pairs.columns, *keys]
    repartition = _repartition_shared_facts if stored else scatter_before_broadcast
    repartitioned = repartition(facts, pairs, [ENV, *keys])

    def build_side(name: str) -> DataFrame:
        # Null-checking a marker field instead of the struct lets Spark prune unused fields.
        value_struct = struct(lit(True).alias("_present"), *value_columns).alias(name)
        side_facts = repartitioned.select(
            col(ENV).alias(f"{name}_env"), *keys, value_struct
        )
        joined = join_skewed(
            side_facts, pairs, [f"{name}_env"], keys, "inner", spread_other_by=PAIR_KEY
        )
        return distinct_for_join(joined, join_keys) if stored else joined

    return (
        build_side("source")
        .join(build_side("target"), join_keys, "full")
        .withColumn("in_source", col("source._present").isNotNull())
        .withColumn("in_target", col("target._present").isNotNull())
    )


def _repartition_shared_facts(
    facts: DataFrame, pairs: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Repartition only facts that fan out because their `env` is on one side of multiple pairs."""
    if not fits_broadcast_threshold(pairs):
        return facts
    sides = pairs.select(posexplode(array(*PAIR_KEY)).alias("side", ENV))
    shared_envs = broadcast(
        sides.groupBy("side", ENV).count().filter("count > 1").select(ENV)
    )
    shared_facts = scatter_before_broadcast(
        facts.join(shared_envs, ENV, "left_semi"), pairs, by
    )
    return facts.join(shared_envs, ENV, "left_anti").unionByName(shared_facts)


def build_promotion_plan(
    catalog: DataFrame, pairs: DataFrame, policies: Policies
) -> DataFrame:
    """Determine the full promotion and content replacement actions for each pair and table."""
    in_source = col("in_source")
    in_target = col("in_target")
    return align_source_and_target(
        get_public_tables(catalog), pairs, ["table_name"]
    ).select(
        *pairs.columns,
        "table_name",
        in_source,
        in_target,
        when(is_listed(policies.wide), "protected")
        .when(in_source & in_target, "refreshed")
        .when(in_source, "created")
        .otherwise("untouched")
        .alias("full_action"),
        when(is_listed(policies.narrow), "protected")
        .when(in_source & in_target, "replaced")
        .when(in_source, "created")
        .otherwise("dropped")
        .alias("replace_action"),
    )
