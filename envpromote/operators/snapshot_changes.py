"""Diff stored schema snapshots against current catalogs and against previous snapshots."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, posexplode, struct, when

from envpromote.common.frames import unpivot_columns, prepend_labels, union_all
from envpromote.common.ordered import with_preceding_last
from envpromote.common.scratch import materialize
from envpromote.common.skew import join_skewed, scatter_before_broadcast
from envpromote.functions.columns import (
    all_of,
    classify_change,
    is_distinct_from,
    holds,
)
from envpromote.model import ENV, RUN_ORDER
from envpromote.operators.catalog import environments, is_listed, get_public_columns
from envpromote.operators.snapshots import FIELD_KEY, contents


def diff_against_target(
    runs: DataFrame, catalog: DataFrame, protected: Collection[str]
) -> DataFrame:
    """Return fields that differ between each stored snapshot and its target's current catalog."""
    targets = environments(catalog).withColumnRenamed(ENV, "target_env")
    snapshots = join_skewed(
        _parse_field_lists(runs), targets, ["target_env"], ["run_id"], "left_semi"
    )
    snapshot_fields = _explode_fields(prepend_labels(snapshots, side="new"), ["run_id"])

    is_nullable = when(
        col("is_nullable").isin("YES", "NO"), col("is_nullable") == "YES"
    )
    columns = get_public_columns(catalog).select(
        col(ENV).alias("target_env"),
        col("table_name").alias("collection"),
        col("column_name").alias("field"),
        struct("data_type", is_nullable.alias("is_nullable")).alias("definition"),
    )
    run_targets = prepend_labels(
        snapshots.select("run_id", "target_env"), side="old", position=0
    )
    name_columns = ["collection", "field"]
    repartitioned = scatter_before_broadcast(
        columns, run_targets, ["target_env", *name_columns]
    )
    current_fields = join_skewed(
        run_targets, repartitioned, ["target_env"], ["run_id"], "inner", name_columns
    )

    all_fields = union_all([snapshot_fields, current_fields]).filter(
        ~is_listed(protected, "collection")
    )
    same_type = col("new.data_type") == col("old.data_type")
    same_nullability = col("new.is_nullable") == col("old.is_nullable")
    return _diff_fields(
        all_fields, ["run_id"], edited=~holds(same_type & same_nullability)
    ).select(
        *FIELD_KEY,
        "change",
        col("new.data_type").alias("source_type"),
        col("old.data_type").alias("target_type"),
    )


def diff_consecutive_snapshots(runs: DataFrame) -> DataFrame:
    """Return fields that differ between consecutive snapshots of the same source."""
    snapshots = _parse_field_lists(runs.filter(col("source_env").isNotNull()))
    snapshot_struct = struct("run_id", "fields")
    keys = ["run_id", "source_env", "previous_run_id"]
    field_lists = (
        with_preceding_last(
            snapshots, "previous", snapshot_struct, ["source_env"], RUN_ORDER
        )
        .filter(col("fields") != col("previous.fields"))
        .withColumn("previous_run_id", col("previous.run_id"))
        .select(
            *keys,
            unpivot_columns(
                "side", {"new": [col("fields")], "old": [col("previous.fields")]}
            ),
        )
    )
    is_edited = is_distinct_from(col("new"), col("old"))
    return _diff_fields(_explode_fields(field_lists, keys), keys, is_edited).select(
        *FIELD_KEY,
        "source_env",
        "previous_run_id",
        "change",
        col("old.data_type").alias("old_type"),
        col("new.data_type").alias("new_type"),
    )


def _parse_field_lists(runs: DataFrame) -> DataFrame:
    """Parse each snapshot once, dropping incomplete fields and runs without a `fields` array."""

    def is_complete(element: Column) -> Column:
        return all_of(
            element[name].isNotNull() for name in ("collection", "field", "definition")
        )

    complete_fields = F.filter("fields", is_complete).alias("fields")
    snapshots = contents(runs).select(
        *RUN_ORDER, "source_env", "target_env", complete_fields
    )
    return materialize(snapshots).filter(col("fields").isNotNull())


def _explode_fields(field_lists: DataFrame, keys: list[str]) -> DataFrame:
    """Explode `fields` into one row per element, with its `side` and `position`."""
    exploded = field_lists.select(
        "*", posexplode("fields").alias("position", "element")
    )
    return exploded.select(*keys, "side", "position", "element.*")


def _diff_fields(fields: DataFrame, keys: list[str], edited: Column) -> DataFrame:
    """Diff the `new` and `old` sides by field, using the last definition of any duplicate field."""

    def get_last_definition(side: str) -> Column:
        return max_by("definition", when(col("side") == side, col("position"))).alias(
            side
        )

    change = classify_change(col("new").isNotNull(), col("old").isNotNull(), edited)
    return (
        fields.groupBy(*keys, "collection", "field")
        .agg(get_last_definition("new"), get_last_definition("old"))
        .withColumn("change", change)
        .filter(col("change").isNotNull())
    )
