"""Load strategies for non-empty tables: skip conflicts, all-or-nothing insert, and upsert.

Each table is keyed by `id` and may have a natural key, which applies only when all of its columns
are non-null. Ids are assumed to be unique on each side; the jobs validate this beforehand.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from envpromote.common.frames import union_all
from envpromote.common.skew import join_skewed
from envpromote.functions.columns import all_of, holds
from envpromote.model import ID

MERGE_ACTION = "merge_action"


def _build_natural_key(columns: Sequence[str]) -> Column:
    if not columns:
        return lit(None).cast("string").alias("key")
    all_non_null = all_of(col(name).isNotNull() for name in columns)
    return when(all_non_null, struct(*columns)).alias("key")


def _with_id_taken(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    existing_ids = existing.select(ID, lit(True).alias("id_taken"))
    return incoming.join(existing_ids, ID, "left").withColumn(
        "id_taken", holds(col("id_taken"))
    )


def classify_inserts(
    existing: DataFrame, incoming: DataFrame, natural_key: Sequence[str] = ()
) -> DataFrame:
    """Classify incoming rows as if they were inserted one at a time in ascending id order.

    `outcome` is `id_conflict`, `pair_conflict` or `inserted`, and `conflict_id` identifies the
    conflicting row. No sequential simulation is needed: skipped rows reserve no key, so each key
    belongs to the lowest existing id with that key, or else to the lowest unused incoming id.
    """
    key = _build_natural_key(natural_key)
    incoming_keys = incoming.select(ID, *natural_key, key)
    candidates = [
        existing.select(key, col(ID).alias("existing_id")),
        incoming_keys.join(existing, ID, "left_anti").select(
            "key", col(ID).alias("incoming_id")
        ),
    ]
    key_owners = (
        union_all(candidates)
        .groupBy("key")
        .agg(coalesce(F.min("existing_id"), F.min("incoming_id")).alias("holder_id"))
    )
    joined = _with_id_taken(
        join_skewed(incoming_keys, key_owners, ["key"], [ID], "left"), existing
    )
    has_id_conflict = col("id_taken")
    has_key_conflict = col("holder_id") != col(ID)
    outcome = (
        when(has_id_conflict, "id_conflict")
        .when(has_key_conflict, "pair_conflict")
        .otherwise("inserted")
    )
    conflict_id = when(has_id_conflict, col(ID)).when(
        has_key_conflict, col("holder_id")
    )
    return joined.select(
        ID, *natural_key, outcome.alias("outcome"), conflict_id.alias("conflict_id")
    )


def count_conflicts(
    existing: DataFrame, incoming: DataFrame, natural_key: Sequence[str] = ()
) -> DataFrame:
    """Return one row with both row counts and the number of incoming rows with a key conflict."""
    key = _build_natural_key(natural_key)
    incoming_keys = _with_id_taken(incoming.select(ID, key), existing).select(
        "key", "id_taken"
    )
    is_duplicate_key = col("key").isNotNull() & (col("holders") > 1)
    conflict_count = when(is_duplicate_key, col("incoming")).otherwise(col("ids_taken"))
    return (
        union_all([incoming_keys, existing.select(key)])
        .groupBy("key")
        .agg(
            count("*").alias("holders"),
            count("id_taken").alias("incoming"),
            count_if("id_taken").alias("ids_taken"),
        )
        .agg(
            F.sum("incoming").alias("incoming_rows"),
            F.sum(conflict_count).alias("conflicts"),
            F.sum(col("holders") - col("incoming")).alias("rows_before"),
        )
        .fillna(0)
    )


def merge_rows(
    existing: DataFrame, incoming: DataFrame, keep: Sequence[str] = ()
) -> DataFrame:
    """Upsert the incoming rows by id, ignoring incoming values for the columns in `keep`.

    Adds a `merge_action` column: `inserted`, `replaced` or `kept`.
    """
    new, old = col("new"), col("old")
    is_kept = new[ID].isNull()
    is_inserted = old[ID].isNull()
    joined = existing.select(ID, struct("*").alias("old")).join(
        incoming.select(ID, struct("*").alias("new")), ID, "full"
    )

    def merge_column(name: str) -> Column:
        if name in keep or name not in incoming.columns:
            return old[name].alias(name)
        return when(is_kept, old[name]).otherwise(new[name]).alias(name)

    action = when(is_kept, "kept").when(is_inserted, "inserted").otherwise("replaced")
    return joined.select(
        *map(merge_column, existing.columns), action.alias(MERGE_ACTION)
    )
