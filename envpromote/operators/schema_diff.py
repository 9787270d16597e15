"""Diff collections, fields and relations between the source and target of each environment pair."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, greatest, when

from envpromote.functions.columns import (
    any_of,
    classify_change,
    is_distinct_from,
    concat_matching_names,
)
from envpromote.model import ENV
from envpromote.operators.catalog import get_public_columns
from envpromote.operators.pairs import PAIR_KEY, align_source_and_target

FIELD_ATTRIBUTES = ("data_type", "is_nullable", "column_default")
RELATION_ATTRIBUTES = ("ref_table", "ref_column", "on_delete")

_COLUMN_KEY = ("table_name", "column_name")


def align_columns(
    catalog: DataFrame, pairs: DataFrame, protected: Collection[str]
) -> DataFrame:
    """Align each pair's unprotected source and target columns as input for the diffs below."""
    columns = get_public_columns(catalog, protected).select(
        ENV, *_COLUMN_KEY, "is_primary", *FIELD_ATTRIBUTES, *RELATION_ATTRIBUTES
    )
    return align_source_and_target(columns, pairs, _COLUMN_KEY)


def _differs_in(attribute: str) -> Column:
    return is_distinct_from(col(f"source.{attribute}"), col(f"target.{attribute}"))


def _classify_field_change() -> Column:
    is_edited = any_of(map(_differs_in, FIELD_ATTRIBUTES))
    return classify_change(col("in_source"), col("in_target"), is_edited)


def _classify_relation_change() -> Column:
    in_source = col("source.ref_table").isNotNull()
    in_target = col("target.ref_table").isNotNull()
    is_edited = any_of(map(_differs_in, RELATION_ATTRIBUTES))
    return when(in_source | in_target, classify_change(in_source, in_target, is_edited))


def _aggregate_by_collection(aligned: DataFrame) -> DataFrame:
    # Comparing `is_primary` also detects columns missing from one side, where it is null.
    collections = aligned.groupBy(*PAIR_KEY, "table_name").agg(
        count_if("in_source").cast("int").alias("source_columns"),
        count_if("in_target").cast("int").alias("target_columns"),
        bool_or(_differs_in("is_primary")).alias("reshaped"),
        count(_classify_field_change()).alias("field_count"),
        count(_classify_relation_change()).alias("relation_count"),
    )
    in_source = col("source_columns") > 0
    in_target = col("target_columns") > 0
    return collections.withColumn(
        "change", classify_change(in_source, in_target, col("reshaped"))
    )


def diff_collections(aligned: DataFrame) -> DataFrame:
    """Return tables that are missing from one side or differ in column names or primary key."""
    return (
        _aggregate_by_collection(aligned)
        .filter(col("change").isNotNull())
        .select(*PAIR_KEY, "table_name", "change", "source_columns", "target_columns")
    )


def diff_fields(aligned: DataFrame) -> DataFrame:
    """Return columns that are missing from one side or differ in type, nullability or default."""
    changed_attributes = concat_matching_names(
        {name: _differs_in(name) for name in FIELD_ATTRIBUTES}
    )
    return (
        aligned.withColumn("change", _classify_field_change())
        .filter(col("change").isNotNull())
        .select(
            *PAIR_KEY,
            *_COLUMN_KEY,
            "change",
            when(col("change") == "edited", changed_attributes).alias(
                "changed_attributes"
            ),
            col("source.data_type").alias("source_type"),
            col("target.data_type").alias("target_type"),
        )
    )


def diff_relations(aligned: DataFrame) -> DataFrame:
    """Return foreign keys that are missing from one side or differ in parent or delete rule."""

    def get_delete_rule(side: str) -> Column:
        is_foreign_key = col(f"{side}.ref_table").isNotNull()
        return when(is_foreign_key, col(f"{side}.on_delete")).alias(f"{side}_on_delete")

    return (
        aligned.withColumn("change", _classify_relation_change())
        .filter(col("change").isNotNull())
        .select(
            *PAIR_KEY,
            *_COLUMN_KEY,
            "change",
            col("source.ref_table").alias("source_parent"),
            col("target.ref_table").alias("target_parent"),
            get_delete_rule("source"),
            get_delete_rule("target"),
        )
    )


def summarise_diffs(aligned: DataFrame, pairs: DataFrame) -> DataFrame:
    """Count each kind of diff per pair and flag `identical` pairs, which can skip the apply."""
    count_columns = ["collection_count", "field_count", "relation_count"]
    totals = (
        _aggregate_by_collection(aligned)
        .groupBy(*PAIR_KEY)
        .agg(
            count("change").alias("collection_count"),
            F.sum("field_count").alias("field_count"),
            F.sum("relation_count").alias("relation_count"),
        )
    )
    return (
        pairs.join(totals, list(PAIR_KEY), "left")
        .fillna(0, count_columns)
        .withColumn("identical", greatest(*count_columns) == 0)
    )
