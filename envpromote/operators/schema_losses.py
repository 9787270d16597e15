"""Measure data loss from applying a source schema to its target if column drops were allowed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from envpromote.common.frames import (
    Tables,
    prepend_labels,
    create_literal_df,
    get_tables_session,
    union_all,
)
from envpromote.common.scratch import materialize
from envpromote.common.skew import join_skewed
from envpromote.functions.columns import is_distinct_from, named
from envpromote.functions.conversions import CONVERSIONS, is_rejected
from envpromote.model import ENV
from envpromote.operators.catalog import get_stored_columns
from envpromote.operators.pairs import PAIR_KEY, align_source_and_target
from envpromote.operators.structure import needs_conversion


def count_lost_values(
    tables: Tables, catalog: DataFrame, pairs: DataFrame
) -> DataFrame:
    """Count the values that column drops or type changes would lose, per pair and target column.

    Each table is scanned once for all pairs, reading only columns that change in at least one pair.
    """
    column_key = ["table_name", "column_name"]
    column_types = get_stored_columns(catalog, tables).select(
        ENV, *column_key, "data_type"
    )
    new_type = col("source.data_type")
    changes = materialize(
        align_source_and_target(column_types, pairs, column_key)
        .filter(col("in_target") & is_distinct_from(new_type, col("target.data_type")))
        .select(
            *PAIR_KEY,
            *column_key,
            when(col("in_source"), "retyped").otherwise("dropped").alias("change"),
            when(new_type.isin(*CONVERSIONS), new_type)
            .otherwise("")
            .alias("conversion"),
        )
    )
    # Safe to collect: at most one row per stored column and conversion, regardless of pair count.
    column_conversions = sorted(
        changes.select(*column_key, "conversion").distinct().collect()
    )
    counts = _count_values(tables, column_conversions).withColumnRenamed(
        ENV, "target_env"
    )
    lost_count = when(col("change") == "dropped", col("non_null")).otherwise(
        col("rejected")
    )
    return (
        join_skewed(
            changes, counts, ["target_env", *column_key, "conversion"], PAIR_KEY, "left"
        )
        .fillna(0, ["non_null", "rejected"])
        .select(*PAIR_KEY, *column_key, "change", "non_null", lost_count.alias("lost"))
    )


def _count_values(
    tables: Tables, column_conversions: list[tuple[str, str, str]]
) -> DataFrame:
    """Count non-null and rejected values per `env` for each given (table, column, conversion)."""

    def build_counts_struct(df: DataFrame, name: str, conversion: str) -> Column:
        should_convert = needs_conversion(df, name, conversion)
        fails_conversion = (
            is_rejected(named(name), conversion) if should_convert else lit(False)
        )
        return struct(
            lit(name).alias("column_name"),
            lit(conversion).alias("conversion"),
            count(named(name)).alias("non_null"),
            count_if(fails_conversion).alias("rejected"),
        )

    schema = """env string, table_name string, column_name string, conversion string,
        non_null bigint, rejected bigint"""
    frames = [create_literal_df(get_tables_session(tables), [], schema)]
    for table, df in tables.items():
        counts = [
            build_counts_struct(df, name, conversion)
            for table_name, name, conversion in column_conversions
            if table_name == table
        ]
        if counts:
            per_env = df.groupBy(ENV).agg(array(*counts).alias("counts"))
            frames.append(
                prepend_labels(per_env.select(ENV, inline("counts")), table_name=table)
            )
    return union_all(frames)
