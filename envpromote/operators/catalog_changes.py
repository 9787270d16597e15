"""Compute the catalog that results from promoting the full schema."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, row_number, when

from envpromote.common.scratch import materialize
from envpromote.common.skew import broadcast_if_few_rows
from envpromote.functions.columns import any_of, is_distinct_from
from envpromote.model import ENV, PUBLIC_SCHEMA
from envpromote.operators.catalog import get_public_columns
from envpromote.operators.pairs import PAIR_KEY, align_source_and_target

COLUMN_KEY = ("table_name", "column_name")
COLUMN_ATTRIBUTES = (
    "data_type",
    "is_nullable",
    "column_default",
    "is_primary",
    "ref_table",
    "ref_column",
    "on_delete",
)


def get_promoted_columns(catalog: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request's columns after merging the source schema into the target.

    Each request has a `source_env` and a unique `target_env`. `change` is `added`, `edited`, `same`
    or, for target-only columns, `kept`. Existing target columns keep their positions, and new
    columns are appended in source order. `table_changed` is true if any column in the same table
    was added or edited.
    """
    columns = get_public_columns(catalog).select(
        ENV, *COLUMN_KEY, "ordinal_position", *COLUMN_ATTRIBUTES
    )
    source, target = col("source"), col("target")
    is_edited = any_of(
        is_distinct_from(source[name], target[name]) for name in COLUMN_ATTRIBUTES
    )
    change_type = when(~col("in_target"), "added").when(~col("in_source"), "kept")
    change_type = change_type.when(is_edited, "edited").otherwise("same")

    # Databases limit the number of columns per table, so these window partitions stay small.
    table_window = Window.partitionBy("target_env", "table_name")
    added_first_window = table_window.orderBy(
        "in_target", source["ordinal_position"], "column_name"
    )
    max_position = coalesce(
        F.max(target["ordinal_position"]).over(table_window), lit(0)
    )
    position = coalesce(
        target["ordinal_position"], max_position + row_number().over(added_first_window)
    )
    definition = when(col("in_source"), source).otherwise(target)
    promoted_columns = align_source_and_target(
        columns, requests.select(*PAIR_KEY), COLUMN_KEY, stored=True
    ).select(
        "target_env",
        *COLUMN_KEY,
        change_type.alias("change"),
        position.alias("ordinal_position"),
        *(definition[name].alias(name) for name in COLUMN_ATTRIBUTES),
        bool_or(change_type.isin("added", "edited"))
        .over(table_window)
        .alias("table_changed"),
    )
    return materialize(promoted_columns)


def get_changed_tables(promoted_columns: DataFrame) -> DataFrame:
    """Return catalog rows for the changed tables in the output of `get_promoted_columns`."""
    return promoted_columns.filter("table_changed").select(
        col("target_env").alias(ENV),
        lit(PUBLIC_SCHEMA).alias("table_schema"),
        *COLUMN_KEY,
        "ordinal_position",
        *COLUMN_ATTRIBUTES,
    )


def with_tables_replaced(
    catalog: DataFrame, tables: DataFrame, columns: DataFrame
) -> DataFrame:
    """Replace the catalog rows of the public `tables` (`env`, `table_name`) with `columns`."""
    replaced_keys = tables.select(
        ENV, lit(PUBLIC_SCHEMA).alias("table_schema"), "table_name"
    )
    return catalog.join(
        broadcast_if_few_rows(replaced_keys), replaced_keys.columns, "left_anti"
    ).unionByName(columns)
