"""DataFrame helpers for jobs that process multiple tables."""

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    from_json,
    inline,
    lit,
    map_from_entries,
    rank,
    row_number,
    struct,
    try_element_at,
    when,
)

from envpromote.model import ID

Tables = Mapping[str, DataFrame]


def select_tables(tables: Tables, names: Iterable[str]) -> dict[str, DataFrame]:
    """Return the tables with the given names."""
    return {name: tables[name] for name in names}


def get_tables_session(tables: Tables) -> SparkSession:
    """Return the SparkSession of a non-empty mapping of tables."""
    return next(iter(tables.values())).sparkSession


def row_id() -> Column:
    """Cast the id to string so that tables with different id types can be unioned."""
    return col(ID).cast("string").alias("row_id")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def prepend_labels(df: DataFrame, **labels: object) -> DataFrame:
    """Prepend a literal column for each label."""
    return df.select(*(lit(value).alias(name) for name, value in labels.items()), "*")


def union_tables(
    tables: Tables, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Transform each table, tag it with `table_name` and union the results for a single job."""
    return union_all(
        prepend_labels(transform(df), table_name=name) for name, df in tables.items()
    )


def typed_literal(value: object, data_type: str) -> Column:
    """Convert a nested Python value to a literal column of type `data_type`."""
    return from_json(lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from job metadata, such as one action per table, for use in joins.

    Unlike `createDataFrame`, this starts no Python workers and gives Spark a size estimate.
    """
    column_names = [field.split()[0] for field in schema.split(",")]
    records = [dict(zip(column_names, row, strict=True)) for row in rows]
    return spark.range(0, 1, 1, 1).select(
        inline(typed_literal(records, f"array<struct<{schema}>>"))
    )


def unpivot_columns(label_col: str, values: Mapping[str, Sequence[Column]]) -> Column:
    """Generate one row per entry of `values`, with its key in `label_col` and then its columns."""
    return inline(
        array(
            *(
                struct(lit(key).alias(label_col), *columns)
                for key, columns in values.items()
            )
        )
    )


def fill_missing_labels(
    df: DataFrame, keys: Sequence[str], label_col: str, labels: Sequence[str]
) -> DataFrame:
    """Return one row per label for each `keys` group, with null values for missing labels.

    Labels must be unique within a group, which bounds its size. A row with a null label only
    ensures that its group appears in the output.
    """
    values = struct(*(name for name in df.columns if name not in (*keys, label_col)))
    entry = when(col(label_col).isNotNull(), struct(label_col, values))
    return (
        df.groupBy(*keys)
        .agg(map_from_entries(collect_list(entry)).alias("_by_label"))
        .withColumn(label_col, explode(typed_literal(list(labels), "array<string>")))
        .withColumn("_values", try_element_at("_by_label", col(label_col)))
        .select(*keys, label_col, "_values.*")
    )


def distinct_for_join(df: DataFrame, join_keys: Sequence[str]) -> DataFrame:
    """Deduplicate rows using the shuffle and sort that a join on `join_keys` already requires."""
    non_key_cols = [name for name in df.columns if name not in join_keys]
    window = Window.partitionBy(*join_keys).orderBy(*non_key_cols)
    is_first_occurrence = row_number().over(window) == rank().over(window)
    return df.withColumn("_first", is_first_occurrence).filter("_first").drop("_first")


def write_and_observe(
    write: Callable[[DataFrame], DataFrame], df: DataFrame, metric: Column
) -> tuple[DataFrame, Any]:
    """Return the result of `write(df)` and an aggregate metric observed during the write."""
    observation = Observation()
    written_df = write(df.observe(observation, metric.alias("measure")))
    return written_df, observation.get["measure"]


def with_column_evaluated_once(
    df: DataFrame, output_col: str, expr: Column
) -> DataFrame:
    """Add an expensive column, evaluating it only once per row.

    The optimizer inlines a regular column's expression into every filter that references it.
    Wrapping the expression in a generator prevents this.
    """
    return df.withColumn(output_col, explode(array(expr)))
