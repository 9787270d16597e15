"""Load an INSERT script into its target tables, continuing past failed statements."""

from collections.abc import Collection, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    count_if,
    lit,
    struct,
    when,
)
from pyspark.sql.types import StructType

from envpromote.common.frames import (
    typed_literal,
    create_literal_df,
    write_and_observe,
    union_all,
)
from envpromote.common.locations import Location
from envpromote.common.parallel import map_concurrently
from envpromote.common.scratch import create_scratch_dir
from envpromote.operators.catalog import is_listed
from envpromote.plans.workspace import Workspace
from envpromote.sources.scripts import extract_leading_id, parse_inserts
from envpromote.sources.statements import read_statements


class ScriptLoadResult(NamedTuple):
    """Loaded tables, the quarantine location, and `loaded` and `quarantined` counts per table."""

    tables: dict[str, DataFrame]
    quarantine: Location
    counts: DataFrame


def load_script(
    workspace: Workspace,
    script: Location,
    schemas: Mapping[str, StructType],
    protected: Collection[str] = (),
) -> ScriptLoadResult:
    """Parse the script's inserts and write a new table for each unprotected table in `schemas`.

    All other statements are quarantined with their raw text in `unread`, their `file`, their
    `table_name` and `row_id` where parseable, and the `problem`: `unreadable`, `wrong_columns`,
    `wrong_type`, `unknown_table` or `protected_table`.
    """
    table_names = sorted(schemas.keys() - set(protected))
    unmatched_df, *table_dfs = _partition_by_table(read_statements(script), table_names)
    inserts = {
        name: parse_inserts(df, name, schemas[name])
        for name, df in zip(table_names, table_dfs)
    }

    def load_table(name: str) -> tuple[DataFrame, tuple[int, list[bool]]]:
        def write_valid_rows(parsed_df: DataFrame) -> DataFrame:
            valid_df = parsed_df.filter(col("problem").isNull()).select("row.*")
            return (workspace.root / "loaded").fresh(name).write(valid_df)

        is_valid = col("problem").isNull()
        metrics = struct(
            count_if(is_valid), collect_set(when(~is_valid, col("finished")))
        )
        return write_and_observe(write_valid_rows, inserts[name], metrics)

    load_results = map_concurrently(workspace.spark, table_names, load_table)
    problem = when(col("table_name").isNull(), "unreadable")
    problem = problem.when(is_listed(protected), "protected_table").otherwise(
        "unknown_table"
    )
    # For each table, re-parse only the `finished` partitions that contain a failed statement.
    failed_dfs = [
        inserts[name].filter(col("finished").isin(failed_partitions)).drop("row")
        for name, (_, (_, failed_partitions)) in load_results.items()
        if failed_partitions
    ]
    rejected_df = union_all(
        [unmatched_df.withColumn("problem", problem), *failed_dfs]
    ).dropna(subset=["problem"])
    text = col("text")
    row_id = extract_leading_id(text).alias("row_id")
    quarantine_columns = "file", "table_name", row_id, "problem", text.alias("unread")
    quarantine = workspace.set_aside("script", rejected_df.select(*quarantine_columns))

    loaded_counts = [(name, count) for name, (_, (count, _)) in load_results.items()]
    loaded_counts = create_literal_df(
        workspace.spark, loaded_counts, "table_name string, loaded bigint"
    )
    counts = union_all([loaded_counts, quarantine.read()]).groupBy("table_name")
    counts = counts.agg(
        F.sum("loaded").alias("loaded"), F.count("problem").alias("quarantined")
    )
    tables = {name: df for name, (df, _) in load_results.items()}
    return ScriptLoadResult(
        tables, quarantine, workspace.keep_report("script", counts.fillna(0))
    )


def _partition_by_table(
    statements_df: DataFrame, table_names: list[str]
) -> list[DataFrame]:
    """Partition statements on disk by table; return the unmatched ones, then each table's.

    A second partition column, `finished`, separates statements that lack the closing `);`.
    """
    table_number = array_position(
        typed_literal(table_names, "array<string>"), col("table_name")
    )
    numbered_df = statements_df.withColumn("number", coalesce(table_number, lit(0)))
    numbered_df = numbered_df.withColumn("finished", col("text").endswith(");"))
    scratch_dir = create_scratch_dir(statements_df.sparkSession, "statements")
    numbered_df.write.partitionBy("number", "finished").parquet(scratch_dir.path)
    scratch_dir.remove_at_exit()
    partitioned_df = scratch_dir.read(numbered_df.schema)
    return [
        partitioned_df.filter(col("number") == number)
        for number in range(len(table_names) + 1)
    ]
