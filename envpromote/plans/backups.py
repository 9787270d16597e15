"""Inspect a backup, and roll an environment back to it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from envpromote.common.frames import create_literal_df, get_tables_session, union_tables
from envpromote.common.locations import Location
from envpromote.environment import Environment
from envpromote.errors import ArchiveError
from envpromote.operators.drift import id_changes, row_changes
from envpromote.operators.structure import column_fill
from envpromote.plans.workspace import FULL_BACKUP, PARTIAL_BACKUP, Workspace
from envpromote.sources.archives import Archive


def list_contents(archive: Archive) -> DataFrame:
    """List each table's actual row count, schema (if archived) and file statistics."""
    archived_env = archive.read()

    def describe_table(name: str) -> tuple:
        columns = ", ".join(
            f"{spec.name} {spec.data_type}" for spec in archived_env.structure_of(name)
        )
        entry = archive.contents[name]
        return name, columns or None, entry["file_count"], entry["total_bytes"]

    schema = (
        "table_name string, structure string, file_count bigint, total_bytes bigint"
    )
    metadata_df = create_literal_df(
        archive.folder.spark, map(describe_table, archived_env.tables), schema
    )
    by_table = union_tables(archived_env.rows, lambda df: df.select()).groupBy(
        "table_name"
    )
    return metadata_df.join(
        by_table.agg(count("*").alias("row_count")), "table_name", "left"
    ).fillna(0)


def inspect_archive(archive: Archive) -> DataFrame:
    """Scan a whole archive and return row, column and null counts and file statistics per table."""
    table_stats_df = (
        union_tables(archive.read().rows, column_fill)
        .groupBy("table_name")
        .agg(
            F.max("row_count").alias("row_count"),
            count("*").cast("int").alias("column_count"),
            F.sum(col("row_count") - col("non_null")).alias("null_values"),
        )
    )
    file_stats_df = list_contents(archive).select(
        "table_name", "file_count", "total_bytes"
    )
    return table_stats_df.join(file_stats_df, "table_name")


def restore(
    workspace: Workspace, env: str, backup: Location, drop_extra: bool = False
) -> Environment:
    """Restore the schema and data of every backed-up table using only the backup's files.

    Tables created after the backup are kept unless `drop_extra` is set, which needs a full backup.
    """
    archive = Archive.open(backup)
    allowed_kinds = [FULL_BACKUP] if drop_extra else [FULL_BACKUP, PARTIAL_BACKUP]
    if archive.manifest["env"] != env or archive.manifest["kind"] not in allowed_kinds:
        raise ArchiveError(
            f"{backup.path} is no {' or '.join(allowed_kinds)} of {env!r}"
        )
    archived_env = archive.read()
    current_env = workspace.store.read(env)
    tables_to_drop = (
        current_env.without(archived_env.tables).tables if drop_extra else ()
    )
    return workspace.publish(current_env, archived_env.tables, tables_to_drop)


def build_restore_report(
    original: Environment, replaced: Environment, restored: Environment
) -> DataFrame:
    """Report what the restore changed in each table and how many rows differ from `original`."""
    original_dfs = original.declared().rows
    tables = [(name, name in original_dfs) for name in restored.tables]
    diff_counts_df = row_changes(original_dfs, restored.only(original_dfs).rows).select(
        "table_name", (col("removed") + col("added")).alias("differing")
    )
    return (
        create_literal_df(
            get_tables_session(original_dfs),
            tables,
            "table_name string, in_backup boolean",
        )
        .join(id_changes(replaced.ids, restored.ids), "table_name", "left")
        .join(diff_counts_df, "table_name", "left")
        .fillna(0)
        .select(
            "table_name",
            "in_backup",
            col("rows_before").alias("rows_before_restore"),
            col("rows_after").alias("rows_after_restore"),
            col("added").alias("ids_returned"),
            col("removed").alias("ids_discarded"),
            when(col("in_backup"), col("differing")).alias("rows_differing"),
        )
    )
