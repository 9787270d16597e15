"""Partial promotions: individual steps, single tables and selected records."""

import logging
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, when

from envpromote.common.frames import prepend_labels, create_literal_df, union_all
from envpromote.common.locations import Location
from envpromote.common.parallel import map_concurrently, run_concurrently
from envpromote.common.scratch import materialize
from envpromote.environment import TableAlteration, Environment, Table
from envpromote.errors import RefusedError
from envpromote.model import ID, NATURAL_KEYS
from envpromote.operators import actors, loading, selection, structure
from envpromote.plans.workspace import Workspace, require_valid_ids
from envpromote.sources.archives import Archive

log = logging.getLogger(__name__)


class TransferResult(NamedTuple):
    """The published target, the transfer report, and the quarantine location, if any."""

    target: Environment
    report: DataFrame
    quarantine: Location | None = None


def _get_table(environment: Environment, table_name: str) -> Table:
    if table_name not in environment.tables:
        raise RefusedError(
            f"environment {environment.name!r} has no table {table_name}"
        )
    return environment.tables[table_name]


def _conform_to_target(
    workspace: Workspace, label: str, df: DataFrame, target: Table
) -> DataFrame:
    """Cast incoming rows to the target's stored types, quarantining values that fail to convert."""
    change = structure.plan_type_conversions(df, target.rows)
    if change.convert:
        workspace.set_aside(
            label, structure.find_rejected_values(target.with_rows(df), change)
        )
    return structure.cast_to_stored_types(
        structure.apply_change(df, change), target.rows
    )


def refresh_tables(
    workspace: Workspace, source: str, target: str, protected: Collection[str]
) -> Environment:
    """Create or overwrite the source's unprotected tables in the target; leave others unchanged."""
    source_env, target_env = workspace.read_pair(source, target)
    imported_tables = {
        name: structure.replace_rows(target_env.tables.get(name), table)
        for name, table in source_env.without(protected).tables.items()
    }
    return workspace.publish(target_env, imported_tables)


def append_tables(
    workspace: Workspace, source: str, target: str, protected: Collection[str]
) -> TransferResult:
    """Append each unprotected source table in full, skipping any table with a key conflict.

    The report has one row per table with its status (`loaded` or `kept`), conflicts and row counts.
    """
    source_env, target_env = workspace.read_pair(source, target)
    source_env = source_env.without(protected)
    if not source_env.tables:
        schema = """table_name string, status string, incoming_rows bigint, conflicts bigint,
            rows_before bigint, rows_after bigint"""
        return TransferResult(
            target_env, create_literal_df(workspace.spark, [], schema)
        )
    require_valid_ids(source_env, target_env.only(source_env.tables))
    target_tables = {name: table.emptied() for name, table in source_env.tables.items()}
    target_tables.update(target_env.tables)

    def count_table_conflicts(name: str) -> DataFrame:
        target_df = target_tables[name].rows
        source_df = source_env.rows[name]
        natural_key = NATURAL_KEYS.get(name, ())
        return prepend_labels(
            loading.count_conflicts(target_df, source_df, natural_key), table_name=name
        )

    has_no_conflicts = col("conflicts") == 0
    appended_count = when(has_no_conflicts, col("incoming_rows")).otherwise(0)
    report_df = workspace.keep_report(
        f"{source}_to_{target}_append",
        union_all(map(count_table_conflicts, source_env.tables)).select(
            "table_name",
            when(has_no_conflicts, "loaded").otherwise("kept").alias("status"),
            "incoming_rows",
            "conflicts",
            "rows_before",
            (col("rows_before") + appended_count).alias("rows_after"),
        ),
    )

    def append_rows(name: str) -> Table:
        conformed_df = _conform_to_target(
            workspace, f"{target}_{name}", source_env.rows[name], target_tables[name]
        )
        return target_tables[name].extended(conformed_df)

    names_to_load = [
        row.table_name for row in report_df.filter(has_no_conflicts).collect()
    ]
    return TransferResult(
        workspace.publish(
            target_env, map_concurrently(workspace.spark, names_to_load, append_rows)
        ),
        report_df,
    )


def insert_rows(
    workspace: Workspace, source: str, target: str, table_name: str
) -> TransferResult:
    """Insert one source table's rows into the target, quarantining unique key violations.

    The report has one row per incoming row, with its `outcome`.
    """
    source_env, target_env = workspace.read_pair(source, target)
    source_df = _get_table(source_env, table_name).rows
    target_table = _get_table(target_env, table_name)
    require_valid_ids(source_env.only([table_name]), target_env.only([table_name]))
    label = f"{source}_to_{target}_{table_name}"
    outcomes_df = loading.classify_inserts(
        target_table.rows, source_df, NATURAL_KEYS.get(table_name, ())
    )
    outcomes_df = workspace.keep_report(label, outcomes_df)

    is_inserted = col("outcome") == "inserted"
    inserted_df = source_df.join(outcomes_df.filter(is_inserted), ID, "left_semi")
    skipped_df = source_df.join(
        outcomes_df.filter(~is_inserted).select(ID, "outcome", "conflict_id"), ID
    )
    totals_df = outcomes_df.agg(
        count("*").alias("incoming"),
        count_if(is_inserted).alias("inserted"),
        count_if(~is_inserted).alias("skipped"),
    )
    quarantine, counts = run_concurrently(
        workspace.spark,
        lambda: workspace.set_aside(label, skipped_df),
        lambda: workspace.keep_report(f"{label}_counts", totals_df).first(),
    )
    log.info("%s: %d incoming, %d inserted, %d skipped", table_name, *counts)
    updated_table = target_table.extended(
        _conform_to_target(workspace, label, inserted_df, target_table)
    )
    tables = {table_name: updated_table} if counts.inserted else {}
    return TransferResult(
        workspace.publish(target_env, tables), outcomes_df, quarantine
    )


def merge_records(
    workspace: Workspace,
    source: str,
    target: str,
    table_name: str,
    condition: Column,
    preserved_columns: Sequence[str] = (),
) -> TransferResult:
    """Upsert one table's source rows that match `condition`, clearing their user references.

    `preserved_columns` retain the target's values. The table is backed up first. The report
    contains every resulting row with its `merge_action`.
    """
    source_env, target_env = workspace.read_pair(source, target)
    source_df = _get_table(source_env, table_name).rows
    target_table = _get_table(target_env, table_name)
    require_valid_ids(source_env.only([table_name]), target_env.only([table_name]))
    workspace.back_up_tables(target_env, [table_name])
    updates_df = _conform_to_target(
        workspace,
        f"{target}_{table_name}",
        actors.clear_actors(source_df.filter(condition)),
        target_table,
    )
    merged_df = materialize(
        loading.merge_rows(target_table.rows, updates_df, preserved_columns)
    )
    published_env = workspace.publish(
        target_env,
        {table_name: target_table.with_rows(merged_df.drop(loading.MERGE_ACTION))},
    )
    return TransferResult(published_env, merged_df)


def export_records(workspace: Workspace, source: str, condition: Column) -> Archive:
    """Export the articles that match `condition`, with their descendants and dependencies."""
    selected_dfs = selection.select_records(
        workspace.store.read(source).rows, condition
    )
    tables = {name: Table.as_stored(df) for name, df in selected_dfs.items()}
    return workspace.export_selection(Environment(source, tables))


def clear_user_references(
    workspace: Workspace, env: str, exempt: Collection[str], strict: bool = False
) -> Environment:
    """Set the actor columns to null in every table not listed in `exempt`."""
    environment = workspace.store.read(env)
    cleared_tables = {
        name: table.amended().with_nulls(actors.actor_columns(table.rows, strict))
        for name, table in environment.without(exempt).tables.items()
        if actors.actor_columns(table.rows, strict)
    }
    return workspace.publish(environment, cleared_tables)


def reshape_table(
    workspace: Workspace,
    env: str,
    table_name: str,
    change: structure.SchemaChange,
    allow_drop: bool = False,
) -> TransferResult:
    """Apply a schema change to one table: add, convert and, only with `allow_drop`, drop columns.

    Values that fail to convert are quarantined. The report contains each resulting row with its
    count of `rejected` values.
    """
    environment = workspace.store.read(env)
    table = _get_table(environment, table_name)
    quarantine = None
    if change.convert:
        rejected_df = structure.find_rejected_values(table, change)
        quarantine = workspace.set_aside(f"{env}_{table_name}", rejected_df)
    altered_table = Table(
        structure.apply_change(table.rows, change, allow_drop),
        structure.evolve_structure(table.structure, change, allow_drop),
        TableAlteration(converted=tuple(change.convert)),
    )
    with_counts_df = table.rows.withColumn(
        "rejected", structure.count_rejected_values(change)
    )
    report_df = structure.apply_change(with_counts_df, change, allow_drop)
    return TransferResult(
        workspace.publish(environment, {table_name: altered_table}),
        report_df,
        quarantine,
    )
