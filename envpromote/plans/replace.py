"""Overwrite the target's tables with the source's, except for a narrow set of system tables."""

import logging
from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from envpromote.common.frames import (
    Tables,
    prepend_labels,
    create_literal_df,
    union_all,
)
from envpromote.common.parallel import run_concurrently
from envpromote.environment import Table
from envpromote.errors import RefusedError
from envpromote.model import CONFIRMATION_WORD, FILES, REPLACE_MODE, TRANSLATIONS
from envpromote.operators.assets import count_valid_references
from envpromote.plans.run import Draft, Outcome, Run, closing_status
from envpromote.plans.workspace import Workspace
from envpromote.policies import Policies

log = logging.getLogger(__name__)


def require_confirmation(confirmation: str | None) -> None:
    """Raise `RefusedError` unless `confirmation` exactly matches the confirmation word."""
    if confirmation != CONFIRMATION_WORD:
        raise RefusedError(
            f"replacing content needs the confirmation word {CONFIRMATION_WORD}"
        )


def replace_content(
    workspace: Workspace,
    source: str,
    target: str,
    policies: Policies,
    confirmation: str | None,
    run_id: str | None = None,
) -> Outcome:
    """Back up the target, drop its tables outside the narrow policy and load the source's.

    Unlike a full promotion, this copies the files, leaves user references unchanged, and drops
    content tables missing from the source, so it requires `confirmation`. The report has one row
    per table with its action (`preserved`, `replaced`, `created` or `dropped`), its row counts
    before and after, and, for translations, the number of valid image references.
    """
    run = Run(workspace, REPLACE_MODE, source, target, run_id)
    require_confirmation(confirmation)
    if previous_outcome := run.outcome():
        return previous_outcome
    source_env, target_env = run.begin()
    backup = run.archive("backup", lambda: workspace.back_up(target_env))

    def export_protected() -> None:
        if target_env.only(policies.narrow).tables:
            run.archive(
                "protected_export",
                lambda: workspace.export_protected(target_env, policies),
            )

    def export_content() -> dict[str, Table]:
        if not source_env.without(policies.narrow).tables:
            log.warning(
                "%s has no content tables; those of %s are only dropped", source, target
            )
            return {}
        export = run.archive(
            "export", lambda: workspace.export_content(source_env, policies)
        )
        tables = export.read().tables
        return {
            name: replace(tables[name], copy_at=export.folder_of(name).path)
            for name in tables
        }

    _, exported_tables = run_concurrently(
        workspace.spark, export_protected, export_content
    )
    drafts = {
        name: Draft(table, rewritten=True) for name, table in exported_tables.items()
    }
    staged_records = run.stage(target_env, drafts, drafts.get)
    actions = _plan_table_actions(backup.contents, exported_tables, policies)
    published = run.publish(
        staged_records, [name for name in actions if actions[name] == "dropped"]
    )

    rows_before = {name: entry["row_count"] for name, entry in backup.contents.items()}
    table_actions = [
        (name, action, rows_before.get(name, 0)) for name, action in actions.items()
    ]
    report_df = run.keep_report(
        _build_report(workspace.spark, table_actions, published.rows)
    )
    report_rows = report_df.collect()
    status = closing_status(
        {row.table_name: row.rows_after for row in report_rows}, backup
    )
    status["working_refs"] = sum(row.working_refs or 0 for row in report_rows)
    return run.finish(report_df, status)


def _plan_table_actions(
    existing: Collection[str], incoming: Collection[str], policies: Policies
) -> dict[str, str]:
    """Return the replacement action for each existing or incoming table."""
    actions = {
        name: "preserved" if name in policies.narrow else "dropped" for name in existing
    }
    return actions | {
        name: "replaced" if name in existing else "created" for name in incoming
    }


def _build_report(
    spark: SparkSession, table_actions: list[tuple], published: Tables
) -> DataFrame:
    count_dfs = [
        create_literal_df(spark, [], "table_name string, n bigint, working bigint")
    ]
    count_dfs += [
        prepend_labels(df.select(), table_name=name, n=1)
        for name, df in published.items()
    ]
    if TRANSLATIONS in published and FILES in published:
        references_df = count_valid_references(
            published[TRANSLATIONS], published[FILES]
        )
        count_dfs.append(prepend_labels(references_df, table_name=TRANSLATIONS))
    totals_df = (
        union_all(count_dfs)
        .groupBy("table_name")
        .agg(F.sum("n").alias("rows_after"), F.sum("working").alias("working_refs"))
    )
    schema = "table_name string, action string, rows_before bigint"
    has_images = col("table_name") == TRANSLATIONS
    return (
        create_literal_df(spark, table_actions, schema)
        .join(totals_df, "table_name", "left")
        .fillna(0)
        .withColumn("working_refs", when(has_images, col("working_refs")))
    )
