"""Jobs that fix dangling references and id collisions for loads that skip constraint checks."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, count_if, struct, when

from envpromote.common.frames import prepend_labels, write_and_observe, union_all
from envpromote.common.locations import UNSORTED_WRITE_CONF, Location
from envpromote.common.parallel import map_concurrently
from envpromote.common.scratch import materialize
from envpromote.common.session import default_settings
from envpromote.common.skew import join_skewed_by_row_count
from envpromote.environment import Environment
from envpromote.errors import PromotionError
from envpromote.model import CONTENT_TABLES, ENV, ID
from envpromote.operators import renumbering, repairs
from envpromote.plans.workspace import Workspace
from envpromote.sources.archives import Archive
from envpromote.sources.fleet import DELETE_RULES
from envpromote.sources.fleet_releases import ReleasedFleet


class RepairResult(NamedTuple):
    """The published fleet, the action taken for each reference, and the quarantine location."""

    fleet: ReleasedFleet
    report: DataFrame
    quarantine: Location


class RenumberingResult(NamedTuple):
    """The renumbered export, the saved mapping of changed ids, and a row-level report."""

    export: Archive
    id_map: DataFrame
    report: DataFrame


def repair_references(fleet: ReleasedFleet) -> RepairResult:
    """Apply each foreign key's delete rule to the dangling references in all environments.

    The report, including each nulled value, is quarantined under `actions`, and the full deleted
    rows under `deleted`. Only the affected tables of each environment are rewritten, and they are
    published together. A final check verifies that only blocked references still dangle.
    """
    tables = fleet.tables()
    quarantine = (fleet.root / "quarantine").fresh("repair")
    foreign_keys_df = materialize(
        repairs.get_foreign_keys(tables, fleet.catalog, fleet.table(DELETE_RULES))
    )
    actions_df = repairs.plan_repair_actions(
        materialize(repairs.references(tables, foreign_keys_df)), foreign_keys_df
    )
    is_blocked = col("action") == "blocked"
    metrics = struct(
        count_if(is_blocked), collect_set(when(~is_blocked, col("table_name")))
    )
    report_df, (blocked_count, table_names) = write_and_observe(
        (quarantine / "actions").write, actions_df, metrics
    )
    if not table_names:
        return RepairResult(fleet, report_df, quarantine)

    changed_df = materialize(
        report_df.filter(~is_blocked).select(ENV, "table_name").distinct()
    )

    def repair_table(name: str) -> DataFrame:
        table_filter = col("table_name") == name
        df = join_skewed_by_row_count(
            tables[name],
            changed_df.filter(table_filter).select(ENV),
            [ENV],
            [ID],
            "left_semi",
        )
        return repairs.apply_actions(
            df.select(tables[name].columns), report_df.filter(table_filter)
        )

    repaired_dfs = map_concurrently(fleet.spark, table_names, repair_table)
    with default_settings(fleet.spark, UNSORTED_WRITE_CONF):
        published = fleet.publish(
            changed_df, repaired_dfs, aside=quarantine / "deleted"
        )
    dangling_count = (
        repairs.references(published.tables(), foreign_keys_df)
        .filter("not present")
        .count()
    )
    if dangling_count != blocked_count:
        raise PromotionError(
            f"{dangling_count} references still dangle; only {blocked_count} are blocked"
        )
    return RepairResult(published, report_df, quarantine)


def renumber_colliding_ids(
    workspace: Workspace, source: str, target: str
) -> RenumberingResult:
    """Export source content with ids remapped to avoid overwriting unrelated target articles.

    Neither environment is modified. Every reference still points to the same article.
    """
    source_env, target_env = (
        env.only(CONTENT_TABLES) for env in workspace.read_pair(source, target)
    )
    existing_dfs = {
        name: table.emptied().rows for name, table in source_env.tables.items()
    } | target_env.rows
    id_map = workspace.keep_report(
        f"{source}_new_ids", renumbering.build_id_map(source_env.rows, existing_dfs)
    )
    remapped_dfs = map_concurrently(
        workspace.spark,
        source_env.tables,
        lambda n: renumbering.apply_id_map(source_env.rows[n], n, id_map),
    )
    tables = {
        n: source_env.tables[n].with_rows(remapped_dfs[n].drop("old_id", "old_ref"))
        for n in remapped_dfs
    }

    def build_table_report(name: str) -> DataFrame:
        new_id = col(ID)
        new_ref = col(renumbering.get_article_reference_column(name))
        df = remapped_dfs[name].withColumns({"new_id": new_id, "new_ref": new_ref})
        df = df.select("old_id", "new_id", "old_ref", "new_ref")
        return prepend_labels(df, table_name=name)

    export = workspace.export_selection(Environment(source, tables))
    return RenumberingResult(
        export, id_map, union_all(map(build_table_report, remapped_dfs))
    )
