"""Queries for schema snapshots, schema diffs and the data impact of schema migrations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType

from envpromote.common.scratch import create_scratch_dir
from envpromote.model import ARTICLES, EDITING_ONLY_COLUMNS, ID, LIVE_ONLY_COLUMNS
from envpromote.operators import (
    diff_responses,
    schema_diff,
    schema_losses,
    snapshot_changes,
    structure,
)
from envpromote.operators.pairs import get_promotion_pairs
from envpromote.plans import snapshots as snapshot_jobs
from envpromote.plans.transfers import reshape_table
from envpromote.queries.defaults import PROD, create_sandbox_from_tables
from envpromote.sources.fleet import Fleet
from envpromote.sources.fleet_releases import open_fleet

# Migrates the articles table from the live schema to the editing schema.
ARTICLE_CHANGE = structure.SchemaChange(
    add=dict.fromkeys(EDITING_ONLY_COLUMNS, StringType()),
    convert={"reading_time": "integer", "publish_on": "date"},
    drop=LIVE_ONLY_COLUMNS,
)


def snapshot_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate downloaded snapshots, storing valid ones and quarantining the rest."""
    return snapshot_jobs.take_in(
        open_fleet(spark, data_dir).runs, create_scratch_dir(spark, "snapshots")
    )


def snapshot_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each snapshot's payload and report whether it has a version, platform and vendor."""
    runs_df = open_fleet(spark, data_dir).runs
    return snapshot_jobs.store_payloads(runs_df, create_scratch_dir(spark, "snapshots"))


def snapshot_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the snapshots into a typed table of fields and their related collections."""
    return snapshot_jobs.store_fields(
        open_fleet(spark, data_dir).runs, create_scratch_dir(spark, "snapshots")
    )


def snapshot_target_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each stored snapshot against its target's current schema."""
    fleet = open_fleet(spark, data_dir)
    return snapshot_changes.diff_against_target(
        fleet.runs, fleet.catalog, fleet.policies.wide
    )


def schema_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """List field changes between consecutive snapshots of each source."""
    return snapshot_changes.diff_consecutive_snapshots(open_fleet(spark, data_dir).runs)


def diff_response_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes in each target's diff response and decide whether to apply them."""
    return diff_responses.summarize_diffs(open_fleet(spark, data_dir).runs)


def diff_response_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every change in the targets' diff responses and flag those that risk data loss."""
    return diff_responses.changes(open_fleet(spark, data_dir).runs)


def apply_schema_rows(
    spark: SparkSession, data_dir: str, target: str = PROD
) -> DataFrame:
    """Migrate the live articles to the editing schema without losing rows or columns."""
    _, workspace = create_sandbox_from_tables(spark, data_dir, [ARTICLES])
    migration = reshape_table(workspace, target, ARTICLES, ARTICLE_CHANGE)
    changed_columns = (
        *ARTICLE_CHANGE.convert,
        *ARTICLE_CHANGE.add,
        *ARTICLE_CHANGE.drop,
    )
    return migration.report.select(ID, "slug", "status", *changed_columns, "rejected")


def schema_apply_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the target values that applying the source schema would lose, per promotion pair."""
    fleet = open_fleet(spark, data_dir)
    pairs_df = get_promotion_pairs(fleet.runs, fleet.catalog)
    return schema_losses.count_lost_values(fleet.tables(), fleet.catalog, pairs_df)


def _get_aligned_columns(fleet: Fleet) -> DataFrame:
    pairs_df = get_promotion_pairs(fleet.runs, fleet.catalog)
    return schema_diff.align_columns(fleet.catalog, pairs_df, fleet.policies.wide)


def collection_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List added, deleted and modified tables for each promotion pair."""
    return schema_diff.diff_collections(
        _get_aligned_columns(open_fleet(spark, data_dir))
    )


def field_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List added, deleted and modified columns for each promotion pair."""
    return schema_diff.diff_fields(_get_aligned_columns(open_fleet(spark, data_dir)))


def relation_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List added, deleted and modified foreign keys for each promotion pair."""
    return schema_diff.diff_relations(_get_aligned_columns(open_fleet(spark, data_dir)))


def schema_diff_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count schema differences per promotion pair and identify pairs that need no migration."""
    fleet = open_fleet(spark, data_dir)
    pairs_df = get_promotion_pairs(fleet.runs, fleet.catalog)
    aligned_df = schema_diff.align_columns(fleet.catalog, pairs_df, fleet.policies.wide)
    return schema_diff.summarise_diffs(aligned_df, pairs_df)
