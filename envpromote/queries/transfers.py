"""Queries for individual transfer steps: clearing, loading, merging, SQL export and selection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, when

from envpromote.common.frames import row_id, union_tables
from envpromote.common.scratch import create_scratch_dir
from envpromote.functions.columns import column_or_null
from envpromote.model import (
    ACTOR_COLUMNS,
    ARTICLES,
    BLOCKS,
    CONTENT_TABLES,
    FILES,
    ID,
    LIVE_ONLY_COLUMNS,
    TRANSLATIONS,
)
from envpromote.operators import actors, clearing
from envpromote.operators.catalog import is_listed
from envpromote.operators.loading import MERGE_ACTION
from envpromote.operators.pairs import get_promotion_pairs
from envpromote.operators.selection import TRANSFER_REASON
from envpromote.plans import repairs, transfers
from envpromote.queries.defaults import (
    DEV,
    PROD,
    create_fleet_sandbox,
    create_sandbox,
    create_sandbox_from_tables,
)
from envpromote.sources import scripts
from envpromote.sources.fleet_releases import open_fleet


def refresh_imported_tables(
    spark: SparkSession, data_dir: str, source: str = PROD, target: str = DEV
) -> DataFrame:
    """Refresh development with live content and list each resulting row with its origin."""
    fleet, workspace = create_sandbox(spark, data_dir)
    refreshed = transfers.refresh_tables(workspace, source, target, fleet.policies.wide)
    imported_tables = workspace.store.read(source).without(fleet.policies.wide).tables
    report_columns = {
        "articles_id": "bigint",
        "user_updated": "string",
        "date_updated": "timestamp_ntz",
    }

    def select_report_columns(df: DataFrame) -> DataFrame:
        return df.select(
            row_id(),
            *(column_or_null(df, *column) for column in report_columns.items()),
        )

    origin_col = (
        when(is_listed(imported_tables), source).otherwise(target).alias("origin")
    )
    return union_tables(refreshed.rows, select_report_columns).select(
        "table_name", "row_id", origin_col, *report_columns
    )


def clear_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict which tables can be truncated, need a DELETE or are blocked, per promotion pair."""
    fleet = open_fleet(spark, data_dir)
    pairs_df = get_promotion_pairs(fleet.runs, fleet.catalog)
    return clearing.compute_clear_outcomes(
        fleet.tables(), fleet.catalog, pairs_df, fleet.policies.wide
    )


def insert_skip_conflicts(
    spark: SparkSession, data_dir: str, source: str = DEV, target: str = PROD
) -> DataFrame:
    """Append translations to the target, skipping rows that violate a unique constraint."""
    _, workspace = create_sandbox_from_tables(spark, data_dir, [TRANSLATIONS])
    return transfers.insert_rows(workspace, source, target, TRANSLATIONS).report


def load_or_keep(
    spark: SparkSession, data_dir: str, source: str = DEV, target: str = PROD
) -> DataFrame:
    """Append each content table to the target atomically, leaving it unchanged on failure."""
    fleet, workspace = create_sandbox(spark, data_dir)
    return transfers.append_tables(
        workspace, source, target, fleet.policies.wide
    ).report


def null_actor_references(
    spark: SparkSession, data_dir: str, target: str = PROD
) -> DataFrame:
    """Null out the creator and updater of each content row and report which rows changed."""
    fleet, workspace = create_sandbox_from_tables(spark, data_dir, CONTENT_TABLES)
    original_env = workspace.store.read(target)
    transfers.clear_user_references(workspace, target, fleet.policies.scrub)
    report_columns = dict.fromkeys((*ACTOR_COLUMNS, "reviewer"), "string")
    report_columns["date_updated"] = "timestamp_ntz"

    def build_scrub_report(df: DataFrame) -> DataFrame:
        scrubbed_df = actors.clear_actors(
            df.withColumn("changed", actors.names_actor(df))
        )
        return scrubbed_df.select(
            ID,
            "changed",
            *(column_or_null(df, *column) for column in report_columns.items()),
        )

    return union_tables(original_env.rows, build_scrub_report).filter(
        ~is_listed(fleet.policies.scrub)
    )


def actor_scrub_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the user references to scrub, and those that an UPDATE of both columns would miss."""
    fleet = open_fleet(spark, data_dir, CONTENT_TABLES)
    return actors.scrub_counts(fleet.tables(), fleet.catalog, fleet.policies.scrub)


def export_insert_script(
    spark: SparkSession, data_dir: str, source: str = DEV
) -> DataFrame:
    """Export the source's translations as a SQL script and return its INSERT statements."""
    translations_df = open_fleet(spark, data_dir, [TRANSLATIONS]).rows_of(source)[
        TRANSLATIONS
    ]
    scripts.write_script(
        create_scratch_dir(spark, f"{source}_{TRANSLATIONS}_script"),
        TRANSLATIONS,
        translations_df,
    )
    statement_col = scripts.build_insert_statement(
        TRANSLATIONS, translations_df.schema
    ).alias("statement")
    size_col = octet_length("statement").cast("bigint")
    return translations_df.select(ID, statement_col).withColumn(
        "statement_bytes", size_col
    )


def merge_selected_records(
    spark: SparkSession, data_dir: str, source: str = DEV, target: str = PROD
) -> DataFrame:
    """Upsert the source's published articles into the target, leaving other rows unchanged."""
    _, workspace = create_sandbox_from_tables(spark, data_dir, [ARTICLES])
    is_published = col("status") == "published"
    merge_result = transfers.merge_records(
        workspace, source, target, ARTICLES, is_published, LIVE_ONLY_COLUMNS
    )
    return merge_result.report.select(
        ID,
        col(MERGE_ACTION).alias("action"),
        *("slug", "status", "parent_id", "subtitle", "legacy_code"),
        *ACTOR_COLUMNS,
        "date_updated",
    )


def select_transfer(spark: SparkSession, data_dir: str, source: str = DEV) -> DataFrame:
    """Export approved articles, their descendants and dependencies, with a reason for each row."""
    _, workspace = create_sandbox_from_tables(
        spark, data_dir, [ARTICLES, TRANSLATIONS, BLOCKS, FILES]
    )
    export = transfers.export_records(workspace, source, col("status") == "approved")
    reason_col = col(TRANSFER_REASON).alias("reason")
    return union_tables(export.read().rows, lambda df: df.select(row_id(), reason_col))


def renumber_colliding_ids(
    spark: SparkSession, data_dir: str, source: str = DEV, target: str = PROD
) -> DataFrame:
    """Reassign article IDs that collide with different target articles, and update references."""
    _, workspace = create_sandbox_from_tables(spark, data_dir, CONTENT_TABLES)
    return repairs.renumber_colliding_ids(workspace, source, target).report


def repair_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply ON DELETE rules to dangling references; report where foreign keys can be re-enabled."""
    return repairs.repair_references(create_fleet_sandbox(spark, data_dir)).report
