"""Promotion impact on content: drift, overwritten edits, files and authorship."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from envpromote.common.frames import select_tables
from envpromote.common.scratch import create_scratch_dir
from envpromote.model import (
    ACTOR_COLUMNS,
    ARTICLES,
    BLOCKS,
    COMMENTS,
    FILES,
    ID,
    LOCAL_COLUMNS,
    SETTINGS,
    TRANSLATIONS,
    USERS,
)
from envpromote.operators import actors, assets, drift, integrity, summaries
from envpromote.operators.pairs import get_promotion_pairs
from envpromote.queries.defaults import DEV, PROD
from envpromote.sources.fleet_releases import open_fleet

# Tables edited in both source and target, and content tables that reference files.
SHARED_TABLES = (ARTICLES, TRANSLATIONS, FILES)
TABLES_WITH_IMAGES = (ARTICLES, TRANSLATIONS, BLOCKS)


def content_drift(
    spark: SparkSession, data_dir: str, source: str = DEV, target: str = PROD
) -> DataFrame:
    """List the rows that a promotion would add, remove or change, with the columns that differ."""
    fleet = open_fleet(spark, data_dir, SHARED_TABLES)
    return drift.content_drift(
        fleet.rows_of(source), fleet.rows_of(target), LOCAL_COLUMNS
    )


def approx_drift_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate drift for each promotion pair from one stored sketch per environment and table."""
    fleet = open_fleet(spark, data_dir, SHARED_TABLES)
    sketches_df = summaries.row_sketches(fleet.tables(), LOCAL_COLUMNS)
    stored_df = create_scratch_dir(spark, "row_sketches").write(sketches_df)
    pairs_df = get_promotion_pairs(fleet.runs, fleet.catalog)
    return summaries.estimate_drift(stored_df, pairs_df, SHARED_TABLES)


def overwritten_edits(
    spark: SparkSession, data_dir: str, source: str = DEV, target: str = PROD
) -> DataFrame:
    """List the editors whose changes a promotion would delete or overwrite with older content."""
    edited_tables = (ARTICLES, TRANSLATIONS)
    fleet = open_fleet(spark, data_dir, (*edited_tables, USERS))
    source_tables = fleet.rows_of(source)
    target_tables = fleet.rows_of(target)
    return drift.overwritten_edits(
        select_tables(source_tables, edited_tables),
        select_tables(target_tables, edited_tables),
        target_tables[USERS],
    )


def misattached_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find production comments that would be orphaned or attached to a different article."""
    fleet = open_fleet(spark, data_dir, (ARTICLES, COMMENTS))
    dev_tables = fleet.rows_of(DEV)
    prod_tables = fleet.rows_of(PROD)
    misattached_df = integrity.find_misattached_comments(
        prod_tables[COMMENTS], prod_tables[ARTICLES], dev_tables[ARTICLES]
    )
    return misattached_df.withColumnsRenamed(
        {"slug_before": "prod_slug", "slug_after": "dev_slug"}
    )


def missing_assets(
    spark: SparkSession, data_dir: str, source: str = DEV, target: str = PROD
) -> DataFrame:
    """List the files to copy: those referenced by source content but missing from the target."""
    fleet = open_fleet(spark, data_dir, (*TABLES_WITH_IMAGES, FILES))
    source_tables = fleet.rows_of(source)
    target_tables = fleet.rows_of(target)
    scratch_dir = create_scratch_dir(spark, "missing_assets")
    missing_df = assets.missing_files(
        select_tables(source_tables, TABLES_WITH_IMAGES),
        source_tables[FILES],
        target_tables[FILES],
    )
    missing_df = (scratch_dir / "report").write(missing_df)
    files_to_copy_df = source_tables[FILES].join(
        missing_df.select(col("file_id").alias(ID)), ID, "left_semi"
    )
    (scratch_dir / "files_to_copy").write(files_to_copy_df)
    return missing_df


def unused_assets(
    spark: SparkSession, data_dir: str, source: str = DEV, target: str = PROD
) -> DataFrame:
    """Find target files that would be unreferenced after a full promotion."""
    fleet = open_fleet(spark, data_dir, (*TABLES_WITH_IMAGES, FILES, USERS, SETTINGS))
    source_tables = fleet.rows_of(source)
    target_tables = fleet.rows_of(target)
    tables_after = select_tables(source_tables, TABLES_WITH_IMAGES) | select_tables(
        target_tables, (USERS, SETTINGS)
    )
    return assets.find_unused_files(
        target_tables[FILES],
        tables_after,
        before=select_tables(target_tables, TABLES_WITH_IMAGES),
    )


def remap_user_references(
    spark: SparkSession, data_dir: str, source: str = DEV, target: str = PROD
) -> DataFrame:
    """Remap user references in source articles to matching target users instead of nulling all."""
    fleet = open_fleet(spark, data_dir, (ARTICLES, USERS))
    source_tables = fleet.rows_of(source)
    target_tables = fleet.rows_of(target)
    user_columns = (*ACTOR_COLUMNS, "reviewer")
    user_mapping = actors.user_mapping(source_tables[USERS], target_tables[USERS])
    articles_df = actors.remap_users(
        source_tables[ARTICLES], user_columns, user_mapping
    )
    stored_df = create_scratch_dir(spark, f"{source}_to_{target}_{ARTICLES}").write(
        articles_df
    )
    return stored_df.select(ID, *user_columns, "remapped", "cleared")
