"""Queries that backfill each streaming job from stored tables and return its final output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from envpromote.common.scratch import create_scratch_dir
from envpromote.model import ENV, ID, IMAGE_COLUMN
from envpromote.queries.defaults import DEV, PROD, STAGING
from envpromote.sources.fleet_releases import open_fleet
from envpromote.streaming import feeds
from envpromote.streaming.jobs import backfill


def stream_log_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the import logs and maintain one status row per run."""
    logs_df, job_factory = feeds.log_counts(open_fleet(spark, data_dir))
    return backfill(
        logs_df, create_scratch_dir(spark, "log_counts"), job_factory
    ).table.read()


def stream_import_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the import logs and count inserted rows and errors per run and minute."""
    logs_df, job_factory = feeds.import_progress(open_fleet(spark, data_dir))
    return backfill(
        logs_df, create_scratch_dir(spark, "import_progress"), job_factory
    ).table.read()


def stream_snapshot_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the runs and keep the latest accepted snapshot for each source."""
    runs_df, job_factory = feeds.snapshot_registry(open_fleet(spark, data_dir))
    return (
        backfill(runs_df, create_scratch_dir(spark, "snapshots"), job_factory)
        .table.read()
        .drop("snapshot_body")
    )


def stream_content_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest translations from the editing environments into the live table."""
    updates_df, job_factory = feeds.content_sync(
        open_fleet(spark, data_dir), (DEV, STAGING), PROD
    )
    job = backfill(updates_df, create_scratch_dir(spark, "content_sync"), job_factory)
    return job.table.read().select(
        ID,
        col(ENV).alias("origin"),
        *(
            "articles_id",
            "languages_code",
            "title",
            IMAGE_COLUMN,
            "user_updated",
            "date_updated",
        ),
    )


def stream_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest streamed translations and quarantine those whose image references a missing file."""
    translations_df, job_factory = feeds.reference_check(open_fleet(spark, data_dir))
    job = backfill(
        translations_df, create_scratch_dir(spark, "reference_check"), job_factory
    )
    problem_col = col("image_state").alias("problem")
    return job.quarantine.read().select(ENV, ID, problem_col, IMAGE_COLUMN, "file_id")
