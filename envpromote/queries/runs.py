"""Reports on run history and import logs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from envpromote.operators import import_logs, import_times, listings, run_history
from envpromote.sources.fleet_releases import open_fleet

PREDICTION_START_DATE = date(2025, 7, 1)


def log_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines, errors and duplicate-key messages in each import log."""
    fleet = open_fleet(spark, data_dir)
    return import_logs.log_counts(fleet.import_log, fleet.runs)


def archive_load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each full promotion's load: clean, duplicate-key errors only, or other errors."""
    fleet = open_fleet(spark, data_dir)
    return import_logs.classify_archive_loads(fleet.import_log, fleet.runs)


def script_load_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each replacement's load completed, timed out, had errors or failed."""
    fleet = open_fleet(spark, data_dir)
    return import_logs.classify_script_loads(fleet.import_log, fleet.runs)


def first_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the errors in the first ten lines of each log."""
    return import_logs.find_early_errors(open_fleet(spark, data_dir).import_log)


def log_error_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each error and its detail line into a record of the violated constraint and key."""
    return import_logs.parse_error_records(open_fleet(spark, data_dir).import_log)


def error_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate errors across all imports by signature."""
    return import_logs.aggregate_error_signatures(
        open_fleet(spark, data_dir).import_log
    )


def table_load_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which tables failed in each archive load, so that only those are retried."""
    return import_logs.get_table_load_results(open_fleet(spark, data_dir).import_log)


def emptied_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tables an import truncated but never reloaded, which final counts do not reveal."""
    fleet = open_fleet(spark, data_dir)
    return listings.find_emptied_tables(
        fleet.listings, fleet.import_log, fleet.runs, fleet.catalog
    )


def run_stop_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the stage where each run stopped and whether it left its target partially updated."""
    return run_history.stop_stages(open_fleet(spark, data_dir).runs)


def backup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the imports that ran without a usable backup, and the backup to fall back on."""
    return run_history.backup_audit(open_fleet(spark, data_dir).runs)


def import_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute import duration percentiles and timeout counts per mode and quarter."""
    return import_times.compute_duration_percentiles(open_fleet(spark, data_dir).runs)


def import_time_model(
    spark: SparkSession, data_dir: str, since: date = PREDICTION_START_DATE
) -> DataFrame:
    """Predict each import's duration from its export size and flag likely timeouts."""
    return import_times.predict_durations(open_fleet(spark, data_dir).runs, since)
