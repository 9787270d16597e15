"""Parse and summarize import logs.

A line may be delivered more than once, so lines are deduplicated on `run_id` and `line_no`. This
key distributes even the largest log evenly across partitions. Deduplication happens only after
each line has been projected to the flags or fields that the result needs.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    try_subtract,
    when,
)

from envpromote.common.frames import union_all
from envpromote.common.ordered import with_preceding_last
from envpromote.functions import log_lines
from envpromote.functions.columns import any_of, holds
from envpromote.model import FULL_MODE, REPLACE_MODE, TIMEOUT_EXIT_CODE

LINE_KEY = ("run_id", "line_no")
HEAD_LINES = 10

# Maximum number of lines from one log to sort in a single task.
LINES_PER_BLOCK = 2**16


def _with_error_flags(logs: DataFrame) -> DataFrame:
    line = col("line")
    return logs.withColumns(
        {
            "is_error": log_lines.is_error(line),
            "is_duplicate": log_lines.is_duplicate(line),
        }
    )


def _filter_lines_containing(logs: DataFrame, *substrings: str) -> DataFrame:
    return logs.filter(
        any_of(col("line").contains(substring) for substring in substrings)
    )


def _aggregate_run_totals(logs: DataFrame) -> DataFrame:
    return (
        _with_error_flags(logs)
        .select(*LINE_KEY, "is_error", "is_duplicate")
        .distinct()
        .groupBy("run_id")
        .agg(
            count("*").alias("line_count"),
            count_if("is_error").alias("errors"),
            count_if("is_duplicate").alias("duplicates"),
        )
    )


def _summarise_loads(logs: DataFrame, runs: DataFrame, mode: str) -> DataFrame:
    loads = runs.filter((col("run_mode") == mode) & col("import_exit").isNotNull())
    return (
        loads.select("run_id", "import_exit")
        .join(_aggregate_run_totals(logs), "run_id", "left")
        .fillna(0)
    )


def log_counts(logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Count lines, errors and duplicate-key messages for each run that has or should have a log."""
    recorded_runs = runs.select("run_id", "import_exit", lit(True).alias("recorded"))
    return (
        _aggregate_run_totals(logs)
        .join(recorded_runs, "run_id", "full")
        .filter(col("line_count").isNotNull() | col("import_exit").isNotNull())
        .withColumn("recorded", holds(col("recorded")))
        .select("run_id", "recorded", "line_count", "errors", "duplicates")
        .fillna(0)
    )


def classify_archive_loads(logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Classify each full promotion's load; duplicate-key errors alone are expected and harmless."""
    errors = col("errors")
    duplicates = col("duplicates")
    outcome = (
        when(col("import_exit") == 0, "completed")
        .when((errors == duplicates) & (errors > 0), "duplicates_only")
        .otherwise("some_errors")
    )
    relevant_lines = _filter_lines_containing(
        logs, log_lines.ERROR_MARKER, log_lines.DUPLICATE_KEY_MESSAGE
    )
    return _summarise_loads(relevant_lines, runs, FULL_MODE).select(
        "run_id",
        outcome.alias("outcome"),
        errors,
        duplicates,
        (errors - duplicates).alias("other_errors"),
    )


def classify_script_loads(logs: DataFrame, runs: DataFrame) -> DataFrame:
    """Classify each content replacement's load; scripts continue running after errors."""
    outcome = (
        when(col("import_exit") == 0, "completed")
        .when(col("import_exit") == TIMEOUT_EXIT_CODE, "timeout")
        .when(col("errors") > 0, "completed_with_errors")
        .otherwise("failed")
    )
    loads = _summarise_loads(logs, runs, REPLACE_MODE)
    return loads.select("run_id", outcome.alias("outcome"), "errors", "line_count")


def find_early_errors(logs: DataFrame, max_lines: int = HEAD_LINES) -> DataFrame:
    """Return errors in the first `max_lines` lines of each log, which signal immediate failure."""
    head_lines = logs.filter(col("line_no") <= max_lines)
    return (
        _filter_lines_containing(head_lines, log_lines.ERROR_MARKER)
        .select(*LINE_KEY, "line")
        .distinct()
    )


def _extract_error_messages(logs: DataFrame) -> DataFrame:
    message = log_lines.extract_text_after(col("line"), log_lines.ERROR_MARKER)
    return _filter_lines_containing(logs, log_lines.ERROR_MARKER).withColumn(
        "message", message
    )


def parse_error_records(logs: DataFrame) -> DataFrame:
    """Return each error with its constraint name and the key parsed from its detail line."""
    details = logs.filter(col("line").startswith(log_lines.DETAIL_MARKER)).select(
        "run_id",
        try_subtract("line_no", lit(1)).alias("line_no"),
        log_lines.extract_text_after(col("line"), log_lines.DETAIL_MARKER).alias(
            "detail"
        ),
    )
    key_column, key_value = log_lines.parse_duplicate_key(col("detail"))
    # A single groupBy deduplicates lines and matches each detail to the error on the previous line.
    return (
        union_all([_extract_error_messages(logs).select(*LINE_KEY, "message"), details])
        .groupBy(*LINE_KEY)
        .agg(F.max("message").alias("message"), F.max("detail").alias("detail"))
        .filter(col("message").isNotNull())
        .select(
            *LINE_KEY,
            "message",
            log_lines.constraint_name(col("message")).alias("constraint_name"),
            "detail",
            key_column.alias("key_column"),
            key_value.alias("key_value"),
        )
    )


def aggregate_error_signatures(logs: DataFrame) -> DataFrame:
    """Return the line count, run count and first and last timestamps per error signature."""
    return (
        _extract_error_messages(logs)
        .select(
            *LINE_KEY,
            "logged_at",
            log_lines.signature(col("message")).alias("signature"),
        )
        .distinct()
        .groupBy("signature")
        .agg(
            count("*").alias("line_count"),
            count_distinct("run_id").alias("run_count"),
            F.min("logged_at").alias("first_seen"),
            F.max("logged_at").alias("last_seen"),
        )
    )


def get_table_load_results(
    logs: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Derive each table's archive load status from the lines between its header and the next."""
    relevant_lines = _filter_lines_containing(
        logs,
        log_lines.SECTION_PREFIX,
        log_lines.ERROR_MARKER,
        log_lines.DUPLICATE_KEY_MESSAGE,
    )
    table_name = log_lines.extract_section_table(col("line")).alias("table_name")
    lines = (
        _with_error_flags(relevant_lines)
        .select(*LINE_KEY, table_name, "is_error", "is_duplicate")
        .distinct()
    )
    section_start = when(col("table_name").isNotNull(), col("line_no"))
    block = expr(f"line_no div {lines_per_block}")
    errors = count_if("is_error")
    duplicates = count_if("is_duplicate")
    status = (
        when(errors == 0, "loaded")
        .when(errors == duplicates, "duplicates_only")
        .otherwise("failed")
    )
    return (
        with_preceding_last(
            lines, "last_start", section_start, ["run_id"], ["line_no"], block
        )
        .withColumn("line_no", coalesce(section_start, "last_start"))
        .filter(col("line_no").isNotNull())
        .groupBy(*LINE_KEY)
        .agg(
            F.max("table_name").alias("table_name"),
            status.alias("status"),
            errors.alias("errors"),
            duplicates.alias("duplicates"),
        )
    )
