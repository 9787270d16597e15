"""Streaming aggregations over the logs of running imports.

Lines may be duplicated or arrive weeks late, and none may be dropped, so there is no watermark.
Lines are deduplicated against a state table that stores one bitmap per run and block of line
numbers, with one bit per line. Only the bits newly set by a batch count towards the totals.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    coalesce,
    col,
    expr,
    lit,
    shiftright,
    when,
)

from envpromote.common.locations import Location
from envpromote.functions import log_lines
from envpromote.functions.times import minute_start
from envpromote.streaming.jobs import StreamJob
from envpromote.streaming.tables import StreamTable

STATUS_SCHEMA = """run_id bigint, line_count bigint, errors bigint, duplicates bigint,
    last_line_no bigint, last_logged_at timestamp_ntz"""
PROGRESS_SCHEMA = """run_id bigint, minute_start timestamp_ntz, target_env string,
    line_count bigint, inserted bigint, errors bigint"""

_BLOCK_KEY = ["run_id", "block"]


def follow_log_counts(log: DataFrame, folder: Location) -> StreamJob:
    """Track each run's line, error and duplicate counts and its latest line number and time."""

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy("run_id").agg(
            *_sum_columns("line_count", "errors", "duplicates"),
            *(F.max(name).alias(name) for name in ("last_line_no", "last_logged_at")),
        )

    return _build_log_job(
        log, folder, merge, StreamTable(folder / "status", STATUS_SCHEMA, merge)
    )


def follow_import_progress(
    log: DataFrame, folder: Location, runs: DataFrame
) -> StreamJob:
    """Track line, insert and error counts per run and minute, with the run's target environment."""
    group_keys = ("run_id", "minute_start")
    count_columns = ("line_count", "inserted", "errors")

    def summarise(blocks: DataFrame) -> DataFrame:
        totals = blocks.groupBy(*group_keys).agg(*_sum_columns(*count_columns))
        return totals.join(runs.select("run_id", "target_env"), "run_id", "left")

    def merge(df: DataFrame) -> DataFrame:
        return df.groupBy(*group_keys).agg(
            F.max("target_env").alias("target_env"), *_sum_columns(*count_columns)
        )

    return _build_log_job(
        log, folder, summarise, StreamTable(folder / "minutes", PROGRESS_SCHEMA, merge)
    )


def open_seen_lines_table(folder: Location) -> StreamTable:
    """Open the deduplication state table. Bit n of `lines` marks line 64 * `block` + n of a run."""

    def merge(df: DataFrame) -> DataFrame:
        merged = df.groupBy(*_BLOCK_KEY).agg(bit_or("lines").alias("lines"))
        return merged.sortWithinPartitions(*_BLOCK_KEY)

    return StreamTable(
        folder / "seen", "run_id bigint, block bigint, lines bigint", merge
    )


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


def _build_log_job(
    log: DataFrame,
    folder: Location,
    summarise: Callable[[DataFrame], DataFrame],
    table: StreamTable,
) -> StreamJob:
    line = col("line")
    seen_lines = open_seen_lines_table(folder)
    line_bit = expr("shiftleft(1L, int(line_no & 63))")
    bitmasks = {
        "line_count": line_bit,
        "inserted": when(line == log_lines.ROW_INSERTED, line_bit).otherwise(0),
        "errors": when(log_lines.is_error(line), line_bit).otherwise(0),
        "duplicates": when(log_lines.is_duplicate(line), line_bit).otherwise(0),
    }
    encoded_df = log.withColumns(bitmasks | {"block": shiftright("line_no", 6)}).drop(
        "line"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        blocks = batch_df.groupBy(
            *_BLOCK_KEY, minute_start(col("logged_at")).alias("minute_start")
        ).agg(
            *(bit_or(name).alias(name) for name in bitmasks),
            *(F.max(name).alias(f"last_{name}") for name in ("line_no", "logged_at")),
        )
        try:
            record_new_lines(blocks.persist(), batch_id)
        finally:
            blocks.unpersist()

    def record_new_lines(blocks: DataFrame, batch_id: int) -> None:
        # Lines come from recent runs, so pushing down a range filter skips most of the state table.
        in_run_range = col("run_id").between(
            *blocks.select(F.min("run_id"), F.max("run_id")).first()
        )
        unseen_mask = bitwise_not(coalesce("lines", lit(0)))
        new_counts = {
            name: bit_count(col(name).bitwiseAND(unseen_mask)) for name in bitmasks
        }
        counts_df = blocks.join(
            seen_lines.read().filter(in_run_range), _BLOCK_KEY, "left"
        ).withColumns(new_counts)
        # Write the totals first: a batch replayed after a restart must still see its lines as new.
        table.add(summarise(counts_df), batch_id)
        seen_lines.add(
            blocks.select(*_BLOCK_KEY, col("line_count").alias("lines")), batch_id
        )

    return StreamJob(folder, encoded_df, process_batch, table)
