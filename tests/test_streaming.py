"""Tests that streaming output is independent of arrival order, batching and restarts."""

from dataclasses import replace
from datetime import datetime
from itertools import permutations

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from envpromote.sources.fleet import IMPORT_LOG, RUNS, SCHEMAS
from envpromote.streaming.content import follow_edits, follow_image_references
from envpromote.streaming.import_logs import follow_log_counts, open_seen_lines_table
from envpromote.streaming.jobs import backfill, read_inbox
from envpromote.streaming.snapshots import follow_snapshots
from envpromote.streaming.tables import StreamTable
from tests.small_site import NEW_FILE_ID, OLD_FILE_ID
from tests.support import to_multiset, create_df

EARLY = datetime(2024, 1, 1)
LATE = datetime(2025, 1, 1)
EDITS_SCHEMA = "id bigint, env string, title string, user_updated string, date_updated timestamp_ntz"


def create_streaming_job(folder, schema, job_factory, **job_kwargs):
    """Return a streaming job and a function that writes rows to its inbox directory."""

    def write_input(*rows):
        (folder / "inbox").fresh("delivery").write(
            create_df(folder.spark, schema, rows)
        )

    return (
        job_factory(read_inbox(folder / "inbox", schema), folder, **job_kwargs),
        write_input,
    )


def crash_before_checkpoint_commit(job):
    """Fail the job after a batch is written to its tables but before Spark commits the checkpoint."""

    def process_then_fail(batch_df, batch_id):
        job.handle(batch_df, batch_id)
        raise RuntimeError("made up for the test")

    with pytest.raises(StreamingQueryException):
        replace(job, handle=process_then_fail).catch_up()


def test_counts_duplicate_and_late_lines_exactly_once_after_crash(spark, folder):
    job, write_input = create_streaming_job(
        folder, SCHEMAS[IMPORT_LOG], follow_log_counts
    )
    write_input((1, 2, LATE, "ERROR: x"), (1, 2, LATE, "ERROR: x"))
    crash_before_checkpoint_commit(job)
    assert job.table.read().collect() == [(1, 1, 1, 0, 2, LATE)]
    write_input((1, 2, LATE, "ERROR: x"), (1, 1, EARLY, None), (2, 1, EARLY, ""))
    job.catch_up()
    assert to_multiset(job.table.read()) == to_multiset(
        [(1, 2, 1, 0, 2, LATE), (2, 1, 0, 0, 1, EARLY)]
    )


def test_deduplication_state_stores_one_bitmap_per_block(folder):
    job, write_input = create_streaming_job(
        folder, SCHEMAS[IMPORT_LOG], follow_log_counts
    )
    for line_numbers in (range(-64, 400), range(300, 576)):
        write_input(
            *((1, line_number, EARLY, "ERROR:") for line_number in line_numbers)
        )
        job.catch_up()
    assert job.table.read().collect() == [(1, 640, 640, 0, 575, EARLY)]
    assert to_multiset(open_seen_lines_table(folder).read(), "lines") == {(-1,): 10}


def test_late_snapshot_is_counted_but_does_not_overwrite_newer_one(folder):
    def build_run(run_id, started_at, body):
        columns = (
            "run_id",
            "started_at",
            "snapshot_body",
            "source_env",
            "snapshot_status",
        )
        return dict(zip(columns, (run_id, started_at, body, "dev", 200)))

    job, write_input = create_streaming_job(folder, SCHEMAS[RUNS], follow_snapshots)
    write_input(build_run(1, LATE, "{é}"), build_run(2, LATE, "<html>"))
    crash_before_checkpoint_commit(job)
    write_input(build_run(3, EARLY, "{}"))
    job.catch_up()
    assert job.table.read().collect() == [("dev", 1, LATE, 4, "{é}", 2)]
    assert to_multiset(job.quarantine.read(), "run_id", "verdict") == to_multiset(
        [(2, "invalid")]
    )


def test_merged_edits_are_independent_of_arrival_order(spark, folder):
    target_rows = [(1, "prod", "live", "ann", LATE), (2, "prod", "live", "ann", None)]
    batches = [
        [
            (1, "dev", "old", "bo", EARLY),
            (2, "staging", "tie", "bo", None),
            (3, "dev", "a"),
        ],
        [
            (1, "other", "stray", "bo", LATE),
            (2, "dev", "tie", "bo", None),
            (3, "dev", "b"),
        ],
    ]
    job_kwargs = {
        "target_rows": create_df(spark, EDITS_SCHEMA, target_rows),
        "sources": ["dev", "staging"],
    }
    results = []
    for ordered_batches in permutations(batches):
        job, write_input = create_streaming_job(
            folder.fresh("sync"), EDITS_SCHEMA, follow_edits, **job_kwargs
        )
        for batch in ordered_batches:
            write_input(*batch)
            job.catch_up()
        results.append(sorted(job.table.read().collect()))
    assert results[0] == results[1]
    assert results[0][:2] == [target_rows[0], (2, "dev", "tie", None, None)]


def test_each_row_is_loaded_or_quarantined_exactly_once(spark, folder):
    files_df = create_df(
        spark, "env string, id string", [("dev", NEW_FILE_ID), ("prod", OLD_FILE_ID)]
    )
    schema = "id bigint, env string, articles_image string"
    job, write_input = create_streaming_job(
        folder, schema, follow_image_references, files=files_df
    )
    write_input((1, "dev", NEW_FILE_ID.upper()), (2, "dev", OLD_FILE_ID))
    crash_before_checkpoint_commit(job)
    write_input((3, "dev", None), (4, "dev", ""))
    job.catch_up()
    assert to_multiset(job.table.read()) == to_multiset(
        [(1, "dev", NEW_FILE_ID.upper()), (3, "dev", None)]
    )
    quarantined_rows = to_multiset(job.quarantine.read(), "id", "image_state")
    assert quarantined_rows == to_multiset([(2, "dangling"), (4, "malformed")])


def test_empty_backfill_produces_empty_table(spark, folder):
    job = backfill(create_df(spark, SCHEMAS[IMPORT_LOG], []), folder, follow_log_counts)
    assert job.table.read().isEmpty()


def test_appended_rows_are_written_once(spark, folder, tmp_path):
    table = StreamTable(folder, "id bigint")
    for batch_id in range(4):
        table.add(spark.range(10), batch_id)
    assert [
        spark.read.parquet(str(part)).count() for part in tmp_path.glob("parts/*")
    ] == [10] * 4
    assert table.read().count() == 40


def test_restarts_leave_no_stale_parts(spark, folder):
    for batch_id in range(4):
        StreamTable(folder, "id bigint", lambda df: df).add(spark.range(10), batch_id)
    assert (folder / "parts" / "*").read().count() == 40


def test_table_instance_deletes_only_its_own_stale_parts(spark, folder, tmp_path):
    StreamTable(folder, "id bigint", lambda df: df).add(spark.range(1), 0)
    [existing_part] = tmp_path.glob("parts/*")
    table = StreamTable(folder, "id bigint", lambda df: df, grace_batches=1)
    for batch_id in range(1, 6):
        previous_df = table.read()
        table.add(spark.range(1), batch_id)
        assert previous_df.count() == batch_id
    assert existing_part.exists() and len(list(tmp_path.glob("parts/*"))) == 3


def test_small_batches_do_not_rewrite_a_large_table(spark, folder):
    def sum_by_id(df):
        return df.groupBy("id").agg(F.sum("total").alias("total"))

    def build_batch(row_count):
        return spark.range(row_count).select(
            xxhash64("id").alias("id"), lit(1).alias("total")
        )

    table = StreamTable(
        folder, "id bigint, total bigint", sum_by_id, small_part_bytes=0
    )
    table.add(build_batch(20_000), 0)
    large_part_files = set(table.read().inputFiles())
    for batch_id in range(1, 10):
        assert table.add(build_batch(3), batch_id)
    assert not table.add(build_batch(3), 9)
    files = set(table.read().inputFiles())
    assert large_part_files < files and len(files - large_part_files) <= 3
    assert to_multiset(table.read(), "total") == {(10,): 3, (1,): 19_997}
