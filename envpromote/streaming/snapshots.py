"""Streaming ingestion of schema snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from envpromote.common.locations import Location
from envpromote.common.parallel import run_concurrently
from envpromote.model import RUN_ORDER
from envpromote.operators import snapshots
from envpromote.streaming.jobs import StreamJob
from envpromote.streaming.tables import StreamTable

_SNAPSHOT_COLUMNS = ("run_id", "started_at", "body_bytes", "snapshot_body")


def follow_snapshots(runs: DataFrame, folder: Location) -> StreamJob:
    """Track the latest accepted snapshot per source and quarantine rejected snapshots.

    A late-arriving snapshot increments `accepted_count` but never overwrites a newer one.
    """
    validated_df = snapshots.validate_snapshots(runs)
    registry = StreamTable(
        folder / "registry",
        _filter_accepted(validated_df).schema,
        _get_latest_per_source,
    )
    quarantine = StreamTable(
        folder / "quarantine", snapshots.get_rejected_snapshots(validated_df).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            batch_df.sparkSession,
            lambda: registry.add(_filter_accepted(batch_df), batch_id),
            lambda: quarantine.add(
                snapshots.get_rejected_snapshots(batch_df), batch_id
            ),
        )

    return StreamJob(folder, validated_df, process_batch, registry, quarantine)


def _filter_accepted(validated_df: DataFrame) -> DataFrame:
    accepted_df = validated_df.filter(
        (col("verdict") == "accepted") & col("source_env").isNotNull()
    )
    accepted_count = lit(1).cast("bigint").alias("accepted_count")
    return accepted_df.select("source_env", *_SNAPSHOT_COLUMNS, accepted_count)


def _get_latest_per_source(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy("source_env")
        .agg(
            max_by(struct(*_SNAPSHOT_COLUMNS), struct(*RUN_ORDER)).alias("newest"),
            F.sum("accepted_count").alias("accepted_count"),
        )
        .select("source_env", "newest.*", "accepted_count")
    )
