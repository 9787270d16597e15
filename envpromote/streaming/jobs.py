"""Run streaming jobs from an inbox directory, or backfill them from a stored table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from envpromote.common.locations import Location
from envpromote.common.session import default_settings, is_local
from envpromote.streaming.tables import StreamTable

BACKFILL_DELIVERIES = 3
MAX_BATCH_BYTES = 256 * 2**30


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame, its micro-batch handler and its output tables.

    The checkpoint is stored in `folder` alongside the tables. They share batch IDs, so the
    checkpoint and the tables must only be reset together.
    """

    folder: Location
    rows: DataFrame
    handle: Callable[[DataFrame, int], None]
    table: StreamTable
    quarantine: StreamTable | None = None

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query or resume from its checkpoint; `trigger` goes to Spark's `trigger()`."""
        spark, settings = self.rows.sparkSession, {}
        if is_local(spark):
            # The checkpoint pins this value on first start; Spark's default only suits a cluster.
            settings["spark.sql.shuffle.partitions"] = str(
                spark.sparkContext.defaultParallelism
            )
        writer = self.rows.writeStream.foreachBatch(self.handle).trigger(**trigger)
        with default_settings(spark, settings):
            return writer.start(checkpointLocation=(self.folder / "progress").path)

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self.start(availableNow=True).awaitTermination()


def read_inbox(inbox: Location, schema: StructType | str) -> DataFrame:
    """Stream Parquet files from `inbox` recursively, splitting a large backlog across batches."""
    inbox.make_folder()
    reader = inbox.spark.readStream.schema(schema).option(
        "maxBytesPerTrigger", MAX_BATCH_BYTES
    )
    return reader.parquet(inbox.path, recursiveFileLookup=True)


def backfill(
    df: DataFrame,
    folder: Location,
    build_job: Callable[[DataFrame, Location], StreamJob],
    num_deliveries: int = BACKFILL_DELIVERIES,
) -> StreamJob:
    """Replay a stored table through a new streaming job, which can then continue with live input.

    Rows are split into `num_deliveries` partitions and moved to `folder/inbox` one partition at a
    time. The job stops after each one and resumes from its checkpoint for the next.
    """
    inbox = folder / "inbox"
    staging_dir = folder.fresh("pending")
    job = build_job(read_inbox(inbox, df.schema), folder)
    deliveries_df = df.withColumn(
        "delivery", monotonically_increasing_id() % num_deliveries
    )
    deliveries_df.write.partitionBy("delivery").parquet(staging_dir.path)
    for index in range(num_deliveries):
        partition_dir = staging_dir / f"delivery={index}"
        if partition_dir.exists():
            partition_dir.move_to(inbox.fresh("backfill"))
            job.catch_up()
    return job
