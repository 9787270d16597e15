"""Streaming jobs that upsert and validate content rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit, max_by, struct

from envpromote.common.locations import Location
from envpromote.functions.hashing import row_hash
from envpromote.model import ENV, ID
from envpromote.operators.actors import clear_actors
from envpromote.operators.assets import classify_images
from envpromote.streaming.jobs import StreamJob
from envpromote.streaming.tables import StreamTable


def follow_edits(
    edits: DataFrame, folder: Location, target_rows: DataFrame, sources: Sequence[str]
) -> StreamJob:
    """Upsert incoming rows from `sources` into a table initialized with `target_rows`.

    Keeps the row with the latest `date_updated` per id, treating null as oldest. Ties are broken
    by the order of `sources`, with the target last. User references are cleared on incoming rows,
    and `env` records where each retained row came from.
    """
    # The target is not in the list, so it ranks 0. The hash breaks ties between versions with the
    # same source and timestamp, which would otherwise depend on arrival order.
    source_rank = array_position(lit(list(reversed(sources))), col(ENV))
    precedence = struct("date_updated", source_rank, row_hash(target_rows.schema))

    def get_latest_per_id(rows: DataFrame) -> DataFrame:
        latest_row = max_by(struct(*rows.columns), precedence).alias("winner")
        return rows.groupBy(ID).agg(latest_row).select("winner.*")

    table = StreamTable(folder / "table", target_rows.schema, get_latest_per_id)
    table.start_with(target_rows)
    return StreamJob(
        folder, clear_actors(edits.filter(col(ENV).isin(*sources))), table.add, table
    )


def follow_image_references(
    rows: DataFrame, folder: Location, files: DataFrame
) -> StreamJob:
    """Load incoming rows, quarantining those with a malformed or dangling image reference."""
    loaded = StreamTable(folder / "loaded", rows.schema)
    extra_columns = dict.fromkeys(("file_id", "image_state"), lit(None).cast("string"))
    quarantine = StreamTable(
        folder / "quarantine", rows.withColumns(extra_columns).schema
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_invalid = col("image_state").isin("malformed", "dangling")
        classified_df = classify_images(batch_df, files, [ENV]).persist()
        try:
            quarantine.add(classified_df.filter(is_invalid), batch_id)
            loaded.add(
                classified_df.filter(~is_invalid).select(batch_df.columns), batch_id
            )
        finally:
            classified_df.unpersist()

    return StreamJob(folder, rows, process_batch, loaded, quarantine)
