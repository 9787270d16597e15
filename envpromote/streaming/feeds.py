"""A fleet's streaming jobs, each paired with the stored table that matches its input schema."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from envpromote.common.locations import Location
from envpromote.model import ENV, FILES, TRANSLATIONS
from envpromote.sources.fleet import Fleet
from envpromote.streaming.content import follow_edits, follow_image_references
from envpromote.streaming.import_logs import follow_import_progress, follow_log_counts
from envpromote.streaming.jobs import StreamJob
from envpromote.streaming.snapshots import follow_snapshots


class Feed(NamedTuple):
    """Historical input rows and a factory for the streaming job that processes such rows."""

    stored: DataFrame
    follow: Callable[[DataFrame, Location], StreamJob]


def log_counts(fleet: Fleet) -> Feed:
    """Build the feed that aggregates log lines into one status row per run."""
    return Feed(fleet.import_log, follow_log_counts)


def import_progress(fleet: Fleet) -> Feed:
    """Build the feed that aggregates log lines into per-minute progress for each run."""
    return Feed(fleet.import_log, partial(follow_import_progress, runs=fleet.runs))


def snapshot_registry(fleet: Fleet) -> Feed:
    """Build the feed that reads runs and tracks the latest accepted snapshot per source."""
    return Feed(fleet.runs, follow_snapshots)


def reference_check(fleet: Fleet) -> Feed:
    """Build the feed that loads translations, quarantining those with invalid image references."""
    tables = fleet.tables([TRANSLATIONS, FILES])
    return Feed(
        tables[TRANSLATIONS], partial(follow_image_references, files=tables[FILES])
    )


def content_sync(fleet: Fleet, sources: Sequence[str], target: str) -> Feed:
    """Build the feed that upserts translations from `sources` into those of `target`."""
    df = fleet.table(TRANSLATIONS)
    build_job = partial(
        follow_edits, target_rows=df.filter(col(ENV) == target), sources=sources
    )
    return Feed(df.filter(col(ENV).isin(*sources)), build_job)
