"""Promote the full schema (collections, fields and relations) to multiple targets."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from envpromote.common.frames import distinct_for_join, create_literal_df
from envpromote.common.parallel import run_concurrently
from envpromote.common.scratch import materialize
from envpromote.common.skew import (
    fits_broadcast_threshold,
    join_skewed,
    hint_shuffle_join,
)
from envpromote.errors import PromotionError, RefusedError
from envpromote.functions.columns import all_of
from envpromote.model import ENV, FULL_MODE, SCHEMA_MODE
from envpromote.operators import catalog_changes
from envpromote.operators.catalog import get_public_columns
from envpromote.operators.catalog_changes import COLUMN_ATTRIBUTES, COLUMN_KEY
from envpromote.operators.pairs import filter_valid_pairs, get_latest_requests
from envpromote.plans.workspace import require_distinct_environments
from envpromote.sources.fleet_releases import ReleasedFleet
from envpromote.sources.snapshots import write_catalog_snapshots


def promote_catalog(
    fleet: ReleasedFleet, source: str | None = None, target: str | None = None
) -> DataFrame:
    """Merge source schemas into their targets without dropping anything, and publish the catalog.

    If `source` and `target` are omitted, apply each target's latest schema or full promotion
    request. All requests read the pre-promotion catalog. Each source schema is saved as a snapshot
    and used to verify the published catalog. Table data is not modified. The result has each
    target's published columns, with the request's `run_id` and their `change`.
    """
    requests_df = materialize(_resolve_requests(fleet, source, target))
    snapshot_dir = (fleet.root / "snapshots").fresh("catalogs")
    sources_df = requests_df.select(col("source_env").alias(ENV)).distinct()
    source_columns_df = join_skewed(
        get_public_columns(fleet.catalog), sources_df, [ENV], COLUMN_KEY, "left_semi"
    )
    snapshots_df, promoted_df = run_concurrently(
        fleet.spark,
        lambda: write_catalog_snapshots(snapshot_dir, source_columns_df),
        lambda: catalog_changes.get_promoted_columns(fleet.catalog, requests_df),
    )
    changed_df = catalog_changes.get_changed_tables(promoted_df)
    if not changed_df.isEmpty():
        catalog = catalog_changes.with_tables_replaced(
            fleet.catalog, changed_df, changed_df
        )
        fleet = fleet.add_release(catalog)

    join_keys = ["target_env", *COLUMN_KEY]
    published_df = get_public_columns(fleet.catalog).withColumnRenamed(
        ENV, "target_env"
    )
    published_df = published_df.select(
        *join_keys, "ordinal_position", *COLUMN_ATTRIBUTES
    )
    if fits_broadcast_threshold(requests_df):
        # With too many requests to broadcast, this filter would cost an extra shuffle.
        published_df = published_df.join(requests_df, "target_env", "left_semi")
    snapshots_df = snapshots_df.withColumnRenamed(ENV, "source_env")
    expected_df = join_skewed(
        snapshots_df, requests_df, ["source_env"], COLUMN_KEY, "inner", ["target_env"]
    )
    expected_df = expected_df.select(*join_keys, *COLUMN_ATTRIBUTES)
    is_match = all_of(
        expected_df[name].eqNullSafe(published_df[name]) for name in expected_df.columns
    )
    # Catalogs compress so well that Spark would underestimate a large one and broadcast it.
    if (
        mismatch_count := expected_df.join(
            hint_shuffle_join(published_df), is_match, "left_anti"
        )
        .distinct()
        .count()
    ):
        raise PromotionError(
            f"{mismatch_count} published columns differ from those in {snapshot_dir.path}"
        )
    changes_df = promoted_df.select(*join_keys, "change")
    changes_df = join_skewed(
        changes_df, requests_df, ["target_env"], COLUMN_KEY, "inner"
    )
    report_df = changes_df.join(
        hint_shuffle_join(distinct_for_join(published_df, join_keys)), join_keys
    )
    return report_df.select(
        *join_keys, "run_id", "change", "ordinal_position", *COLUMN_ATTRIBUTES
    )


def _resolve_requests(
    fleet: ReleasedFleet, source: str | None, target: str | None
) -> DataFrame:
    if source is None and target is None:
        return get_latest_requests(fleet.runs, fleet.catalog, (SCHEMA_MODE, FULL_MODE))
    require_distinct_environments(source, target)
    schema = "source_env string, target_env string, run_id bigint"
    request_df = create_literal_df(fleet.spark, [(source, target, None)], schema)
    if filter_valid_pairs(request_df, fleet.catalog).isEmpty():
        raise RefusedError(f"the catalog does not know both {source!r} and {target!r}")
    return request_df
