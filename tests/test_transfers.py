"""Tests for the data that transfer and snapshot jobs write, which query reports do not cover."""

import pytest
from pyspark.sql.functions import col
from envpromote.operators.structure import SchemaChange, cast_to_stored_types
from envpromote.plans import snapshots, transfers
from envpromote.sources.archives import Archive
from envpromote.sources.fleet import RUNS, SCHEMAS
from tests.support import to_multiset, create_df, state_of


def test_refresh_writes_only_imported_tables(workspace, fleet):
    dev = workspace.store.read("dev")
    first_refresh = transfers.refresh_tables(
        workspace, "prod", "dev", fleet.policies.wide
    )
    unchanged_tables = {
        name
        for name in dev.tables
        if first_refresh.rows[name].sameSemantics(dev.rows[name])
    }
    assert unchanged_tables == {"article_blocks", *fleet.policies.wide}
    second_refresh = transfers.refresh_tables(
        workspace, "prod", "dev", fleet.policies.wide
    )
    assert state_of(second_refresh) == state_of(first_refresh)


def test_append_is_atomic_per_table(workspace, fleet):
    dev, prod = map(state_of, workspace.read_pair("dev", "prod"))
    result = transfers.append_tables(workspace, "dev", "prod", fleet.policies.wide)
    assert state_of(result.target) == prod | {"article_blocks": dev["article_blocks"]}


def test_insert_quarantines_skipped_rows_and_is_idempotent(workspace):
    first_load = transfers.insert_rows(
        workspace, "dev", "prod", "articles_translations"
    )
    target_df = first_load.target.rows["articles_translations"]
    assert to_multiset(target_df, "id", "user_updated") == to_multiset(
        [(1, "prod-ann"), (2, None)]
    )
    skipped_df = first_load.quarantine.read()
    assert to_multiset(skipped_df, "id", "user_updated", "outcome") == to_multiset(
        [(1, "dev-ann", "id_conflict")]
    )
    second_load = transfers.insert_rows(
        workspace, "dev", "prod", "articles_translations"
    )
    assert second_load.target.release == first_load.target.release


def test_merge_is_idempotent(workspace, tmp_path):
    def merge():
        is_published = col("status") == "published"
        preserved_columns = ["legacy_code"]
        return transfers.merge_records(
            workspace, "dev", "prod", "articles", is_published, preserved_columns
        )

    before = state_of(workspace.store.read("prod").only(["articles"]))
    merged = merge().target
    assert to_multiset(
        merged.rows["articles"], "slug", "subtitle", "legacy_code", "user_created"
    ) == to_multiset([("edited", "new", "L1", None), ("live only", None, "L2", None)])
    [backup] = tmp_path.glob("workspace/backups/*")
    assert (
        state_of(Archive.open(workspace.root / "backups" / backup.name).read())
        == before
    )
    assert state_of(merge().target) == state_of(merged)


@pytest.mark.parametrize("strict, left", [(False, None), (True, "prod-ann")])
def test_strict_clearing_skips_tables_with_one_user_reference_column(
    workspace, strict, left
):
    before = workspace.store.read("prod")
    after = transfers.clear_user_references(workspace, "prod", ["articles"], strict)
    assert to_multiset(
        after.rows["articles_translations"], "user_updated"
    ) == to_multiset([(left,)])
    assert to_multiset(after.rows["reader_comments"], "user_updated") == to_multiset(
        [(None,)]
    )
    assert to_multiset(after.rows["articles"]) == to_multiset(before.rows["articles"])
    assert all(after.rows[name].dtypes == df.dtypes for name, df in before.rows.items())


@pytest.mark.parametrize("allow_drop", [False, True])
def test_column_is_dropped_only_if_allowed(workspace, allow_drop):
    change = SchemaChange(convert={"reading_time": "integer"}, drop=("legacy_code",))
    result = transfers.reshape_table(workspace, "prod", "articles", change, allow_drop)
    articles = result.target.tables["articles"]
    assert ("legacy_code" in articles.rows.columns) != allow_drop
    assert ("legacy_code" in articles.declared_columns) != allow_drop
    assert to_multiset(result.quarantine.read(), "row_id", "original") == to_multiset(
        [("2", "5 min")]
    )


def test_snapshots_are_stored_or_quarantined(spark, folder):
    # Synthetic responses: two JSON documents in an envelope, one without, and a sign-in page.
    bodies = [
        '{"data": 0, "data": {"b": 1, "a": null}}',
        '{"data": "{}"}',
        '{"data": false}',
    ]
    bodies.append("a\nb\nc\nd")
    rows = [
        {"run_id": run_id, "snapshot_status": 200, "snapshot_body": body}
        for run_id, body in enumerate(bodies)
    ]
    runs_df = create_df(spark, SCHEMAS[RUNS], rows)
    for job in (snapshots.take_in, snapshots.store_payloads, snapshots.store_fields):
        job(runs_df, folder)

    def read_by_run_id(output_name, column):
        return dict((folder / output_name).read().select("run_id", column).collect())

    assert read_by_run_id("accepted", "snapshot_body") == dict(enumerate(bodies[:3]))
    assert read_by_run_id("rejected", "opening") == {3: "a\nb\nc"}
    assert read_by_run_id("not_json", "snapshot_body") == {3: bodies[3]}
    expected_payloads = ['{"b":1,"a":null}', '"{}"', bodies[2], None]
    assert read_by_run_id("payloads", "payload") == dict(enumerate(expected_payloads))
