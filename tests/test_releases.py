"""Tests for single-site, catalog and fleet-wide promotions against a shared published state."""

import re
from datetime import datetime
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from envpromote.environment import Table
from envpromote.errors import ConflictError, PromotionError, RefusedError
from envpromote.operators import catalog_changes
from envpromote.plans.catalogs import promote_catalog
from envpromote.plans.workspace import Workspace
from envpromote.queries.checks import row_counts
from envpromote.sources.fleet import CATALOG, SCHEMAS
from tests.support import to_multiset, create_df

DAY = datetime(2025, 1, 1)


@pytest.fixture
def site(site):
    """Extend the base site with catalog-only tables and a target environment without users."""
    site["db_columns"] += [
        (
            "dev",
            "public",
            "faq",
            "b",
            1,
            "text",
            "NO",
            None,
            False,
            "articles",
            "id",
            "CASCADE",
        ),
        ("dev", "public", "faq", "a", 1, "text", "YES", "''", False),
        ("dev", "public", "faq", "id", 2, "bigint", "NO", None, True),
        ("prod", "public", "faq", "id", 7, "integer", "NO", "0", True),
        ("prod", "audit", "faq", "id", 1, "text", "NO", None, True),
        ("bare", "public", "articles", "id", 1, "text", "NO", None, True),
    ]
    site["db_columns"] += [("bare", *row[1:]) for row in site["db_columns"][5:11]]
    site["articles"].append({"env": "bare", "id": 9})
    return site


def test_full_catalog_promotion_is_idempotent(released, tmp_path):
    report_df = promote_catalog(released, "dev", "prod").filter("table_name = 'faq'")
    assert to_multiset(
        report_df, "column_name", "change", "ordinal_position", "column_default"
    ) == to_multiset(
        [("id", "edited", 7, None), ("a", "added", 8, "''"), ("b", "added", 9, None)]
    )
    unaffected_filter = "env != 'prod' or table_schema != 'public'"
    assert to_multiset(
        released.latest().catalog.filter(unaffected_filter)
    ) == to_multiset(released.catalog.filter(unaffected_filter))
    [snapshot] = released.spark.read.json(
        str(tmp_path / "workspace/snapshots/*")
    ).collect()
    assert (snapshot.env, len(snapshot.collections), len(snapshot.relations)) == (
        "dev",
        7,
        1,
    )

    rerun_df = promote_catalog(released.latest(), "dev", "prod")
    assert (
        set(to_multiset(rerun_df, "change")) == {("same",), ("kept",)}
        and released.latest().release == 1
    )


def get_shuffle_keys(df):
    """Return the hash partitioning columns of each shuffle in the physical plan."""
    plan = re.sub(r"#\d+", "", df._jdf.queryExecution().executedPlan().toString())
    return [
        tuple(keys.split(", "))
        for keys in re.findall(r"hashpartitioning\((.*?), \d+\)", plan)
    ]


def test_catalog_deduplication_adds_no_extra_shuffle(released, monkeypatch):
    materialize_spy = Mock(wraps=catalog_changes.materialize)
    monkeypatch.setattr(catalog_changes, "materialize", materialize_spy)
    report_df = promote_catalog(released, "dev", "prod")
    assert (
        get_shuffle_keys(report_df) == [("target_env", "table_name", "column_name")] * 2
    )
    assert not any(
        "data_type" in keys
        for keys in get_shuffle_keys(*materialize_spy.call_args.args)
    )


def test_promotes_shared_source_with_duplicate_conflicting_and_unnamed_columns(
    spark, either_size
):
    columns = [("a", "id", 1, "text")] * 3 + [("b", "id", 5, "text")] * 2
    columns += [("c", "id", 1, "text"), ("c", "id", 2, None), ("d", "", 1, "text")]
    columns += [("a", None, 2, "text"), ("b", None, 6, "text")] * 2 + [
        (None, "id", 1, "text")
    ]
    catalog_df = create_df(
        spark, SCHEMAS[CATALOG], [(env, "public", "t", *spec) for env, *spec in columns]
    )
    requests_df = create_df(
        spark, "source_env string, target_env string", ["ab", "ac", "bd"]
    )
    promoted_df = catalog_changes.get_promoted_columns(catalog_df, requests_df)
    assert to_multiset(
        promoted_df, "target_env", "column_name", "change", "ordinal_position"
    ) == to_multiset(
        [
            *[("b", "id", "same", 5), ("b", None, "kept", 6), ("b", None, "added", 7)],
            *[
                ("c", "id", "same", 1),
                ("c", "id", "edited", 2),
                ("c", None, "added", 3),
            ],
            *[("d", "", "kept", 1), ("d", "id", "added", 2), ("d", None, "added", 3)],
        ]
    )


def test_duplicate_published_column_is_reported_once(request, site):
    site["db_columns"] += [
        ("prod", "public", "own", "id", 1, "text", "NO", None, True)
    ] * 2
    released = request.getfixturevalue("released")
    report_df = promote_catalog(released, "dev", "prod").filter("table_name = 'own'")
    assert to_multiset(report_df, "column_name", "change") == {("id", "kept"): 1}
    assert released.latest().catalog.filter("table_name = 'own'").count() == 2


def test_raises_when_published_catalog_differs_from_snapshot(released, monkeypatch):
    monkeypatch.setattr(
        catalog_changes, "with_tables_replaced", lambda catalog, *_: catalog
    )
    with pytest.raises(PromotionError, match="published columns differ"):
        promote_catalog(released, "dev", "prod")


@pytest.mark.parametrize(
    "pair", [("dev", "dev"), ("dev", None), ("", "prod"), ("dev", "typo")]
)
def test_catalog_promotion_rejects_invalid_environment_pairs(released, pair):
    with pytest.raises(RefusedError):
        promote_catalog(released, *pair)
    assert not released.root.exists()


def test_read_plan_does_not_grow_with_release_count(spark, released):
    plan_node_counts = []
    dev_settings_df = released.table("cms_settings").filter("env = 'dev'")
    for i in range(10):
        replaced_df = create_df(
            spark, "env string, table_name string", [(f"e{i}", "cms_settings")]
        )
        settings_df = dev_settings_df.drop("env").selectExpr(f"'e{i}' as env", "*")
        released = released.publish(replaced_df, {"cms_settings": settings_df})
        plan = (
            released.table("cms_settings")
            ._jdf.queryExecution()
            .optimizedPlan()
            .toString()
        )
        plan_node_counts.append((plan.count("Join"), plan.count("Relation")))
    assert plan_node_counts[9] == plan_node_counts[1]
    assert to_multiset(released.table("cms_settings"), "project_name") == {
        ("Draft",): 11,
        ("Live",): 1,
    }


def test_only_changes_to_the_same_site_conflict(released):
    workspace = Workspace.over_fleet(released)
    dev, prod = workspace.read_pair("dev", "prod")
    workspace.publish(dev, {}, ["articles"])
    assert "articles" not in workspace.publish(prod, {}, ["articles"]).tables
    assert workspace.publish(dev, {}, ["articles"]).release == 2
    with pytest.raises(ConflictError):
        workspace.publish(dev, {}, ["cms_files"])


def test_sizes_exclude_superseded_rows(spark, released):
    def create_replaced_df(*envs: str):
        return create_df(
            spark, "env string, table_name string", [(env, "articles") for env in envs]
        )

    envs = ["dev", "dev", "prod", "prod", "prod", "prod"]
    articles_df = create_df(spark, "id bigint, env string", enumerate(envs))
    fleet = released.publish(
        create_replaced_df("dev", "prod", "bare"), {"articles": articles_df}
    )
    prod_part = fleet.write_part(
        "articles", Table(create_df(spark, "id bigint", [(1,)]), ())
    )
    sizes = to_multiset(
        fleet.add_release(
            None, create_replaced_df("prod"), {"articles": prod_part}
        ).sizes()
    )
    unchanged_sizes = to_multiset(released.sizes().filter("table_name != 'articles'"))
    assert sizes == unchanged_sizes + to_multiset(
        [("dev", "articles", 2), ("prod", "articles", 1)]
    )


def test_published_rows_are_matched_to_parts_without_regex(spark, released):
    replaced_df = create_df(
        spark, "env string, table_name string", [("prod", "articles")]
    )
    articles_df = create_df(spark, "id bigint, env string", [(7, "prod")])
    fleet = released.publish(replaced_df, {"articles": articles_df})
    assert to_multiset(fleet.rows_of("prod")["articles"], "id") == {(7,): 1}
    for df in (fleet.table("articles"), fleet.sizes()):
        assert "regexp" not in df._jdf.queryExecution().optimizedPlan().toString()
