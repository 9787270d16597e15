"""Tests for foreign key delete rules and ID renumbering against hand-computed results."""

from datetime import datetime
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter

from envpromote.errors import RefusedError
from envpromote.operators import repairs
from envpromote.plans.repairs import renumber_colliding_ids, repair_references
from tests.support import to_multiset, create_df

EARLY = datetime(2024, 1, 1)
LATE = datetime(2025, 1, 1)


def key(env, table, column, ref_table, delete_rule):
    return (
        env,
        "public",
        table,
        column,
        9,
        "text",
        "YES",
        None,
        False,
        ref_table,
        "id",
        delete_rule,
    )


def article(env, article_id, parent_id=None, date_created=None):
    return {
        "env": env,
        "id": article_id,
        "parent_id": parent_id,
        "date_created": date_created,
    }


def test_delete_rules_apply_recursively_and_are_idempotent(request, site):
    site["articles"] = [
        article("prod", *row) for row in [(1, 2), (2, 99), (5, 6), (6, 5)]
    ]
    site["db_columns"] += [
        key("prod", "articles", "parent_id", "articles", "NO ACTION"),
        key("prod", "articles_translations", "articles_id", "articles", "SET NULL"),
        key("prod", "reader_comments", "articles_id", "articles", "CASCADE"),
        key("dev", "article_blocks", "articles_id", "articles", "CASCADE"),
    ]
    site["delete_rules"] = [
        *[("prod", "articles", "parent_id", "CASCADE")] * 2,
        ("prod", "articles_translations", "articles_id", None),
        ("dev", "article_blocks", "articles_id", "RESTRICT"),
        ("dev", "articles_translations", "articles_id", "CASCADE"),
    ]
    repair = repair_references(request.getfixturevalue("released"))
    blocked_row = (
        "dev",
        "article_blocks",
        "1",
        "articles_id",
        "1",
        "blocked",
        False,
        False,
    )
    assert to_multiset(repair.report) == to_multiset(
        [
            ("prod", "articles", "2", "parent_id", "99", "deleted", False, True),
            ("prod", "articles", "1", "parent_id", "2", "deleted", True, True),
            ("prod", "reader_comments", "1", "articles_id", "2", "deleted", True, True),
            (
                "prod",
                "articles_translations",
                "1",
                "articles_id",
                "1",
                "nulled",
                True,
                True,
            ),
            blocked_row,
        ]
    )
    prod = repair.fleet.rows_of("prod")
    assert (
        to_multiset(prod["articles"], "id") == to_multiset([(5,), (6,)])
        and prod["reader_comments"].isEmpty()
    )
    assert to_multiset(
        prod["articles_translations"], "articles_id", "languages_code"
    ) == {(None, "en"): 1}
    deleted_df = (repair.quarantine / "deleted" / "articles").read()
    assert to_multiset(deleted_df, "id", "parent_id") == to_multiset([(1, 2), (2, 99)])

    rerun = repair_references(repair.fleet)
    assert (
        to_multiset(rerun.report) == to_multiset([blocked_row])
        and rerun.fleet.latest().release == 1
    )


def test_long_cascade_resolves_in_few_iterations(spark, monkeypatch):
    materialize_spy = Mock(wraps=repairs.materialize_measured)
    monkeypatch.setattr(repairs, "materialize_measured", materialize_spy)
    literals = {
        "env": "e",
        "table_name": "t",
        "column_name": "c",
        "ref_table": "t",
        "rule": "CASCADE",
    }
    references_df = spark.range(500).selectExpr(
        *(f"'{value}' as {name}" for name, value in literals.items()),
        *("string(id) as row_id", "string(id - 1) as value", "id > 0 as present"),
    )
    assert to_multiset(repairs.plan_repair_actions(references_df), "action") == {
        ("deleted",): 500
    }
    assert materialize_spy.call_count <= 11


def test_cascade_does_not_rewrite_leaf_table_references(spark, plans_of_writes):
    def create_references_df(table, row_count, parent_expr):
        return spark.range(row_count).selectExpr(
            *(
                "'e' as env",
                f"'{table}' as table_name",
                "'c' as column_name",
                "'t' as ref_table",
            ),
            *("'CASCADE' as rule", "string(id) as row_id"),
            *(f"string({parent_expr}) as value", f"{parent_expr} >= 0 as present"),
        )

    chain_and_cycle_df = create_references_df("t", 5, "if(id = 4, 4, id - 1)")
    leaf_df = create_references_df(
        "leaf", 1000, "case id when 0 then -1 when 1 then 3 else 4 end"
    )
    actions_df = repairs.plan_repair_actions(chain_and_cycle_df.union(leaf_df))
    expected_deletes = [
        ("t", 0),
        ("t", 1),
        ("t", 2),
        ("t", 3),
        ("leaf", 0),
        ("leaf", 1),
    ]
    assert to_multiset(
        actions_df, "table_name", "row_id", "action", "parent_deleted"
    ) == to_multiset(
        (table, str(row_id), "deleted", row_id > 0)
        for table, row_id in expected_deletes
    )
    assert sum(spark.read.parquet(path).count() for path in plans_of_writes) < 100


def test_references_are_scanned_twice_regardless_of_cascade_depth(
    spark, folder, plans_of_writes
):
    references_df = spark.range(20).selectExpr(
        *("'e' as env", "'t' as table_name", "'c' as column_name", "'t' as ref_table"),
        *("'CASCADE' as rule", "string(id) as row_id", "string(id - 1) as value"),
        "id > 0 as present",
    )
    references_df.write.orc((folder / "links").path)
    actions_df = repairs.plan_repair_actions(spark.read.orc((folder / "links").path))
    assert to_multiset(actions_df, "action") == {("deleted",): 20}
    assert sum(plan.count("FileScan orc") for plan in plans_of_writes.values()) == 2


def test_reads_ids_only_from_referenced_tables(spark, fleet):
    schema = "env string, table_name string, column_name string, ref_table string, rule string"
    foreign_keys_df = create_df(
        spark, schema, [("prod", "reader_comments", "articles_id", "articles", None)]
    )
    references_df = repairs.references(fleet.tables(), foreign_keys_df)
    assert to_multiset(references_df, "row_id", "value", "present") == {
        ("1", "2", True): 1
    }
    input_files = {path.rpartition("/")[2] for path in references_df.inputFiles()}
    assert input_files == {"reader_comments.parquet", "articles.parquet"}


def test_writes_repaired_and_quarantined_rows_in_single_pass(
    request, site, monkeypatch
):
    site["reader_comments"] = [
        {"env": "prod", "id": 1, "articles_id": 99, "message": "gone"}
    ]
    site["db_columns"].append(
        key("prod", "reader_comments", "articles_id", "articles", "CASCADE")
    )
    written_dfs = []
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer, path):
        written_dfs.append(writer._df)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    released = request.getfixturevalue("released")
    repair = repair_references(released)
    deleted_df = (repair.quarantine / "deleted" / "reader_comments").read()
    assert to_multiset(deleted_df) == to_multiset(released.table("reader_comments"))
    assert repair.fleet.table("reader_comments").isEmpty()
    assert sum("message" in df.columns for df in written_dfs if df.inputFiles()) == 1


def test_repair_handles_duplicate_rows_and_tables_without_deletes(
    request, site, either_size
):
    site["articles"] = [article("prod", 1, 99)] * 2 + [
        article("prod", 2),
        article(None, 3, 99),
    ]
    site["reader_comments"] = [
        {"env": "prod", "id": 1, "articles_id": 1, "message": ""}
    ]
    site["db_columns"] += [
        key("prod", "articles", "parent_id", "articles", "CASCADE"),
        key("prod", "reader_comments", "articles_id", "articles", "SET NULL"),
    ]
    repair = repair_references(request.getfixturevalue("released"))
    expected_actions = {
        ("articles", "1", "deleted"): 2,
        ("reader_comments", "1", "nulled"): 2,
    }
    assert (
        to_multiset(repair.report, "table_name", "row_id", "action") == expected_actions
    )
    assert to_multiset(repair.fleet.table("articles"), "env", "id") == to_multiset(
        [("prod", 2), (None, 3)]
    )
    comments_df = repair.fleet.table("reader_comments")
    assert to_multiset(comments_df, "articles_id", "message") == {(None, ""): 1}
    deleted_dir = repair.quarantine / "deleted"
    assert to_multiset((deleted_dir / "articles").read(), "id", "parent_id") == {
        (1, 99): 2
    }
    deleted_comments_df = (deleted_dir / "reader_comments").read()
    assert (
        deleted_comments_df.isEmpty()
        and deleted_comments_df.dtypes == comments_df.dtypes
    )


def test_row_without_id_or_delete_rule_is_not_deleted(spark):
    schema = """env string, table_name string, ref_table string, value string, present boolean,
        row_id string, column_name string, rule string"""
    cases = {
        (None, "a", "CASCADE"): "blocked",
        (None, "b", "SET NULL"): "nulled",
        ("1", "a", "CASCADE"): "deleted",
        ("1", "c", None): "deleted",
        ("2", "c", None): "blocked",
    }
    references_df = create_df(
        spark, schema, [("e", "t", "u", "", False, *case) for case in cases]
    )
    assert to_multiset(
        repairs.plan_repair_actions(references_df), "row_id", "column_name", "action"
    ) == to_multiset(
        (row_id, column, action) for (row_id, column, _), action in cases.items()
    )


def test_colliding_ids_are_renumbered_above_max_used_id(request, site):
    dev_rows = [(1, 3, LATE), (2, 1, None), (3, 3, LATE), (4, 40, EARLY)]
    site["articles"] = [article("dev", *row) for row in dev_rows]
    site["articles"] += [
        article("prod", article_id, None, EARLY) for article_id in (1, 2, 3, 4)
    ]
    workspace = request.getfixturevalue("workspace")
    result = renumber_colliding_ids(workspace, "dev", "prod")
    assert to_multiset(result.report) == to_multiset(
        [
            ("articles", 1, 41, 3, 42),
            ("articles", 2, 2, 1, 41),
            ("articles", 3, 42, 3, 42),
            ("articles", 4, 4, 40, 40),
            ("articles_translations", 1, 3, 1, 41),
            ("articles_translations", 2, 2, 3, 42),
            ("article_blocks", 1, 1, 1, 41),
        ]
    )
    exported_df = result.export.read().rows["articles_translations"]
    assert to_multiset(exported_df, "id", "articles_id", "user_updated") == to_multiset(
        [(3, 41, "dev-ann"), (2, 42, None)]
    )
    assert result.id_map.count() == 3 and workspace.store.read("prod").release == 0


def test_rejects_64_bit_id_overflow_before_any_write(request, site):
    site["articles"] = [
        article("dev", 1, 2**63 - 1, LATE),
        article("prod", 1, None, EARLY),
    ]
    workspace = request.getfixturevalue("workspace")
    with pytest.raises(RefusedError, match="64 bits"):
        renumber_colliding_ids(workspace, "dev", "prod")
    assert not workspace.root.exists()
