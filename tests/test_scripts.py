"""Tests for SQL INSERT scripts: lossless round trips and recovery from malformed statements."""

import re
from datetime import date, datetime
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql.types import StructType

from envpromote.errors import RefusedError
from envpromote.model import ROW_TABLES
from envpromote.plans.scripts import load_script
from envpromote.sources.fleet import Fleet
from envpromote.sources.scripts import write_script
from envpromote.sources.statements import read_statements
from tests.support import to_multiset, create_df

# Synthetic string fragments that look like the script's own SQL syntax.
SQL_INJECTION_PAYLOAD = "\nINSERT INTO public.t (id) VALUES (-1);"
FRAGMENTS = [
    "'",
    "''",
    ");",
    ", ",
    "\n",
    "\r",
    "\r\n",
    "\\",
    "--",
    "NULL",
    "😀",
    "\0",
    ") VALUES (",
]
FRAGMENTS += ["\nINSERT ", SQL_INJECTION_PAYLOAD, "\nINSERT INTO public.t (id, "]


def assert_round_trip(workspace, table_name, df):
    script = workspace.root.fresh("script")
    write_script(script, table_name, df)
    result = load_script(workspace, script, {table_name: df.schema})
    assert result.quarantine.read().collect() == []
    assert to_multiset(result.tables[table_name]) == to_multiset(df)


@pytest.fixture
def load_lines(workspace, folder, tmp_path):
    """Return a function that loads SQL lines into tables `t` and `u`; `users` is protected."""
    schemas = dict.fromkeys(
        ["t", "u", "users"], StructType.fromDDL("id bigint, a string")
    )

    def load(lines):
        (tmp_path / "script.sql").write_text("\n".join(lines))
        return load_script(workspace, folder / "script.sql", schemas, ["users"])

    return load


def test_sql_like_strings_round_trip_across_input_splits(
    spark, workspace, configure, either_size
):
    rng = Random(2)

    def generate_string():
        joined = "".join(rng.choices(FRAGMENTS, k=rng.randrange(6)))
        return rng.choice([None, *[joined] * 9])

    df = create_df(
        spark,
        "id bigint, a string, b string",
        [(n, generate_string(), generate_string()) for n in range(400)],
    )
    configure("spark.sql.files.maxPartitionBytes", "1500")
    assert_round_trip(workspace, "t", df.coalesce(2))


def test_long_string_with_many_quotes_round_trips(spark, workspace):
    assert_round_trip(
        workspace,
        "t",
        create_df(spark, "id bigint, body string", [(1, "it's\n" * 200_000)]),
    )


def test_all_supported_types_and_quoted_identifiers_round_trip(spark, workspace):
    schema = """id bigint, `Sort "Order"` int, `a.b` boolean, price decimal(9,2), ratio double,
        day date, time timestamp_ntz, tags array<string>, sizes array<int>"""
    tags = ["", None, "NULL", 'a"b\\', "{x,y}", "it's\n"]
    timestamp = datetime(2024, 3, 31, 2, 30, 0, 1)
    rows = [
        (
            -(2**63),
            -1,
            True,
            Decimal("-0.50"),
            1e-300,
            date.min,
            timestamp,
            tags,
            [1, None],
        ),
        (2, 0, False, Decimal(0), float("inf"), date.max, datetime.max, [], []),
        (3,),
    ]
    assert_round_trip(workspace, "Press Kit", create_df(spark, schema, rows))


@pytest.mark.parametrize("name", ROW_TABLES)
def test_sample_tables_round_trip(spark, workspace, data_root, name):
    assert_round_trip(
        workspace, name, Fleet(spark, str(data_root / "sf0.001")).table(name)
    )


def test_rejects_type_without_sql_literal(spark, folder):
    with pytest.raises(RefusedError, match="binary"):
        write_script(
            folder / "script", "t", create_df(spark, "id bigint, data binary", [])
        )


def test_quarantines_invalid_statements_and_loads_valid_ones(load_lines):
    # The errors in this script are synthetic.
    cases = [
        ("-- a comment\n", None),
        ("INSERT INTO public.t (id, a) VALUES (1, 'one');", None),
        ("INSERT INTO public.t (id, a) VALUES (2, 'cut sho", "unreadable"),
        ("INSERT INTO public.t (a, id) VALUES ('three', 3);\n-- it's fine", None),
        ("INSERT INTO public.t (id, a) VALUES (0, 'cut again", "unreadable"),
        (f"INSERT INTO public.t (id, a) VALUES (4, 'x{SQL_INJECTION_PAYLOAD}');", None),
        ("INSERT INTO public.t (id, a) VALUES ('four', 'four');", "wrong_type"),
        ("INSERT INTO public.t (id, a) VALUES (5);", "wrong_columns"),
        ("INSERT INTO public.t (id, b) VALUES (6, 'six');", "wrong_columns"),
        ("INSERT INTO public.t (id, id) VALUES (7, 7);", "wrong_columns"),
        ("INSERT INTO public.other (id, a) VALUES (8, 'eight');", "unknown_table"),
        ("INSERT INTO public.t (id) VALUES (9, );", "unreadable"),
        ("INSERT INTO public.t (id, a) VALUES (10, now());", "unreadable"),
        ("INSERT INTO public.t (id) VALUES (11);\nDROP TABLE t;", None),
    ]
    result = load_lines(line for line, _ in cases)
    valid_rows = [
        (1, "one"),
        (3, "three"),
        (4, f"x{SQL_INJECTION_PAYLOAD}"),
        (11, None),
    ]
    assert to_multiset(result.tables["t"]) == to_multiset(valid_rows)
    quarantined_rows = [
        *(case for case in cases if case[1]),
        ("DROP TABLE t;", "unreadable"),
    ]
    assert to_multiset(result.quarantine.read(), "unread", "problem") == to_multiset(
        quarantined_rows
    )


def test_loads_valid_statements_between_malformed_ones(load_lines):
    # The errors in this script are synthetic.
    values = [
        "(1, 'cut",
        "(2, NULL);",
        "(3, '');",
        "(4, ', also cut",
        "(5, '",
        "(6, ', 7);",
    ]
    values += ["(8, '", "(9, 'two;\nlines');", "(10, 12"]
    result = load_lines(
        f"INSERT INTO public.t (id, a) VALUES {row_sql}" for row_sql in values
    )
    assert to_multiset(result.tables["t"]) == to_multiset(
        [(2, None), (3, ""), (9, "two;\nlines")]
    )
    assert to_multiset(result.quarantine.read(), "row_id") == to_multiset(
        [row_id] for row_id in "1 4 5 6 8 10".split()
    )


def test_tracks_quote_state_only_for_ambiguous_fragments(
    spark, folder, tmp_path, plans_of_writes
):
    values = [f"({n}, 'plain')" for n in range(1000)] + ["(-1, 'two;\nlines')"]
    lines = [f"INSERT INTO public.t (id, a) VALUES {row_sql};" for row_sql in values]
    (tmp_path / "script.sql").write_text("\n".join(lines))
    assert to_multiset(read_statements(folder / "script.sql"), "text") == to_multiset(
        [line] for line in lines
    )
    assert sum(spark.read.parquet(path).count() for path in plans_of_writes) < 50
    assert sum(plan.count("FileScan text") for plan in plans_of_writes.values()) == 1


@pytest.mark.parametrize("split_bytes", [23, 170, 100_000])
def test_simple_insert_ends_unterminated_string_at_any_split_size(
    folder, tmp_path, configure, split_bytes
):
    # The errors in this script are synthetic.
    prefix = "INSERT INTO public.t (id, a) VALUES "
    truncated = f"{prefix}(1, 'cut"
    simple_insert = f"{prefix}(2, 'plain');"
    orphan_fragment = "rest');"
    reassembled = [
        f"{prefix}(3,'a'';\n;\nb');",
        f"{prefix}('c;\nd', 'e;\n');",
        f"{prefix}(NULL, '');",
    ]
    block = "\n".join(
        [
            f"{truncated};",
            simple_insert,
            orphan_fragment,
            simple_insert,
            *reassembled,
            simple_insert,
            "",
        ]
    )
    (tmp_path / "script.sql").write_text(block * 7)
    configure("spark.sql.files.maxPartitionBytes", str(split_bytes))
    expected = [truncated, orphan_fragment, *reassembled, *[simple_insert] * 3] * 7
    assert to_multiset(read_statements(folder / "script.sql"), "text") == to_multiset(
        [sql] for sql in expected
    )


def test_incomplete_insert_does_not_trigger_reparsing_of_complete_ones(
    load_lines, plans_of_writes
):
    # The errors in this script are synthetic.
    values = ["(1, 'one');", "(2, 'cut", "(3, NULL);", "(3, NULL);"]
    result = load_lines(
        f"INSERT INTO public.t (id, a) VALUES {row_sql}" for row_sql in values
    )
    assert to_multiset(result.counts) == to_multiset([("t", 3, 1), ("u", 0, 0)])
    plan = plans_of_writes[result.quarantine.path]
    assert re.search(r"PartitionFilters: \[[^\]]*finished", plan)


def test_empty_script_loads_empty_tables(load_lines):
    result = load_lines([])
    assert (
        to_multiset(result.counts) == to_multiset([("t", 0, 0), ("u", 0, 0)])
        and result.tables["t"].isEmpty()
    )


def test_single_script_loads_multiple_tables(load_lines):
    result = load_lines(
        [
            "SET search_path = 'a;b';",
            "-- INSERT INTO public.t (id) VALUES (0);",
            "\tINSERT INTO public.t (id) VALUES (1); INSERT INTO public.u (a, id) VALUES ('x', 2);",
            "INSERT INTO public.u (id, a) VALUES (3, 'a;\n-- b\nSET c;\n'); -- it's done",
            "INSERT INTO public.users (id) VALUES (4);",
            "INSERT INTO audit.t (id) VALUES (5);",
        ]
    )
    assert to_multiset(result.tables["t"]) == to_multiset([(1, None)])
    assert to_multiset(result.tables["u"]) == to_multiset(
        [(2, "x"), (3, "a;\n-- b\nSET c;\n")]
    )
    assert to_multiset(result.quarantine.read(), "problem") == to_multiset(
        [("protected_table",), ("unreadable",)]
    )
    assert to_multiset(result.counts) == to_multiset(
        [("t", 1, 0), ("u", 2, 0), ("users", 0, 1), (None, 0, 1)]
    )
