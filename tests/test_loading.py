"""Tests comparing set-based loads with row-by-row reference implementations."""

from random import Random

import pytest

from envpromote.operators import loading
from tests.support import to_multiset, create_df

SCHEMA = "id bigint, article bigint, language string"
KEY_COLUMNS = ["article", "language"]


@pytest.fixture
def sides():
    rng = Random(11)

    def generate_rows():
        articles = [None, 1, 1, 1, *range(2, 30)]
        languages = [None, "en", "EN", ""]
        ids = rng.sample(range(-20, 200), 90)
        return [(row_id, rng.choice(articles), rng.choice(languages)) for row_id in ids]

    return generate_rows(), generate_rows()


def has_same_key(row, other):
    return None not in row[1:] and row[1:] == other[1:]


def test_classify_inserts(spark, either_size, sides):
    existing, incoming = sides
    target_rows, expected = list(existing), []
    for row in sorted(incoming, key=lambda row: row[0]):
        if any(row[0] == other[0] for other in target_rows):
            expected.append((*row, "id_conflict", row[0]))
        elif conflicting_ids := [
            other[0] for other in target_rows if has_same_key(row, other)
        ]:
            expected.append((*row, "pair_conflict", min(conflicting_ids)))
        else:
            expected.append((*row, "inserted", None))
            target_rows.append(row)
    dfs = (create_df(spark, SCHEMA, rows) for rows in sides)
    assert to_multiset(loading.classify_inserts(*dfs, KEY_COLUMNS)) == to_multiset(
        expected
    )


def test_only_ids_conflict_without_natural_key(spark):
    existing_df = create_df(spark, SCHEMA, [(1, 1, "en")])
    incoming_df = create_df(spark, SCHEMA, [(1, 2, "de"), (2, 1, "en")])
    assert to_multiset(
        loading.classify_inserts(existing_df, incoming_df)
    ) == to_multiset([(1, "id_conflict", 1), (2, "inserted", None)])


def test_count_conflicts(spark, sides):
    existing, incoming = sides
    expected_conflicts = sum(
        any(row[0] == other[0] or has_same_key(row, other) for other in other_rows)
        for index, row in enumerate(incoming)
        for other_rows in [existing + incoming[:index] + incoming[index + 1 :]]
    )
    dfs = (create_df(spark, SCHEMA, rows) for rows in sides)
    assert loading.count_conflicts(*dfs, KEY_COLUMNS).collect() == [
        (90, expected_conflicts, 90)
    ]


def test_empty_inputs_have_no_conflicts(spark):
    empty_df = create_df(spark, SCHEMA, [])
    assert loading.count_conflicts(empty_df, empty_df, KEY_COLUMNS).collect() == [
        (0, 0, 0)
    ]


def test_merge_applies_incoming_nulls_and_skips_preserved_columns(spark):
    existing_df = create_df(spark, SCHEMA, [(1, 1, "old"), (2, 2, "old")])
    incoming_df = create_df(spark, SCHEMA, [(2, None, "new"), (3, 3, "new")])
    assert to_multiset(
        loading.merge_rows(existing_df, incoming_df, keep=["language"])
    ) == to_multiset(
        [(1, 1, "old", "kept"), (2, None, "old", "replaced"), (3, 3, None, "inserted")]
    )
