from collections import Counter
from itertools import cycle

import pytest

from envpromote.llm.mixing import Mixture, mix_sources, plan_mix
from envpromote.llm.queries import MIXTURE, source_mix
from tests.llm.samples import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    check_and_collect_texts,
    split_words,
)


def compute_expected_targets(rows: list[tuple]) -> dict:
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle((5, 2, 1)))
    )
    capped = {}
    while True:
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        remaining = sizes.total() - sum(capped.values())
        targets = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 3 * sizes[name]
            for name in uncapped
            if targets[name] > 3 * sizes[name]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def check_plan(plan_df, rows):
    targets = compute_expected_targets(rows)
    sources = {r[0]: r[2] for r in rows}
    sampled_words = Counter()
    plan_rows = plan_df.collect()
    assert Counter(row[:2] for row in plan_rows) == Counter(
        (r[0], len(split_words(r[1]))) for r in rows
    )
    for row in plan_rows:
        assert row.target == pytest.approx(targets[sources[row.doc_id]])
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[sources[row.doc_id]] += row.taken
    assert all(
        abs(sampled_words[name] - target) <= 0.5 for name, target in targets.items()
    )
    return {row.doc_id: row.taken for row in plan_rows}


def make_skewed_rows() -> list[tuple]:
    counts = {"B": 2, "a": 60, "é": 9, "😀": 4, "\uffff": 12, "": 1, None: 8}
    sources = [name for name, count in counts.items() for _ in range(count)]
    rows = [
        (n, generate_text(n, 5 + n % 40).replace(" ", " \n", 3), x)
        for n, x in enumerate(sources)
    ]
    return [*rows, (500, None, "a"), (501, " ", "wordless")]


def test_each_source_gets_its_exact_budget(spark, either_size):
    docs = documents(spark, make_skewed_rows())
    planned_counts = check_plan(plan_mix(docs, MIXTURE), make_skewed_rows())
    actual_counts = Counter()
    original_texts = {row[0]: row[1] for row in make_skewed_rows()}
    for doc_id, text in check_and_collect_texts(
        mix_sources(docs.repartition(3), MIXTURE), docs
    ).elements():
        assert split_words(text) and original_texts[doc_id].startswith(text)
        actual_counts[doc_id] += len(split_words(text))
    assert actual_counts == Counter(planned_counts)


def test_sampling_respects_named_weights_and_seed(spark):
    docs = documents(spark, [(n, "one two", "ab"[n % 2]) for n in range(200)])
    plan_a, plan_b = (
        to_multiset(plan_mix(docs, Mixture({"a": 1}, 0.25, seed=seed)))
        for seed in (0, 1)
    )
    assert Counter((row[0] % 2, row[-1]) for row in plan_a) == {
        (0, 2): 50,
        (0, 0): 50,
        (1, 0): 100,
    }
    assert plan_a != plan_b


@pytest.mark.parametrize("weights", [(), {}, (0, 0), (2, -1), {"a": float("nan")}])
def test_rejects_invalid_weights(weights):
    with pytest.raises(ValueError, match="weights"):
        Mixture(weights)


def test_plan_includes_edge_case_and_duplicate_rows(spark):
    rows = make_edge_case_rows() + [(7, "a b c d", "twins")] * 3
    plan_rows = plan_mix(documents(spark, rows), Mixture({"twins": 1}, 1e-4)).collect()
    assert Counter(row[:2] for row in plan_rows) == Counter(
        (r[0], len(split_words(r[1]))) for r in rows
    )
    assert [row.taken for row in plan_rows if row.taken] == [25 // 3] * 3


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_empty_input_or_null_text(spark, rows):
    docs = documents(spark, rows)
    assert list(to_multiset(plan_mix(docs, MIXTURE))) == [(1, 0, 0, 0.0, 0)] * len(rows)
    assert not check_and_collect_texts(mix_sources(docs, MIXTURE), docs)


def test_sample_corpus(spark, sample_dir, sample_rows):
    check_plan(source_mix(spark, sample_dir), sample_rows)
