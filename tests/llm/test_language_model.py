import random
import zlib
from collections import Counter
from itertools import product
from math import log10

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from envpromote.llm.gru import EOS_ID, Network
from envpromote.llm.language_model import (
    ModelSettings,
    _get_frequent_words,
    score_documents,
)
from envpromote.llm.queries import model_scores
from tests.llm.samples import (
    to_multiset,
    documents,
    lower_ascii,
    make_edge_case_rows,
    split_words,
)


@pytest.fixture
def network() -> Network:
    bounds = np.array([0, 1, 3, 7])
    n_params = len(Network(bounds, 3).values)
    return Network(bounds, 3, np.random.default_rng(9).normal(0, 0.7, n_params))


def compute_reference_log_likelihood(network: Network, sequence: list[int]) -> float:
    def log_softmax(layer, rows):
        logits = layer[0][rows] @ state + layer[1][rows, 0]
        return logits - np.logaddexp.reduce(logits)

    state, total = np.zeros(network.hidden), 0.0
    for prev_symbol, symbol in zip([EOS_ID, *sequence], sequence):
        input_proj = network.inputs[:, prev_symbol]
        hidden_proj = state @ network.recurrent
        reset, update = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = (1 - update) * state + update * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id = network.class_of[symbol]
        low, high = network.bounds[class_id : class_id + 2]
        total += log_softmax(network.class_layer, slice(None))[class_id]
        total += log_softmax(network.symbol_layer, slice(low, high))[symbol - low]
    return total


def score_texts(network: Network, sequences: list[list[int]]) -> np.ndarray:
    return network.log_likelihoods(
        np.concatenate(sequences), np.array([len(seq) for seq in sequences])
    )


def check_counts(result: list, rows: list[tuple], is_held_out) -> None:
    docs = [(row[0], [*split_words(lower_ascii(row[1])), None]) for row in rows]
    counts = Counter(
        token for doc_id, tokens in docs if not is_held_out(doc_id) for token in tokens
    )
    total = counts.total()
    smoothed_total = counts.total() + len(counts) + 1
    expected = [
        (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
        )
        + (sum(log10((counts[token] + 1) / smoothed_total) for token in tokens),)
        for doc_id, tokens in docs
    ]
    actual, expected = (
        sorted(x, key=lambda r: (str(r[:5]), r[5])) for x in (result, expected)
    )
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-10
    )


def test_hidden_state_persists_across_full_sequence(network):
    rng = random.Random(1)
    sequences = [
        [*rng.choices(range(1, 7), k=length), EOS_ID] for length in (5, 0, 9000, 40, 40)
    ]
    expected = [compute_reference_log_likelihood(network, seq) for seq in sequences]
    assert score_texts(network, sequences) == pytest.approx(expected)


def test_probabilities_sum_to_one(network):
    prefixes = [[EOS_ID], *map(list, product(range(1, 7), range(7)))]
    assert sum(
        np.exp(compute_reference_log_likelihood(network, x)) for x in prefixes
    ) == pytest.approx(1)


def test_gradient_matches_finite_differences(network):
    sequences = [[3, 1, EOS_ID], [2, EOS_ID], [6, 6, 4, 5, EOS_ID]]
    targets = np.concatenate(sequences)
    window = (
        symbols.reshape(2, 5).T.copy() for symbols in (np.roll(targets, 1), targets)
    )
    gradient, _ = network.backpropagate(*window, np.zeros((2, 3)))
    baseline = score_texts(network, sequences).sum()
    for index, grad in enumerate(gradient):
        network.values[index] += 1e-6
        assert (
            baseline - score_texts(network, sequences).sum()
        ) / 1e-6 == pytest.approx(grad, abs=1e-4)
        network.values[index] -= 1e-6


def test_learns_word_order_without_training_on_held_out_documents(spark):
    rng = random.Random(2)
    phrases = ["the cat sat", "a dog ran off", "birds sing"]
    rows = [(n, " ".join(rng.choices(phrases, k=60))) for n in range(200)]
    shuffled = " ".join(
        rng.sample(split_words(rows[0][1]), len(split_words(rows[0][1])))
    )
    rows += [(-n, shuffled) for n in range(1, 200)]
    scores_df = score_documents(documents(spark, rows), col("doc_id") <= 0)
    by_id = {row.doc_id: row for row in scores_df.collect()}
    assert by_id[0].base_score == pytest.approx(by_id[-1].base_score)
    assert by_id[0].score > by_id[0].base_score / 3
    assert by_id[-1].score < by_id[-1].base_score


def test_counts_are_exact_for_frequent_and_tail_words(spark, nothing_is_small):
    rows = [
        (1, "The the THE end Ünï"),
        (2, "the ünï unseen one"),
        *make_edge_case_rows(),
    ]
    settings = ModelSettings(symbols=10, frequent_words=30, passes=1)
    result = score_documents(
        documents(spark, rows), col("doc_id") == 2, settings
    ).collect()
    check_counts(result, rows, lambda doc_id: doc_id == 2)
    assert all(-np.inf < row.score < 0 for row in result)


def test_frequent_long_word_is_excluded_from_tail_join(spark):
    token_counts = {b"a": 500, b"b" * 200: 333, b"c" * 200: 2, b"d" * 9000: 165}
    counts_df = spark.createDataFrame(
        list(token_counts.items()), "token binary, n long"
    )
    assert _get_frequent_words(counts_df, 1000, 100)["token"].to_pylist() == [
        b"a",
        b"b" * 200,
    ]


def test_empty_training_set(spark):
    assert not to_multiset(score_documents(documents(spark, [])))
    result = score_documents(documents(spark, [(1, "a b")]), lit(True)).collect()
    check_counts(result, [(1, "a b")], lambda _: True)
    assert -np.inf < result[0].score <= 0


def test_sample_corpus(spark, sample_dir, sample_rows):
    result = model_scores(spark, sample_dir).collect()
    check_counts(
        result, sample_rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2
    )
    assert sum(row.score - row.base_score for row in result if row.held_out) > 0
