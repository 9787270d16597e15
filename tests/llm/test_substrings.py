import random
from collections import Counter

import pytest

from envpromote.llm.queries import repeated_passages
from envpromote.llm.substrings import deduplicate_substrings
from tests.llm.samples import (
    to_multiset,
    documents,
    make_edge_case_rows,
    generate_text,
    sha256,
    check_and_collect_texts,
    split_words,
)


def compute_expected(rows: list[tuple], width: int) -> list[tuple]:
    """Return each row's ID, original words and words remaining after deduplication."""
    tokenized_docs = [(row[0], split_words(row[1])) for row in rows]
    first_doc_by_ngram, result = {}, []
    for doc_id, words in sorted(tokenized_docs, key=lambda doc: doc[0] or 0):
        removed_positions = set()
        for start in range(len(words) - width + 1 if doc_id is not None else 0):
            if (
                first_doc_by_ngram.setdefault(
                    " ".join(words[start : start + width]), doc_id
                )
                < doc_id
            ):
                removed_positions.update(range(start, start + width))
        result.append(
            (
                doc_id,
                words,
                [word for i, word in enumerate(words) if i not in removed_positions],
            )
        )
    return result


def make_overlapping_texts(width: int, vocab_size: int) -> list[tuple]:
    """Generate texts that share substrings near the length threshold, at arbitrary offsets."""
    rng = random.Random(width)
    texts = [split_words(generate_text(0, 6 * width, vocab_size))]
    for doc_index in range(120):
        words = []
        for _ in range(rng.randrange(1, 5)):
            source = rng.choice(texts)
            start = rng.randrange(len(source))
            words += source[
                start : start + rng.choice([width - 1, width, width + 1, 3 * width])
            ]
            words += split_words(
                generate_text((doc_index, len(words)), rng.randrange(3), vocab_size)
            )
        texts.append(words or ["alone"])
    return list(zip(rng.sample(range(-60, 500), len(texts)), map(" ".join, texts)))


@pytest.mark.parametrize(
    ("width", "vocabulary"), [(50, 5000), (7, 3), (12, 2), (1, 400)]
)
def test_deduplication_matches_brute_force(spark, nothing_is_small, width, vocabulary):
    rows = make_overlapping_texts(width, vocabulary) + [
        (600, "la " * 140),
        (601, "la " * 51),
        (602, "la " * 49),
    ]
    rows += make_edge_case_rows() if width == 50 else []
    docs = documents(spark, rows)
    cleaned = check_and_collect_texts(
        deduplicate_substrings(docs, width), docs
    ).elements()
    expected = Counter(
        (doc_id, *kept_words) for doc_id, _, kept_words in compute_expected(rows, width)
    )
    assert Counter((doc_id, *split_words(text)) for doc_id, text in cleaned) == expected


def test_finds_duplicate_when_anchor_first_occurs_in_different_context(spark):
    anchor = generate_text("anchor", 25)
    left = generate_text("left", 12)
    right = generate_text("right", 13)
    rows = [
        (1, f"{anchor} {generate_text(1, 40)}"),
        (2, f"{generate_text(2, 13)} {left} {anchor} {right}"),
        (3, f"Keep\tthis\n{left}\n\n{anchor}  {right} and  this"),
    ]
    result = to_multiset(
        deduplicate_substrings(documents(spark, rows)),
        "doc_id",
        "text",
        "removed_spans",
    )
    assert set(result) == {
        (*rows[0], ()),
        (*rows[1], ()),
        (3, "Keep\tthis\nand  this", ((2, 52),)),
    }


def test_empty_input(spark):
    docs = documents(spark, [])
    assert not check_and_collect_texts(deduplicate_substrings(docs), docs)


def test_sample_corpus(spark, sample_dir, sample_rows):
    expected = Counter(
        (doc_id, len(words), len(words) - len(kept_words), sha256(" ".join(kept_words)))
        for doc_id, words, kept_words in compute_expected(sample_rows, 50)
    )
    assert to_multiset(repeated_passages(spark, sample_dir)) == expected
