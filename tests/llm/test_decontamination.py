import re
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from envpromote.llm.decontamination import (
    _find_hits,
    _build_benchmark_index,
    decontaminate,
    find_contamination,
)
from envpromote.llm.queries import benchmark_overlap
from tests.llm.samples import (
    to_multiset,
    documents,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    sha256,
    check_and_collect_texts,
)

QUESTION = "Which of these 12 rivers is the longest in all of Süd-America?"
ITEMS = [
    (2, QUESTION),
    (2, QUESTION),
    (10, f"Now: {QUESTION}"),
    (3, "Short one"),
    (None, "ÜNÏ"),
]
ITEMS += [
    (4, None),
    (5, "?!"),
    (6, " ".join(generate_text("long", 250_000, 10**6).split()[-11:])),
]
ROWS = [
    (1, "Before. WHICH of these_12 rivers, is the\nlongest in all! After."),
    (2, "which of these 12 rivers is the longest in"),
    (3, "short"),
    (4, "one short one, Short ONE. ÜnÏ ünï"),
]


def tokens(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text)))


def compute_expected(rows: list[tuple], items: list[tuple]) -> list[tuple]:
    """Return each document's id, word count, matched word positions and benchmark item ids."""
    ngram_index, result = defaultdict(set), []
    for item_id, text in items:
        words = tokens(text)
        for start in range(max(len(words) - 9, min(len(words), 1))):
            ngram_index[words[start : start + 10]].add(
                "" if item_id is None else str(item_id)
            )
    ngram_sizes = set(map(len, ngram_index))
    for doc_id, text, *_ in rows:
        words = tokens(text)
        hit_positions = set()
        item_ids = set()
        for size in ngram_sizes:
            for start in range(len(words) - size + 1):
                if words[start : start + size] in ngram_index:
                    hit_positions.update(range(start, start + size))
                    item_ids |= ngram_index[words[start : start + size]]
        result.append(
            (doc_id, len(words), tuple(sorted(hit_positions)), tuple(sorted(item_ids)))
        )
    return result


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("max_bytes", [1 << 20, 100])
def test_hits_match_brute_force_with_single_or_multiple_shards(spark, max_bytes):
    rows = ROWS + make_edge_case_rows()
    hits_df = find_contamination(
        documents(spark, rows), benchmark(spark, ITEMS), max_bytes=max_bytes
    )
    actual = Counter(
        (doc_id, n_words, tuple(n for span in spans for n in range(*span)), item_ids)
        for doc_id, n_words, spans, item_ids in to_multiset(hits_df).elements()
    )
    assert actual == Counter(compute_expected(rows, ITEMS))
    assert (1, 12, tuple(range(1, 11)), ("10", "2")) in actual


def test_removes_contaminated_spans_or_documents(spark):
    clean_rows = [row[:2] for row in make_edge_case_rows()[:-1]]
    docs = documents(spark, ROWS + clean_rows)
    benchmark_df = benchmark(spark, ITEMS)
    assert check_and_collect_texts(decontaminate(docs, benchmark_df), docs) == Counter(
        ROWS[1:3] + clean_rows
    )
    stripped_rows = [(1, "Before. After."), *ROWS[1:3], (4, "one ünï")]
    assert check_and_collect_texts(
        decontaminate(docs, benchmark_df, "spans"), docs
    ) == Counter(stripped_rows + clean_rows)


def test_rejects_hash_collisions():
    index = _build_benchmark_index(pa.table({"item_id": ["1"], "text": ["a b c"]}), 10)
    assert _find_hits(pa.array(["a b c"]), index).field("item_ids").to_pylist() == [
        ["1"]
    ]
    colliding_index = index | {"joined": b"x y z "}
    assert _find_hits(pa.array(["a b c"]), colliding_index).field(
        "spans"
    ).to_pylist() == [[]]


def test_empty_tables(spark):
    docs = documents(spark, ROWS)
    empty_df = documents(spark, [])
    assert check_and_collect_texts(
        decontaminate(docs, benchmark(spark, [])), docs
    ) == Counter(ROWS)
    assert not check_and_collect_texts(
        decontaminate(empty_df, benchmark(spark, ITEMS)), empty_df
    )


def test_sample_corpus(spark, sample_dir, sample_rows):
    items = pq.read_table(f"{sample_dir}/benchmark.parquet").to_pydict()
    expected = Counter(
        (
            doc_id,
            n_words,
            len(hits),
            len(item_ids),
            sha256(",".join(item_ids)),
            bool(hits),
        )
        for doc_id, n_words, hits, item_ids in compute_expected(
            sample_rows, zip(items["item_id"], items["text"])
        )
    )
    assert to_multiset(benchmark_overlap(spark, sample_dir)) == expected
