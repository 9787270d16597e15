"""Benchmark decontamination using a broadcast hash set of benchmark n-grams.

Texts are tokenized into runs of digits, letters and non-ASCII characters, with ASCII letters
lowercased. Each benchmark item yields n-grams of `width` words; a shorter item is a single n-gram.
The n-gram hashes are broadcast, every document n-gram is looked up, and each hit is verified
against the item's words to rule out hash collisions. The corpus is read once, without a shuffle.

A benchmark larger than `max_bytes` is split into chunks that exceed that size by at most one item.
The corpus is then scanned once per chunk, and the hits are joined back.

Null and empty texts have no words, in both the corpus and the benchmark. Matched items are
deduplicated by id; a null item id is reported as the empty string. Each document row is checked
independently, regardless of its id and length. Other columns are ignored.
"""

from collections.abc import Iterator
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    col,
    collect_set,
    flatten,
    floor,
    lit,
    octet_length,
    size,
    struct,
)

from envpromote.common.frames import union_all, with_column_evaluated_once
from envpromote.common.ordered import with_preceding_sum
from envpromote.common.scratch import materialize
from envpromote.llm.corpus import KEY_COLUMNS, Corpus
from envpromote.llm.expressions import null_to_empty
from envpromote.llm.words import (
    LOWER_ALPHANUMERIC,
    SPANS_TYPE,
    TokenizedBatch,
    cut_words,
    make_struct_array,
    make_text_udf,
)

# The broadcast index is about six times the size of the benchmark items.
MAX_BENCHMARK_BYTES = 16 << 20


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    max_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Return each row's `doc_id`, `n_words`, matched `spans` (word indices) and `item_ids`.

    `benchmark` must have `item_id` and `text`. Spans are maximal and ids are strings; both are sorted.
    """
    return _with_hits(Corpus(docs), benchmark, width, max_bytes).select(
        "doc_id", "hits.*"
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: Literal["documents", "spans"] = "documents",
    width: int = 10,
    max_bytes: int = MAX_BENCHMARK_BYTES,
) -> DataFrame:
    """Remove contaminated documents, or only their matched spans, preserving the input columns."""
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    corpus = Corpus(docs)
    hits_df = _with_hits(corpus, benchmark, width, max_bytes)
    spans = col("hits.spans")
    if remove == "documents":
        return corpus.documents(hits_df.filter(size(spans) == 0))
    return corpus.documents(
        hits_df, cut_words(col("text"), spans, LOWER_ALPHANUMERIC)["text"]
    )


def _with_hits(
    corpus: Corpus, benchmark: DataFrame, width: int, max_bytes: int
) -> DataFrame:
    item_id = null_to_empty(col("item_id").cast("string")).alias("item_id")
    items_df = benchmark.select(item_id, null_to_empty("text").alias("text"))
    item_bytes = octet_length("text") + octet_length("item_id") + 1
    if (items_df.select(F.sum(item_bytes)).first()[0] or 0) <= max_bytes:
        return with_column_evaluated_once(
            corpus.rows, "hits", _scan_for_hits(items_df, width)
        )

    chunk_hit_dfs = [
        materialize(
            corpus.rows.select(
                *KEY_COLUMNS, _scan_for_hits(chunk_df, width).alias("hits")
            )
        )
        for chunk_df in _parts(items_df.distinct(), item_bytes, max_bytes)
    ]
    grouped_df = (
        union_all(chunk_hit_dfs)
        .groupBy(*KEY_COLUMNS)
        .agg(collect_set("hits").alias("parts"))
    )
    merged = cut_words(col("text"), flatten("parts.spans"), LOWER_ALPHANUMERIC)
    hits = struct(
        col("parts")[0]["n_words"].alias("n_words"),
        merged["spans"].alias("spans"),
        array_sort(array_distinct(flatten("parts.item_ids"))).alias("item_ids"),
    )
    return with_column_evaluated_once(corpus.join(grouped_df), "hits", hits)


def _parts(
    items_df: DataFrame, item_bytes: Column, max_bytes: int
) -> Iterator[DataFrame]:
    single_group_df = items_df.withColumn("list", lit(0))
    offsets_df = with_preceding_sum(
        single_group_df, "before", item_bytes, ["list"], ["item_id", "text"]
    )
    chunked_df = materialize(
        offsets_df.withColumn("part", floor(col("before") / max_bytes))
    )
    for [chunk_id] in chunked_df.select("part").distinct().toLocalIterator():
        yield chunked_df.filter(col("part") == chunk_id).select("item_id", "text")


def _scan_for_hits(items_df: DataFrame, width: int) -> Column:
    """Return a column of each text's benchmark hits. `items_df` must be small enough to broadcast."""
    index_bc = items_df.sparkSession.sparkContext.broadcast(
        _build_benchmark_index(items_df.toArrow(), width)
    )
    result_type = f"struct<n_words:long,spans:{SPANS_TYPE},item_ids:array<string>>"
    return make_text_udf(lambda texts: _find_hits(texts, index_bc.value), result_type)(
        col("text")
    )


def _build_benchmark_index(items: pa.Table, width: int) -> dict:
    """Index the tokenized items, with sorted hashes and start positions for each n-gram length."""
    words = TokenizedBatch(items["text"], LOWER_ALPHANUMERIC)
    ngram_lengths = words.per_word(np.minimum(words.counts, width))
    is_valid_start = words.room() >= ngram_lengths
    hash_ngrams = words.window_hashes()
    ngrams_by_length = {}
    for length in np.unique(ngram_lengths).tolist():
        starts = np.flatnonzero(is_valid_start & (ngram_lengths == length))
        hashes = hash_ngrams(length)[starts]
        order = np.argsort(hashes)
        ngrams_by_length[length] = hashes[order], starts[order]
    return {
        "windows": ngrams_by_length,
        "joined": words.joined,
        "offsets": words.offsets,
        "first": words.first,
        "item_ids": items["item_id"].combine_chunks(),
    }


def _find_matching_items(
    index: dict, ngram: bytes, length: int, ngram_hash: np.uint64
) -> list[str]:
    """Return the ids of items containing the n-gram, comparing bytes to rule out hash collisions."""
    hashes, starts = index["windows"][length]
    low, high = (hashes.searchsorted(ngram_hash, side) for side in ("left", "right"))
    joined = index["joined"]
    offsets = index["offsets"]
    match_starts = [
        start for start in starts[low:high] if joined.startswith(ngram, offsets[start])
    ]
    item_indices = np.searchsorted(index["first"], match_starts, "right") - 1
    return index["item_ids"].take(item_indices).to_pylist()


def _find_hits(texts: pa.Array, index: dict) -> pa.StructArray:
    words = TokenizedBatch(texts, LOWER_ALPHANUMERIC)
    remaining_words = words.room()
    text_indices = words.text_numbers()
    hash_ngrams = words.window_hashes()
    hit_mask = np.zeros(len(words), bool)
    ids_by_ngram: dict[bytes, list[str]] = {}
    matches: list[set[bytes]] = [set() for _ in words.texts]
    for length, (benchmark_hashes, _) in index["windows"].items():
        hashes = hash_ngrams(length)
        is_candidate = (
            benchmark_hashes.take(benchmark_hashes.searchsorted(hashes), mode="clip")
            == hashes
        )
        for start in np.flatnonzero(
            is_candidate & (remaining_words >= length)
        ).tolist():
            ngram = words.joined[words.offsets[start] : words.offsets[start + length]]
            if ngram not in ids_by_ngram:
                ids_by_ngram[ngram] = _find_matching_items(
                    index, ngram, length, hashes[start]
                )
            if ids_by_ngram[ngram]:
                hit_mask[start : start + length] = True
                matches[text_indices[start]].add(ngram)
    item_ids = [
        sorted({item for ngram in ngrams for item in ids_by_ngram[ngram]})
        for ngrams in matches
    ]
    return make_struct_array(
        n_words=words.counts,
        spans=words.spans(hit_mask),
        item_ids=pa.array(item_ids, pa.list_(pa.string())),
    )
