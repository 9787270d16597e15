"""Substring deduplication using fixed-size anchor blocks.

A word is removed if it lies in a window of `min_words` words that also occurs in a document with a
smaller id. Every document is split into blocks of half that length, so each such window contains
one full block of the earlier document, called its anchor.

1. Documents are partitioned into shards of a few megabytes. Each shard sends its blocks to a
   hash-partitioned index and probes the index with all its rolling windows of block length. Values
   are deduplicated per shard, so even a passage shared by a third of the corpus causes no skew.
2. For each hit, the index returns only the earliest matching block rather than all matches.
3. Each shard extends its hits. Hits on consecutive blocks of one text are merged into a duplicate
   span. Span boundaries and isolated hits are extended word by word: each full window around the
   hit is compared with the windows around the anchors of all earlier documents.

Windows are compared by two 64-bit hashes. Nothing is broadcast, and no document pairs are generated.

Null, empty and short texts are left unchanged. Rows with a null id are neither modified nor matched
against. Rows with equal ids are not deduplicated against each other, and repeats within a single
text are kept. A long text is searched in full by a single task. Other columns are ignored.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, octet_length, pmod, struct

from envpromote.common.scratch import materialize
from envpromote.common.session import default_settings
from envpromote.common.skew import join_skewed
from envpromote.llm.corpus import KEY_COLUMNS, Corpus, get_shuffle_partitions
from envpromote.llm.words import PRESERVE_CASE, TokenizedBatch, cut_words

SHARD_BYTES = 3 << 20

# Input text size per index partition: roughly 100,000 blocks and 2.5 million probes.
TEXT_BYTES_PER_BUCKET = 16 << 20

# `place` is a hash of the text plus the block's index, so consecutive blocks differ by one.
_BLOCK_DTYPE = np.dtype([("hash", "<u8"), ("doc_id", "<i8"), ("place", "<i8")])
_PROBE_DTYPE = np.dtype("<u4")

# The probes are as large as the corpus, so delete their shuffle files as soon as a step is written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def deduplicate_substrings(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Remove passages that also occur in earlier documents, preserving the input columns.

    The added `removed_spans` column lists the maximal removed spans as `start` and exclusive `end`
    word offsets into the original text. Matching runs on the input, not on the deduplicated text.
    """
    corpus = Corpus(docs)
    with default_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        duplicates = materialize(
            _collect_duplicate_spans(
                materialize(_find_extended_matches(corpus, min_words))
            )
        )
    deduplicated = cut_words(col("text"), col("spans"), PRESERVE_CASE)
    rows = corpus.join(duplicates).withColumn("cut", deduplicated)
    rows = rows.withColumn("removed_spans", col("cut.spans"))
    return corpus.documents(rows, col("cut.text"), "removed_spans")


def _find_extended_matches(corpus: Corpus, min_words: int) -> DataFrame:
    """Return spans confirmed by consecutive hits (`head` is null) and candidate windows to compare."""
    texts = corpus.rows.filter(col("doc_id").isNotNull()).select(*KEY_COLUMNS, "text")
    text_bytes = texts.select(F.sum(octet_length("text"))).first()[0] or 0
    n_shards = max(ceil(text_bytes / SHARD_BYTES), get_shuffle_partitions(texts))
    n_buckets = max(
        ceil(text_bytes / TEXT_BYTES_PER_BUCKET), get_shuffle_partitions(texts)
    )
    search = _AnchorSearch(min_words, n_buckets)

    def assign_shards() -> DataFrame:
        return texts.withColumn("shard", pmod("digest", lit(n_shards)))

    index_entries = (
        assign_shards()
        .groupBy("shard")
        .applyInArrow(lambda rows: search.send(rows), search.CELLS)
    )
    anchors = index_entries.groupBy("bucket").applyInArrow(
        lambda rows: search.answer(rows), search.ANCHORS
    )
    cogrouped = assign_shards().groupBy("shard").cogroup(anchors.groupBy("shard"))
    return cogrouped.applyInArrow(
        lambda rows, anchor_rows: search.extend(rows, anchor_rows), search.EXTENSIONS
    )


def _collect_duplicate_spans(extensions: DataFrame) -> DataFrame:
    """Collect the duplicate `spans` of each document that has any. Spans may overlap."""
    windows = extensions.filter(col("head").isNotNull())
    shared_windows = (
        windows.groupBy("head", "tail")
        .agg(F.min("doc_id").alias("earliest"), F.max("doc_id").alias("latest"))
        .filter(col("earliest") < col("latest"))
        .drop("latest")
    )
    matched_windows = join_skewed(
        windows.filter("around_hit"),
        materialize(shared_windows),
        ["head", "tail"],
        KEY_COLUMNS,
        "inner",
    )
    return (
        matched_windows.filter(col("earliest") < col("doc_id"))
        .drop("earliest")
        .unionByName(extensions.filter(col("head").isNull()))
        .groupBy(*KEY_COLUMNS)
        .agg(collect_set(struct("start", "end")).alias("spans"))
    )


@dataclass(frozen=True)
class _AnchorSearch:
    """The three executor-side steps of the anchor search.

    The index keys each block by its slot: the bucket id plus 32 more bits of the block's hash.
    Slot collisions only cause unnecessary window comparisons.
    """

    window: int
    n_buckets: int

    CELLS = "bucket long, shard long, blocks binary, probes binary"
    ANCHORS = "shard long, blocks binary"
    EXTENSIONS = "doc_id long, digest long, start int, end int, head long, tail long, around_hit boolean"

    @property
    def block(self) -> int:
        return (self.window + 1) // 2

    def send(self, shard: pa.Table) -> pa.Table:
        """Emit a shard's earliest block per slot, and the slots of all its other windows as probes."""
        words, hashes, positions, is_eligible = self._read(shard)
        slots = self._slots(hashes)
        starts = np.flatnonzero(is_eligible & (positions % self.block == 0))
        text_idx = words.text_numbers()[starts]
        blocks = np.empty(len(starts), _BLOCK_DTYPE)
        blocks["hash"], blocks["doc_id"] = (
            hashes[starts],
            shard["doc_id"].to_numpy()[text_idx],
        )
        blocks["place"] = (
            shard["digest"].to_numpy()[text_idx] + positions[starts] // self.block
        )
        earliest = _find_first_block_per_slot(slots[starts], blocks)
        is_eligible[starts[earliest]] = False
        indexed_slots = slots[starts[earliest]]
        probes = _sorted_unique(slots[is_eligible])
        buckets = np.union1d(
            _sorted_unique(indexed_slots >> 32), _sorted_unique(probes >> 32)
        )
        return pa.table(
            {
                "bucket": buckets,
                "shard": pa.repeat(shard["shard"][0], len(buckets)),
                "blocks": _pack(blocks[earliest], indexed_slots >> 32, buckets),
                "probes": _pack(probes.astype(_PROBE_DTYPE), probes >> 32, buckets),
            }
        )

    def answer(self, bucket: pa.Table) -> pa.Table:
        """Emit the earliest block of each matched slot to every shard that contains the slot."""
        blocks, block_shards = _unpack(bucket, "blocks", _BLOCK_DTYPE)
        probes, probe_shards = _unpack(bucket, "probes", _PROBE_DTYPE)
        slots = blocks["hash"].astype(_PROBE_DTYPE)
        earliest = _find_first_block_per_slot(slots, blocks)
        slot_idx = _lookup_indices(np.concatenate([slots, probes]), slots[earliest])
        shards = np.concatenate([block_shards, probe_shards])[slot_idx >= 0]
        slot_idx = slot_idx[slot_idx >= 0]
        hits = np.flatnonzero(np.bincount(slot_idx)[slot_idx] > 1)
        hits = hits[np.argsort(shards[hits])]
        target_shards = _sorted_unique(shards[hits])
        anchors = _pack(blocks[earliest[slot_idx[hits]]], shards[hits], target_shards)
        return pa.table({"shard": target_shards, "blocks": anchors})

    def extend(self, shard: pa.Table, anchor_rows: pa.Table) -> pa.Table:
        """Merge a shard's hits into duplicate spans, and emit candidate windows around hits and anchors."""
        block_size, window_size = self.block, self.window
        words, hashes, positions, is_eligible = self._read(shard)
        anchors, _ = _unpack(anchor_rows, "blocks", _BLOCK_DTYPE)
        anchor_idx = _lookup_indices(self._slots(hashes), self._slots(anchors["hash"]))
        matches = np.flatnonzero(is_eligible & (anchor_idx >= 0))
        text_idx = words.text_numbers()
        hits = matches[
            anchors["doc_id"][anchor_idx[matches]]
            < shard["doc_id"].to_numpy()[text_idx[matches]]
        ]

        verified_hits = hits[anchors["hash"][anchor_idx[hits]] == hashes[hits]]
        pairs = verified_hits[np.isin(verified_hits + block_size, verified_hits)]
        is_consecutive = (
            anchors["place"][anchor_idx[pairs]] + 1
            == anchors["place"][anchor_idx[pairs + block_size]]
        )
        pairs = pairs[
            is_consecutive & (text_idx[pairs] == text_idx[pairs + block_size])
        ]
        n_windows = np.where(
            np.isin(pairs + block_size, pairs),
            block_size,
            2 * block_size - window_size + 1,
        )
        is_confirmed = words.cover(pairs, pairs + n_windows)
        duplicate_spans = words.spans(words.cover(pairs, pairs + 2 * block_size))

        local_anchors = matches[positions[matches] % block_size == 0]
        around_hit = words.cover(hits - block_size + 1, hits + 1)
        around_anchor = words.cover(local_anchors - block_size + 1, local_anchors + 1)
        starts = np.flatnonzero(
            (around_hit | around_anchor) & ~is_confirmed & (words.room() >= window_size)
        )
        candidates = {
            **{name: shard[name].take(text_idx[starts]) for name in KEY_COLUMNS},
            "start": positions[starts],
            "end": positions[starts] + window_size,
            "head": hashes[starts].view(np.int64),
            "tail": hashes[starts + window_size - block_size].view(np.int64),
            "around_hit": around_hit[starts],
        }
        confirmed = {
            name: shard[name].take(pc.list_parent_indices(duplicate_spans))
            for name in KEY_COLUMNS
        }
        confirmed |= {
            bound: duplicate_spans.flatten().field(bound) for bound in ("start", "end")
        }
        tables = [pa.table(candidates), pa.table(confirmed)]
        return pa.concat_tables(tables, promote_options="default")

    def _read(
        self, shard: pa.Table
    ) -> tuple[TokenizedBatch, np.ndarray, np.ndarray, np.ndarray]:
        """Tokenize a shard and return its words along with three per-word arrays.

        The arrays hold the hash of the block starting at each word, the word's position in its
        text, and whether a full block fits there in a text that is at least one window long.
        """
        words = TokenizedBatch(shard["text"], PRESERVE_CASE)
        remaining = words.room()
        lengths = words.per_word(words.counts)
        is_eligible = (remaining >= self.block) & (lengths >= self.window)
        return (
            words,
            words.window_hashes()(self.block),
            (lengths - remaining).astype(np.int32),
            is_eligible,
        )

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % np.uint64(self.n_buckets << 32)).view(np.int64)


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[np.diff(sorted_values, prepend=-1) != 0]


def _find_first_block_per_slot(slots: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Return the index of the block with the smallest document id in each slot, ordered by slot."""
    order = np.lexsort((blocks["place"], blocks["doc_id"], slots))
    return order[np.diff(slots[order].astype(np.int64), prepend=-1) != 0]


def _lookup_indices(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each value in `value_set`, or -1 if it is absent."""
    return pc.index_in(values, pa.array(value_set)).fill_null(-1).to_numpy()


def _pack(
    values: np.ndarray, group_ids: np.ndarray, output_groups: np.ndarray
) -> pa.BinaryArray:
    """Pack values into one binary row per output group; one row per value would be far larger."""
    offsets = (
        np.append(np.searchsorted(group_ids, output_groups), len(values))
        * values.itemsize
    )
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(output_groups), buffers)


def _unpack(
    table: pa.Table, column: str, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary column into its values and the shard id of each value."""
    counts = pc.binary_length(table[column]).to_numpy() // dtype.itemsize
    values = np.frombuffer(b"".join(table[column].to_pylist()), dtype)
    return values, np.repeat(table["shard"].to_numpy(), counts)
