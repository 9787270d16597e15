"""Tokenize batches of text into flat word arrays for vectorized processing in Arrow tasks."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, when

WHITESPACE = b" \t\n\x0b\x0c\r"
SPANS_TYPE = "array<struct<start:int,end:int>>"

# A chunk's per-word arrays use roughly 20 times as much memory as its text.
CHUNK_BYTES = 1 << 20

# Must be odd to be invertible modulo 2 ** 64.
_HASH_BASE = 0x9E3779B97F4A7C15


def _build_translation_table(delimiters: bytes, lower: bool) -> bytes:
    """Build a byte table that maps `delimiters` to spaces and optionally lowercases ASCII."""
    table = bytes.maketrans(delimiters, b" " * len(delimiters))
    return table.lower() if lower else table


PRESERVE_CASE = _build_translation_table(WHITESPACE, lower=False)
LOWER_CASE = _build_translation_table(WHITESPACE, lower=True)
LOWER_ALPHANUMERIC = _build_translation_table(
    bytes(b for b in range(128) if not chr(b).isalnum()), lower=True
)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def pieces(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Split a batch into slices of whole texts, each at most `chunk_bytes` plus one text."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = np.flatnonzero(np.diff(starts // chunk_bytes)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def make_text_udf(
    kernel: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that runs `kernel` in chunks. Its first column must be the text."""

    def apply(*columns: pa.Array) -> pa.Array:
        results = [
            kernel(*(column[chunk] for column in columns))
            for chunk in pieces(columns[0])
        ]
        return pa.concat_arrays(results)

    return arrow_udf(apply, result_type)


def make_struct_array(**columns: pa.Array | np.ndarray) -> pa.StructArray:
    """Combine the named columns into a struct array."""
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


class TokenizedBatch:
    """The words of a batch of texts, indexed from 0 across the batch. Null texts have no words.

    `joined` holds every word followed by a space, and word i starts at `offsets[i]`. Text t has
    `counts[t]` words, starting at word index `first[t]`.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, translation_table: bytes
    ) -> None:
        self.texts = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        data = np.frombuffer(
            b" ".join([b"", *self.texts, b""]).translate(translation_table), np.uint8
        )
        in_word = data != ord(" ")
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        self._starts = boundaries[::2]
        self._text_starts = lengths_to_offsets([len(text) + 1 for text in self.texts])
        self.joined = data[1:][in_word[1:] | in_word[:-1]].tobytes()
        self.offsets = lengths_to_offsets(boundaries[1::2] - self._starts + 1)
        self.first = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self._starts)

    def per_word(self, text_values: np.ndarray) -> np.ndarray:
        """Repeat each text's value for every word in that text."""
        return np.repeat(text_values, self.counts)

    def text_numbers(self) -> np.ndarray:
        """Return the text index of each word."""
        return self.per_word(np.arange(len(self.texts)))

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values by text, returning floats."""
        return np.bincount(self.text_numbers(), values, len(self.texts)).astype(
            np.float64
        )

    def room(self) -> np.ndarray:
        """Return the number of words from each word to the end of its text, inclusive."""
        return self.per_word(self.first[1:]) - np.arange(len(self))

    def array(self) -> pa.LargeBinaryArray:
        """Return the words as an Arrow array, each with its trailing space."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.joined)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def window_hashes(self) -> Callable[[int], np.ndarray]:
        """Return a function that maps a width to the 64-bit rolling hash starting at each word.

        Hashes are invalid where `room` is less than the window width.
        """
        encoded = self.array().dictionary_encode()
        hashes = map(
            xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(zero_copy_only=False)
        )
        terms = np.fromiter(hashes, np.uint64)[encoded.indices.to_numpy()]
        terms *= np.cumprod(np.full(len(self), _HASH_BASE, np.uint64))
        prefix_sums = np.cumsum(terms)
        inverse_powers = np.cumprod(
            np.full(len(self), pow(_HASH_BASE, -1, 1 << 64), np.uint64)
        )

        def hash_windows(width: int) -> np.ndarray:
            end_sums = prefix_sums.take(
                np.arange(width - 1, len(self) + width - 1), mode="clip"
            )
            rolling_hashes = (end_sums - prefix_sums + terms) * inverse_powers
            return rolling_hashes ^ (rolling_hashes >> np.uint64(32))

        return hash_windows

    def cover(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the words that fall in any of the given index ranges."""
        size = len(self) + 1
        deltas = np.bincount(starts.clip(0), minlength=size) - np.bincount(
            ends, minlength=size
        )
        return np.cumsum(deltas[:-1]) > 0

    def spans(self, mask: np.ndarray) -> pa.ListArray:
        """Return each text's maximal spans of words selected by `mask`, indexed within the text."""
        continues_span = np.concatenate([[False], mask[:-1] & mask[1:], [False]])
        continues_span[self.first] = False
        starts = np.flatnonzero(mask & ~continues_span[: len(self)])
        ends = np.flatnonzero(mask & ~continues_span[1 : len(self) + 1]) + 1
        offsets = np.searchsorted(starts, self.first).astype(np.int32)
        base_indices = np.repeat(self.first[:-1], np.diff(offsets))
        start = (starts - base_indices).astype(np.int32)
        end = (ends - base_indices).astype(np.int32)
        return pa.ListArray.from_arrays(
            offsets, make_struct_array(start=start, end=end)
        )

    def without(self, spans: pa.ListArray) -> pa.StringArray:
        """Return the texts without the words in the sorted `spans` or their trailing delimiters."""
        results = []
        for text_index, (text, text_spans) in enumerate(
            zip(self.texts, spans.to_pylist(), strict=True)
        ):
            starts = self._starts[self.first[text_index] : self.first[text_index + 1]]
            starts = np.append(starts - self._text_starts[text_index], len(text))
            boundaries = [
                0,
                *(
                    starts[word_index]
                    for span in text_spans
                    for word_index in span.values()
                ),
                len(text),
            ]
            results.append(
                b"".join(
                    text[a:b]
                    for a, b in zip(boundaries[::2], boundaries[1::2], strict=True)
                )
            )
        return pa.array(results, pa.binary()).view(pa.string())


def cut_words(text: Column, spans: Column, translation_table: bytes) -> Column:
    """Remove word-index spans, returning a struct of sorted, merged `spans` and the new `text`.

    Texts without spans are not sent to the Python worker, and their `text` field is null.
    """

    def remove_spans(texts: pa.Array, ranges: pa.ListArray) -> pa.StructArray:
        batch = TokenizedBatch(texts, translation_table)
        base_indices = batch.first[pc.list_parent_indices(ranges).to_numpy()]
        starts, ends = (
            base_indices + bound.to_numpy() for bound in ranges.flatten().flatten()
        )
        merged = batch.spans(batch.cover(starts, ends))
        return make_struct_array(
            spans=merged, text=pc.if_else(texts.is_valid(), batch.without(merged), None)
        )

    remove_spans_udf = make_text_udf(
        remove_spans, f"struct<spans:{SPANS_TYPE},text:string>"
    )
    return remove_spans_udf(when(F.size(spans) > 0, text), spans)
