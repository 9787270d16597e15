"""String and array column expressions shared by several operators."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    split,
    struct,
    transform,
    translate,
    when,
    zip_with,
)

from envpromote.functions.columns import bind_once

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_words(text: Column | str) -> Column:
    """Split the text into words on ASCII whitespace. Null yields an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def sum_span_lengths(spans: Column | str) -> Column:
    """Sum the span lengths in an array of (`start`, `end`) structs."""
    return total(transform(spans, lambda span: span["end"] - span["start"]))


def prefix_sums(numbers: Column) -> Column:
    """Compute the inclusive prefix sums of an integer array with an O(n log n) Hillis-Steele scan."""

    def add_shifted(sums: Column, exponent: Column) -> Column:
        shift = F.pow(lit(2), exponent).cast("int")
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - shift), lit(0)))

    def scan(values: Column) -> Column:
        exponents = sequence(lit(0), log2(greatest(size(values), lit(1))).cast("int"))
        return aggregate(exponents, values, add_shifted)

    return bind_once(numbers.cast("array<int>"), scan)


def find_matches(text: Column, pattern: Column, group: int = 0) -> Column:
    """Return all leftmost, non-overlapping matches as (`start`, `end`, `value`, `match_start`) structs.

    Offsets are zero-based and measured in code points. `start` and the exclusive `end` refer to
    `group`, which must be a suffix of the match; the full match begins at `match_start`. The
    pattern must not match the empty string.
    """

    def to_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        segment_lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        captures = zip_with(
            matches,
            regexp_extract_all(text, pattern, group) if group else matches,
            lambda match, value: struct(match.alias("match"), value.alias("value")),
        )
        spans = zip_with(
            captures,
            prefix_sums(segment_lengths),
            lambda capture, end: struct(
                (end - length(capture["value"])).alias("start"),
                end.alias("end"),
                capture["value"].alias("value"),
                (end - length(capture["match"])).alias("match_start"),
            ),
        )
        return when(size(matches) > 0, spans).otherwise(array())

    return bind_once(regexp_extract_all(text, pattern, 0), to_spans)
