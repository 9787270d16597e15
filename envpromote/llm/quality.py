"""Quality filtering based on cross-document line frequency.

Boilerplate (menus, footers, notices) consists of lines shared by many documents of the same host.
Lines are normalised and hashed, their document frequency is computed per host, and lines above the
thresholds are removed. A document is rejected if it loses too many words, or is short or repetitive.

Null and empty texts have no words and are rejected. Documents with a null host are grouped as one
host. Rows with identical text count as one document, so exact duplicates are left to deduplication;
each row gets its own verdict, regardless of its id. Long texts are evaluated without truncation.
Other columns are ignored.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_set,
    count_distinct,
    inline,
    least,
    lit,
    lower,
    regexp_replace,
    sequence,
    size,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from envpromote.common.parallel import run_concurrently
from envpromote.common.scratch import materialize
from envpromote.common.skew import join_skewed
from envpromote.functions.columns import bind_once
from envpromote.llm.corpus import KEY_COLUMNS, Corpus
from envpromote.llm.expressions import WORD_PATTERN, null_to_empty, total
from envpromote.llm.words import (
    PRESERVE_CASE,
    WHITESPACE,
    TokenizedBatch,
    make_struct_array,
    make_text_udf,
)

SYMBOL_CHARS = b"#*$%&|<>"
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for boilerplate detection and document rejection.

    A line is removed if it occurs in at least `min_line_documents` documents of its host, and that
    count exceeds either `max_line_share` of the host's documents or `max_line_documents`.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_line_documents: int = 5
    max_line_share: float = 0.01
    max_line_documents: int = 1000
    max_removed_percent: int = 50


def evaluate_quality(
    docs: DataFrame,
    host_column: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return `doc_id`, the `METRIC_COLUMNS` and the quality rule results for each input row.

    `n_dup_lines` counts non-blank lines that duplicate an earlier line, and `n_repeat_words` counts
    words in trigrams that occur more than once in the text. `base_failed` flags short or
    repetitive texts, `removed_lines` lists the zero-based indices of boilerplate lines,
    `n_removed_words` counts their words, and `kept` is true if the document passes all rules.
    """
    return _evaluate_rules(Corpus(docs, host_column), limits).drop("digest")


def apply_quality_rules(
    docs: DataFrame,
    host_column: str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the passing documents with boilerplate lines removed, preserving the input columns."""
    corpus = Corpus(docs, host_column)
    passed = (
        _evaluate_rules(corpus, limits)
        .filter("kept")
        .select(*KEY_COLUMNS, "removed_lines")
        .distinct()
    )

    def remove_boilerplate(lines: Column) -> Column:
        kept_indices = array_except(sequence(lit(0), size(lines) - 1), "removed_lines")
        return array_join(transform(kept_indices, lambda index: lines[index]), "\n")

    cleaned_text = when(
        size("removed_lines") > 0, bind_once(split("text", "\n"), remove_boilerplate)
    )
    return corpus.documents(corpus.join(passed, "inner"), cleaned_text)


def _evaluate_rules(corpus: Corpus, limits: QualityThresholds) -> DataFrame:
    profiles = materialize(_profile_documents(corpus))
    lines = profiles.select(*KEY_COLUMNS, "host", "content", inline("lines"))
    boilerplate = _find_boilerplate_lines(profiles, lines, limits)
    removed_per_doc = (
        join_skewed(
            lines.drop("host", "content"),
            boilerplate,
            ["line"],
            KEY_COLUMNS,
            "left_semi",
        )
        .groupBy(struct(*KEY_COLUMNS).alias("key"))
        .agg(array_sort(collect_set(struct("line_no", "n_words"))).alias("removed"))
    )
    n_words = col("n_words")
    removed_lines = coalesce("removed", array())
    is_repetitive = 100 * col("n_repeat_words") > limits.max_repeat_percent * n_words
    base_failed = (n_words < limits.min_words) | is_repetitive
    exceeds_removal_limit = (
        100 * total(removed_lines["n_words"]) > limits.max_removed_percent * n_words
    )
    return (
        profiles.withColumn("key", struct(*KEY_COLUMNS))
        .join(removed_per_doc, "key", "left")
        .select(
            *KEY_COLUMNS,
            *METRIC_COLUMNS,
            base_failed.alias("base_failed"),
            (~base_failed & ~exceeds_removal_limit).alias("kept"),
            removed_lines["line_no"].alias("removed_lines"),
            total(removed_lines["n_words"]).alias("n_removed_words"),
        )
    )


def _profile_documents(corpus: Corpus) -> DataFrame:
    """Compute all metrics and hashes needed by the rules in a single pass over the texts."""
    text = null_to_empty("text")
    metrics_udf = make_text_udf(
        _compute_word_metrics,
        "struct<n_words:long,word_chars:long,n_symbols:long,n_repeat_words:long>",
    )
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    n_dup_lines = bind_once(
        non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
    )
    profiles = corpus.rows.select(
        *KEY_COLUMNS,
        xxhash64("source").alias("host"),
        xxhash64(text).alias("content"),
        _hash_lines(text, col("source")).alias("lines"),
        n_dup_lines.cast("long").alias("n_dup_lines"),
        metrics_udf(col("text")).alias("measures"),
    )
    return profiles.select("*", "measures.*").drop("measures")


def _hash_lines(text: Column, host: Column) -> Column:
    """Hash each non-blank line with its host, after normalising case, numbers and whitespace."""
    normalised = regexp_replace(
        lower(text), r"[\t\x0B\f\r][ \t\x0B\f\r]*| [ \t\x0B\f\r]+", " "
    )
    lines = split(regexp_replace(normalised, "[0-9]+", "0"), "\n")

    def build_line_struct(line: Column, line_no: Column) -> Column:
        line = trim(line)
        fields = struct(
            line_no.alias("line_no"),
            xxhash64(host, line).alias("line"),
            size(split(line, " ")).alias("n_words"),
        )
        return when(line != "", fields)

    return array_compact(transform(lines, build_line_struct))


def _find_boilerplate_lines(
    profiles: DataFrame, lines: DataFrame, limits: QualityThresholds
) -> DataFrame:
    doc_count = count_distinct("content")
    line_counts = lines.groupBy("host", "line").agg(doc_count.alias("holders"))
    line_counts, host_counts = run_concurrently(
        profiles.sparkSession,
        lambda: materialize(
            line_counts.filter(col("holders") >= limits.min_line_documents)
        ),
        lambda: materialize(profiles.groupBy("host").agg(doc_count.alias("documents"))),
    )
    threshold = least(
        col("documents") * limits.max_line_share, lit(limits.max_line_documents)
    )
    candidates = join_skewed(line_counts, host_counts, ["host"], ["line"], "inner")
    return materialize(candidates.filter(col("holders") > threshold).select("line"))


def _compute_word_metrics(texts: pa.Array) -> pa.StructArray:
    words = TokenizedBatch(texts, PRESERVE_CASE)

    def count_bytes_excluding(excluded: bytes) -> np.ndarray:
        return np.array(
            [len(text.translate(None, excluded)) for text in words.texts], np.int64
        )

    return make_struct_array(
        n_words=words.counts,
        word_chars=count_bytes_excluding(WHITESPACE + _UTF8_CONTINUATIONS),
        n_symbols=count_bytes_excluding(b"") - count_bytes_excluding(SYMBOL_CHARS),
        n_repeat_words=words.sum_per_text(_mark_repeated_ngrams(words, 3)).astype(
            np.int64
        ),
    )


def _mark_repeated_ngrams(words: TokenizedBatch, ngram_size: int) -> np.ndarray:
    """Flag words in n-grams that repeat within the same text. N-gram ids are exact, not hashed."""
    word_ids = words.array().dictionary_encode().indices.to_numpy()
    starts = np.flatnonzero(words.room() >= ngram_size)
    ngram_ids = words.text_numbers()[starts]
    for offset in range(ngram_size):
        prefix_keys = pa.array(ngram_ids * len(words) + word_ids[starts + offset])
        ngram_ids = prefix_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    return words.cover(repeated_starts, repeated_starts + ngram_size)
