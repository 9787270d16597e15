"""Sampling of data sources to match target mixture weights.

Each source gets a word budget based on its weight and is repeated for as many full epochs as fit
in that budget. To fill the remainder, its documents are ordered by a seeded hash, a cumulative sum
of their sizes is computed over range partitions, and a cutoff is set at the exact word where the
budget ends. The cutoff is one row per source, so the texts themselves are never sorted.

A document's size is its word count; null and empty texts have size zero and are never sampled. Rows
with a null source form their own source, sorted last. Ids are only hashed and may be null. Duplicate
rows each count; at the cutoff they split the remainder evenly, rounded down. Output is deterministic.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import inf

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    sequence,
    split,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from envpromote.common.frames import typed_literal
from envpromote.common.ordered import with_preceding_sum
from envpromote.common.scratch import materialize, materialize_measured
from envpromote.common.skew import join_skewed
from envpromote.llm.corpus import Corpus
from envpromote.llm.expressions import null_to_empty, split_words

_SOURCE_COLUMNS = ("unnamed", "name")


@dataclass(frozen=True)
class Mixture:
    """Sampling weights and limits for a mix of sources.

    `weights` is either a mapping from source to weight, which excludes unlisted sources, or a
    sequence assigned round-robin to the sources in name order. The combined budget is
    `total_share` of all words. Each source is capped at `max_epochs` times its size, and any
    excess is redistributed to the other sources by weight.
    """

    weights: Mapping[str, float] | Sequence[float]
    total_share: float = 1.0
    max_epochs: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not all(
            0 <= value < inf for value in (*weights, self.total_share, self.max_epochs)
        ):
            raise ValueError(
                "weights, total_share and max_epochs must be finite and not negative"
            )
        if not any(weights):
            raise ValueError("at least one of the weights must be positive")


def plan_mix(
    docs: DataFrame, mixture: Mixture, source_column: str = "source"
) -> DataFrame:
    """Return each row's `doc_id` and `size`, its source's `source_size` and `target`, and `taken`.

    `taken` is the number of words the row contributes to the mix, including repeats.
    """
    sizes_df = _compute_document_sizes(Corpus(docs, source_column), mixture)
    plan_df = _with_sample_counts(sizes_df, _compute_cutoffs(sizes_df, mixture))
    sampled_words = col("copies") * col("size") + least("extra_words", "size")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words.alias("taken")
    )


def mix_sources(
    docs: DataFrame, mixture: Mixture, source_column: str = "source"
) -> DataFrame:
    """Return the mixed corpus, with one row per sampled copy of a document and a zero-based `epoch`.

    The document at each source's cutoff is truncated at the cutoff word in its last epoch.
    """
    corpus = Corpus(docs, source_column)
    cutoffs_df = _compute_cutoffs(_compute_document_sizes(corpus, mixture), mixture)
    df = _with_sample_counts(
        _with_sampling_keys(corpus, mixture).filter(col("text").rlike(r"\S")),
        cutoffs_df,
    )
    n_rows = col("copies") + (col("extra_words") > 0).cast("long")
    df = df.withColumn("epoch", explode(when(n_rows > 0, sequence(lit(0), n_rows - 1))))
    first_words = F.slice(
        split("text", r"(?<=\S)(?=\s)"), 1, col("extra_words").cast("int")
    )
    truncated_text = when(col("epoch") == col("copies"), array_join(first_words, ""))
    return corpus.documents(df, truncated_text, "epoch")


def _with_sampling_keys(corpus: Corpus, mixture: Mixture) -> DataFrame:
    """Add source key columns that sort nulls last, and the seeded sampling hash `draw`."""
    return corpus.rows.withColumns(
        {
            "unnamed": col("source").isNull(),
            "name": null_to_empty("source"),
            "draw": xxhash64(lit(mixture.seed), "digest"),
        }
    )


def _compute_document_sizes(corpus: Corpus, mixture: Mixture) -> DataFrame:
    size = F.size(split_words("text")).cast("long").alias("size")
    return materialize(
        _with_sampling_keys(corpus, mixture).select(
            "doc_id", *_SOURCE_COLUMNS, "draw", size
        )
    )


def _with_global_preceding_sum(
    df: DataFrame, name: str, value: Column, order_by: Sequence[str]
) -> DataFrame:
    return with_preceding_sum(
        df.withColumn("all", lit(0)), name, value, ["all"], order_by
    )


def _assign_weights(
    sources: DataFrame, weights: Mapping[str, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight = try_element_at(
            typed_literal(dict(weights), "map<string,double>"), col("name")
        )
        return sources.withColumn("weight", when(~col("unnamed"), weight)).fillna(
            0.0, "weight"
        )
    ranked_df = _with_global_preceding_sum(
        materialize(sources), "rank", lit(1), _SOURCE_COLUMNS
    )
    weight_index = (col("rank") % len(weights)).cast("int")
    return ranked_df.withColumn(
        "weight", get(typed_literal(list(weights), "array<double>"), weight_index)
    )


def _compute_source_targets(sizes_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each source's `target` by water-filling: min(cap, weight * scale) for a shared scale.

    Sources reach their caps in order of cap / weight. Each source gives a candidate scale by
    assuming that only the sources before it are capped; the largest candidate is the correct one.
    """
    sources = sizes_df.groupBy(*_SOURCE_COLUMNS).agg(F.sum("size").alias("source_size"))
    totals = struct(F.sum("source_size"), F.sum("weight"))
    sources, (total_words, total_weight) = materialize_measured(
        _assign_weights(sources, mixture.weights), totals
    )
    cap = col("source_size") * mixture.max_epochs
    weight = col("weight")
    ranked_df = sources.filter(weight > 0).withColumn("limit", cap / weight)
    order_by = ["limit", *_SOURCE_COLUMNS]
    ranked_df = _with_global_preceding_sum(ranked_df, "capped_words", cap, order_by)
    ranked_df = _with_global_preceding_sum(ranked_df, "capped_weight", weight, order_by)
    remaining_words = (total_words or 0) * mixture.total_share - col("capped_words")
    candidate_scales = try_divide(
        remaining_words, (total_weight or 0) - col("capped_weight")
    )
    scale = ranked_df.select(F.max(candidate_scales)).first()[0] or 0.0
    return sources.select(
        *_SOURCE_COLUMNS, "source_size", least(cap, weight * scale).alias("target")
    )


def _compute_cutoffs(sizes_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Compute each source's full `epochs` and the hash and word at which any partial epoch ends."""
    targets_df = _compute_source_targets(sizes_df, mixture).withColumn(
        "budget", F.round("target").cast("long")
    )
    budgets_df = targets_df.withColumn(
        "epochs", expr("budget div greatest(source_size, 1)")
    )
    grouped_by_hash = sizes_df.groupBy(*_SOURCE_COLUMNS, "draw")
    hash_sizes_df = grouped_by_hash.agg(
        F.sum("size").alias("size"), count("*").alias("n")
    )
    cumulative_df = with_preceding_sum(
        hash_sizes_df, "before", col("size"), _SOURCE_COLUMNS, ["draw"]
    )
    joined_df = join_skewed(
        cumulative_df, budgets_df, _SOURCE_COLUMNS, ["draw"], "inner"
    )
    remaining = col("budget") - col("epochs") * col("source_size") - col("before")
    cutoffs_df = joined_df.filter((remaining >= 0) & (remaining < col("size"))).select(
        *_SOURCE_COLUMNS,
        col("draw").alias("cut_draw"),
        floor(remaining / col("n")).alias("cut_words")
    )
    return materialize(budgets_df.join(cutoffs_df, list(_SOURCE_COLUMNS), "left"))


def _with_sample_counts(df: DataFrame, cutoffs_df: DataFrame) -> DataFrame:
    """Add the number of full `copies` and `extra_words` to sample from each row."""
    sampling_hash = col("draw")
    cutoff_hash = col("cut_draw")
    return join_skewed(df, cutoffs_df, _SOURCE_COLUMNS, ["draw"], "inner").withColumns(
        {
            "copies": col("epochs") + when(sampling_hash < cutoff_hash, 1).otherwise(0),
            "extra_words": when(
                sampling_hash == cutoff_hash, col("cut_words")
            ).otherwise(0),
        }
    )
