"""Document scoring with a GRU language model trained on the corpus.

Each text is tokenized into words, with ASCII letters lowercased, and an end-of-sequence (EOS) token.

1. Spark counts every training token. The most frequent words form the network's vocabulary. All
   others map to `RARE_TOKEN_ID`, whose probability is split among them by add-one smoothed counts.
2. Each text is encoded once, using a size-bounded broadcast table of frequent words. Long-tail
   words get their counts from a join, which excludes the frequent words to avoid hot keys.
3. Each training text is used once, in one of several passes. In each pass, every task trains a copy
   of the network on its partition, and Spark averages the copies, weighted by token count.
4. Each text is scored from its first token to EOS, with the hidden state carried throughout.

A null or empty text is a single EOS token. Every row is counted and scored independently, regardless
of its id and length. Without training data, all words are unknown. Other columns are ignored. The
counts are exact; the trained weights also depend on how Spark partitions the input.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import log, log10

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from envpromote.common.scratch import materialize, materialize_measured
from envpromote.llm.corpus import as_build_side, ensure_parallelism
from envpromote.llm.gru import EOS_ID, Network, Trainer
from envpromote.llm.words import LOWER_CASE, TokenizedBatch, pieces

RARE_TOKEN_ID = 1

# Maximum number of words in the broadcast table. Short words and long words each take at most
# 12 MB in total.
MAX_FREQUENT_WORDS = 1 << 18
SHORT_WORD_BYTES = 48

_CHUNK_BYTES = 4 << 20
_AVERAGING_PARTITIONS = 32


@dataclass(frozen=True)
class ModelSettings:
    """Network size and training hyperparameters. The vocabulary size, `symbols`, is at most 65,536."""

    symbols: int = 4096
    classes: int = 32
    hidden: int = 16
    window: int = 16
    passes: int = 4
    rate: float = 0.03
    seed: int = 0
    frequent_words: int = MAX_FREQUENT_WORDS


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    settings: ModelSettings = ModelSettings(),
) -> DataFrame:
    """Train on the rows where `held_out` is not true, then score all rows.

    The result has `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens`, and two log10 probabilities of the whole text: `base_score` from a unigram
    model with add-one smoothing, and `score` from the network.
    """
    texts_df = ensure_parallelism(docs).select(
        col("doc_id").cast("long"),
        coalesce(lit(held_out).cast("boolean"), lit(False)).alias("held_out"),
        col("text").cast("string"),
    )
    batch_counts_df = (
        texts_df.filter("not held_out")
        .select("text")
        .mapInArrow(_count_tokens, "token binary, n long")
    )
    counts_df, (n_tokens, n_distinct, n_texts) = materialize_measured(
        batch_counts_df.groupBy("token").agg(F.sum("n").alias("n")),
        struct(F.sum("n"), count("*"), F.sum(when(F.length("token") == 0, col("n")))),
    )
    n_tokens, n_texts = n_tokens or 0, n_texts or 0
    frequent_words = _get_frequent_words(counts_df, n_tokens, settings.frequent_words)

    # Sum of the add-one smoothed counts, plus one shared by all unknown words.
    total_mass = n_tokens + n_distinct + 1
    word_counts = frequent_words["n"].to_numpy()[: settings.symbols - 2] + 1
    rare_mass = max(total_mass - (n_texts + 1) - int(word_counts.sum()), 1)
    vocab_counts = np.concatenate([[n_texts + 1, rare_mass], word_counts])
    network = Network.untrained(
        vocab_counts, settings.classes, settings.hidden, settings.seed
    )

    encoded_df = materialize(_encode(texts_df, frequent_words, len(word_counts)))
    for pass_index in range(settings.passes):
        in_pass = ~col("held_out") & (col("row") % settings.passes == pass_index)
        learning_rate = settings.rate * (1 - pass_index / settings.passes)
        network = _train_epoch(
            encoded_df.filter(in_pass), network, settings.window, learning_rate
        )

    scored_df = _read(encoded_df, network).join(
        _aggregate_tail_counts(encoded_df, counts_df), "row", "left"
    )
    length = col("n_tokens")
    tail_log = coalesce("tail_log", lit(0.0))
    n_known = col("n_frequent") + coalesce("n_tail", lit(0)) + int(n_texts > 0)
    unigram_log_prob = (
        col("frequent_log") + tail_log + log10(n_texts + 1) - length * log10(total_mass)
    )
    rare_log_prob = col("rare_log") + tail_log - col("n_rare") * log10(rare_mass)
    return scored_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        n_known.alias("n_known"),
        lit(n_tokens).cast("long").alias("train_tokens"),
        unigram_log_prob.alias("base_score"),
        (col("symbol_ln") / log(10) + rare_log_prob).alias("score"),
    )


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the token counts of each batch. EOS is represented by the empty token."""
    for batch in batches:
        texts = batch["text"]
        tokens = [
            TokenizedBatch(texts[chunk], LOWER_CASE).array() for chunk in pieces(texts)
        ]
        tokens.append(pa.repeat(pa.scalar(b"", pa.large_binary()), len(texts)))
        unique_tokens, counts = pa.chunked_array(tokens).value_counts().flatten()
        yield pa.record_batch({"token": unique_tokens.cast(pa.binary()), "n": counts})


def _get_frequent_words(counts_df: DataFrame, n_tokens: int, limit: int) -> pa.Table:
    """Return the `limit` most frequent words, prefiltered to bound the total data that tasks send.

    A long word, such as a URL in every footer, needs a relative frequency proportional to its
    length. The frequencies sum to at most one, which bounds the total bytes of all long words.
    """
    token_bytes = F.length("token")
    frequency = col("n") / max(n_tokens, 1)
    threshold = when(token_bytes <= SHORT_WORD_BYTES, 1 / 64).otherwise(
        token_bytes / SHORT_WORD_BYTES
    )
    candidates_df = counts_df.filter(
        (token_bytes > 0) & (frequency * limit >= threshold)
    )
    return (
        candidates_df.orderBy(desc("n"), "token")
        .limit(limit)
        .toArrow()
        .combine_chunks()
    )


def _encode(
    texts_df: DataFrame, frequent_words: pa.Table, n_vocab_words: int
) -> DataFrame:
    """Encode each text as token ids (`symbols`), long-tail words (`tail`) and sums over its other words.

    `row` is a unique row id that is stable only once the result is materialized.
    """
    frequent_words_bc = texts_df.sparkSession.sparkContext.broadcast(frequent_words)

    def encode_chunk(rows: pa.RecordBatch) -> pa.RecordBatch:
        lookup_table = frequent_words_bc.value
        words = TokenizedBatch(rows["text"], LOWER_CASE)
        lookup_indices = pc.index_in(
            words.array(), lookup_table["token"].cast(pa.large_binary())
        )
        ranks = lookup_indices.fill_null(len(lookup_table)).to_numpy()
        log_counts = np.log10(np.append(lookup_table["n"].to_numpy(), 0) + 1)[ranks]
        is_rare = ranks >= n_vocab_words
        tail_indices = np.flatnonzero(ranks == len(lookup_table))
        token_ids = np.insert(
            np.where(is_rare, RARE_TOKEN_ID, ranks + 2).astype("<u2"),
            words.first[1:],
            EOS_ID,
        )
        ends = np.cumsum(words.counts + 1)[:-1]
        tail_words = pa.ListArray.from_arrays(
            np.searchsorted(tail_indices, words.first),
            words.array().take(tail_indices).cast(pa.binary()),
        )
        columns = {
            "n_tokens": words.counts + 1,
            "n_frequent": words.counts - tail_words.value_lengths().to_numpy(),
            "n_rare": words.sum_per_text(is_rare).astype(np.int64),
            "frequent_log": words.sum_per_text(log_counts),
            "rare_log": words.sum_per_text(log_counts * is_rare),
            "symbols": pa.array(
                [sequence.tobytes() for sequence in np.split(token_ids, ends)]
            ),
            "tail": tail_words,
        }
        return pa.record_batch(
            {"doc_id": rows["doc_id"], "held_out": rows["held_out"], **columns}
        )

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                encode_chunk(batch[chunk])
                for chunk in pieces(batch["text"], _CHUNK_BYTES)
            )

    schema = (
        "doc_id long, held_out boolean, n_tokens long, n_frequent long, n_rare long,"
        " frequent_log double, rare_log double, symbols binary, tail array<binary>"
    )
    return texts_df.mapInArrow(encode_partition, schema).withColumn(
        "row", monotonically_increasing_id()
    )


def _unpack_symbols(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch["symbols"].to_pylist()), "<u2")


def _train_epoch(
    encoded_df: DataFrame, network: Network, window: int, learning_rate: float
) -> Network:
    """Train a copy of the network per partition and average the parameters, weighted by token count."""
    bounds = network.bounds
    hidden_size = network.hidden
    initial_params = network.values

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(
            Network(bounds, hidden_size, initial_params.copy()), window, learning_rate
        )
        n_tokens = 0
        for token_ids in map(_unpack_symbols, batches):
            trainer.learn(token_ids)
            n_tokens += len(token_ids)
        if n_tokens:
            shards = np.array_split(trainer.network.values, _AVERAGING_PARTITIONS)
            weights = [float(n_tokens)] * len(shards)
            yield pa.record_batch(
                {"slice": range(len(shards)), "seen": weights, "values": shards}
            )

    schema = "slice long, seen double, values array<float>"
    replicas_df = encoded_df.select("symbols").mapInArrow(train_partition, schema)
    vectors = array_to_vector(col("values"))
    weighted_mean = vector_to_array(Summarizer.mean(vectors, col("seen")), "float32")
    shards = (
        replicas_df.groupBy("slice")
        .agg(weighted_mean.alias("values"))
        .toArrow()
        .sort_by("slice")
    )
    averaged_params = pc.list_flatten(shards["values"]).to_numpy()
    return (
        Network(bounds, hidden_size, averaged_params)
        if len(averaged_params)
        else network
    )


def _read(encoded_df: DataFrame, network: Network) -> DataFrame:
    """Score each text, replacing `symbols` with their natural log probability, `symbol_ln`."""
    network_args = network.bounds, network.hidden, network.values

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            log_probs = Network(*network_args).log_likelihoods(
                _unpack_symbols(batch), batch["n_tokens"].to_numpy()
            )
            yield batch.drop_columns("symbols").append_column(
                "symbol_ln", pa.array(log_probs)
            )

    df = encoded_df.drop("tail")
    return df.mapInArrow(
        score_partition, df.drop("symbols").withColumn("symbol_ln", lit(0.0)).schema
    )


def _aggregate_tail_counts(encoded_df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Count each row's long-tail words seen in training and sum their log10 add-one smoothed counts."""
    return (
        encoded_df.select("row", explode("tail").alias("token"))
        .join(as_build_side(counts_df), "token")
        .groupBy("row")
        .agg(count("*").alias("n_tail"), F.sum(F.log10(col("n") + 1)).alias("tail_log"))
    )
