"""Corpus operators configured with production settings, exposed as functions of (spark, data_dir).

The data directory contains the Parquet tables `documents`, `benchmark`, `pages` and `labels`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    flatten,
    format_string,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from envpromote.common.skew import join_skewed
from envpromote.llm.chat import extract_loss_text, parse_messages
from envpromote.llm.decontamination import find_contamination
from envpromote.llm.expressions import sum_span_lengths, total, split_words
from envpromote.llm.language_model import score_documents
from envpromote.llm.mixing import Mixture, plan_mix
from envpromote.llm.quality import evaluate_quality
from envpromote.llm.simhash import group_near_duplicates
from envpromote.llm.substrings import deduplicate_substrings
from envpromote.llm.surrogates import pseudonymize_pii
from envpromote.llm.urls import (
    UrlListRule,
    filter_urls,
    match_url_list,
    mine_rules,
    extract_url_host,
    extract_url_path,
)

MIXTURE = Mixture(weights=(5, 2, 1), total_share=1.0, max_epochs=3)

URL_LIST = (
    UrlListRule("block", "net"),
    UrlListRule("allow", "example.net", "/en/"),
    UrlListRule("block", "example.com", "/de/"),
    UrlListRule("allow", "org", "/fr/"),
)

# Spark redacts settings with "secret" in their name from its logs.
SURROGATE_KEY_SETTING = "spark.envpromote.surrogates.secret"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def get_surrogate_secret(spark: SparkSession) -> str:
    """Return the session's pseudonymization key. The default is public, so use it only for testing."""
    return spark.conf.get(SURROGATE_KEY_SETTING, "trial")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, its boilerplate line numbers and its quality verdict."""
    verdicts = evaluate_quality(read_table(spark, data_dir, "documents"))
    return verdicts.withColumn("removed_lines", concat_ws(",", "removed_lines"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words that substring deduplication removes from each document, and hash the rest."""
    deduplicated = deduplicate_substrings(
        read_table(spark, data_dir, "documents"), min_words=50
    )
    tokenized = deduplicated.select(
        "doc_id",
        split_words("text").alias("kept"),
        sum_span_lengths("removed_spans").alias("n_removed"),
    )
    return tokenized.select(
        "doc_id",
        (size("kept") + col("n_removed")).alias("n_words"),
        "n_removed",
        sha2(array_join("kept", " "), 256).alias("kept_sha256"),
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark n-grams, and hash the matched item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, width=10).select(
        "doc_id",
        "n_words",
        sum_span_lengths("spans").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using the URL list, falling back to mined rules.

    A page is a training example for rule mining if it matches the list, or else if the last number
    in its path is the id of a labelled document. In the latter case, the example is labelled as
    blocked if that document is toxic or low quality.
    """
    pages = read_table(spark, data_dir, "pages")
    url = col("url")
    should_block = bool_or((col("toxic") == 1) | (col("quality") == 0)).alias("bad")
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(should_block)
    url_parts = pages.select(
        url, extract_url_host(url).alias("host"), extract_url_path(url).alias("path")
    )
    annotated_urls = url_parts.select(
        url,
        match_url_list(col("host"), col("path"), URL_LIST)["verdict"].alias("verdict"),
        regexp_extract("path", r"(?<!\d)(\d++)\D*+$", 1)
        .try_cast("long")
        .alias("doc_id"),
    )
    examples = join_skewed(annotated_urls, labels, ["doc_id"], ["url"], "left").select(
        url, coalesce(col("verdict") == "block", "bad").alias("blocked")
    )
    return filter_urls(pages, mine_rules(examples), URL_LIST)


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations, and hash their messages and the text selected by the loss mask.

    Unlike formatting, this concatenates a conversation's segments, since SHA-256 takes a single value.
    """
    text = col("text")
    messages = transform(
        parse_messages(text),
        lambda message: concat_ws("\n", message["role"], message["text"], lit("")),
    )
    segment = struct(
        "segment",
        messages.alias("rows"),
        extract_loss_text(text, col("loss_spans")).alias("loss"),
        length(text).alias("chars"),
    )
    conversations = (
        formatted.select("conv_id", segment.alias("read"))
        .groupBy("conv_id")
        .agg(sort_array(collect_list("read")).alias("read"))
    )
    all_messages = flatten("read.rows")
    loss_text = array_join("read.loss", "")
    return conversations.select(
        "conv_id",
        size(all_messages).cast("long").alias("n_turns"),
        sha2(array_join(all_messages, ""), 256).alias("turns_sha256"),
        length(loss_text).cast("long").alias("loss_chars"),
        sha2(loss_text, 256).alias("loss_sha256"),
        total(col("read.chars")).alias("formatted_chars"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and the lowest id in its cluster."""
    docs = read_table(spark, data_dir, "documents")
    clusters = group_near_duplicates(docs, shingle_words=4, radius=4)
    return clusters.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to the mix, with its source's size and target."""
    return plan_mix(read_table(spark, data_dir, "documents"), MIXTURE)


def model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability. One document in seven is held out of training."""
    held_out = crc32(col("doc_id").cast("string")) % 7 == 2
    return score_documents(read_table(spark, data_dir, "documents"), held_out)


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, along with replacement counts."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return pseudonymize_pii(docs, get_surrogate_secret(spark), with_counts=True)
