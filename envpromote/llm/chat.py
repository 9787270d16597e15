"""Format chat conversations using only Spark expressions.

Each conversation's messages are collected as structs and sorted. An array aggregation merges
consecutive messages with the same role into a turn, and the turns are concatenated:

    <turn>user<say>first text<say>second text</turn>

Each turn ends with a newline. `&` and `<` in roles and text are escaped as `&amp;` and `&lt;`, so
content cannot be mistaken for a marker and `parse_messages` can recover every message.

A null text or role is treated as an empty string. Rows are sorted by `turn` (nulls first), then by
role and text, and duplicates are kept. Rows with a null `conv_id` form one conversation. Long
messages are never split, but conversations with too many rows are split into segments. Other
columns are ignored.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    col,
    collect_list,
    concat,
    count,
    flatten,
    floor,
    get,
    length,
    lit,
    replace,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from envpromote.common.ordered import with_preceding_sum
from envpromote.common.scratch import materialize_measured
from envpromote.common.skew import join_skewed
from envpromote.functions.columns import bind_once
from envpromote.llm.expressions import null_to_empty, prefix_sums

OPEN, SAY, CLOSE = "<turn>", "<say>", "</turn>\n"
ESCAPE_SEQUENCES = {"&": "&amp;", "<": "&lt;"}

MAX_SEGMENT_ROWS = 1024

_SORT_COLUMNS = ("turn", "role", "text")


def format_conversations(
    messages_df: DataFrame,
    loss_role: str = "assistant",
    max_rows: int = MAX_SEGMENT_ROWS,
) -> DataFrame:
    """Format messages (`conv_id`, `turn`, `role`, `text`) as training examples.

    The result has `conv_id`, `segment`, the formatted `text`, and the loss mask as `loss_spans`:
    the `start` and exclusive `end` offsets, in code points, of each escaped `loss_role` message.
    Segments are numbered from 0 and capped at `max_rows` rows, so no task collects an unbounded
    group.
    """
    df = messages_df.select(
        "conv_id",
        "turn",
        *(
            null_to_empty(col(name).cast("string")).alias(name)
            for name in ("role", "text")
        ),
    )
    sorted_messages = sort_array(collect_list(struct(*_SORT_COLUMNS)))
    segments = _group_by_segment(df, max_rows)
    rendered_df = segments.agg(sorted_messages.alias("rows")).withColumn(
        "pieces",
        _render_turn_fragments(_merge_consecutive_messages(col("rows")), loss_role),
    )
    end_offsets = prefix_sums(
        transform("pieces", lambda fragment: length(fragment["text"]))
    )

    def get_loss_span(fragment: Column, end: Column) -> Column:
        span = struct((end - length(fragment["text"])).alias("start"), end.alias("end"))
        return when(fragment["loss"], span)

    return rendered_df.select(
        "conv_id",
        "segment",
        array_join("pieces.text", "").alias("text"),
        array_compact(zip_with("pieces", end_offsets, get_loss_span)).alias(
            "loss_spans"
        ),
    )


def parse_messages(text: Column) -> Column:
    """Parse a formatted conversation into an array of (`role`, `text`) structs."""

    def parse_turn(parts: Column) -> Column:
        return transform(
            F.slice(parts, 2, size(parts)),
            lambda part: struct(
                unescape(parts[0]).alias("role"), unescape(part).alias("text")
            ),
        )

    turns = split(replace(text, lit(OPEN), lit("")), CLOSE)
    return flatten(
        transform(turns, lambda turn: bind_once(split(turn, SAY), parse_turn))
    )


def extract_loss_text(text: Column, loss_spans: Column) -> Column:
    """Concatenate the text covered by `loss_spans`, with no separator, and unescape it."""
    span_texts = transform(
        loss_spans,
        lambda span: substring(text, span["start"] + 1, span["end"] - span["start"]),
    )
    return unescape(array_join(span_texts, ""))


def escape(text: Column) -> Column:
    """Escape `&` and `<` so that the text cannot contain a marker."""
    for char, escaped in ESCAPE_SEQUENCES.items():
        text = replace(text, lit(char), lit(escaped))
    return text


def unescape(text: Column) -> Column:
    """Restore the characters replaced by `escape`."""
    for char, escaped in reversed(ESCAPE_SEQUENCES.items()):
        text = replace(text, lit(escaped), lit(char))
    return text


def _group_by_segment(df: DataFrame, max_rows: int) -> GroupedData:
    """Group by conversation and segment, numbering rows only in conversations over `max_rows`.

    If none exceeds the limit, the data is partitioned by `conv_id` alone, and downstream steps
    can reuse that partitioning.
    """
    keys = ["conversation"]
    zero = lit(0).cast("long")
    df = df.withColumn("conversation", struct("conv_id"))  # Null-safe join key
    counts_df = df.groupBy(*keys).count().filter(col("count") > max_rows)
    oversized_keys_df, oversized_count = materialize_measured(
        counts_df.select(*keys), count("*")
    )
    if not oversized_count:
        return df.groupBy("conv_id", zero.alias("segment"))
    small_df = join_skewed(df, oversized_keys_df, keys, _SORT_COLUMNS, "left_anti")
    oversized_df = join_skewed(df, oversized_keys_df, keys, _SORT_COLUMNS, "left_semi")
    numbered_df = with_preceding_sum(
        oversized_df, "segment", lit(1), keys, _SORT_COLUMNS
    )
    split_df = numbered_df.withColumn("segment", floor(col("segment") / max_rows))
    return (
        small_df.withColumn("segment", zero)
        .unionByName(split_df)
        .groupBy("conv_id", "segment")
    )


def _merge_consecutive_messages(messages: Column) -> Column:
    """Merge sorted messages into turns: structs of a `role` and its consecutive `texts`."""

    def merge(turns: Column, message: Column) -> Column:
        last_turn = get(turns, size(turns) - 1)
        merged_turn = last_turn.withField(
            "texts", concat(last_turn["texts"], array(message["text"]))
        )
        new_turn = struct(
            message["role"].alias("role"), array(message["text"]).alias("texts")
        )
        updated_turns = concat(F.slice(turns, 1, size(turns) - 1), array(merged_turn))
        same_role = last_turn["role"] == message["role"]
        return when(same_role, updated_turns).otherwise(concat(turns, array(new_turn)))

    return aggregate(
        messages, array().cast("array<struct<role:string,texts:array<string>>>"), merge
    )


def _render_turn_fragments(turns: Column, loss_role: str) -> Column:
    """Render turns as `text` fragments, each with a `loss` flag for the loss mask."""

    def to_fragment(text: Column, loss: Column | bool = False) -> Column:
        return struct(text.alias("text"), lit(loss).alias("loss"))

    def render_turn(turn: Column) -> Column:
        body = transform(
            turn["texts"],
            lambda text: array(
                to_fragment(lit(SAY)),
                to_fragment(escape(text), turn["role"] == loss_role),
            ),
        )
        header = to_fragment(concat(lit(OPEN), escape(turn["role"])))
        return concat(array(header), flatten(body), array(to_fragment(lit(CLOSE))))

    return flatten(transform(turns, render_turn))
