"""Split SQL script files into statements, processing file splits in parallel.

Files are chunked at every line that ends in a semicolon, and a regex splits each chunk into
statements. In files where such a line may end inside a string literal, the quote state is tracked
across the chunks that may start or end inside one, and incorrectly split chunks are merged. A
malformed statement extends only to the next INSERT, so it never consumes a valid statement.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    lead,
    length,
    lit,
    locate,
    nullif,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    struct,
    substr,
    substring_index,
    when,
)

from envpromote.common.frames import union_all
from envpromote.common.locations import Location
from envpromote.common.ordered import with_preceding_last, with_preceding_sum
from envpromote.common.scratch import materialize, materialize_measured
from envpromote.common.skew import join_skewed
from envpromote.functions.columns import holds
from envpromote.functions.sql_text import (
    LITERAL_PATTERN,
    QUOTED_CONTENT_PATTERN,
    from_identifier,
)
from envpromote.model import PUBLIC_SCHEMA
from envpromote.sources.text_files import read_chunks, get_file_window_args

IDENTIFIER_PATTERN = r'(?:"(?:[^"]++|"")*+"|\w++)'

# Chunks whose merged size would exceed this limit are treated as malformed and parsed separately.
MAX_STATEMENT_BYTES = 256 * 2**20

_CHUNK_SEPARATOR = ";\n"
_INSERT_INTO = "INSERT INTO "
_INSERT_TABLE = rf"{_INSERT_INTO}(?:{PUBLIC_SCHEMA}\.)?({IDENTIFIER_PATTERN}) \("
_INSERT_PREFIX = rf"{_INSERT_INTO}(?:{IDENTIFIER_PATTERN}\.)?{IDENTIFIER_PATTERN} \({IDENTIFIER_PATTERN}(?:, *+{IDENTIFIER_PATTERN})*+\) VALUES \("
_INSERT_END = r"\)(?:;|\z)"
_SKIPPED_TEXT = (
    r"(?:[\s;]++|--[^\n]*+|/\*(?s:.*?)\*/|SET\s(?:[^;'\n]++|'[^'\n]*+')*+(?=;|\z))*+"
)
_NEXT_INSERT_OR_END = rf"{_SKIPPED_TEXT}(?:{_INSERT_INTO}|\z)"
_VALID_INSERT = (
    rf"{_INSERT_PREFIX}{LITERAL_PATTERN}(?:, *+{LITERAL_PATTERN})*+{_INSERT_END}"
)
_MALFORMED_STATEMENT = rf"(?s:.+?)(?=\z|(?:\n|(?<=;)){_NEXT_INSERT_OR_END})"
_STATEMENT = rf"\G{_SKIPPED_TEXT}({_VALID_INSERT}|{_MALFORMED_STATEMENT})"

# Patterns for parsing a chunk that starts either outside or inside a string literal.
_UNTERMINATED_INSERT = (
    rf"{_INSERT_PREFIX}(?:{LITERAL_PATTERN}, *+)*+'{QUOTED_CONTENT_PATTERN}\z"
)
_OPENS_QUOTE = rf"(?:{_SKIPPED_TEXT}(?!{_UNTERMINATED_INSERT})(?:{_VALID_INSERT}|{_MALFORMED_STATEMENT}))*+{_SKIPPED_TEXT}{_UNTERMINATED_INSERT}"
_MORE_VALUES = rf"'(?:, *+{LITERAL_PATTERN})*+"
_STAYS_IN_QUOTE = (
    rf"\A{QUOTED_CONTENT_PATTERN}(?:{_MORE_VALUES}, *+'{QUOTED_CONTENT_PATTERN})?\z"
)
_CLOSES_QUOTE = rf"\A{QUOTED_CONTENT_PATTERN}{_MORE_VALUES}{_INSERT_END}(?=\n|{_NEXT_INSERT_OR_END})"


def read_statements(folder: Location) -> DataFrame:
    """Return one row per non-SET statement, with `file`, `text` and, for INSERTs, `table_name`.

    INSERTs may be indented, share a line or span multiple lines. `table_name` is null for tables
    outside the public schema.
    """
    text = col("text")
    chunks = read_chunks(folder, _CHUNK_SEPARATOR)
    ambiguous_chunks, has_open_quote = materialize_measured(
        _classify_ambiguous_chunks(chunks), bool_or("opens")
    )
    if has_open_quote:
        chunks = union_all(
            [chunks.filter(~_is_ambiguous(text)), _merge_chunks(ambiguous_chunks)]
        )

    table = nullif(regexp_extract(text, rf"\A{_INSERT_TABLE}", 1), lit(""))
    return (
        chunks.select("file", explode(_split_statements(text)).alias("text"))
        .select("file", explode(_recover_enclosed_statements(text)).alias("text"))
        .withColumn(
            "text", when(text.endswith(")"), concat(text, lit(";"))).otherwise(text)
        )
        .withColumn("table_name", from_identifier(table))
    )


def _ends_inside_quote(text: Column) -> Column:
    """Check whether the chunk ends inside a string literal, assuming it starts outside one.

    If so, its last quote must open a value or be escaped (doubled), a much cheaper pre-check.
    """
    may_open_quote = substring_index(text, "'", -2).rlike(r"(?:\A|[(, ])'")
    return may_open_quote & text.rlike(rf"\A{_OPENS_QUOTE}")


def _is_ambiguous(text: Column) -> Column:
    """Check whether the chunk could start or end inside a string literal."""
    return (
        _ends_inside_quote(text)
        | text.rlike(_STAYS_IN_QUOTE)
        | text.rlike(_CLOSES_QUOTE)
    )


def _classify_ambiguous_chunks(chunks: DataFrame) -> DataFrame:
    """Flag how each ambiguous chunk parses when starting outside and inside a string literal.

    A split's unambiguous chunks collapse into one empty placeholder spanning `place` to `last`.
    """
    text, opens = col("text"), col("opens")
    masked = chunks.withColumn("text", when(_is_ambiguous(text), text))
    ambiguous_position = when(text.isNotNull(), col("place")).alias("own_place")
    grouped = masked.groupBy("file", "split", "text", ambiguous_position)
    grouped = grouped.agg(F.min("place").alias("place"), F.max("place").alias("last"))
    classified = grouped.drop("own_place").withColumns(
        {
            "opens": holds(_ends_inside_quote(text)),
            "closes": holds(text.rlike(_CLOSES_QUOTE)),
            "stays": holds(text.rlike(_STAYS_IN_QUOTE)),
        }
    )
    opens_after_close = when(col("closes"), text.rlike(_CLOSES_QUOTE + _OPENS_QUOTE))
    reopens = opens_after_close.otherwise(col("stays") | opens)
    return classified.withColumn("reopens", reopens).fillna({"text": ""})


def _split_statements(text: Column) -> Column:
    return regexp_extract_all(text, lit(_STATEMENT), 1)


def _recover_enclosed_statements(statement: Column) -> Column:
    """Split a malformed statement from any statements enclosed by its unterminated quote.

    Such text parses as a single INSERT whose value count differs from its column count. Any other
    statement is returned as a single-element array.
    """
    prefix = regexp_extract(statement, rf"\A{_INSERT_PREFIX}", 0)
    column_count = regexp_count(prefix, lit(rf"{IDENTIFIER_PATTERN}(?=[,)])"))
    value_count = regexp_count(
        substr(statement, length(prefix) + 1), lit(LITERAL_PATTERN)
    )
    malformed = regexp_extract(statement, rf"\A{_MALFORMED_STATEMENT}", 0)
    recovered = concat(
        array(malformed), _split_statements(substr(statement, length(malformed) + 1))
    )
    has_enclosed = (locate(_INSERT_INTO, statement, 2) > 0) & (
        column_count != value_count
    )
    return when(has_enclosed, recovered).otherwise(array(statement))


def _compute_quote_flags(chunks: DataFrame) -> DataFrame:
    """Filter `_classify_ambiguous_chunks` output to files where a chunk leaves a quote open.

    `text` is replaced by its size in `bytes`. An open literal ends at an unambiguous chunk, so it
    is treated as closed before a gap in `place`.
    """
    open_quote_files = materialize(chunks.filter("opens").select("file").distinct())
    flags = chunks.withColumn("bytes", octet_length("text")).drop("text")
    flags = join_skewed(flags, open_quote_files, ["file"], ["split"], "left_semi")
    split_window = Window.partitionBy("file", "split")
    next_position = lead("place").over(split_window.orderBy("place"))
    is_contiguous = (
        coalesce(next_position, F.max("last").over(split_window) + 1)
        == col("place") + 1
    )
    open_flags = {name: col(name) & is_contiguous for name in ("opens", "reopens")}
    return materialize(flags.withColumns(open_flags).drop("last"))


def _with_spans(chunks: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the chunks and their span assignments.

    A chunk's `span` is the position of the latest chunk, up to and including itself, that starts
    outside a string literal. Most chunks end in the same quote state regardless of their starting
    state, because parsing restarts at a chunk that cannot continue a literal. The rest preserve or
    toggle the state, which is resolved with a running count of toggles.
    """
    flags = _compute_quote_flags(chunks)
    opens = col("opens")
    window_args = get_file_window_args()
    toggles = (opens & ~col("reopens")).cast("int")
    flags = materialize(with_preceding_sum(flags, "flips", toggles, *window_args))
    parity_offset = when(opens == col("reopens"), opens.cast("int") + col("flips"))
    flags = materialize(
        with_preceding_last(flags, "settled", parity_offset, *window_args)
    )
    starts_in_quote = (col("flips") + coalesce("settled", lit(0))) % 2 == 1
    span_start = when(~(starts_in_quote & (col("stays") | col("closes"))), col("place"))
    spans = with_preceding_last(flags, "span", span_start, *window_args).select(
        "place",
        coalesce(span_start, "span").alias("span"),
        (span_start.isNull() & col("closes")).alias("closes"),
        "bytes",
    )
    return chunks.select("file", "split", "place", "text"), materialize(spans)


def _merge_chunks(chunks: DataFrame) -> DataFrame:
    """Merge chunks from one that leaves a quote open through the one ending the INSERT, if any."""
    chunks, spans = _with_spans(chunks)
    is_statement = bool_or("closes") & (F.sum("bytes") <= MAX_STATEMENT_BYTES)
    complete_spans = (
        spans.groupBy("span").agg(is_statement.alias("whole")).filter("whole")
    )
    span_members = materialize(
        join_skewed(spans, complete_spans, ["span"], ["place"], "left_semi")
    )
    sorted_texts = sort_array(collect_list(struct("split", "place", "text")))["text"]
    merged = chunks.join(span_members, "place").groupBy("file", "span")
    merged = merged.agg(array_join(sorted_texts, _CHUNK_SEPARATOR).alias("text"))
    return union_all([chunks.join(span_members, "place", "left_anti"), merged])
