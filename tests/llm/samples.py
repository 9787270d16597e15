"""Small synthetic corpora and a pure-Python reference tokeniser for the tests."""

import hashlib
import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import create_df

# Column names that collide with the operators' intermediate columns.
COLLIDING_COLUMNS = (
    "digest",
    "given",
    "kept",
    "spans",
    "hits",
    "size",
    "row",
    "new_text",
    "name",
    "a.b",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def generate_text(seed: object, n_words: int, vocab_size: int = 5000) -> str:
    """Generate synthetic words without digits, deterministically for a given seed."""
    rng = random.Random(str(seed))
    digit_map = str.maketrans("0123456789", "aeioubcdfg")
    return " ".join(
        f"w{rng.randrange(vocab_size)}".translate(digit_map) for _ in range(n_words)
    )


def make_edge_case_rows() -> list[tuple]:
    """Build rows covering nulls, empty and long texts, unusual whitespace and duplicate rows/ids."""
    duplicate_text = generate_text("twice", 70)
    return [
        (9001, None, "odd"),
        (9002, "", None),
        (9003, " \t\r\n\x0b\x0c ", ""),
        (9004, "Ünï\u00a0cödé 😀 İK\u2028x \x00 \x1c\x85 end\n", "odd"),
        (9005, duplicate_text, "odd"),
        (9005, duplicate_text, "odd"),
        (9005, generate_text("same id", 70), "odd"),
        (None, generate_text("no id", 70), "odd"),
        (None, None, None),
        (-(2**63), "one", "odd"),
        (2**63 - 1, generate_text("long", 250_000, 10**6), "odd"),
    ]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, source]) rows, adding columns to test name collisions."""
    padded_rows = [(*row, "site")[:3] + COLLIDING_COLUMNS for row in rows]
    extra_fields = "".join(f", `{name}` string" for name in COLLIDING_COLUMNS)
    return create_df(
        spark, f"doc_id long, text string, source string{extra_fields}", padded_rows
    )


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows into a multiset, optionally selecting columns and converting arrays to tuples."""

    def to_hashable(value: object) -> object:
        return (
            tuple(map(to_hashable, value)) if isinstance(value, list | tuple) else value
        )

    return Counter(
        to_hashable(row) for row in (df.select(*columns) if columns else df).collect()
    )


def check_and_collect_texts(result_df: DataFrame, input_df: DataFrame) -> Counter:
    """Assert the input schema and extra values are preserved, and count (doc_id, text) pairs."""
    assert result_df.dtypes[: len(input_df.columns)] == input_df.dtypes
    rows = result_df.collect()
    assert all(row[3 : len(input_df.columns)] == COLLIDING_COLUMNS for row in rows)
    return Counter(row[:2] for row in rows)
