"""Classify and parse log lines from psql and pg_restore."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    instr,
    regexp_extract,
    regexp_replace,
    substr,
    trim,
    when,
)

from envpromote.functions.columns import holds

# Markers and patterns in the output of psql and pg_restore.
ERROR_MARKER = "ERROR:"
DETAIL_MARKER = "DETAIL:"
DUPLICATE_KEY_MESSAGE = "duplicate key value violates unique constraint"
ROW_INSERTED = "INSERT 0 1"
SECTION_PREFIX = 'pg_restore: processing data for table "'
_SECTION_PATTERN = rf'(?s)\A{SECTION_PREFIX}(.*)"\z'
_CONSTRAINT_PATTERN = r'constraint "([^"]*)"'
_DUPLICATE_KEY_PATTERN = r"(?s)\AKey \((.*?)\)=\((.*)\) already exists\.\z"


def _regexp_extract_or_null(text: Column, pattern: str, group: int = 1) -> Column:
    return when(text.rlike(pattern), regexp_extract(text, pattern, group))


def is_error(line: Column) -> Column:
    """Return true if the line reports a server error."""
    return holds(line.contains(ERROR_MARKER))


def is_duplicate(line: Column) -> Column:
    """Return true if the line mentions a unique constraint violation, at any severity."""
    return holds(line.contains(DUPLICATE_KEY_MESSAGE))


def extract_text_after(line: Column, marker: str) -> Column:
    """Return the trimmed text after the first `marker`, which the line must contain."""
    return trim(substr(line, instr(line, marker) + len(marker)))


def signature(message: Column) -> Column:
    """Reduce a message to its template by replacing quoted names with `?` and numbers with `#`."""
    return regexp_replace(regexp_replace(message, '"[^"]*"', "?"), "[0-9]+", "#")


def constraint_name(message: Column) -> Column:
    """Extract the first constraint name from the message, or null if there is none."""
    return _regexp_extract_or_null(message, _CONSTRAINT_PATTERN)


def parse_duplicate_key(detail: Column) -> tuple[Column, Column]:
    """Extract the key columns and values from a duplicate key detail, or nulls if no match."""
    return _regexp_extract_or_null(
        detail, _DUPLICATE_KEY_PATTERN, 1
    ), _regexp_extract_or_null(detail, _DUPLICATE_KEY_PATTERN, 2)


def extract_section_table(line: Column) -> Column:
    """Extract the table name from a pg_restore "processing data" line, or null for other lines."""
    return _regexp_extract_or_null(line, _SECTION_PATTERN)
