"""Format and parse literals and identifiers in PostgreSQL scripts."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from envpromote.errors import RefusedError
from envpromote.functions.times import microsecond_text

NULL = "NULL"

# Patterns for the contents of a quoted string and for a single literal. Possessive quantifiers
# stop Java's regex engine from recursing, which would overflow the stack on long strings.
QUOTED_CONTENT_PATTERN = "(?:[^']++|'')*+"
LITERAL_PATTERN = rf"(?:'{QUOTED_CONTENT_PATTERN}'|[\w.+-]++)"
_ARRAY_ELEMENT_PATTERN = r'(?s)"(?:[^"\\]++|\\.)*+"|[^{},"]++'

_UNQUOTED_TYPES = (IntegralType, DecimalType, BooleanType)
_QUOTED_TYPES = (StringType, DateType, FloatType, DoubleType)


def quoted_identifier(name: str) -> str:
    """Double-quote an identifier to preserve its case and allow special characters."""
    return '"' + name.replace('"', '""') + '"'


def identifier(name: str) -> str:
    """Format a SQL identifier, quoting it unless it is a plain lowercase name."""
    return name if re.fullmatch("[a-z_][a-z0-9_]*", name) else quoted_identifier(name)


def _add_delimiters(text: Column, prefix: str, suffix: str) -> Column:
    return concat(lit(prefix), text, lit(suffix))


def _strip_delimiters(text: Column) -> Column:
    return substr(text, lit(2), length(text) - 2)


def from_identifier(spelled: Column) -> Column:
    """Unquote a double-quoted SQL identifier. Unquoted identifiers are returned unchanged."""
    unquoted = replace(_strip_delimiters(spelled), lit('""'), lit('"'))
    return when(spelled.startswith('"'), unquoted).otherwise(spelled)


def _format_array(values: Column) -> Column:
    elements = transform(
        values,
        lambda value: _add_delimiters(
            regexp_replace(value, r'["\\]', r"\\$0"), '"', '"'
        ),
    )
    return _add_delimiters(array_join(elements, ",", NULL), "{", "}")


def _parse_array(text: Column) -> Column:
    def parse_element(element: Column) -> Column:
        unescaped = regexp_replace(_strip_delimiters(element), r"(?s)\\(.)", "$1")
        return when(element.startswith('"'), unescaped).when(element != NULL, element)

    elements = regexp_extract_all(text, lit(_ARRAY_ELEMENT_PATTERN), 0)
    return when(
        text.startswith("{") & text.endswith("}"), transform(elements, parse_element)
    )


def _format_value(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, TimestampNTZType):
        return microsecond_text(value)
    if isinstance(data_type, _UNQUOTED_TYPES + _QUOTED_TYPES):
        return value.cast("string")
    if isinstance(data_type, ArrayType) and not isinstance(
        data_type.elementType, ArrayType
    ):
        return _format_array(
            transform(value, lambda item: _format_value(item, data_type.elementType))
        )
    raise RefusedError(
        f"a script cannot carry values of type {data_type.simpleString()}"
    )


def to_literal(value: Column, data_type: DataType) -> Column:
    """Format a SQL literal, quoting and escaping all types but integers, decimals and booleans."""
    text = _format_value(value, data_type)
    if not isinstance(data_type, _UNQUOTED_TYPES):
        text = _add_delimiters(replace(text, lit("'"), lit("''")), "'", "'")
    return coalesce(text, lit(NULL))


def from_literal(literal: Column, data_type: DataType) -> Column:
    """Parse a SQL literal as `data_type`, returning null for `NULL` or if the cast fails."""
    unquoted = replace(_strip_delimiters(literal), lit("''"), lit("'"))
    text = when(literal.startswith("'"), unquoted).when(literal != NULL, literal)
    return (_parse_array(text) if isinstance(data_type, ArrayType) else text).try_cast(
        data_type
    )
