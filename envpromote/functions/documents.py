"""Parse CMS JSON responses, which may be truncated, wrapped or not JSON at all.

Documents are represented as variants, which preserve distinctions that JSON path functions lose:
a missing key vs. a null value, `false` vs. `"false"`, and an object vs. a JSON-encoded string.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    schema_of_variant,
    substring_index,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from envpromote.functions.columns import bind_once, holds

# Parser options that remove the default length limits on strings and numbers.
UNLIMITED_LENGTH_OPTIONS = dict.fromkeys(("maxStringLen", "maxNumLen"), str(2**31 - 1))


def get_json_field(document: Column, path: str, data_type: str = "variant") -> Column:
    """Return the value at a JSON path as `data_type`, or null if missing or the cast fails."""
    return try_variant_get(document, path, data_type)


def parse_strict_json(text: Column) -> Column:
    """Parse the text as a variant, returning null unless it is exactly one JSON value.

    Spark ignores trailing content after the first value. To detect it, the text is wrapped in an
    array with its own hash as a sentinel, which must be parsed as the second element.
    """
    sentinel = xxhash64(text)
    wrapped = concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    return bind_once(
        try_parse_json(wrapped),
        lambda parsed: when(
            get_json_field(parsed, "$[1]", "bigint") == sentinel,
            get_json_field(parsed, "$[0]"),
        ),
    )


def parse_trusted_json(text: Column) -> Column:
    """Parse JSON known to be valid and free of duplicate keys, with no string length limit."""
    wrapped = concat(lit("["), text, lit("]"))
    return get(from_json(wrapped, "array<variant>", UNLIMITED_LENGTH_OPTIONS), 0)


def has_value(value: Column) -> Column:
    """Return true if the variant is present and not JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def is_truthy(value: Column) -> Column:
    """Return true if the variant is present and neither JSON null nor JSON false."""
    is_false = holds(~get_json_field(value, "$", "boolean")) & (
        schema_of_variant(value) == "BOOLEAN"
    )
    return has_value(value) & ~is_false


def get_string_field(document: Column, path: str) -> Column:
    """Return the value at a JSON path if it is a JSON string, otherwise null."""
    is_string = to_json(get_json_field(document, path)).startswith('"')
    return when(is_string, get_json_field(document, path, "string"))


def get_truthy_field(document: Column, path: str) -> Column:
    """Return the variant at a JSON path, or null if it is missing, JSON null or JSON false."""
    return bind_once(
        get_json_field(document, path), lambda value: when(is_truthy(value), value)
    )


def looks_like_snapshot(body: Column) -> Column:
    """Return true if the first line starts a JSON object or contains a YAML `version:` key."""
    return body.startswith("{") | substring_index(body, "\n", 1).contains("version:")
