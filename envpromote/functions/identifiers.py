"""Normalize UUIDs and email addresses for use as join keys."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, regexp_replace, translate, trim, when

# UUID formats accepted by PostgreSQL: 32 case-insensitive hex digits, an optional hyphen between
# groups of four, and optional enclosing braces.
_HEX_GROUPS = "[0-9a-fA-F]{4}(?:-?[0-9a-fA-F]{4}){7}"
_WELL_FORMED_UUID = rf"\A(?:{_HEX_GROUPS}|\{{{_HEX_GROUPS}\}})\z"
_CANONICAL_UUID = r"\A[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}\z"


def canonical_uuid(text: Column) -> Column:
    """Normalize a UUID to lowercase 8-4-4-4-12 format, or return null if it is malformed."""
    digits = translate(text, "ABCDEF{}-", "abcdef")
    normalized = regexp_replace(digits, r"\A(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-")
    return when(text.rlike(_CANONICAL_UUID), text).when(
        text.rlike(_WELL_FORMED_UUID), normalized
    )


def canonical_address(email: Column) -> Column:
    """Trim an email address and lowercase its ASCII letters, or return null if it is blank."""
    normalized = translate(trim(email), string.ascii_uppercase, string.ascii_lowercase)
    return nullif(normalized, lit(""))
