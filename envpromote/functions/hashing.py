"""Hash rows and long values so that comparisons avoid shuffling large strings."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    octet_length,
    sha2,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from envpromote.functions.columns import named

# Spark's JSON writer truncates timestamps to milliseconds by default.
_LOSSLESS_JSON_OPTIONS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}
_SHA256_HEX_LENGTH = 64


def _get_sorted_fields(
    schema: StructType, ignore: Collection[str]
) -> list[StructField]:
    return [schema[name] for name in sorted(schema.names) if name not in ignore]


def row_hash(schema: StructType, ignore: Collection[str] = (), seed: int = 0) -> Column:
    """Compute a fast 64-bit row hash that is independent of column order.

    `xxhash64` skips nulls, so on its own it would miss a value moving to an adjacent column or
    within an array. Adding null flags and serializing nested values to JSON covers those cases.
    """
    hash_inputs = [lit(seed)]
    for field in _get_sorted_fields(schema, ignore):
        col = named(field.name)
        is_nested = isinstance(field.dataType, (ArrayType, MapType, StructType))
        hash_inputs += [
            col.isNull(),
            to_json(col, _LOSSLESS_JSON_OPTIONS) if is_nested else col,
        ]
    return xxhash64(*hash_inputs)


def row_digest(schema: StructType, ignore: Collection[str] = ()) -> Column:
    """Compute a row's SHA-256 digest, for comparisons that require collision resistance."""
    row = struct(*(named(field.name) for field in _get_sorted_fields(schema, ignore)))
    return unhex(sha2(to_json(row, _LOSSLESS_JSON_OPTIONS), 256))


def hash_if_long_text(field: StructField) -> Column:
    """Return the column with long strings replaced by the SHA-256 digest of their full value."""
    col = named(field.name)
    if not isinstance(field.dataType, StringType):
        return col
    is_short = octet_length(col) < _SHA256_HEX_LENGTH
    return when(is_short, col).otherwise(sha2(col, 256)).alias(field.name)
