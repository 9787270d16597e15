"""Fallback parser for valid JSON that exceeds Spark's nesting depth or value length limits.

This module is pickled by value and sent to executors, so it imports nothing else from the package.
"""

import json
import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit, octet_length, regexp_count, when

# Spark's JSON parser limits. Do not raise the depth limit: it prevents executor stack overflows.
SPARK_MAX_DEPTH = 1000
SPARK_MAX_KEY_LENGTH = 50_000

MAX_RETAINED_DEPTH = 100

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def may_exceed_parser_limits(text: Column) -> Column:
    """Return false if the text is too short and shallow to reach any of Spark's parser limits."""
    open_brackets = regexp_count(text, lit(r"[\[{]"))
    is_large = (octet_length(text) > SPARK_MAX_KEY_LENGTH) | (
        open_brackets >= SPARK_MAX_DEPTH
    )
    return is_large | text.rlike("[0-9]{300}")


def fit_to_parser_limits(text: Column) -> Column:
    """Rewrite potentially oversized JSON to fit the parser limits. Return null for other input.

    Arrays and objects nested deeper than `MAX_RETAINED_DEPTH` become JSON strings, oversized
    numbers become doubles, and fields with oversized keys are dropped. No report uses these values.
    """
    candidate = when(may_exceed_parser_limits(text), text)
    return _transform_json(
        candidate, lambda value: _limit_depth(value, MAX_RETAINED_DEPTH)
    )


def extract_raw_json_field(text: Column, key: str) -> Column:
    """Extract a field of a JSON object as JSON text, at full depth. The key must exist."""
    return _transform_json(text, lambda value: value[key])


def _transform_json(text: Column, func: Callable[[object], object]) -> Column:
    def transform_document(raw: str) -> str | None:
        try:
            # `int` raises on NaN and Infinity, which rejects them as the JSON spec requires.
            value = json.loads(
                raw,
                parse_int=_parse_clamped_number,
                parse_float=_parse_clamped_number,
                parse_constant=int,
            )
            return json.dumps(func(value))
        except (ValueError, RecursionError):
            return None

    def transform_batch(batch: pa.Array) -> pa.Array:
        return pa.array(
            [raw and transform_document(raw) for raw in batch.to_pylist()], pa.string()
        )

    return arrow_udf(transform_batch, "string")(text)


def _parse_clamped_number(text: str) -> int | float:
    if len(text) < 39 and text.lstrip("-").isdigit():
        return int(text)
    return max(-sys.float_info.max, min(float(text), sys.float_info.max))


def _limit_depth(value: object, depth: int) -> object:
    if not isinstance(value, list | dict):
        return value
    if depth == 0:
        return json.dumps(value)
    if isinstance(value, list):
        return [_limit_depth(element, depth - 1) for element in value]
    valid_keys = (key for key in value if len(json.dumps(key)) < SPARK_MAX_KEY_LENGTH)
    return {key: _limit_depth(value[key], depth - 1) for key in valid_keys}
