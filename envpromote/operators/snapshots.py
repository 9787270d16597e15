"""Validate and parse the schema snapshots downloaded by runs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    lit,
    min_by,
    octet_length,
    posexplode,
    struct,
    substring_index,
    to_json,
    transform,
    when,
)

from envpromote.common.frames import with_column_evaluated_once
from envpromote.common.session import default_settings
from envpromote.common.skew import fits_broadcast_threshold, repartition_if_small
from envpromote.functions.columns import any_of, holds
from envpromote.functions.documents import (
    UNLIMITED_LENGTH_OPTIONS,
    has_value,
    looks_like_snapshot,
    get_json_field,
    parse_strict_json,
    parse_trusted_json,
    get_string_field,
    get_truthy_field,
)
from envpromote.functions.oversized_json import (
    may_exceed_parser_limits,
    extract_raw_json_field,
    fit_to_parser_limits,
)
from envpromote.functions.times import file_stamp
from envpromote.model import HTTP_OK

FIELD_KEY = ("run_id", "collection", "field")
REJECTED_BODY_LINES = 3

_OBJECT_AND_ARRAY_SCHEMAS = ("struct<version:variant>", "array<variant>")
_FIELDS_SCHEMA = "array<struct<collection:string,field:string,schema:variant>>"
_RELATIONS_SCHEMA = (
    "array<struct<collection:string,field:string,related_collection:string>>"
)


def with_parsed_json(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Add column `name` with `text` parsed as JSON, or null if it is not valid JSON.

    JSON allows duplicate keys, and the last value takes precedence. Spark only accepts them with a
    session setting, which it reads at analysis time. Only strings that Spark rejects and that may
    exceed its parser limits are sent from the JVM to Python for reparsing.
    """
    return _with_parsed_json(df, name, text, _may_need_reparse(df, text))


def _may_need_reparse(df: DataFrame, text: Column) -> bool:
    """Return whether any value may need the Python fallback.

    Small inputs are scanned first, which is cheaper than starting a Python worker on every core.
    """
    return (
        not fits_broadcast_threshold(df)
        or not df.filter(may_exceed_parser_limits(text)).isEmpty()
    )


def _with_parsed_json(
    df: DataFrame, name: str, text: Column, reparse: bool
) -> DataFrame:
    with default_settings(
        df.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}
    ):
        parsed_df = with_column_evaluated_once(df, name, parse_strict_json(text))
        if not reparse:
            return parsed_df
        retry_df = parsed_df.withColumn(
            "_retry", fit_to_parser_limits(when(col(name).isNull(), text))
        )
        fallback = parse_trusted_json(col("_retry"))
        return with_column_evaluated_once(
            retry_df, name, coalesce(name, fallback)
        ).drop("_retry")


def classify_download() -> Column:
    """Classify a run's download as `accepted`, `http_error`, `empty` or `invalid`."""
    body = col("snapshot_body")
    return (
        when(~holds(col("snapshot_status") == HTTP_OK), "http_error")
        .when(~holds(body != ""), "empty")
        .when(looks_like_snapshot(body), "accepted")
        .otherwise("invalid")
    )


def validate_snapshots(runs: DataFrame) -> DataFrame:
    """Return the runs that fetched a snapshot, adding `verdict`, `body_bytes` and `file_name`."""
    body_bytes = coalesce(octet_length("snapshot_body"), lit(0))
    file_name = concat(
        "source_env",
        lit("_to_"),
        "target_env",
        lit("_"),
        file_stamp(col("started_at")),
        lit(".json"),
    )
    return (
        runs.filter(col("snapshot_status").isNotNull())
        .withColumn("verdict", classify_download())
        .withColumn("body_bytes", body_bytes.cast("bigint"))
        .withColumn("file_name", when(col("verdict") == "accepted", file_name))
    )


def get_rejected_snapshots(validated_df: DataFrame) -> DataFrame:
    """Return rows rejected by `validate_snapshots`, with the body's first lines for diagnosis."""
    body_preview = substring_index("snapshot_body", "\n", REJECTED_BODY_LINES)
    return validated_df.filter(col("verdict") != "accepted").select(
        "run_id",
        "source_env",
        "snapshot_status",
        "verdict",
        "body_bytes",
        body_preview.alias("opening"),
    )


def documents(runs: DataFrame) -> DataFrame:
    """Parse successful downloads, adding `is_json`, `wrapped` and the unwrapped `document`."""
    return _parse_snapshots(runs, _may_need_reparse(runs, col("snapshot_body")))


def _parse_snapshots(runs: DataFrame, reparse: bool) -> DataFrame:
    fetched_df = repartition_if_small(runs.filter(col("snapshot_status") == HTTP_OK))
    parsed_df = _with_parsed_json(fetched_df, "_body", col("snapshot_body"), reparse)
    return (
        with_column_evaluated_once(
            parsed_df, "_data", get_truthy_field(col("_body"), "$.data")
        )
        .withColumn("is_json", col("_body").isNotNull())
        .withColumn("wrapped", col("_data").isNotNull())
        .withColumn("document", coalesce("_data", "_body"))
        .drop("_body", "_data")
    )


def extract_metadata(runs: DataFrame) -> DataFrame:
    """Extract each snapshot's source metadata and the JSON `payload` used for comparison."""
    document = col("document")
    body = col("snapshot_body")
    is_nested = any_of(
        get_json_field(document, "$", schema).isNotNull()
        for schema in _OBJECT_AND_ARRAY_SCHEMAS
    )
    # Copy objects and arrays from the body: this preserves key order and is faster than `to_json`.
    raw_json = from_json(body, "data string", UNLIMITED_LENGTH_OPTIONS)["data"]
    data_json = when(is_nested, raw_json).otherwise(to_json(document))
    reparse = _may_need_reparse(runs, body)
    parsed_df = with_column_evaluated_once(
        _parse_snapshots(runs, reparse), "_copy", when(col("wrapped"), data_json)
    )
    oversized_body = when(col("wrapped") & col("_copy").isNull(), body)
    payload = (
        coalesce("_copy", extract_raw_json_field(oversized_body, "data"))
        if reparse
        else col("_copy")
    )
    return parsed_df.select(
        "run_id",
        "is_json",
        "wrapped",
        *(
            get_json_field(document, f"$.{key}").isNotNull().alias(f"has_{key}")
            for key in ("version", "platform", "vendor")
        ),
        get_string_field(document, "$.platform").alias("platform"),
        get_string_field(document, "$.vendor").alias("vendor"),
        when(col("wrapped"), payload).when(col("is_json"), body).alias("payload"),
    )


def contents(runs: DataFrame) -> DataFrame:
    """Return `documents` with `fields` and `relations` as typed arrays, or null where absent."""

    def parse_field(element: Column) -> Column:
        schema = element["schema"]
        definition = struct(
            get_json_field(schema, "$.data_type", "string").alias("data_type"),
            get_json_field(schema, "$.is_nullable", "boolean").alias("is_nullable"),
        )
        optional_definition = when(has_value(schema), definition).alias("definition")
        return struct(element["collection"], element["field"], optional_definition)

    document = col("document")
    return (
        documents(runs)
        .withColumn(
            "fields",
            transform(
                get_json_field(document, "$.fields", _FIELDS_SCHEMA), parse_field
            ),
        )
        .withColumn(
            "relations", get_json_field(document, "$.relations", _RELATIONS_SCHEMA)
        )
    )


def fields(parsed_df: DataFrame) -> DataFrame:
    """Flatten `contents` to one row per field, with its first relation's `related_collection`."""

    def explode_array(column_name: str) -> DataFrame:
        exploded_df = parsed_df.select(
            "run_id", posexplode(column_name).alias("position", "element")
        )
        return exploded_df.select("run_id", "position", "element.*")

    first_related = min_by("related_collection", "position").alias("related_collection")
    relations_df = explode_array("relations").groupBy(*FIELD_KEY).agg(first_related)
    return (
        explode_array("fields")
        .join(relations_df, list(FIELD_KEY), "left")
        .withColumn("field_no", col("position") + 1)
        .select(
            "run_id",
            "field_no",
            "collection",
            "field",
            "definition.*",
            "related_collection",
        )
    )
