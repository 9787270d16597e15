"""Parse export table-of-contents listings to determine which tables an import will truncate."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    bool_and,
    bool_or,
    col,
    concat,
    count,
    count_if,
    get,
    greatest,
    lit,
    regexp_extract_all,
    size,
    when,
)

from envpromote.common.ordered import with_preceding_sum
from envpromote.common.skew import join_skewed, with_group_size
from envpromote.functions.columns import holds, sorted_string_agg
from envpromote.model import ENV, PUBLIC_SCHEMA
from envpromote.operators.catalog import is_listed, get_public_tables
from envpromote.operators.import_logs import get_table_load_results

# Example entry: `3706; 0 19199 TABLE DATA public articles owner`. Field positions are 1-based.
DATA_ENTRY = "TABLE DATA"
SEQUENCE_ENTRY = "SEQUENCE SET"
KIND_FIELD = 4
SCHEMA_FIELD = 6
TABLE_FIELD = 7

_FIELD_PATTERN = r"[^ \t]+"


def _parse_listed_tables(listings: DataFrame) -> DataFrame:
    """Return one row per run and table name; `in_public` is true if any entry has that schema."""
    fields = regexp_extract_all("line", lit(_FIELD_PATTERN), 0)
    return (
        listings.filter(col("line").contains(DATA_ENTRY))
        .select("run_id", fields.alias("fields"))
        .groupBy("run_id", get("fields", TABLE_FIELD - 1).alias("table_name"))
        .agg(
            bool_or(get("fields", SCHEMA_FIELD - 1) == PUBLIC_SCHEMA).alias("in_public")
        )
        .filter(col("table_name").isNotNull())
    )


def _join_target_catalog(
    listings: DataFrame, runs: DataFrame, catalog: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return each run's listed tables with its `target_env` and whether each `exists` there."""
    targets = runs.select("run_id", "target_env", *extra_columns)
    listed = join_skewed(
        _parse_listed_tables(listings), targets, ["run_id"], ["table_name"], "inner"
    )
    existing = get_public_tables(catalog).select(
        col(ENV).alias("target_env"), "table_name", lit(True).alias("exists")
    )
    joined = join_skewed(
        listed, existing, ["target_env", "table_name"], ["run_id"], "left"
    )
    return joined.fillna({"exists": False})


def get_tables_to_import(listings: DataFrame) -> DataFrame:
    """Return each run's table names with a 1-based `clear_order` and the run's `table_count`."""
    tables = _parse_listed_tables(listings).drop("in_public")
    with_counts = with_group_size(tables, ["run_id"], ["table_name"], "table_count")
    return with_preceding_sum(
        with_counts, "earlier", lit(1), ["run_id"], ["table_name"]
    ).select(
        "run_id",
        "table_name",
        (col("earlier") + 1).cast("int").alias("clear_order"),
        "table_count",
    )


def check_target_tables(
    listings: DataFrame, runs: DataFrame, catalog: DataFrame, protected: Collection[str]
) -> DataFrame:
    """Report the present, missing and at-risk target tables for each run with a listing.

    Truncation uses unqualified names, so a public table is at risk if it is protected, or if the
    export only has a table of the same name in another schema and will not reload it.
    """
    name = col("table_name")
    exists = col("exists")
    is_at_risk = exists & (is_listed(protected) | ~col("in_public"))
    summary = (
        _join_target_catalog(listings, runs, catalog)
        .groupBy("run_id")
        .agg(
            count("*").cast("int").alias("listed"),
            count_if(exists).cast("int").alias("present"),
            sorted_string_agg(when(~exists, name), ",").alias("missing_tables"),
            sorted_string_agg(when(is_at_risk, name), ",").alias("endangered_tables"),
        )
    )
    return (
        runs.select("run_id", "target_env")
        .join(listings.select("run_id").distinct(), "run_id", "left_semi")
        .join(summary, "run_id", "left")
        .fillna(0, ["listed", "present"])
    )


def _count_missing_lines(lines: DataFrame) -> DataFrame:
    """Count each run's missing or null lines, from 1 to its maximum `line_no`, as `lost_lines`."""
    line_numbers = lines.groupBy("run_id", "line_no").agg(
        (count("line") > 0).alias("has_text")
    )
    present_count = count_if(col("has_text") & (col("line_no") > 0))
    missing_count = greatest(F.max("line_no"), lit(0)) - present_count
    return line_numbers.groupBy("run_id").agg(missing_count.alias("lost_lines"))


def check_id_sequences(listings: DataFrame) -> DataFrame:
    """Check each exported table for a missing SEQUENCE SET entry for its id sequence.

    Truncating a table restarts its sequence, so without that entry the next insert hits a duplicate
    key. If the listing has `lost_lines`, a missing entry may be a false positive.
    """
    fields = col("fields")
    kind = array_join(F.slice(fields, KIND_FIELD, 2), " ")
    name = array_join(F.slice(fields, TABLE_FIELD, size(fields) - TABLE_FIELD), " ")
    entries = (
        listings.select(
            "run_id", regexp_extract_all("line", lit(_FIELD_PATTERN), 0).alias("fields")
        )
        .filter((array_size(fields) > TABLE_FIELD) & ~get(fields, 0).startswith(";"))
        .filter(kind.isin(DATA_ENTRY, SEQUENCE_ENTRY))
    )
    is_data = kind == DATA_ENTRY
    sequence = (
        when(is_data, concat(name, lit("_id_seq"))).otherwise(name).alias("sequence")
    )
    tables = (
        entries.groupBy(
            "run_id", get(fields, SCHEMA_FIELD - 1).alias("table_schema"), sequence
        )
        .agg(
            F.max(when(is_data, name)).alias("table_name"),
            bool_and(is_data).alias("sequence_missing"),
        )
        .filter(col("table_name").isNotNull())
        .drop("sequence")
    )
    return join_skewed(
        tables, _count_missing_lines(listings), ["run_id"], ["table_name"], "inner"
    )


def find_emptied_tables(
    listings: DataFrame, log: DataFrame, runs: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Find tables that an import truncated and that its log does not show as reloaded.

    The `reason` is `load_failed`, `never_loaded`, or `log_incomplete` if the table's log line may
    just be missing (the log has gaps or the import succeeded). A load with only duplicate key
    errors implies that the table is not empty. Runs without a log are excluded.
    """
    imports = runs.dropna(subset=["import_exit"])
    logged_imports = imports.join(_count_missing_lines(log), "run_id")
    load_results = (
        get_table_load_results(log)
        .groupBy("run_id", col("table_name").alias("qualified_name"))
        .agg(bool_or(col("status") != "failed").alias("has_rows"))
    )
    is_log_incomplete = (col("lost_lines") > 0) | (col("import_exit") == 0)
    reason = when(col("has_rows").isNotNull(), "load_failed").when(
        is_log_incomplete, "log_incomplete"
    )
    return (
        _join_target_catalog(
            listings, logged_imports, catalog, "lost_lines", "import_exit"
        )
        .withColumn("qualified_name", concat(lit(f"{PUBLIC_SCHEMA}."), "table_name"))
        .join(load_results, ["run_id", "qualified_name"], "left")
        .filter(col("exists") & ~holds(col("has_rows")))
        .withColumn("reason", reason.otherwise("never_loaded"))
        .select("run_id", "target_env", "table_name", "reason")
    )
