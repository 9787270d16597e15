"""Parse the diff responses in which targets compare a snapshot with their schema."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    lit,
    posexplode,
    when,
)

from envpromote.common.frames import unpivot_columns, with_column_evaluated_once
from envpromote.functions.columns import holds
from envpromote.functions.documents import get_json_field, get_truthy_field
from envpromote.model import HTTP_NO_CONTENT, HTTP_OK
from envpromote.operators.snapshots import with_parsed_json

# Maps each entity array in a diff to the name of its count column.
ENTITY_COUNT_COLUMNS = {
    "collections": "collection_count",
    "fields": "field_count",
    "relations": "relation_count",
}
_DIFF_ENTRIES_TYPE = """array<struct<
    collection:string, field:string, diff:array<struct<kind:string, path:array<string>>>>>"""


def was_applied() -> Column:
    """Return true if the target confirmed that it applied the run's diff."""
    return holds(col("apply_status").isin(HTTP_OK, HTTP_NO_CONTENT))


def with_diff(runs: DataFrame) -> DataFrame:
    """Add each response's parsed `diff` and `outcome`: identical, changes, invalid or failed."""
    status = col("diff_status")
    parsed = with_parsed_json(
        runs, "_answer", when(status == HTTP_OK, col("diff_body"))
    )
    outcome = (
        when(status == HTTP_NO_CONTENT, "identical")
        .when(col("diff").isNotNull(), "changes")
        .when(status == HTTP_OK, "invalid")
        .otherwise("failed")
    )
    return (
        with_column_evaluated_once(
            parsed, "diff", get_truthy_field(col("_answer"), "$.data.diff")
        )
        .withColumn("outcome", outcome)
        .drop("_answer")
    )


def summarize_diffs(runs: DataFrame) -> DataFrame:
    """Count changed collections, fields and relations per response, and flag diffs to apply."""
    outcome = col("outcome")

    def count_entries(entity: str) -> Column:
        entry_count = array_size(
            get_json_field(col("diff"), f"$.{entity}", "array<variant>")
        )
        return when(outcome.isin("identical", "changes"), coalesce(entry_count, lit(0)))

    return with_diff(runs.filter(col("diff_status").isNotNull())).select(
        "run_id",
        outcome,
        *(
            count_entries(entity).alias(name)
            for entity, name in ENTITY_COUNT_COLUMNS.items()
        ),
        (outcome == "changes").alias("apply_needed"),
    )


def changes(runs: DataFrame) -> DataFrame:
    """Return one row per change; table or column drops and data type changes are `destructive`."""
    entity_arrays = {
        entity: [
            get_json_field(col("diff"), f"$.{entity}", _DIFF_ENTRIES_TYPE).alias(
                "entries"
            )
        ]
        for entity in ENTITY_COUNT_COLUMNS
    }
    kind = col("change.kind")
    path = when(array_size("change.path") > 0, array_join("change.path", "."))
    drops_data = (kind == "D") & path.isNull() & (col("entity") != "relations")
    changes_data_type = (kind == "E") & (path == "schema.data_type")
    return (
        with_diff(runs.filter(col("diff_status") == HTTP_OK))
        .select("run_id", "apply_status", unpivot_columns("entity", entity_arrays))
        .select("*", posexplode("entries").alias("entry_index", "entry"))
        .select("*", posexplode("entry.diff").alias("change_index", "change"))
        .select(
            "run_id",
            "entity",
            (col("entry_index") + 1).alias("entry_no"),
            (col("change_index") + 1).alias("change_no"),
            "entry.collection",
            "entry.field",
            kind,
            path.alias("path"),
            holds(drops_data | changes_data_type).alias("destructive"),
            was_applied().alias("applied"),
        )
    )
