"""Store the snapshots downloaded by runs as raw bodies, unwrapped payloads and typed fields."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from envpromote.common.frames import union_all
from envpromote.common.locations import Location
from envpromote.common.parallel import run_concurrently
from envpromote.common.scratch import materialize
from envpromote.operators import snapshots


def take_in(runs: DataFrame, folder: Location) -> DataFrame:
    """Ingest valid snapshots unchanged, quarantine the rest, and return all validation results."""
    result_columns = ["run_id", "verdict", "body_bytes", "file_name"]
    validated_df = snapshots.validate_snapshots(runs)
    accepted_df = validated_df.filter(col("verdict") == "accepted").select(
        *result_columns, "snapshot_body"
    )
    stored_dfs = run_concurrently(
        folder.spark,
        lambda: (folder / "accepted").write(accepted_df),
        lambda: (folder / "rejected").write(
            snapshots.get_rejected_snapshots(validated_df)
        ),
    )
    return union_all(stored_dfs).select(*result_columns)


def store_payloads(runs: DataFrame, folder: Location) -> DataFrame:
    """Store each unwrapped payload in the form a diff expects, and return its metadata."""
    return (folder / "payloads").write(snapshots.extract_metadata(runs)).drop("payload")


def store_fields(runs: DataFrame, folder: Location) -> DataFrame:
    """Store and return the fields table, and quarantine bodies that are not valid JSON."""
    invalid_body = when(~col("is_json"), col("snapshot_body")).alias("snapshot_body")
    contents_df = snapshots.contents(runs)
    parsed_df = materialize(
        contents_df.select("run_id", "is_json", "fields", "relations", invalid_body)
    )
    invalid_json_df = parsed_df.filter(~col("is_json")).select(
        "run_id", "snapshot_body"
    )
    fields_df, _ = run_concurrently(
        folder.spark,
        lambda: (folder / "fields").write(snapshots.fields(parsed_df)),
        lambda: (folder / "not_json").write(invalid_json_df),
    )
    return fields_df
