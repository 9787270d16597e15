"""Validate and count references from content to files.

Counts are pre-aggregated per file before the join to the files table. This avoids skew: a
placeholder image referenced by a third of all rows reaches the join as a single row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, lit, when

from envpromote.common.frames import Tables, union_all
from envpromote.common.skew import join_skewed
from envpromote.functions.columns import holds, sum_if
from envpromote.functions.identifiers import canonical_uuid
from envpromote.model import FILES, ID, IMAGE_COLUMN, REFERENCES


def _build_file_lookup(files: DataFrame, scope_columns: Sequence[str]) -> DataFrame:
    return files.select(
        *scope_columns, col(ID).alias("file_id"), lit(True).alias("found")
    )


def _state(has_image: Column) -> Column:
    return (
        when(~has_image, "null")
        .when(col("file_id").isNull(), "malformed")
        .when(col("found"), "working")
        .otherwise("dangling")
    )


def classify_images(
    df: DataFrame, files: DataFrame, scope_columns: Sequence[str] = ()
) -> DataFrame:
    """Add each row's `file_id` and `image_state`: null, malformed, dangling or working.

    Images are joined to files on `scope_columns` and the file id.
    """
    image = col(IMAGE_COLUMN)
    with_file_id = df.withColumn("file_id", canonical_uuid(image))
    joined = join_skewed(
        with_file_id,
        _build_file_lookup(files, scope_columns),
        [*scope_columns, "file_id"],
        [ID],
        "left",
    )
    state = _state(image.isNotNull()).alias("image_state")
    return joined.select(*df.columns, "file_id", state)


def build_reference_report(
    df: DataFrame,
    files: DataFrame,
    scope_columns: Sequence[str] = (),
    group_columns: Sequence[str] = (),
) -> DataFrame:
    """Count the rows in each image state and the distinct missing files, per scope and group."""
    image = col(IMAGE_COLUMN)
    state = _state(col("has_image"))
    ref_count = col("count")
    return (
        df.withColumns(
            {"file_id": canonical_uuid(image), "has_image": image.isNotNull()}
        )
        .groupBy(*scope_columns, *group_columns, "file_id", "has_image")
        .count()
        .join(
            _build_file_lookup(files, scope_columns),
            [*scope_columns, "file_id"],
            "left",
        )
        .groupBy(*scope_columns, *group_columns)
        .agg(
            F.sum(ref_count).alias("total"),
            sum_if(state == "null", ref_count).alias("null_refs"),
            sum_if(state == "malformed", ref_count).alias("malformed"),
            sum_if(state == "dangling", ref_count).alias("dangling"),
            sum_if(state == "working", ref_count).alias("working"),
            count_if(state == "dangling").alias("missing_files"),
        )
        .fillna(0, ["total", "null_refs", "malformed", "dangling", "working"])
    )


def count_valid_references(
    df: DataFrame, files: DataFrame, scope_columns: Sequence[str] = ()
) -> DataFrame:
    """Count the rows whose image references an existing file, grouped by `scope_columns`.

    `strict_working` mirrors a database check with a strict uuid cast: a single malformed value
    fails the whole statement, and the count is reported as 0.
    """
    strict_count = when(col("malformed") == 0, col("working")).otherwise(0)
    report = build_reference_report(df, files, scope_columns)
    return report.select(
        *scope_columns, "working", strict_count.alias("strict_working")
    )


def count_file_references(tables: Tables) -> DataFrame:
    """Return the `use_count` per `file_id` across all file foreign keys and image columns."""

    def extract_file_ids(df: DataFrame) -> DataFrame:
        file_columns = [
            col(name) for name in df.columns if REFERENCES.get(name) == FILES
        ]
        if IMAGE_COLUMN in df.columns:
            file_columns.append(canonical_uuid(col(IMAGE_COLUMN)))
        return df.select(explode(array(*file_columns)).alias("file_id"))

    references = union_all(map(extract_file_ids, tables.values())).dropna()
    return references.groupBy("file_id").agg(count("*").alias("use_count"))


def _select_file_metadata(files: DataFrame) -> DataFrame:
    return files.select(col(ID).alias("file_id"), "filename_download", "filesize")


def missing_files(
    content: Tables, source_files: DataFrame, target_files: DataFrame
) -> DataFrame:
    """Return referenced files missing from the target, flagging those that exist in the source."""
    source_metadata = _select_file_metadata(source_files).withColumn(
        "in_source", lit(True)
    )
    return (
        count_file_references(content)
        .join(_select_file_metadata(target_files), "file_id", "left_anti")
        .join(source_metadata, "file_id", "left")
        .withColumn("in_source", holds(col("in_source")))
        .select("file_id", "use_count", "in_source", "filename_download", "filesize")
    )


def find_unused_files(files: DataFrame, after: Tables, before: Tables) -> DataFrame:
    """Return files not referenced by the `after` tables, with their reference count in `before`."""
    return (
        _select_file_metadata(files)
        .join(count_file_references(after), "file_id", "left_anti")
        .join(
            count_file_references(before).withColumnRenamed("use_count", "uses_before"),
            "file_id",
            "left",
        )
        .fillna(0, ["uses_before"])
    )
