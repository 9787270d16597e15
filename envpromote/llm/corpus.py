"""Internal representation of a document table, shared by all document operators.

A document table has `doc_id`, `text` and any other columns. Operators compute their results on
narrow DataFrames and join them back on `KEY_COLUMNS`, which also distinguishes rows with null or
duplicate ids. Input columns are nested in a struct to avoid name collisions with operator columns.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, length, lit, struct, xxhash64
from pyspark.sql.types import IntegerType, LongType

from envpromote.common.skew import estimate_size_bytes, fits_broadcast_threshold
from envpromote.functions.columns import named

KEY_COLUMNS = ("doc_id", "digest")

# Spark's minimum file split size, regardless of how many cores are idle.
_MIN_SPLIT_BYTES = 4 << 20


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition across all cores if the input is too small to produce a split for each."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    too_small = estimate_size_bytes(df) < parallelism * _MIN_SPLIT_BYTES
    return df.repartition(parallelism) if too_small else df


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def as_build_side(df: DataFrame) -> DataFrame:
    """Prepare a narrow DataFrame as the build side of a hash join, to avoid sorting document text.

    Spark broadcasts it if it is small enough. Otherwise, a shuffle hash join hint is added.
    """
    return df if fits_broadcast_threshold(df) else df.hint("shuffle_hash")


class Corpus:
    """Documents stored in `rows` as `doc_id`, `digest`, `text`, `source` and a `given` struct.

    `source` comes from `source_column`, or is null if none is set. `digest` hashes the id, text
    and source, so rows with equal keys match on every field that the operator reads.
    """

    def __init__(self, df: DataFrame, source_column: str | None = None) -> None:
        self._schema = df.schema
        doc_id = F.col("doc_id").cast("long")
        text = F.col("text").cast("string")
        source = (named(source_column) if source_column else lit(None)).cast("string")
        self.rows = ensure_parallelism(df).select(
            doc_id.alias("doc_id"),
            xxhash64(doc_id, text.isNull(), text, source).alias("digest"),
            text.alias("text"),
            source.alias("source"),
            struct(*(named(col) for col in df.columns if col.lower() != "text")).alias(
                "given"
            ),
        )

    def join(self, results_df: DataFrame, how: str = "left") -> DataFrame:
        """Join the corpus with `results_df`, which must be unique on `KEY_COLUMNS`.

        Results grow with the corpus, so they are never broadcast and the query plan is the same at
        any scale. A shuffle hash join avoids sorting the document text.
        """
        renamed_df = results_df.withColumnsRenamed(
            {name: f"found_{name}" for name in KEY_COLUMNS}
        )
        join_condition = F.col("doc_id").eqNullSafe(F.col("found_doc_id"))
        join_condition &= F.col("digest") == F.col("found_digest")
        joined_df = self.rows.join(renamed_df.hint("shuffle_hash"), join_condition, how)
        return joined_df.drop("found_doc_id", "found_digest")

    def documents(
        self, df: DataFrame, new_text: Column | None = None, *extra_cols: str
    ) -> DataFrame:
        """Project internal rows back to the input schema and append `extra_cols`.

        A non-null `new_text` replaces the text, and an integer `n_chars` is updated to match.
        An extra column replaces any input column with the same name.
        """
        new_text_col = F.col("new_text")
        columns = []
        for field in self._schema:
            name = field.name.lower()
            value = F.col("given")[field.name]
            if name == "text":
                value = coalesce(new_text_col, F.col("text"))
            elif name == "n_chars" and isinstance(
                field.dataType, IntegerType | LongType
            ):
                value = coalesce(length(new_text_col), value)
            if name not in extra_cols:
                columns.append(value.alias(field.name))
        new_text = lit(None).cast("string") if new_text is None else new_text
        return df.withColumn("new_text", new_text).select(*columns, *extra_cols)
