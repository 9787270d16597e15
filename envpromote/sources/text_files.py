"""Read the plain-text import logs and contents listings produced by the load tools."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, monotonically_increasing_id, substring_index

from envpromote.common.locations import Location
from envpromote.common.ordered import with_preceding_sum


def read_chunks(folder: Location, separator: str) -> DataFrame:
    """Read each `file` as delimited `text` chunks, whose order is given by `split`, then `place`."""
    return folder.spark.read.text(folder.path, lineSep=separator).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        col("value").alias("text"),
    )


def get_file_window_args() -> tuple[list[str], list[str], Column]:
    """Return the partition keys, sort keys and block column for per-file running aggregates."""
    return ["file"], ["split", "place"], col("split")


def read_lines(folder: Location) -> DataFrame:
    """Read one file per run into the line schema expected by the log and listing operators.

    `run_id` is the file name and `line_no` is 1-based. Large files are read in parallel.
    """
    lines = read_chunks(folder, "\n")
    return with_preceding_sum(lines, "earlier", lit(1), *get_file_window_args()).select(
        substring_index("file", "/", -1).alias("run_id"),
        (col("earlier") + 1).alias("line_no"),
        col("text").alias("line"),
    )
