"""Intermediate tables, kept in the shared folder that `spark.checkpoint.dir` names."""

import tempfile
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from envpromote.common.frames import write_and_observe
from envpromote.common.locations import Location
from envpromote.common.session import is_local
from envpromote.common.skew import fits_broadcast_threshold
from envpromote.errors import RefusedError


def _get_checkpoint_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RefusedError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="envpromote-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> Location:
    """Return a unique scratch location on shared storage that survives executor loss."""
    return (Location(spark, _get_checkpoint_dir(spark)) / "envpromote").fresh(prefix)


def materialize(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of `rows` by writing a scratch table that lasts until application exit.

    The table survives executor loss and gives the optimizer accurate size statistics.
    """
    scratch_dir = create_scratch_dir(rows.sparkSession, "step")
    materialized_df = scratch_dir.write(rows)
    scratch_dir.remove_at_exit()
    return materialized_df


def materialize_measured(rows: DataFrame, measure: Column) -> tuple[DataFrame, Any]:
    """Like `materialize`, but also return an aggregate metric computed in the same pass."""
    return write_and_observe(materialize, rows, measure)


def materialize_if_large(rows: DataFrame) -> DataFrame:
    """Materialize `rows` unless the input is small enough that recomputing it is cheaper."""
    return rows if fits_broadcast_threshold(rows) else materialize(rows)
