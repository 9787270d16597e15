"""SparkSession creation and configuration."""

import re
import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Splitting a skewed join partition is worth an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    # Recording the Python call site of every column expression slows down wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_settings_lock = threading.RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to `spark-submit`."""
    builder = SparkSession.builder.appName("envpromote")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SPARK_CONF, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return True if Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply any settings not already set on the session, and unset them on exit."""
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
