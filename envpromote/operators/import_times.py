"""Import duration statistics and predictions."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    exp,
    greatest,
    isnan,
    least,
    lit,
    log,
    percentile_approx,
    trunc,
    when,
)

from envpromote.functions.columns import holds
from envpromote.model import (
    FULL_MODE,
    IMPORT_LIMIT_SECONDS,
    REPLACE_MODE,
    TIMEOUT_EXIT_CODE,
)

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The relative rank error of `percentile_approx` is at most 1 / accuracy.
PERCENTILE_ACCURACY = 10_000

# Minimum variance of the log export size needed to estimate a slope.
_MIN_VARIANCE = 1e-9
# Clamping exponents to this magnitude keeps `exp` positive and finite.
_LOG_BOUND = 700.0


def _is_finite(value: Column) -> Column:
    return ~isnan(value) & (F.abs(value) != float("inf"))


def compute_duration_percentiles(runs: DataFrame) -> DataFrame:
    """Compute the run count, timeout count and duration percentiles per mode and quarter."""
    quarter = trunc(col("started_at").cast("date"), "quarter")
    percentiles = percentile_approx(
        "import_seconds", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        runs.filter(_is_finite(col("import_seconds")))
        .groupBy("run_mode", quarter.alias("quarter_start"))
        .agg(
            count("*").alias("run_count"),
            count_if(col("import_exit") == TIMEOUT_EXIT_CODE).alias("timeouts"),
            *(percentiles[index].alias(name) for index, name in enumerate(PERCENTILES)),
        )
    )


def _filter_import_runs(runs: DataFrame) -> DataFrame:
    return runs.filter(
        col("run_mode").isin(FULL_MODE, REPLACE_MODE) & (col("export_bytes") > 0)
    )


def fit_durations(runs: DataFrame) -> DataFrame:
    """Fit a least-squares regression of log seconds on log export bytes for each mode.

    Only successful imports are used. Sums use decimals so the fit is independent of partitioning.
    """
    seconds = col("import_seconds")
    is_successful = (col("import_exit") == 0) & _is_finite(seconds) & (seconds > 0)
    x, y = (
        log(name).cast("decimal(12,9)") for name in ("export_bytes", "import_seconds")
    )

    def mean(value: Column) -> Column:
        return F.sum(value).cast("double") / count("*")

    variance = mean(x * x) - mean(x) * mean(x)
    covariance = mean(x * y) - mean(x) * mean(y)
    slope = when(variance > _MIN_VARIANCE, covariance / variance).otherwise(0.0)
    return (
        _filter_import_runs(runs)
        .filter(is_successful)
        .groupBy("run_mode")
        .agg(slope.alias("slope"), (mean(y) - slope * mean(x)).alias("intercept"))
    )


def predict_durations(runs: DataFrame, since: date) -> DataFrame:
    """Predict durations of imports started on or after `since`, training on earlier runs."""
    is_training_run = col("started_at") < lit(since).cast("timestamp_ntz")
    # Safe to broadcast: at most one row per mode.
    coefficients = broadcast(fit_durations(runs.filter(is_training_run)))
    log_seconds = col("intercept") + col("slope") * log("export_bytes")
    clamped_log_seconds = greatest(
        least(log_seconds, lit(_LOG_BOUND)), lit(-_LOG_BOUND)
    )
    seconds = when(log_seconds.isNotNull(), exp(clamped_log_seconds))
    has_timeout_risk = (col("run_mode") == REPLACE_MODE) & (
        seconds >= IMPORT_LIMIT_SECONDS
    )
    return (
        _filter_import_runs(runs.filter(~is_training_run))
        .join(coefficients, "run_mode", "left")
        .select(
            "run_id",
            "run_mode",
            seconds.alias("predicted_seconds"),
            holds(has_timeout_risk).alias("timeout_risk"),
        )
    )
