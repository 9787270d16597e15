"""Tests for sketches on inputs too large to be exact, and duration prediction on sparse history."""

import math
from datetime import date, datetime

import pytest
from pyspark.sql.functions import lit

from envpromote.operators import import_times, summaries
from tests.support import to_multiset, create_df

RUNS_SCHEMA = """run_id bigint, started_at timestamp_ntz, run_mode string, export_bytes bigint,
    import_exit int, import_seconds double"""
PAST = datetime(2025, 6, 30, 23, 59)
SINCE = date(2025, 7, 1)
FUTURE = datetime(2025, 7, 1)


def collect_predictions_by_run(runs):
    return {
        row.run_id: row for row in import_times.predict_durations(runs, SINCE).collect()
    }


def test_drift_estimate_is_within_tolerance_for_large_tables(spark):
    source_df = spark.range(400_000).withColumn("env", lit("a"))
    target_df = spark.range(300_000, 500_000).withColumn("env", lit("b"))
    sketches_df = summaries.row_sketches({"t": source_df.union(target_df)})
    pairs_df = create_df(
        spark, "source_env string, target_env string", [("a", "b"), ("a", "empty")]
    )
    estimates_df = summaries.estimate_drift(sketches_df, pairs_df, ["t"])
    drift = {row.target_env: row for row in estimates_df.collect()}
    assert drift["b"].distinct_rows == pytest.approx(500_000, rel=0.03)
    assert (drift["empty"].distinct_rows, drift["empty"].shared_rows) == (400_000, 0)


def test_fingerprints_ignore_order_and_partitioning_but_detect_swapped_values(spark):
    rows = [("a", 1, "x"), ("a", 2, "y"), ("b", 2, "y"), ("b", 1, "x")]
    swapped_rows = [("c", 1, "y"), ("c", 2, "x")]
    df = create_df(spark, "env string, id bigint, value string", rows + swapped_rows)
    fingerprints_df = summaries.compute_fingerprints({"t": df.coalesce(1)})
    assert to_multiset(fingerprints_df, "env", "same_as") == to_multiset(
        [("a", "a"), ("b", "a"), ("c", "c")]
    )
    assert to_multiset(fingerprints_df) == to_multiset(
        summaries.compute_fingerprints({"t": df.repartition(5)})
    )


def test_predicts_geometric_mean_for_single_size_and_null_without_history(spark):
    past_runs = [(1, PAST, "full", 100, 0, 2.0), (2, PAST, "full", 100, 0, 8.0)]
    unfinished_runs = [
        (3, PAST, "replace", 100, 124, 1800.0),
        (4, PAST, "replace", 9, 0, math.nan),
    ]
    future_runs = [(5, FUTURE, "full", 10**9), (6, FUTURE, "replace", 10**9)]
    predictions = collect_predictions_by_run(
        create_df(spark, RUNS_SCHEMA, past_runs + unfinished_runs + future_runs)
    )
    assert predictions[5].predicted_seconds == pytest.approx(4)
    assert (predictions[6].predicted_seconds, predictions[6].timeout_risk) == (
        None,
        False,
    )


def test_steep_regression_slope_predicts_positive_finite_durations(spark):
    past_runs = [(1, PAST, "replace", 1000, 0, 1.0), (2, PAST, "replace", 1001, 0, 1e6)]
    future_runs = [(3, FUTURE, "replace", 1), (4, FUTURE, "replace", 2**62)]
    predictions = collect_predictions_by_run(
        create_df(spark, RUNS_SCHEMA, past_runs + future_runs)
    )
    assert all(0 < row.predicted_seconds < math.inf for row in predictions.values())
    assert [predictions[run_id].timeout_risk for run_id in (3, 4)] == [False, True]


def test_predictions_ignore_partitioning_and_have_no_target_leakage(spark):
    past_runs = [(n, PAST, "full", n**3, 0, n * 1.1 + n % 7) for n in range(1, 300)]
    fast_df = create_df(
        spark, RUNS_SCHEMA, [*past_runs, (300, FUTURE, "full", 5000, 0, 1.0)]
    )
    slow_df = create_df(
        spark, RUNS_SCHEMA, [*past_runs, (300, FUTURE, "full", 5000, 0, 900.0)]
    )
    assert collect_predictions_by_run(
        fast_df.coalesce(1)
    ) == collect_predictions_by_run(slow_df.repartition(7))
