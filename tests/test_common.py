"""Tests for skewed joins, running aggregates, storage locations and scratch directories."""

from random import Random
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id, when

from envpromote.common.locations import escape_path_segment
from envpromote.common.ordered import with_preceding_last, with_preceding_sum
from envpromote.common.parallel import run_concurrently
from envpromote.common.scratch import materialize, create_scratch_dir
from envpromote.common.skew import join_skewed
from envpromote.errors import ConflictError, RefusedError
from envpromote.sources.journal import Journal
from tests.support import to_multiset, create_df


@pytest.fixture
def uncoalesced(configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")


def create_skewed_df(spark, num_rows):
    """Create a DataFrame where a third of the rows share a hot key and a third have null keys."""
    bucket = col("id") % 3
    key = when(bucket == 0, 7).when(bucket == 1, col("id"))
    return spark.range(num_rows).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("threshold", ["-1", "100kb"])
def test_skewed_join_matches_regular_join(spark, configure, threshold, how):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    left_df = create_skewed_df(spark, 900)
    right_df = spark.range(50_000).select(
        (col("id") / 2).cast("int").alias("key"), "id"
    )
    right_df = right_df.filter(col("key") % 5 != 0).withColumnRenamed("id", "partner")
    joined_df = join_skewed(left_df, right_df, ["key"], ["id"], how)
    assert to_multiset(joined_df) == to_multiset(left_df.join(right_df, "key", how))


def test_skewed_join_handles_hot_keys_on_either_or_both_sides(spark, nothing_is_small):
    left_df = spark.range(400).selectExpr("id", "if(id < 200, id % 2, id - 198) AS key")
    right_df = spark.range(400).selectExpr(
        "id AS partner", "if(id < 99, 1 + id % 2, id - 99) AS key"
    )
    joined_df = join_skewed(
        left_df, right_df, ["key"], ["id"], "inner", spread_other_by=["partner"]
    )
    assert to_multiset(joined_df) == to_multiset(left_df.join(right_df, "key"))


def test_hot_and_null_keys_are_balanced_across_partitions(
    spark, nothing_is_small, uncoalesced
):
    num_rows = 3_000_000
    right_df = spark.range(num_rows).select(
        col("id").alias("key"), col("id").alias("partner")
    )
    joined_df = join_skewed(
        create_skewed_df(spark, num_rows), right_df, ["key"], ["id"], "left"
    )
    partition_sizes = dict(
        joined_df.groupBy(spark_partition_id()).count().collect()
    ).values()
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1.1 * num_rows / 8


@pytest.mark.parametrize("block", [None, "place div 7"])
def test_running_aggregates_match_python_reference(
    spark, either_size, uncoalesced, block
):
    rng = Random(5)
    keys = ["hot", "hot", "hot", "b", None]
    rows = [
        (rng.choice(keys), n, rng.choice([None] * 9 + [n])) for n in range(-40, 300)
    ]
    expected = []
    totals = {"hot": 0, "b": 0}
    last_values = {}
    for key, position, value in rows:
        expected.append((position, totals.get(key), last_values.get(key)))
        if key is not None and value is not None:
            totals[key], last_values[key] = totals[key] + value, value

    df = create_df(
        spark, "key string, place int, value int", rng.sample(rows, len(rows))
    )
    window_args = col("value"), ["key"], ["place"], block and expr(block)
    summed_df = with_preceding_sum(df, "total", *window_args)
    result_df = with_preceding_last(summed_df, "last", *window_args)
    assert to_multiset(result_df, "place", "total", "last") == to_multiset(expected)


def test_salted_join_recovers_from_lost_shuffle_files(spark, nothing_is_small):
    right_df = spark.range(9000).select(
        col("id").alias("key"), col("id").alias("partner")
    )
    joined_df = join_skewed(
        materialize(create_skewed_df(spark, 9000)), right_df, ["key"], ["id"], "left"
    )
    expected = to_multiset(joined_df.collect())
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert to_multiset(joined_df.collect()) == expected


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(checkpoint_dir.removeprefix("file:") in file for file in files)


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RefusedError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(conf={}, sparkContext=context), "step")


def test_escaped_names_are_distinct_single_path_segments():
    names = ["dor3-Preview", "a/b", "a b", "a*", "..", "_hidden", "a~2f~b", "zö"]
    segments = [escape_path_segment(name) for name in names]
    assert segments[0] == names[0] and len(set(segments)) == len(names)
    assert not any(
        set(segment) & set("/* ") or segment[0] in "._" for segment in segments
    )


def test_create_json_does_not_overwrite_existing_file(folder, tmp_path):
    (folder / "a.json").create_json({"first": "é"})
    with pytest.raises(ConflictError):
        (folder / "a.json").create_json({"second": 2})
    assert (folder / "a.json").read_json() == {"first": "é"}
    assert not list(tmp_path.glob("*.draft"))


def test_journal_append_is_idempotent_and_rejects_conflicts(folder):
    journal = Journal(folder)
    for sequence_number in range(11):
        assert journal.last_number() == sequence_number
        journal.append({"number": sequence_number + 1}, sequence_number)
    journal.append({"number": 11}, 10)
    with pytest.raises(ConflictError):
        journal.append({"number": -1}, 10)
    assert journal.entry(journal.last_number()) == {"number": 11}
