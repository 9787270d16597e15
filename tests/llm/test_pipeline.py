from collections import Counter

import pytest

import corpus_pipeline
from envpromote.common.locations import Location
from envpromote.errors import ConflictError
from envpromote.llm.queries import SURROGATE_KEY_SETTING
from tests.llm.samples import (
    documents,
    make_edge_case_rows,
    generate_text,
    check_and_collect_texts,
    split_words,
)


@pytest.fixture
def data_dir(spark, tmp_path) -> str:
    benchmark_df = spark.createDataFrame(
        [(1, generate_text("test item", 20))], "item_id long, text string"
    )
    benchmark_df.write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, data_dir, folder):
    rows = [
        (n, f"{generate_text(n, 80)}\nAll rights reserved", "ab"[n % 2])
        for n in range(20)
    ]
    rows += [
        (20, "too short", "a"),
        (21, generate_text(3, 80).upper(), "a"),
        (22, f"{generate_text(22, 60)} {generate_text('test item', 10)}", "a"),
        (
            23,
            f"{generate_text(23, 60)} someone@mail.test",
            "c",
        ),  # Synthetic email address
        *make_edge_case_rows(),
    ]
    docs = input_df = documents(spark, rows)
    dropped_ids = {}
    snapshots = [Counter(row[:2] for row in rows)]
    for name, stage in corpus_pipeline.STAGES:
        docs = (folder / name).write(stage(spark, docs, data_dir))
        snapshots.append(check_and_collect_texts(docs, input_df))
        before, after = (
            Counter(row[0] for row in snapshot.elements())
            for snapshot in snapshots[-2:]
        )
        dropped_ids[name] = set(before - after)

    assert dropped_ids["quality_rules"] == {20, 9001, 9002, 9003, 9004, None, -(2**63)}
    assert dropped_ids["near_duplicates"] == {21, 9005}
    assert dropped_ids["decontamination"] == {22}
    assert not dropped_ids["personal_data"]
    assert not any("rights" in text or "someone" in text for _, text in snapshots[-2])
    before, after = (
        sum(len(split_words(x)) for _, x in snapshot.elements())
        for snapshot in snapshots[-2:]
    )
    assert abs(before - after) <= 2 and max(snapshots[-1].values()) == 3


@pytest.fixture
def stage_inputs(spark, data_dir, monkeypatch) -> list[Location]:
    """Replace the stages with passthrough stubs that each record one of their input files."""
    documents(spark, [(1, "one two")]).write.parquet(f"{data_dir}/documents.parquet")
    input_files = []

    def passthrough(spark, docs, data_dir):
        assert not any(file.exists() for file in input_files[1:])
        input_files.append(Location(spark, docs.inputFiles()[0]))
        return docs

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, passthrough) for name in "abcd"]
    )
    return input_files


def test_run_deletes_intermediate_outputs(spark, data_dir, stage_inputs):
    assert corpus_pipeline.run(spark, data_dir).count() == 1
    assert [file.exists() for file in stage_inputs] == [True, False, False, False]


def test_failed_run_deletes_intermediate_outputs(spark, data_dir, stage_inputs):
    name, passthrough = corpus_pipeline.STAGES[-1]

    def fail(*args):
        passthrough(*args)
        raise RuntimeError("the last stage fails")

    corpus_pipeline.STAGES[-1] = name, fail
    with pytest.raises(RuntimeError, match="the last stage fails"):
        corpus_pipeline.run(spark, data_dir)
    assert [file.exists() for file in stage_inputs] == [True, False, False, False]


def test_cli_requires_surrogate_key_and_new_output_dir(
    spark, data_dir, stage_inputs, configure, monkeypatch
):
    monkeypatch.setattr(corpus_pipeline, "build_session", lambda: spark)
    argv = [data_dir, f"{data_dir}/mix"]
    with pytest.raises(SystemExit):
        corpus_pipeline.main(argv)
    configure(SURROGATE_KEY_SETTING, "made up for the test")
    corpus_pipeline.main(argv)
    with pytest.raises(ConflictError):
        corpus_pipeline.main(argv)
    assert spark.read.parquet(argv[1]).count() == 1


def test_empty_input(spark, data_dir):
    docs = documents(spark, [])
    docs.write.parquet(f"{data_dir}/documents.parquet")
    assert not check_and_collect_texts(corpus_pipeline.run(spark, data_dir), docs)


def test_sample_corpus(spark, sample_dir):
    rows = corpus_pipeline.run(spark, sample_dir).collect()
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows) > 0
    assert len({row.text for row in rows if row.epoch == 0}) == len(
        {row.doc_id for row in rows}
    )
    assert all(row.n_chars == len(row.text) and row.epoch < 3 for row in rows)
