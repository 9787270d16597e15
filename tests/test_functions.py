"""Edge-case tests for column expressions."""

from datetime import datetime

import pytest
from pyspark.sql.functions import col

from envpromote.functions import documents, hashing, identifiers, log_lines, times
from envpromote.operators import diff_responses, snapshots
from envpromote.sources.fleet import RUNS, SCHEMAS
from tests.support import to_multiset, create_df

UUID = "0a1b2c3d-4e5f-4a6b-8c7d-9e0f1a2b3c4d"


def assert_expression_results(spark, expression, cases, data_type="string"):
    df = create_df(spark, f"value {data_type}", [(value,) for value in cases])
    assert dict(df.select("value", expression(col("value"))).collect()) == cases


def test_normalizes_valid_uuid_formats_and_nulls_malformed_values(spark):
    digits = UUID.replace("-", "")
    grouped_digits = "-".join(digits[start : start + 4] for start in range(0, 32, 4))
    valid = [
        UUID,
        UUID.upper(),
        f"{{{UUID}}}",
        digits,
        grouped_digits,
        f"{{{digits.upper()}}}",
    ]
    malformed = [
        None,
        "",
        f" {UUID}",
        f"{UUID}\n",
        f"{{{UUID}",
        f"{UUID}}}",
        f"{UUID}-",
        UUID[:-1],
    ]
    malformed += [
        UUID.replace("-", "--", 1),
        f"{digits[:3]}-{digits[3:]}",
        UUID.replace("0", "０"),
    ]
    cases = dict.fromkeys(valid, UUID) | dict.fromkeys(malformed)
    assert_expression_results(spark, identifiers.canonical_uuid, cases)


def test_email_normalization_only_lowercases_ascii_and_trims_spaces(spark):
    cases = {" A@B ": "a@b", "É@b": "É@b", "\ta@b": "\ta@b", "  ": None, None: None}
    assert_expression_results(spark, identifiers.canonical_address, cases)


def test_timestamps_in_dst_gap_are_not_shifted(spark):
    dst_gap = datetime(2024, 3, 31, 2, 30, 15, 120000)
    midnight = datetime(2025, 1, 2)
    file_stamp_cases = {dst_gap: "20240331_023015", midnight: "20250102_000000"}
    text_cases = {
        dst_gap: "2024-03-31 02:30:15.120000",
        midnight: "2025-01-02 00:00:00.000000",
        None: None,
    }
    assert_expression_results(
        spark, times.file_stamp, file_stamp_cases, "timestamp_ntz"
    )
    assert_expression_results(
        spark, times.microsecond_text, text_cases, "timestamp_ntz"
    )
    assert_expression_results(
        spark,
        times.minute_start,
        {dst_gap: datetime(2024, 3, 31, 2, 30)},
        "timestamp_ntz",
    )


def test_strict_json_requires_exactly_one_complete_value(spark):
    valid = ["{}", ' \n{"a": [1]}\r\n', "null", "false", '"text"', "-1.5e3"]
    malformed = [
        None,
        "",
        " ",
        "{",
        "{} x",
        "{}{}",
        "{}]",
        "1,2",
        "{'a': 1}",
        "[1,]",
        "NaN",
        "01",
    ]
    cases = dict.fromkeys(valid, True) | dict.fromkeys(malformed, False)
    assert_expression_results(
        spark, lambda text: documents.parse_strict_json(text).isNotNull(), cases
    )


def test_only_json_null_and_false_are_falsy(spark):
    def has_data(text):
        return documents.get_truthy_field(
            documents.parse_strict_json(text), "$.data"
        ).isNotNull()

    values = {
        "null": False,
        "false": False,
        '"false"': True,
        "0": True,
        '""': True,
        "[]": True,
    }
    cases = {f'{{"data": {value}}}': truthy for value, truthy in values.items()}
    assert_expression_results(
        spark, has_data, cases | {'{"Data": 1}': False, '["data"]': False}
    )


def test_duplicate_json_keys_use_last_value(spark):
    body = '{"data": null, "data": {"vendor": "a", "vendor": "b", "diff": {"fields": [1, 2]}}}'
    run = {
        "snapshot_status": 200,
        "snapshot_body": body,
        "diff_status": 200,
        "diff_body": body,
    }
    runs_df = create_df(spark, SCHEMAS[RUNS], [run])
    original_conf = spark.conf.getAll
    assert snapshots.extract_metadata(runs_df).first().vendor == "b"
    assert diff_responses.summarize_diffs(runs_df).first().field_count == 2
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("stand_in", [hashing.row_hash, hashing.row_digest])
def test_similar_rows_have_distinct_hashes(spark, stand_in):
    rows = [
        {},
        {"a": ""},
        {"a": "x"},
        {"b": "x"},
        {"a": "xy", "b": ""},
        {"a": "x", "b": "y"},
    ]
    rows += [
        {"tags": tags}
        for tags in ([], [None], ["x"], ["x", None], [None, "x"], ["null"])
    ]
    rows += [{"time": datetime(2024, 1, 1, microsecond=micros)} for micros in (0, 1)]
    df = create_df(
        spark, "a string, b string, tags array<string>, time timestamp_ntz", rows
    )
    reordered_df = df.select(*reversed(df.columns))
    hashes_df = df.select(stand_in(df.schema))
    assert hashes_df.distinct().count() == len(rows)
    assert (
        hashes_df.collect()
        == reordered_df.select(stand_in(reordered_df.schema)).collect()
    )


def test_error_signatures_match_quotes_left_to_right(spark):
    cases = {
        'relation "a1" has 12 "b': 'relation ? has # "b',
        '""x"\n"': "?x?",
        "١": "١",
    }
    assert_expression_results(spark, log_lines.signature, cases)


def test_parses_valid_json_exceeding_default_parser_limits(spark):
    oversized = [f'"{"x" * 21_000_000}"', "[" * 1100 + "]" * 1100, "1" * 1100]
    oversized += ['{"a":' * 4000 + "1" * 5000 + "}" * 4000, f'{{"{"k" * 60_000}": 1}}']
    malformed = ["[" * 1100 + "NaN" + "]" * 1100, "[" * 90_000]
    field = '"fields": [{"collection": "a", "field": "b"}]'
    rows = [
        {"run_id": n, "snapshot_status": 200, "diff_status": 200}
        | dict.fromkeys(("snapshot_body", "diff_body"), body)
        for n, value in enumerate(oversized + malformed)
        for body in [
            f'{{"data": {{"version": {value}, {field}, "diff": {{{field}}}}}}}'
        ]
    ]
    runs_df = create_df(spark, SCHEMAS[RUNS], rows)
    valid_ids = to_multiset([n] for n in range(len(oversized)))
    metadata_df = snapshots.extract_metadata(runs_df).filter(
        "has_version and payload is not null"
    )
    assert to_multiset(metadata_df, "run_id") == valid_ids
    assert (
        to_multiset(snapshots.fields(snapshots.contents(runs_df)), "run_id")
        == valid_ids
    )
    assert (
        to_multiset(
            diff_responses.summarize_diffs(runs_df).filter("field_count = 1"), "run_id"
        )
        == valid_ids
    )


def test_small_batch_of_simple_json_is_parsed_without_python_udf(spark, folder):
    def write_and_extract_metadata(name: str, body: str):
        run = {"run_id": 1, "snapshot_status": 200, "snapshot_body": body}
        return snapshots.extract_metadata(
            (folder / name).write(create_df(spark, SCHEMAS[RUNS], [run]))
        )

    for name, version in {"ordinary": "1", "deep": "[" * 1100 + "]" * 1100}.items():
        metadata_df = write_and_extract_metadata(
            name, f'{{"data": {{"version": {version}}}}}'
        )
        plan = metadata_df._jdf.queryExecution().executedPlan().toString()
        assert ("Python" in plan) == (name == "deep")
        assert to_multiset(
            metadata_df.filter("payload is not null"), "has_version"
        ) == to_multiset([[True]])
