"""Tests for logs that span multiple blocks or input splits, using synthetic log lines."""

from envpromote.functions.log_lines import DUPLICATE_KEY_MESSAGE, SECTION_PREFIX
from envpromote.operators import import_logs
from envpromote.sources.text_files import read_lines
from tests.support import to_multiset, create_df


def test_section_continues_across_blocks_without_section_header(spark):
    lines = {
        1: "ERROR: before any section",
        2: f'{SECTION_PREFIX}public.a"',
        9: f"ERROR: {DUPLICATE_KEY_MESSAGE}",
        30: f"ERROR: {DUPLICATE_KEY_MESSAGE}",
        31: f'{SECTION_PREFIX}public.b"',
        32: f'{SECTION_PREFIX}public.a"',
        99: "ERROR: something else",
    }
    rows = [(7, line_no, line) for line_no, line in lines.items()]
    log_df = create_df(spark, "run_id bigint, line_no bigint, line string", rows * 2)
    assert to_multiset(
        import_logs.get_table_load_results(log_df, lines_per_block=4)
    ) == to_multiset(
        [
            (7, 2, "public.a", "duplicates_only", 2, 2),
            (7, 31, "public.b", "loaded", 0, 0),
            (7, 32, "public.a", "failed", 1, 0),
        ]
    )


def test_line_numbers_are_continuous_across_input_splits(folder, tmp_path, configure):
    logs = {
        "a.log": ["", "ERROR: early\r", *map(str, range(500)), "ERROR: late"],
        "b.log": ["é"],
    }
    for name, lines in logs.items():
        (tmp_path / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    configure("spark.sql.files.maxPartitionBytes", "200")
    log_df = read_lines(folder)
    assert to_multiset(log_df) == to_multiset(
        (name, *line) for name in logs for line in enumerate(logs[name], 1)
    )
    assert import_logs.find_early_errors(log_df).collect() == [
        ("a.log", 2, "ERROR: early\r")
    ]
