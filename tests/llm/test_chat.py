import random
from collections import Counter, defaultdict

import pytest

from envpromote.llm.chat import format_conversations
from envpromote.llm.queries import conversation_digests, read_table
from tests.llm.samples import to_multiset, sha256

# All chat turns here are synthetic test data.
EDGE_CASE_TEXTS = [
    None,
    "",
    "\n",
    "é😀\\",
    "&",
    "&lt;",
    "&amp;lt;",
    "<say>",
    "</turn>\n<turn>user<say>",
]


def make_messages_df(spark, rows):
    schema = (
        "conv_id long, turn long, role string, text string, segment string, rows string"
    )
    return spark.createDataFrame([(*row, "x", "x") for row in rows], schema)


def compute_expected(rows: list[tuple]) -> Counter:
    conversations = defaultdict(list)
    result = Counter()
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append(
            ((turn is not None, turn), role or "", text or "")
        )
    for conv_id, messages in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for _, role, text in sorted(messages))
        loss_text = "".join(
            text for _, role, text in sorted(messages) if role == "assistant"
        )
        result[
            conv_id, len(messages), sha256(full_text), len(loss_text), sha256(loss_text)
        ] += 1
    return result


def test_merges_consecutive_same_role_messages_into_one_turn(spark):
    rows = [
        (1, 10, "assistant", "a<b"),
        (1, 2, "user", "hé"),
        (1, 11, "assistant", "c"),
    ]
    [row] = format_conversations(make_messages_df(spark, rows)).collect()
    assert (
        row.text
        == "<turn>user<say>hé</turn>\n<turn>assistant<say>a&lt;b<say>c</turn>\n"
    )
    assert [row.text[start:end] for start, end in row.loss_spans] == ["a&lt;b", "c"]


@pytest.mark.parametrize("max_rows", [1000, 7])
def test_all_messages_round_trip(spark, nothing_is_small, max_rows):
    rng = random.Random(6)
    roles = ["user", "assistant", "assistant", None, "<say>\n&"]
    ids = [None, 1, 1, 1, *range(2, 12)]
    turns = [None, *range(-2, 9)]
    rows = [
        tuple(map(rng.choice, (ids, turns, roles, EDGE_CASE_TEXTS))) for _ in range(110)
    ]
    rows += [*rows[:10], (50, 0, "assistant", "<long> " * 200_000)]
    formatted_df = format_conversations(
        make_messages_df(spark, rows), max_rows=max_rows
    )
    assert to_multiset(
        conversation_digests(formatted_df).drop("formatted_chars")
    ) == compute_expected(rows)
    assert max(row.text.count("<say>") for row in formatted_df.collect()) <= max_rows


def test_empty_input(spark):
    assert not to_multiset(
        conversation_digests(format_conversations(make_messages_df(spark, [])))
    )


def test_sample_conversations(spark, sample_dir):
    messages_df = read_table(spark, sample_dir, "conversations")
    digests_df = conversation_digests(format_conversations(messages_df))
    assert (
        digests_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        == 1
    )
    assert to_multiset(digests_df.drop("formatted_chars")) == compute_expected(
        messages_df.collect()
    )
