import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from envpromote.llm.trigrams import (
    MATCH_ALL,
    Query,
    build_index,
    find_candidates,
    build_trigram_query,
)
from tests.llm.samples import documents, sha256

# All credentials here are synthetic test data.
TEXT_FRAGMENTS = [
    "PassWord = 'hunter22'",
    "token: token: abcdefgh",
    'API_KEY":"x/y+z=.-_',
    "passwd=short",
    "secret=" + "0f" * 12,
    "AKIA" + "TEST" * 4,
    "AKIA" + "T" * 15,
    "ab" * 11 + "c",
    "ghp_" + "x" * 36,
    "xoxb-" + "0" * 12,
    "sk_live_" + "X" * 16,
    "AIza" + "-" * 35,
    "eyJ" + "x" * 8 + ".eyJ" + "y" * 8 + ".z",
    "Bearer " + "t" * 20,
    "db://someone:notreal@host",
    "-----BEGIN TEST PRIVATE KEY-----\nnotakey\n-----",
]
REFERENCE_RULES = {
    "assign": (
        r"""(?i)(?:passw(?:or)?d|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]+)", 24),
}


def compute_expected(text: str | None, rules: dict) -> tuple:
    matches = [
        (
            match.start(0 if kind in REFERENCE_RULES else 1),
            rule_index,
            kind,
            match.end(1),
        )
        for rule_index, (kind, (pattern, min_length)) in enumerate(rules.items())
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[1]) >= min_length
    ]
    return tuple((kind, start, end) for start, _, kind, end in sorted(matches))


def satisfies(text: str, query: Query | str) -> bool:
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.every else any)(satisfies(text, term) for term in query.terms)


@pytest.mark.parametrize(
    ("pattern", "trigrams"),
    [
        ("AKIA[A-Z0-9]{16,}", {"aki", "kia"}),
        ("ab[cd]e", {"abc", "bce", "abd", "bde"}),
        ("(?:abc)?def.*(?:gh)+", {"def"}),
        ("abc|de", set()),
        ("[0-9a-f]{24,}", set()),
        ("a[^b]c", set()),
        (r"\p{L}abc", set()),
        ("[a[b]]cd", set()),
    ],
)
def test_extracts_required_trigrams(pattern, trigrams):
    query = build_trigram_query(pattern)
    assert query.trigrams() == trigrams and (query == MATCH_ALL) == (not trigrams)


PATTERN_STRATEGY = st.recursive(
    st.sampled_from(
        ["a", "Bc", "abc", "cab", "é", "[ab]", "[^a]", "[a-e]", ".", r"\d", ""]
    ),
    lambda children: st.one_of(
        st.lists(children, min_size=2, max_size=4).map("".join),
        st.lists(children, min_size=2, max_size=3).map(
            lambda branches: f"({'|'.join(branches)})"
        ),
        st.builds(
            "(?:{}){}".format,
            children,
            st.sampled_from(["?", "{0,3}", "{1,3}", "{2}", "{4}"]),
        ),
    ),
    max_leaves=8,
)


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(PATTERN_STRATEGY, st.data())
def test_every_regex_match_satisfies_trigram_query(pattern, data):
    assert satisfies(
        data.draw(st.from_regex(pattern, fullmatch=True)), build_trigram_query(pattern)
    )


def test_index_prunes_documents_missing_required_trigrams(spark):
    rows = enumerate(["TOKEN", "toke", "ken oke tok", "akia"])
    texts_df = spark.createDataFrame(rows, ["doc", "text"])
    queries = {
        "t": build_trigram_query("token"),
        "either": build_trigram_query("akia|token"),
    }
    candidates = find_candidates(
        build_index(texts_df, queries["either"].trigrams()), queries
    ).collect()
    all_names = {"t", "either"}
    assert {doc: set(names) for doc, names in candidates} == {
        0: all_names,
        2: all_names,
        3: {"either"},
    }
