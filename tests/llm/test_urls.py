import random
import re
from collections import Counter
from itertools import combinations
from urllib.parse import urlsplit

import pyarrow.parquet as pq

from envpromote.llm.queries import URL_LIST, url_verdicts
from envpromote.llm.urls import MiningLimits, filter_urls, mine_rules
from tests.llm.samples import to_multiset, generate_text

MINING_LIMITS = MiningLimits(min_count=8, min_confidence=0.95)
TRACKING_QUERY_STRING = (
    "?utm_source=feed&utm_medium=email&utm_campaign=spring&ref=home&lang=en"
)


def generate_labelled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate synthetic URLs, blocked by one host or by a pair of individually benign tokens."""
    rng, urls = random.Random(seed), []
    for i in range(count):
        host = rng.choice(["casino", "free-news", "shop", "wiki", "free-maps"])
        path = rng.choice(["pills", "help", "about", "blog"])
        is_blocked = host == "casino" or ("free" in host and path == "pills")
        urls.append((f"https://{host}.test/{path}/{i}", is_blocked))
    return urls


def create_examples_df(spark, rows):
    return spark.createDataFrame(
        [(*row, 0) for row in rows], "url string, blocked boolean, n int"
    )


def pages(spark, urls):
    rows = [(page_id, url, "x", "x") for page_id, url in urls]
    return spark.createDataFrame(
        rows, "page_id long, url string, tokens string, host string"
    )


def mine_rules_brute_force(
    rows: list[tuple[str, bool]], limits: MiningLimits
) -> Counter:
    """Return each rule's antecedent, support and confidence by enumerating all token itemsets."""

    def generate_itemsets(tokens) -> set[tuple]:
        sizes = range(1, limits.max_rule_tokens + 1)
        return {
            itemset for size in sizes for itemset in combinations(sorted(tokens), size)
        }

    examples = []
    total_counts = Counter()
    blocked_counts = Counter()
    for url, is_blocked in rows:
        parts = zip(("host", "path", "query"), urlsplit(url)[1:4])
        itemsets = generate_itemsets(
            {f"{k}:{word}" for k, text in parts for word in re.findall("[a-z]+", text)}
        )
        examples.append((itemsets, is_blocked))
        total_counts.update(itemsets)
        blocked_counts.update(itemsets if is_blocked else ())
    confidences = {
        rule: n / total_counts[rule]
        for rule, n in blocked_counts.items()
        if n >= limits.min_count
    }
    strong_rules = {
        rule
        for rule, confidence in confidences.items()
        if confidence >= limits.min_confidence
    }
    labels_by_rule = {
        rule: []
        for rule in strong_rules
        if generate_itemsets(rule) & strong_rules == {rule}
    }
    for itemsets, is_blocked in examples:
        if matching_rules := itemsets & labels_by_rule.keys():
            labels_by_rule[
                max(
                    matching_rules, key=lambda x: (confidences[x], blocked_counts[x], x)
                )
            ].append(is_blocked)
    return Counter(
        (rule, blocked_counts[rule], confidences[rule])
        for rule, labels in labels_by_rule.items()
        if not labels or sum(labels) / len(labels) >= limits.min_confidence
    )


def test_rules_match_brute_force_and_generalize_to_unseen_urls(spark, nothing_is_small):
    training = generate_labelled_urls(1, 500)
    total_counts = Counter()
    blocked_counts = Counter()
    for url, is_blocked in training:
        host, path = url.removeprefix("https://").split("/", 1)
        parts = {"host": host, "path": path}
        tokens = sorted(
            f"{k}:{word}" for k in parts for word in re.findall("[a-z]+", parts[k])
        )
        itemsets = [
            itemset for size in (1, 2, 3) for itemset in combinations(tokens, size)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets * is_blocked)
    strong_rules = [
        rule
        for rule, n in blocked_counts.items()
        if n >= 8 and n / total_counts[rule] >= 0.95
    ]
    minimal_rules = {
        (rule, blocked_counts[rule])
        for rule in strong_rules
        if not any({*x} < {*rule} for x in strong_rules)
    }

    rules = mine_rules(
        create_examples_df(spark, training + [(None, True), ("http://casino", None)]),
        MINING_LIMITS,
    )
    assert set(to_multiset(rules, "antecedent", "support")) == minimal_rules
    pairs = {(f"host:{name}", "path:pills") for name in ("free", "maps", "news")}
    assert {rule for rule, _ in minimal_rules} == {("host:casino",), *pairs}

    unseen = generate_labelled_urls(2, 200) + [
        (f"http://free.test/{generate_text(0, 20_000)}/pills", True)
    ]
    verdicts = filter_urls(pages(spark, enumerate(url for url, _ in unseen)), rules)
    expected = {
        (i, "block" if is_blocked else "allow")
        for i, (_, is_blocked) in enumerate(unseen)
    }
    assert set(to_multiset(verdicts, "page_id", "verdict")) == expected


def test_prunes_rule_whose_confidence_comes_from_overlap_with_stronger_rule(spark):
    rows = [("http://casino.test/games", True)] * 60 + [
        ("http://wiki.test/games", False)
    ] * 2
    rows += [("http://wiki.test/help", False)] * 60
    assert to_multiset(
        mine_rules(create_examples_df(spark, rows), MINING_LIMITS), "antecedent"
    ) == {(("host:casino",),): 1}


def test_frequent_url_with_many_tokens_avoids_combinatorial_explosion(spark):
    rows = [(f"http://spam.test/{generate_text(0, 200)}", True)] * 50 + [
        ("http://fine.test/", False)
    ] * 50
    tokens = {"host:spam", *(f"path:{word}" for word in generate_text(0, 200).split())}
    rules = mine_rules(create_examples_df(spark, rows), MINING_LIMITS)
    assert to_multiset(rules, "antecedent") == {((token,),): 1 for token in tokens}


def test_detects_token_pair_in_urls_with_tracking_parameters(spark):
    # Synthetic URLs. The pair reaches minimum support only if both long and short URLs count.
    blocked_url = "http://free.test/pills"
    allowed_urls = ["http://free.test/maps", "http://shop.test/pills"]
    rows = (
        [(blocked_url + TRACKING_QUERY_STRING, True)] * 7
        + [(blocked_url, True)]
        + [(url, False) for url in allowed_urls] * 40
    )
    rows += [
        (f"http://wiki.test/{TRACKING_QUERY_STRING}", label) for label in (True, False)
    ] * 2
    rules = mine_rules(create_examples_df(spark, rows), MINING_LIMITS)
    assert to_multiset(rules, "antecedent", "support") == {
        (("host:free", "path:pills"), 8): 1
    }

    verdicts = filter_urls(
        pages(
            spark,
            enumerate(
                url + TRACKING_QUERY_STRING for url in (blocked_url, *allowed_urls)
            ),
        ),
        rules,
    )
    assert set(to_multiset(verdicts, "page_id", "verdict")) == {
        (0, "block"),
        (1, "allow"),
        (2, "allow"),
    }


def test_rules_from_long_and_short_urls_match_brute_force(spark, either_size):
    # Synthetic URLs, blocked by combinations of one to four slug tokens or by random label noise.
    rng = random.Random(3)
    rows = []
    vocabulary = "abcdefghijklmnopqr"
    for _ in range(400):
        slug = rng.sample(vocabulary, rng.choice([3, 6, 8, 9, 12])) + ["z"] * (
            rng.random() < 0.05
        )
        is_blocked = (
            any({*rule} <= {*slug} for rule in ("z", "ab", "cde", "fghi"))
            or rng.random() < 0.05
        )
        rows.append(
            (
                f"http://site.test/{'-'.join(slug)}{rng.choice(['', '', TRACKING_QUERY_STRING])}",
                is_blocked,
            )
        )
    limits = MiningLimits(min_count=8, max_rule_tokens=4)
    expected = mine_rules_brute_force(rows, limits)
    assert {len(antecedent) for antecedent, _, _ in expected} == {1, 2, 3, 4}
    rules = mine_rules(create_examples_df(spark, rows), limits)
    assert to_multiset(rules, "antecedent", "support", "confidence") == expected


def test_longest_matching_listed_rule_takes_precedence(spark):
    cases = {
        "http://A.Example.NET/en/x?y": (
            "a.example.net",
            "/en/x",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://myexample.net/en/": ("myexample.net", "/en/", "net/", "block"),
        "http://example.net?/en/": ("example.net", "", None, "allow"),
        "http://planet/": ("planet", "/", None, "allow"),
        "x://example.com/de/#://b": ("example.com", "/de/", "example.com/de/", "block"),
        "://É.org/fr/\n": ("É.org", "/fr/\n", "org/fr/", "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    empty_rules = mine_rules(create_examples_df(spark, []))
    verdicts = filter_urls(
        pages(spark, [(None, url) for url in cases] * 2), empty_rules, URL_LIST
    )
    assert to_multiset(verdicts, "host", "path", "rule", "verdict") == Counter(
        [*cases.values()] * 2
    )
    assert not to_multiset(filter_urls(pages(spark, []), empty_rules, URL_LIST))


def test_sample_pages(spark, sample_dir):
    urls = pq.read_table(
        f"{sample_dir}/pages.parquet", columns=["page_id", "url"]
    ).to_pydict()
    rows = {row.page_id: row for row in url_verdicts(spark, sample_dir).collect()}
    assert sorted(rows) == sorted(urls["page_id"])
    verdict_by_rule = {str(rule): rule.verdict for rule in URL_LIST}
    for page_id, url in zip(*urls.values()):
        row = rows[page_id]
        assert f"://{row.host}{row.path}" in url
        assert row.verdict == verdict_by_rule.get(
            row.rule, "block" if row.mined_rule else "allow"
        )
