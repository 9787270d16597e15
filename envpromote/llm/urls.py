"""URL filtering by association rules.

A URL is a set of tokens. FP-growth finds the combinations that are frequent among URLs labelled as
blocked, and those of long URLs are counted level by level; those with enough support and confidence
over all labelled URLs become rules. An inverted index from a token to its rules finds the rules
that a URL fulfils. A hand-made list of hosts and paths takes precedence over the mined rules.

A null URL, or one without `://`, has an empty host and path and no tokens, and is allowed. A long
URL is mined and matched on all its tokens. Examples without a label are ignored, and repeated ones
each count. Without blocked examples there are no rules. Each page row gets one verdict, whatever
its id. Other columns play no part.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil
from typing import Literal

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_except,
    array_join,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    lit,
    lower,
    lpad,
    max_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
)

from envpromote.common.frames import create_literal_df, union_all
from envpromote.common.scratch import materialize, materialize_measured
from envpromote.common.skew import join_skewed
from envpromote.functions.columns import sum_if
from envpromote.llm.corpus import get_shuffle_partitions
from envpromote.llm.expressions import lower_ascii, null_to_empty

_URL_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
_RULES_SCHEMA = (
    "antecedent array<string>, anchor string, support long, confidence double"
)

# FP-growth lists every subset of a frequent set, so baskets with more tokens than this are counted
# level by level instead. The rules are the same either way.
_SHORT_BASKET_TOKENS = 10


@dataclass(frozen=True)
class UrlListRule:
    """A verdict for a host and its subdomains, on all paths that start with `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __str__(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class MiningLimits:
    """Which token combinations become rules.

    A rule has at most `max_rule_tokens` tokens. It must hold for `min_count` blocked examples and
    `min_support` of them, and `min_confidence` of the examples that it holds for must be blocked.
    """

    min_support: float = 0.002
    min_count: int = 20
    min_confidence: float = 0.95
    max_rule_tokens: int = 3


def extract_url_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?` or `#`, with A to Z in lower case."""
    return lower_ascii(regexp_extract(null_to_empty(url), _URL_PATTERN, 1))


def extract_url_path(url: Column) -> Column:
    """What follows the host up to `?` or `#`."""
    return regexp_extract(null_to_empty(url), _URL_PATTERN, 2)


def tokenize_url(url: Column) -> Column:
    """The sorted runs of letters in host, path and query, each marked with its part."""

    def marked(part: str, text: Column) -> Column:
        runs = regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)
        return transform(runs, lambda run: concat(lit(f"{part}:"), run))

    query = regexp_extract(null_to_empty(url), _URL_PATTERN, 3)
    parts = (
        marked("host", extract_url_host(url)),
        marked("path", extract_url_path(url)),
        marked("query", query),
    )
    return sort_array(array_distinct(concat(*parts)))


def match_url_list(host: Column, path: Column, listed: Sequence[UrlListRule]) -> Column:
    """A struct of the longest `rule` that fits and its `verdict`, or null. Ties go to the first."""
    choices = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(lit(str(rule)).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(listed, key=lambda rule: -len(str(rule)))
    ]
    return coalesce(*choices, lit(None).cast("struct<rule:string,verdict:string>"))


def mine_rules(examples: DataFrame, limits: MiningLimits = MiningLimits()) -> DataFrame:
    """Blocking rules from examples with `url` and the boolean `blocked`.

    A rule has its `antecedent` tokens, the rarest of them as `anchor`, its `support` in blocked
    examples and its `confidence`. A rule that only adds tokens to another one is left out. So is
    one that owes its confidence to stronger rules, and lacks it on the examples that they leave.
    """
    # URLs that differ only in numbers have one token set, which is then counted, not repeated.
    sets, n_blocked = materialize_measured(
        examples.filter(col("blocked").isNotNull())
        .groupBy(tokenize_url(col("url")).alias("tokens"))
        .agg(count("*").alias("n"), count_if("blocked").alias("n_blocked"))
        .withColumn("set_id", monotonically_increasing_id()),
        F.sum("n_blocked"),
    )
    least = max(limits.min_count, ceil(limits.min_support * (n_blocked or 0)), 1)
    if (n_blocked or 0) < least:
        return create_literal_df(examples.sparkSession, [], _RULES_SCHEMA)

    confident = materialize(
        _match_rules(sets, materialize(_mine_candidate_itemsets(sets, least, limits)))
        .groupBy("antecedent", "anchor")
        .agg(F.sum("n_blocked").alias("support"), _confidence())
        .filter(col("confidence") >= limits.min_confidence)
    )
    contained = _match_rules(
        confident.select(col("antecedent").alias("tokens")), confident
    )
    longer = contained.filter(size("tokens") > size("antecedent")).select("tokens")
    minimal = materialize(
        confident.join(longer.toDF("antecedent"), "antecedent", "left_anti")
    )
    decided = (
        _select_strongest_rule(sets, minimal).groupBy("antecedent").agg(_confidence())
    )
    borrowed = decided.filter(col("confidence") < limits.min_confidence)
    return materialize(minimal.join(borrowed, "antecedent", "left_anti"))


def filter_urls(
    pages: DataFrame, mined: DataFrame, listed: Sequence[UrlListRule] = ()
) -> DataFrame:
    """For each row of `pages` (`page_id`, `url`): its `host`, `path` and `verdict`, and why.

    `rule` is the listed rule that decides, if there is one. Otherwise the page is blocked if it has
    a `mined_rule`: the fulfilled one with the highest confidence, then support.
    """
    url = col("url").cast("string")
    host = extract_url_host(url).alias("host")
    path = extract_url_path(url).alias("path")
    parts = host, path, tokenize_url(url).alias("tokens")
    urls = materialize(pages.select("page_id", *parts))
    matched = _select_strongest_rule(urls.select("tokens").distinct(), mined)
    matched = matched.select(
        "tokens", array_join("antecedent", " & ").alias("mined_rule")
    )
    decided = match_url_list(col("host"), col("path"), listed)
    by_mining = when(col("mined_rule").isNull(), "allow").otherwise("block")
    return join_skewed(
        urls, materialize(matched), ["tokens"], ["page_id"], "left"
    ).select(
        "page_id",
        "host",
        "path",
        decided["rule"].alias("rule"),
        coalesce(decided["verdict"], by_mining).alias("verdict"),
        "mined_rule",
    )


def _mine_candidate_itemsets(
    sets: DataFrame, least: int, limits: MiningLimits
) -> DataFrame:
    """Combinations in at least `least` blocked examples, among them all that can become rules.

    A set's basket holds its frequent tokens, except those that are confident alone and so are part
    of no longer rule. A frequent combination is either in a long blocked basket, or it has all its
    support from the short ones.
    """
    mentions = sets.select("set_id", "n", "n_blocked", explode("tokens").alias("token"))
    counted = mentions.groupBy("token").agg(*_counts()).filter(col("support") >= least)
    # An item starts with its token's count, so that the least item of a set is its rarest token.
    uses = (col("support") + col("allowed")).cast("string")
    frequent = materialize(
        counted.withColumn("item", concat(lpad(uses, 19, "0"), "token"))
    )
    confident = col("confidence") >= limits.min_confidence
    is_long = col("is_long")
    baskets, (n_short, n_long) = materialize_measured(
        join_skewed(
            mentions, frequent.filter(~confident), ["token"], ["set_id"], "inner"
        )
        .groupBy("set_id", "n", "n_blocked")
        .agg(_get_suffix_items())
        .withColumn("is_long", size("endings") > _SHORT_BASKET_TOKENS),
        array(sum_if(~is_long, col("n_blocked")), sum_if(is_long, col("n_blocked"))),
    )
    found = [frequent.filter(confident).select(array("item").alias("items"))]
    if (n_short or 0) >= least:
        found.append(
            _mine_with_fp_growth(baskets.filter(~is_long), least, n_short, limits)
        )
    if n_long:
        found.extend(_mine_levelwise(baskets, least, limits))
    tokens = transform(sort_array("items"), lambda own: substr(own, lit(20)))
    rule = sort_array(tokens).alias("antecedent"), tokens[0].alias("anchor")
    return union_all(found).select(*rule).distinct()


def _mine_with_fp_growth(
    baskets: DataFrame, least: int, n_blocked: int, limits: MiningLimits
) -> DataFrame:
    """The combinations of `items` that are frequent in these baskets and short enough for rules."""
    blocked = baskets.filter("n_blocked > 0").withColumn("items", col("endings.item"))
    miner = FPGrowth(
        minSupport=(least - 0.5) / n_blocked,
        numPartitions=get_shuffle_partitions(baskets),
    )
    model = miner.fit(_replicate_rows(blocked, "n_blocked").select("items"))
    return model.freqItemsets.filter(
        (size("items") <= limits.max_rule_tokens) & (col("freq") >= least)
    ).select("items")


def _mine_levelwise(
    baskets: DataFrame, least: int, limits: MiningLimits
) -> Iterator[DataFrame]:
    """For each length from two on, the confident combinations of `items` in long blocked baskets.

    All baskets count towards them. Two combinations with the same `stem` and different endings form
    one of the next length, provided that both are frequent and not yet confident.
    """
    basket = ("set_id", "n", "n_blocked", "is_long")
    partitions = get_shuffle_partitions(baskets)
    confident = col("confidence") >= limits.min_confidence
    in_long = bool_or(col("is_long") & (col("n_blocked") > 0)).alias("in_long")
    # If a token rules out no allowed example, every rule built on that is as good without it.
    narrower = col("allowed") < col("allowed_before")
    later = F.slice("endings", col("position") + 2, size("endings"))
    stems = baskets.withColumn("stem", array().cast("array<string>")).repartition(
        partitions
    )
    for length in range(2, limits.max_rule_tokens + 1):
        is_last = length == limits.max_rule_tokens
        held = (
            stems.select("*", posexplode("endings").alias("position", "first"))
            .withColumn("second", explode(later))
            .select(
                *basket,
                array_append("stem", col("first.item")).alias("stem"),
                col("second.item").alias("item"),
                F.least("first.allowed", "second.allowed").alias("allowed_before"),
            )
        )
        # Unwritten, these many rows would look as small as the baskets, and might be broadcast.
        held = held if is_last else materialize(held)
        frequent = materialize(
            held.groupBy("stem", "item", "allowed_before")
            .agg(*_counts(), in_long)
            .filter((col("support") >= least) & col("in_long") & narrower)
        )
        yield frequent.filter(confident).select(
            array_append("stem", col("item")).alias("items")
        )
        growing = frequent.filter(~confident).select("stem", "item", "allowed")
        if is_last or growing.isEmpty():
            return
        stems = (
            join_skewed(held, growing, ["stem", "item"], ["set_id"], "inner")
            .repartition(partitions, "set_id", "stem")
            .groupBy(*basket, "stem")
            .agg(_get_suffix_items())
        )


def _replicate_rows(rows: DataFrame, times: str, run: int = 100_000) -> DataFrame:
    """Each row as often as it says, since FP-growth takes no weights. Long runs are dealt out."""
    runs = rows.withColumn("done", explode(sequence(lit(0), col(times) - 1, lit(run))))
    length = F.least(col(times) - col("done"), lit(run))
    dealt = runs.repartition(get_shuffle_partitions(rows))
    return dealt.withColumn("copy", explode(sequence(lit(1), length)))


def _confidence() -> Column:
    return (F.sum("n_blocked") / F.sum("n")).alias("confidence")


def _counts() -> tuple[Column, ...]:
    """The blocked examples as `support`, the others as `allowed`, and the `confidence`."""
    support = F.sum("n_blocked")
    return (
        support.alias("support"),
        (F.sum("n") - support).alias("allowed"),
        _confidence(),
    )


def _get_suffix_items() -> Column:
    """The items in order, each with the `allowed` examples of the combination that it ends."""
    return sort_array(collect_list(struct("item", "allowed"))).alias("endings")


def _select_strongest_rule(sets: DataFrame, rules: DataFrame) -> DataFrame:
    """The sets that fulfil a rule, each with the `antecedent` of the strongest one."""
    best = max_by("antecedent", struct("confidence", "support", "antecedent"))
    return _match_rules(sets, rules).groupBy(sets.columns).agg(best.alias("antecedent"))


def _match_rules(sets: DataFrame, rules: DataFrame) -> DataFrame:
    """Pair each set of `tokens` with the rules that it fulfils, looked up by their anchors."""
    probes = sets.withColumn("anchor", explode("tokens"))
    paired = join_skewed(probes, rules, ["anchor"], ["tokens"], "inner")
    return paired.filter(size(array_except("antecedent", "tokens")) == 0)
