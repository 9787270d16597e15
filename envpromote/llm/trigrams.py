"""Build a trigram inverted index and compile regular expressions into Boolean queries against it.

Based on Cox, "Regular expression matching with a trigram index" (2012). A query is a necessary
condition: every text that matches the regex satisfies it. Trigrams are lowercase printable ASCII,
so one index supports both case-sensitive and case-insensitive patterns.
"""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from math import ceil
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    inline,
    length,
    lit,
    lower,
    map_from_entries,
    pmod,
    regexp_extract_all,
    sequence,
    struct,
    substring,
    try_element_at,
)

from envpromote.llm.corpus import get_shuffle_partitions

# Approximate shard size, which bounds posting list length regardless of trigram frequency.
DOCUMENTS_PER_SHARD = 4096

# Maximum number of exact strings to track for a subexpression.
_MAX_EXACT_STRINGS = 20

# Nested and intersected classes, octal escapes and flags that Java and Python parse differently.
_DIALECT_SPECIFIC_SYNTAX = re.compile(r"&&|\[(?:\\.|[^\]\\])*\[|\\0|\(\?[a-zA-Z]*[uUx]")

_CHUNK_SIZE = 2048


@dataclass(frozen=True)
class Query:
    """A Boolean query over `terms` (trigrams or subqueries): AND if `every` is true, else OR."""

    every: bool
    terms: frozenset["Query | str"]

    def trigrams(self) -> set[str]:
        """Return all trigrams referenced by the query."""
        return set().union(
            *({t} if isinstance(t, str) else t.trigrams() for t in self.terms)
        )


MATCH_ALL = Query(True, frozenset())


def build_trigram_query(pattern: str) -> Query:
    """Build the query that any match must satisfy, or `MATCH_ALL` if none can be derived."""
    if _DIALECT_SPECIFIC_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _analyze_sequence(syntax.parse(pattern))[1]
    except re.error:
        return MATCH_ALL


def build_index(texts: DataFrame, trigrams: Iterable[str]) -> DataFrame:
    """Build a posting list (`docs`) per `shard` and `trigram` for the given trigrams.

    `texts` has columns `doc` (long) and `text`. The cost per character is independent of the number
    of trigrams. Texts are processed in overlapping chunks to avoid large arrays for long texts.
    """
    n_shards = max(
        ceil(texts.count() / DOCUMENTS_PER_SHARD), get_shuffle_partitions(texts)
    )
    chunk_pattern = lit(rf"(?s)(?=(.{{3,{_CHUNK_SIZE + 2}}})).{{1,{_CHUNK_SIZE}}}")
    chunk = explode(
        regexp_extract_all(lower("text"), chunk_pattern).cast("array<binary>")
    )
    trigram = substring("chunk", col("start"), 3).cast("string")
    return (
        texts.select("doc", chunk.alias("chunk"))
        .withColumn("start", explode(sequence(lit(1), length("chunk") - 2)))
        .select("doc", trigram.alias("trigram"))
        .filter(col("trigram").isin(sorted(trigrams)))
        .groupBy(pmod("doc", lit(n_shards)).alias("shard"), "trigram")
        .agg(collect_set("doc").alias("docs"))
    )


def find_candidates(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each `doc` that satisfies at least one query, with the matching query `names`."""
    shards = index.groupBy("shard").agg(
        map_from_entries(collect_list(struct("trigram", "docs"))).alias("postings")
    )
    query_results = [
        struct(lit(name).alias("name"), _evaluate_query(query).alias("docs"))
        for name, query in queries.items()
    ]
    return (
        shards.select(inline(array(*query_results)))
        .select("name", explode("docs").alias("doc"))
        .groupBy("doc")
        .agg(collect_set("name").alias("names"))
    )


def _evaluate_query(query: Query | str) -> Column:
    """Evaluate the query as intersections and unions of a shard's posting lists."""
    if isinstance(query, str):
        return coalesce(try_element_at("postings", lit(query)), array())
    terms = map(_evaluate_query, sorted(query.terms, key=str))
    return reduce(array_intersect if query.every else array_union, terms)


def _all_of(queries: Iterable[Query]) -> Query:
    terms = (query.terms if query.every else {query} for query in queries)
    return Query(True, frozenset().union(*terms))


def _any_of(queries: Iterable[Query]) -> Query:
    alternatives = frozenset(queries)
    if MATCH_ALL in alternatives:
        return MATCH_ALL
    return (
        Query(False, alternatives) if len(alternatives) > 1 else _all_of(alternatives)
    )


def _strings_to_query(strings: set[str]) -> Query:
    minimal_strings = (
        text for text in strings if not any(other in text for other in strings - {text})
    )
    return _any_of(
        Query(True, frozenset(text[i : i + 3] for i in range(len(text) - 2)))
        for text in minimal_strings
    )


def _analyze_sequence(items: Iterable[tuple]) -> tuple[set[str] | None, Query]:
    """Return the exact match set (None if unknown or too large) and a query all matches satisfy."""
    required_queries, exact_strings = [], {""}
    for operator, argument in items:
        node_strings, query = _analyze_node(operator, argument)
        if (
            node_strings
            and len(exact_strings) * len(node_strings) <= _MAX_EXACT_STRINGS
        ):
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in node_strings
            }
        else:
            required_queries += [_strings_to_query(exact_strings), query]
            exact_strings = (
                node_strings
                if node_strings and len(node_strings) <= _MAX_EXACT_STRINGS
                else {""}
            )
    return None if required_queries else exact_strings, _all_of(
        [*required_queries, _strings_to_query(exact_strings)]
    )


def _analyze_node(operator: object, argument) -> tuple[set[str] | None, Query]:
    match operator:
        case syntax.LITERAL:
            return _analyze_node(syntax.RANGE, (argument, argument))
        case syntax.RANGE if ord(" ") <= argument[0] and argument[1] <= ord("~"):
            return {
                chr(code).lower() for code in range(argument[0], argument[1] + 1)
            }, MATCH_ALL
        case syntax.IN:
            return _analyze_alternation([[member] for member in argument])
        case syntax.BRANCH:
            return _analyze_alternation(argument[1])
        case syntax.SUBPATTERN:
            return _analyze_sequence(argument[-1])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_repeats, max_repeats, body = argument
            if (min_repeats, max_repeats) == (0, 1):
                return _analyze_alternation([[], body])
            return None, _analyze_sequence([*body] * min(min_repeats, 3))[1]
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}, MATCH_ALL
    return None, MATCH_ALL


def _analyze_alternation(
    branches: Iterable[Iterable[tuple]],
) -> tuple[set[str] | None, Query]:
    exact_sets, queries = zip(*map(_analyze_sequence, branches), strict=True)
    return set().union(*exact_sets) if all(exact_sets) else None, _any_of(queries)
