import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import xxhash

from envpromote.llm.components import connected_components
from envpromote.llm.queries import near_duplicate_groups
from envpromote.llm.simhash import (
    build_covering_masks,
    drop_near_duplicates,
    group_near_duplicates,
    build_similarity_edges,
)
from tests.llm.samples import (
    to_multiset,
    documents,
    lower_ascii,
    make_edge_case_rows,
    generate_text,
    check_and_collect_texts,
    split_words,
)


def fingerprint(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[n : n + 4])
        for n in range(max(len(words) - 3, min(len(words), 1)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    bits = ("01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes))
    return int("".join(bits) or "0", 2)


def find_expected_components(nodes, edges) -> set[frozenset]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return set(map(frozenset, components.values()))


def find_pairs_within_radius(fingerprints, radius: int = 4) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= radius
    ]


def compute_expected(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(row[0], fingerprint(row[1])) for row in rows]
    fingerprints = {value for _, value in doc_fingerprints}
    result = []
    for component in find_expected_components(
        fingerprints, find_pairs_within_radius(fingerprints)
    ):
        members = [doc for doc in doc_fingerprints if doc[1] in component]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        result += [(*member, min_doc_id) for member in members]
    return result


def copies() -> list[tuple]:
    base = generate_text("base", 400)
    near_duplicates = [(n, f"{base} {generate_text(n, n % 7)}") for n in range(10, 40)]
    return [
        *near_duplicates,
        (1, "Two  WORDS"),
        (2, "two\nwords"),
        (3, "a b c d a b c d"),
        (None, base),
    ]


def test_masks_cover_every_four_bit_difference():
    bits = np.uint64(1) << np.array(list(combinations(range(64), 4)), np.uint64)
    differences = bits.sum(axis=1)
    masks = np.array(build_covering_masks(4)).view(np.uint64)
    assert len(masks) == 31 and np.bitwise_count(masks).min() >= 32
    assert np.any([differences & mask == 0 for mask in masks], axis=0).all()


def test_three_mask_refinements_leave_at_most_eight_unset_bits():
    masks = [0]
    for _ in range(3):
        masks = {refined for mask in masks for refined in build_covering_masks(4, mask)}
    assert min((mask % 2**64).bit_count() for mask in masks) >= 56


@pytest.mark.parametrize(("radius", "max_bucket"), [(4, 2048), (4, 20), (2, 3), (0, 1)])
def test_similarity_graph_components_match_brute_force(
    spark, nothing_is_small, radius, max_bucket
):
    rng, fingerprints = random.Random(7), set()
    for n_bits, count in ((64, 150), (9, 100)):
        centre = rng.getrandbits(64)
        for _ in range(count):
            flip_mask = sum(
                1 << 63 - bit for bit in rng.sample(range(n_bits), rng.randrange(7))
            )
            fingerprints.add((centre ^ flip_mask) - 2**63)
    df = spark.createDataFrame([[value] for value in fingerprints], "fingerprint long")
    edges_df = build_similarity_edges(df, radius, max_bucket)
    assert "NestedLoop" not in edges_df._jdf.queryExecution().sparkPlan().toString()
    edges = edges_df.collect()
    assert find_expected_components(fingerprints, edges) == find_expected_components(
        fingerprints, find_pairs_within_radius(fingerprints, radius)
    )


def test_distributed_connected_components_on_chain_and_star_graphs(
    spark, nothing_is_small
):
    edges = (
        [(n, n + 1) for n in range(300)]
        + [(-1, -n) for n in range(2, 100)]
        + [(900, 901)]
    )
    roots = dict(
        connected_components(spark.createDataFrame(edges, ["a", "b"]), 20).collect()
    )
    assert find_expected_components(roots, roots.items()) == find_expected_components(
        {n for x in edges for n in x}, edges
    )
    assert len(set(roots.values())) == 3


def test_groups_match_brute_force_and_deduplication_keeps_one_row_each(
    spark, nothing_is_small
):
    rows = copies() + make_edge_case_rows()
    docs = documents(spark, rows)
    expected = compute_expected(rows)
    actual = [
        (a, value % 2**64, b) for a, value, b in group_near_duplicates(docs).collect()
    ]
    assert Counter(actual) == Counter(expected)
    deduplicated = check_and_collect_texts(drop_near_duplicates(docs), docs).elements()
    representatives = {
        (doc_id, value)
        for doc_id, value, min_doc_id in expected
        if doc_id == min_doc_id
    }
    assert Counter(
        (doc_id, fingerprint(text)) for doc_id, text in deduplicated
    ) == Counter(representatives)


def test_empty_input(spark):
    docs = documents(spark, [])
    assert not to_multiset(group_near_duplicates(docs)) and not check_and_collect_texts(
        drop_near_duplicates(docs), docs
    )


def test_sample_corpus(spark, sample_dir, sample_rows):
    expected = Counter(
        (a, f"{value:016x}", b) for a, value, b in compute_expected(sample_rows)
    )
    assert to_multiset(near_duplicate_groups(spark, sample_dir)) == expected
