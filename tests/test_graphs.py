"""Tests comparing table dependency and article hierarchy operators with brute-force results."""

from functools import cache
from random import Random
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, count, lit, struct

from envpromote.operators import dependencies, graph_joins, hierarchy
from tests.support import to_multiset, create_df

PROTECTED_TABLES = {"cms_users", "t3"}

# Two cycles (one referencing the other), a self-reference, a missing parent and an isolated node.
CYCLIC_GRAPH = {
    "a": [],
    "t1": ["t2", "a"],
    "t2": ["t1"],
    "t3": ["t4", "t2"],
    "t4": ["t3", "t4", "gone"],
    "cms_users": ["t4", "a"],
    "B": ["t3"],
    "😀": [],
}


def generate_random_graph(seed, size):
    rng = Random(seed)
    names = ["cms_users", *(f"t{i}" for i in range(size))]
    return {name: rng.sample(names, rng.randrange(3)) for name in names}


def create_catalog_df(spark, graphs):
    rows = [
        (env, "public", table, parent)
        for env, graph in graphs.items()
        for table, parents in graph.items()
        for parent in [None, *parents]
    ]
    rows.append(("knotted", "audit", "a", "t1"))
    schema = "env string, table_schema string, table_name string, ref_table string"
    return create_df(spark, schema, rows)


def compute_ancestor_distances(graph, table):
    distances, queue = {table: 0}, [table]
    for current in queue:
        for parent in graph[current]:
            if parent in graph and parent not in distances:
                distances[parent] = distances[current] + 1
                queue.append(parent)
    return distances


def compute_expected_order(env, graph):
    ancestors = {table: compute_ancestor_distances(graph, table) for table in graph}
    components = {
        table: {other for other in ancestors[table] if table in ancestors[other]}
        for table in graph
    }

    @cache
    def compute_wave(table):
        return max(
            (
                compute_wave(other) + 1
                for other in ancestors[table].keys() - components[table]
            ),
            default=0,
        )

    return [
        (env, name, min(members), len(members) > 1, compute_wave(name))
        for name, members in components.items()
    ]


def compute_expected_reachability(env, graph):
    ancestors = {table: compute_ancestor_distances(graph, table) for table in graph}
    for table in graph.keys() - PROTECTED_TABLES:
        descendants = {
            other: distances[table]
            for other, distances in ancestors.items()
            if distances.get(table)
        }
        max_depth = max(descendants.values(), default=0)
        yield env, table, len(descendants), len(
            descendants.keys() & PROTECTED_TABLES
        ), "cms_users" in descendants, max_depth


@pytest.fixture(params=["in tasks", "by joins"])
def graphs_and_limit(request):
    graphs = {"knotted": CYCLIC_GRAPH, "tiny": {"a": ["b"], "b": []}}
    if request.param == "by joins":
        return (
            graphs | {f"e{seed}": generate_random_graph(seed, 6) for seed in range(12)},
            3,
        )
    chain = {f"t{i}": [f"t{i - 1}"] for i in range(1200)}
    random_graphs = {f"e{seed}": generate_random_graph(seed, 25) for seed in range(30)}
    return graphs | random_graphs | {"chain": chain}, dependencies.REACH_TASK_LIMIT


def test_load_order(spark, graphs_and_limit):
    graphs, limit = graphs_and_limit
    expected = (
        row
        for env, graph in graphs.items()
        for row in compute_expected_order(env, graph)
    )
    assert to_multiset(
        dependencies.compute_load_order(create_catalog_df(spark, graphs), limit)
    ) == to_multiset(expected)


def test_cascade_reach(spark, graphs_and_limit):
    graphs, limit = graphs_and_limit
    expected = (
        row
        for env, graph in graphs.items()
        for row in compute_expected_reachability(env, graph)
    )
    result_df = dependencies.compute_cascade_reach(
        create_catalog_df(spark, graphs), PROTECTED_TABLES, limit
    )
    assert to_multiset(result_df) == to_multiset(expected)


def test_join_based_load_order_resolves_long_chain_in_few_iterations(
    spark, monkeypatch
):
    materialize_spy = Mock(wraps=graph_joins.materialize_measured)
    monkeypatch.setattr(graph_joins, "materialize_measured", materialize_spy)
    chain = {f"t{i:04}": [f"t{i - 1:04}"] for i in range(1000)}
    order_df = dependencies.compute_load_order(
        create_catalog_df(spark, {"chain": chain}), task_limit=3
    )
    assert to_multiset(order_df, "table_name", "wave") == to_multiset(
        zip(chain, range(1000))
    )
    assert materialize_spy.call_count < 30


def test_strongly_connected_tables_do_not_materialize_all_pairs(spark, monkeypatch):
    original_materialize = graph_joins.materialize_measured
    row_counts = []

    def materialize_and_count(rows, measure):
        materialized_df, (row_count, metric) = original_materialize(
            rows, struct(count("*"), measure)
        )
        row_counts.append(row_count)
        return materialized_df, metric

    monkeypatch.setattr(graph_joins, "materialize_measured", materialize_and_count)
    spokes = {f"t{i}": ["cms_users"] for i in range(200)}
    star_graph = spokes | {"cms_users": list(spokes)}
    result_df = dependencies.compute_cascade_reach(
        create_catalog_df(spark, {"wheel": star_graph}), PROTECTED_TABLES, 3
    )
    assert to_multiset(result_df) == to_multiset(
        compute_expected_reachability("wheel", star_graph)
    )
    assert max(row_counts) < len(star_graph) ** 2 / 30


@pytest.fixture
def parents():
    """Map IDs to parents: long rooted, broken and cyclic chains, a self-reference, random rows."""
    rng = Random(3)
    chains = {
        row_id: row_id - 1
        for row_id in [*range(1, 300), *range(400, 464), *range(501, 628)]
    }
    random_parents = {row_id: rng.randrange(900) for row_id in range(700, 900)}
    return {0: None, 500: 627, 650: 650} | chains | random_parents


def get_ancestor_path(parents, row_id):
    path = [row_id]
    while parents[path[-1]] in parents and parents[path[-1]] not in path:
        path.append(parents[path[-1]])
    return path


def test_resolve_parent_chains(spark, either_size, parents):
    def resolve_chain(row_id):
        *steps, last_id = get_ancestor_path(parents, row_id)
        if parents[last_id] in parents:
            return row_id, "cyclic", None, None
        return (
            row_id,
            "rooted" if parents[last_id] is None else "broken",
            last_id,
            len(steps),
        )

    df = create_df(spark, "id bigint, parent bigint", parents.items())
    assert to_multiset(hierarchy.resolve_parent_chains(df, "parent")) == to_multiset(
        map(resolve_chain, parents)
    )


def test_find_ancestors_and_descendants(spark, parents):
    selected_ids = {150, 430, 600, 899}
    ancestors = {
        ancestor
        for row_id in selected_ids
        for ancestor in get_ancestor_path(parents, row_id)
    }
    descendants = {
        row_id
        for row_id in parents
        if selected_ids.intersection(get_ancestor_path(parents, row_id))
    }
    df = create_df(spark, "id bigint, parent bigint", parents.items())
    assert to_multiset(
        hierarchy.find_ancestors_and_descendants(
            df, "parent", col("id").isin(selected_ids)
        )
    ) == to_multiset(
        (row_id, row_id in selected_ids, row_id in descendants, row_id in ancestors)
        for row_id in ancestors | descendants
    )


def test_empty_hierarchy_returns_no_rows(spark):
    empty_df = create_df(spark, "id bigint, parent bigint", [])
    assert hierarchy.resolve_parent_chains(empty_df, "parent").isEmpty()
    assert hierarchy.find_ancestors_and_descendants(
        empty_df, "parent", lit(True)
    ).isEmpty()
