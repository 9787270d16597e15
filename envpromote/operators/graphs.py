"""In-memory algorithms over one database's foreign key graph, run inside a single task.

Each takes the `env`, `child` table and referenced `parent` of every column in one environment. This
module is pickled by value and sent to the executors, so it imports nothing else from the package.
"""

from collections.abc import Collection, Iterable, Iterator
from functools import reduce
from operator import or_

import pyarrow as pa

LOAD_ORDER_SCHEMA = pa.schema(
    {
        "env": pa.string(),
        "table_name": pa.string(),
        "group_name": pa.string(),
        "in_cycle": pa.bool_(),
        "wave": pa.int32(),
    }
)
REACH_SCHEMA = pa.schema(
    {
        "env": pa.string(),
        "table_name": pa.string(),
        "reached": pa.int32(),
        "protected_reached": pa.int32(),
        "reaches_users": pa.bool_(),
        "max_distance": pa.int32(),
    }
)

AdjacencyList = dict[str, set[str]]


def _build_adjacency_lists(links: pa.Table) -> tuple[AdjacencyList, AdjacencyList]:
    tables = links["child"].to_pylist()
    parents = {table: set() for table in tables}
    children = {table: set() for table in tables}
    for child, parent in zip(tables, links["parent"].to_pylist()):
        if parent in children and parent != child:
            parents[child].add(parent)
            children[parent].add(child)
    return parents, children


def _iter_bfs_levels(
    origin: str, adjacency: AdjacencyList, seen: set[str]
) -> Iterator[set[str]]:
    """Yield the unvisited tables at distance 1, 2, ... from `origin`, updating `seen` in place."""
    seen.add(origin)
    frontier = {origin}
    while frontier := {
        neighbour
        for table in frontier
        for neighbour in adjacency[table]
        if neighbour not in seen
    }:
        seen |= frontier
        yield frontier


def _get_dfs_postorder(adjacency: AdjacencyList) -> list[str]:
    """Return the tables in depth-first postorder."""
    postorder, seen = [], set()
    stack = [(None, iter(adjacency))]
    while stack:
        next_table = next((table for table in stack[-1][1] if table not in seen), None)
        if next_table is None:
            postorder.append(stack.pop()[0])
        else:
            seen.add(next_table)
            stack.append((next_table, iter(adjacency[next_table])))
    return postorder[:-1]


def _to_arrow_table(
    links: pa.Table, rows: Iterable[tuple], schema: pa.Schema
) -> pa.Table:
    env = links["env"][0].as_py()
    return pa.Table.from_pylist(
        [dict(zip(schema.names, (env, *row))) for row in rows], schema
    )


def _find_strongly_connected_components(
    parents: AdjacencyList, children: AdjacencyList
) -> Iterator[set[str]]:
    """Yield strongly connected components in topological order, parents first (Kosaraju)."""
    seen = set()
    for table in reversed(_get_dfs_postorder(children)):
        if table not in seen:
            yield {table}.union(*_iter_bfs_levels(table, parents, seen))


def load_order(links: pa.Table) -> pa.Table:
    """Return each table's component and its load wave, which follows all referenced components."""
    parents, children = _build_adjacency_lists(links)
    rows, waves = [], {}
    for component in _find_strongly_connected_components(parents, children):
        parent_waves = (
            waves[parent]
            for table in component
            for parent in parents[table] - component
        )
        wave, group_name = max(parent_waves, default=-1) + 1, min(component)
        waves |= dict.fromkeys(component, wave)
        rows += [(table, group_name, len(component) > 1, wave) for table in component]
    return _to_arrow_table(links, rows, LOAD_ORDER_SCHEMA)


def cascade_reach(
    links: pa.Table, protected: Collection[str], users_table: str
) -> pa.Table:
    """Compute cascade reach by building each component's reachability bitmask from its children.

    The maximum distance is also derived from the children, unless paths reconverge or form a cycle.
    Only those cases need a breadth-first search from the table.
    """
    parents, children = _build_adjacency_lists(links)
    bit_index = {table: index for index, table in enumerate(children)}
    protected_mask = sum(
        1 << bit_index[table] for table in bit_index if table in protected
    )
    pending_parent_counts = {
        table: len(table_parents) for table, table_parents in parents.items()
    }
    rows, reach_masks, max_distance = [], {}, {}
    for component in reversed(
        list(_find_strongly_connected_components(parents, children))
    ):
        successors = [
            child for table in component for child in children[table] - component
        ]
        mask = reduce(
            or_,
            (reach_masks[child] for child in successors),
            sum(1 << bit_index[member] for member in component),
        )
        is_tree = len(component) == 1 and mask.bit_count() > sum(
            reach_masks[child].bit_count() for child in successors
        )
        for table in component:
            if is_tree:
                max_distance[table] = max(
                    (max_distance[child] + 1 for child in successors), default=0
                )
            else:
                max_distance[table] = sum(
                    1 for _ in _iter_bfs_levels(table, children, set())
                )
            reach_masks[table], descendant_mask = mask, mask & ~(1 << bit_index[table])
            reaches_users = users_table in bit_index and bool(
                descendant_mask >> bit_index[users_table] & 1
            )
            counts = (
                descendant_mask.bit_count(),
                (descendant_mask & protected_mask).bit_count(),
            )
            rows += (
                []
                if table in protected
                else [(table, *counts, reaches_users, max_distance[table])]
            )
        for child in successors:
            pending_parent_counts[child] -= 1
            if not pending_parent_counts[child]:
                del reach_masks[child]
    return _to_arrow_table(links, rows, REACH_SCHEMA)
