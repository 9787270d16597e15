"""The algorithms in `graphs` as iterative joins, for catalogs too large for a single task.

Each takes distinct rows of `env`, `child` table and referenced `parent`, which may be null.
Values propagate along foreign key edges and along shortcuts that double in length every iteration
(pointer jumping), so a chain of a thousand tables takes about a dozen iterations.
"""

import operator
from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    getbit,
    least,
    lit,
    sequence,
    shiftright,
    struct,
)

from envpromote.common.frames import union_all
from envpromote.common.ordered import with_preceding_sum
from envpromote.common.parallel import run_concurrently
from envpromote.common.scratch import materialize, materialize_measured
from envpromote.common.skew import join_skewed, with_group_size
from envpromote.functions.columns import is_distinct_from
from envpromote.model import ENV
from envpromote.operators.catalog import is_listed

_TABLE_KEY = [ENV, "table_name"]

# Without a cap, shortcut lengths in a cycle would double indefinitely.
_MAX_SHORTCUT_LENGTH = 2**29


def load_order(links: DataFrame) -> DataFrame:
    """Return each table's component (`group_name`), `in_cycle` flag and load `wave`."""
    edges = _get_foreign_keys(links)
    components = _find_strongly_connected_components(_tables(links), edges)
    component_edges = materialize(
        _join_endpoint_values(
            _join_endpoint_values(edges, "child", components), "parent", components
        )
        .select(
            ENV, col("child_value").alias("child"), col("parent_value").alias("parent")
        )
        .filter(col("child") != col("parent"))
        .distinct()
    )
    # Negate path lengths so that propagating the minimum finds the longest path.
    waves = _propagate_min_values(
        component_edges, _get_endpoint_tables(component_edges, lit(0)), operator.sub
    ).select(ENV, col("table_name").alias("group_name"), (-col("value")).alias("wave"))
    component_key = [ENV, "group_name"]
    members = components.withColumnRenamed("value", "group_name")
    members_with_size = with_group_size(
        members, component_key, ["table_name"], "members"
    )
    return (
        join_skewed(members_with_size, waves, component_key, ["table_name"], "left")
        .select(
            *_TABLE_KEY, "group_name", (col("members") > 1).alias("in_cycle"), "wave"
        )
        .fillna(0)
    )


def cascade_reach(
    links: DataFrame, protected: Collection[str], users_table: str
) -> DataFrame:
    """Compute cascade reach with a multi-source search, using one bit per unprotected table.

    These origins are indexed in blocks of 64. Each table has one row per block and distance, with
    a bitmask of the origins that reach it at that distance. Tables with the same bitmask are
    aggregated before it is exploded into individual bits.
    """
    unprotected = _tables(links).filter(~is_listed(protected))
    origin_index = col("number")
    indexed = with_preceding_sum(unprotected, "number", lit(1), [ENV], ["table_name"])
    bit_position_columns = {
        "block": shiftright(origin_index, 6),
        "bit": (origin_index % 64).cast("int"),
    }
    origins = materialize(indexed.withColumns(bit_position_columns).drop("number"))
    initial_state = origins.withColumns(
        {"distance": lit(0), "origins": expr("shiftleft(1L, bit)")}
    )
    is_descendant = col("distance") > 0
    totals = (
        _propagate_until_converged(
            _get_foreign_keys(links), initial_state.drop("bit"), _keep_nearest_origins
        )
        .groupBy(ENV, "block", "origins")
        .agg(
            count_if(is_descendant).alias("reached"),
            count_if(is_listed(protected)).alias("protected_reached"),
            bool_or(is_descendant & (col("table_name") == users_table)).alias(
                "reaches_users"
            ),
            F.max("distance").alias("max_distance"),
        )
        .withColumn("bit", explode(sequence(lit(0), lit(63))))
        .filter(getbit("origins", "bit") == 1)
        .groupBy(ENV, *bit_position_columns)
        .agg(
            *(
                F.sum(name).cast("int").alias(name)
                for name in ("reached", "protected_reached")
            ),
            *(F.max(name).alias(name) for name in ("reaches_users", "max_distance")),
        )
    )
    return origins.join(totals, [ENV, *bit_position_columns]).drop(
        *bit_position_columns
    )


def _tables(links: DataFrame) -> DataFrame:
    return links.select(ENV, col("child").alias("table_name")).distinct()


def _get_foreign_keys(links: DataFrame) -> DataFrame:
    """Return the links whose parent exists in the environment, excluding self-references."""
    edges = links.filter(col("child") != col("parent"))
    parents = _tables(links).withColumnRenamed("table_name", "parent")
    return materialize(
        join_skewed(edges, parents, [ENV, "parent"], ["child"], "left_semi")
    )


def _join_endpoint_values(edges: DataFrame, end: str, values: DataFrame) -> DataFrame:
    """Join the `value` of endpoint `end` to each edge, as `child_value` or `parent_value`."""
    endpoint_values = values.select(*_TABLE_KEY, "value").toDF(ENV, end, f"{end}_value")
    return join_skewed(edges, endpoint_values, [ENV, end], ["child", "parent"], "inner")


def _get_endpoint_tables(edges: DataFrame, value: Column) -> DataFrame:
    """Return the distinct endpoint tables of `edges`, with a `value` column."""
    tables = edges.select(
        ENV, explode(array("child", "parent")).alias("table_name")
    ).distinct()
    return tables.withColumn("value", value)


def _propagate_until_converged(
    edges: DataFrame,
    held: DataFrame,
    merge_func: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Propagate each table's state (`held`) to its children until convergence.

    `merge_func` takes the current state and the incoming messages, which also carry their path
    `length`. It returns the next state with a `changed` flag. In addition to its foreign key edges,
    each table has one shortcut edge to an ancestor.
    """
    edges = edges.select(ENV, "child", "parent", lit(1).alias("length"))
    shortcuts = edges.groupBy(ENV, "child", "length").agg(
        F.min("parent").alias("parent")
    )
    has_changes = True
    while has_changes:
        all_edges = edges.unionByName(shortcuts)
        parent_state = held.withColumnRenamed("table_name", "parent")
        messages = join_skewed(
            all_edges, parent_state, [ENV, "parent"], ["child"], "inner"
        )
        next_state = merge_func(
            held, messages.drop("parent").withColumnRenamed("child", "table_name")
        )
        next_hops = shortcuts.select(ENV, "child", "parent").toDF(
            ENV, "parent", "onward"
        )
        next_shortcuts = join_skewed(
            shortcuts, next_hops, [ENV, "parent"], ["child"], "inner"
        ).select(
            ENV,
            "child",
            col("onward").alias("parent"),
            (col("length") * 2).alias("length"),
        )
        (held, has_changes), shortcuts = run_concurrently(
            edges.sparkSession,
            partial(materialize_measured, next_state, bool_or("changed")),
            partial(
                materialize,
                next_shortcuts.filter(col("length") <= _MAX_SHORTCUT_LENGTH),
            ),
        )
        held = held.drop("changed")
    return held


def _keep_nearest_origins(held: DataFrame, offers: DataFrame) -> DataFrame:
    """For each table, keep each bit of `origins` only at its minimum `distance`."""
    block_key = [*_TABLE_KEY, "block"]
    origins = col("origins")
    offers = offers.withColumn("distance", col("distance") + col("length"))
    distance_window = Window.partitionBy(*block_key).orderBy("distance")
    preceding_window = distance_window.rowsBetween(Window.unboundedPreceding, -1)
    unseen_mask = bitwise_not(coalesce(bit_or(origins).over(preceding_window), lit(0)))
    return (
        union_all([held.withColumn("known", origins), offers])
        .groupBy(*block_key, "distance")
        .agg(bit_or(origins).alias("origins"), bit_or("known").alias("known"))
        .withColumn("origins", origins.bitwiseAND(unseen_mask))
        .filter(origins != 0)
        .withColumn("changed", is_distinct_from(origins, col("known")))
        .drop("known")
    )


def _propagate_min_values(
    edges: DataFrame,
    values: DataFrame,
    message_func: Callable[[Column, Column], Column],
) -> DataFrame:
    """Propagate values from parent to child until each table has the minimum `value` reaching it.

    `message_func` computes the propagated value from the ancestor's value and the path length.
    """

    def merge_min(held: DataFrame, offers: DataFrame) -> DataFrame:
        offers = offers.select(
            *_TABLE_KEY, message_func(col("value"), col("length")).alias("offer")
        )
        old_value = F.min("value")
        new_value = least(old_value, F.min("offer"))
        by_table = union_all([held, offers]).groupBy(*_TABLE_KEY)
        return by_table.agg(
            new_value.alias("value"),
            is_distinct_from(new_value, old_value).alias("changed"),
        )

    return _propagate_until_converged(edges, values, merge_min)


def _find_strongly_connected_components(
    tables: DataFrame, edges: DataFrame
) -> DataFrame:
    """Label each table with the minimum table name in its component, as `value`.

    A table whose minimum ancestor and minimum descendant are the same belongs to that table's
    component. Tables in one component share both labels, so edges whose endpoints have different
    labels can be pruned before the next iteration.
    """
    candidates = [tables.withColumn("value", col("table_name"))]
    while not edges.isEmpty():
        initial_labels = _get_endpoint_tables(edges, col("table_name"))
        edges_to_reverse = edges.select(ENV, "child", "parent")
        min_ancestors = _propagate_min_values(
            edges, initial_labels, lambda label, _: label
        )
        min_descendants = _propagate_min_values(
            edges_to_reverse.toDF(ENV, "parent", "child"),
            initial_labels,
            lambda label, _: label,
        )
        labels = min_ancestors.toDF(*_TABLE_KEY, "above").join(
            min_descendants.toDF(*_TABLE_KEY, "below"), _TABLE_KEY
        )
        is_resolved = col("above") == col("below")
        candidates.append(
            labels.filter(is_resolved).select(*_TABLE_KEY, col("above").alias("value"))
        )
        unresolved = labels.filter(~is_resolved).withColumn(
            "value", struct("above", "below")
        )
        edges = materialize(
            _join_endpoint_values(
                _join_endpoint_values(edges, "child", unresolved), "parent", unresolved
            )
            .filter(col("child_value") == col("parent_value"))
            .select(ENV, "child", "parent")
        )
    return materialize(
        union_all(candidates).groupBy(*_TABLE_KEY).agg(F.min("value").alias("value"))
    )
