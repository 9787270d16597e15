"""Traverse parent-child hierarchies of any depth, including those with cycles.

Both traversals use pointer jumping to double the hop length every iteration, so a chain of a
million rows takes twenty joins. Many rows soon point to the same ancestor, making it a hot key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, lit, struct, when

from envpromote.common.frames import union_all
from envpromote.common.scratch import materialize_measured
from envpromote.common.skew import join_skewed
from envpromote.functions.columns import holds
from envpromote.model import ID


def resolve_parent_chains(
    df: DataFrame, parent_column: str, scope_columns: Sequence[str] = ()
) -> DataFrame:
    """Resolve each row's parent chain among the rows with the same `scope_columns` values.

    `chain` is `rooted` if it ends at a row with a null parent, `broken` if it ends at a row whose
    parent is missing, and `cyclic` if it never ends. `top_id` identifies that last row and `depth`
    is the number of hops to it; both are null for `cyclic`.
    """
    is_unresolved = col("chain").isNull()
    state = df.select(
        *scope_columns,
        ID,
        when(col(parent_column).isNull(), "rooted").alias("chain"),
        col(ID).alias("top_id"),
        lit(0).cast("bigint").alias("depth"),
        col(parent_column).alias("next_id"),
    )
    resolved_dfs = [state.filter(~is_unresolved)]
    while True:
        unresolved = state.filter(is_unresolved)
        next_hops = union_all([*resolved_dfs, unresolved]).select(
            *scope_columns,
            col(ID).alias("next_id"),
            struct("chain", "top_id", "depth", "next_id").alias("onward"),
        )
        is_parent_missing = col("onward").isNull()
        state, should_continue = materialize_measured(
            join_skewed(
                unresolved, next_hops, [*scope_columns, "next_id"], [ID], "left"
            ).select(
                *scope_columns,
                ID,
                when(is_parent_missing, "broken")
                .otherwise(col("onward.chain"))
                .alias("chain"),
                coalesce("onward.top_id", "top_id").alias("top_id"),
                coalesce(col("depth") + col("onward.depth") + 1, "depth").alias(
                    "depth"
                ),
                "onward.next_id",
            ),
            bool_or(is_unresolved) & bool_or(~is_unresolved),
        )
        resolved_dfs.append(state.filter(~is_unresolved))
        # Each iteration resolves the shortest remaining acyclic chain, so only cycles can stall.
        if not should_continue:
            break
    cyclic = state.filter(is_unresolved).select(
        *scope_columns, ID, lit("cyclic").alias("chain")
    )
    return union_all([*resolved_dfs, cyclic]).select(
        *scope_columns, ID, "chain", "top_id", col("depth").cast("int")
    )


def find_ancestors_and_descendants(
    df: DataFrame, parent_column: str, condition: Column
) -> DataFrame:
    """Return the `id` of each row matching `condition` and of all its ancestors and descendants.

    `below` flags matching rows and their descendants, `above` flags matching rows and their
    ancestors, and `chosen` flags only matching rows. An unflagged row with no ancestors left to
    visit is pruned from the traversal, and re-added only if it is reached from a descendant.
    """
    flags = [holds(condition).alias(name) for name in ("chosen", "below", "above")]
    state = df.select(ID, *flags, col(parent_column).alias("next_id"))
    while True:
        next_hops = state.select(
            col(ID).alias("next_id"), struct("below", "next_id").alias("onward")
        )
        reached_ancestors = (
            state.filter("above")
            .select(col("next_id").alias(ID), lit(True).alias("reached"))
            .distinct()
        )
        previous_flags = {
            name: holds(col(name)) for name in ("chosen", "below", "above")
        }
        is_descendant = previous_flags["below"] | holds(col("onward.below"))
        is_ancestor = previous_flags["above"] | holds(col("reached"))
        state, has_changes = materialize_measured(
            join_skewed(state, next_hops, ["next_id"], [ID], "left")
            .join(reached_ancestors.dropna(), ID, "full")
            .select(
                ID,
                previous_flags["chosen"].alias("chosen"),
                (
                    (is_descendant != previous_flags["below"])
                    | (is_ancestor != previous_flags["above"])
                ).alias("marked"),
                is_descendant.alias("below"),
                is_ancestor.alias("above"),
                "onward.next_id",
            )
            .filter("below or above or next_id is not null"),
            bool_or("marked"),
        )
        if not has_changes:
            flagged = state.filter("below or above").drop("marked", "next_id")
            return flagged.join(df, ID, "left_semi")
