"""Analyze each environment's foreign key dependencies for loading and clearing tables.

There are many environments, each with a small graph, so each graph is traversed in a single task.
This takes one shuffle regardless of graph depth. An environment with more than `task_limit` columns
is never sent to a single task: iterative joins compute the same result instead.
"""

from collections.abc import Callable, Collection

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from envpromote.common.scratch import materialize
from envpromote.common.skew import join_skewed
from envpromote.model import ENV, USERS
from envpromote.operators import graph_joins, graphs
from envpromote.operators.catalog import get_public_columns

# Maximum columns per environment to process in a single task. Load order needs one graph traversal,
# but cascade reach may need one per table.
ORDER_TASK_LIMIT = 500_000
REACH_TASK_LIMIT = 50_000

cloudpickle.register_pickle_by_value(graphs)


def compute_load_order(
    catalog: DataFrame, task_limit: int = ORDER_TASK_LIMIT
) -> DataFrame:
    """Return the strongly connected component and load wave per `env` and table.

    Components in wave 0 reference no other component. Load in ascending wave order and clear in
    descending order. A component marked `in_cycle` can only be loaded with constraint checks off.
    """
    return _apply_per_environment(
        catalog,
        task_limit,
        graphs.load_order,
        graphs.LOAD_ORDER_SCHEMA,
        graph_joins.load_order,
    )


def compute_cascade_reach(
    catalog: DataFrame, protected: Collection[str], task_limit: int = REACH_TASK_LIMIT
) -> DataFrame:
    """Summarize the other tables that CASCADE would clear, per `env` and unprotected table."""
    return _apply_per_environment(
        catalog,
        task_limit,
        lambda links: graphs.cascade_reach(links, protected, USERS),
        graphs.REACH_SCHEMA,
        lambda links: graph_joins.cascade_reach(links, protected, USERS),
    )


def _apply_per_environment(
    catalog: DataFrame,
    task_limit: int,
    arrow_func: Callable[[pa.Table], pa.Table],
    schema: pa.Schema,
    join_func: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    def apply_in_arrow(links: DataFrame) -> DataFrame:
        return links.groupBy(ENV).applyInArrow(arrow_func, from_arrow_schema(schema))

    links = get_public_columns(catalog).select(
        ENV, col("table_name").alias("child"), col("ref_table").alias("parent")
    )
    oversized_envs = (
        links.groupBy(ENV).count().where(col("count") > task_limit).select(ENV)
    )
    if oversized_envs.isEmpty():
        return apply_in_arrow(links)
    oversized_envs = materialize(oversized_envs)
    small_env_links = join_skewed(links, oversized_envs, [ENV], ["child"], "left_anti")
    large_env_links = join_skewed(links, oversized_envs, [ENV], ["child"], "left_semi")
    return apply_in_arrow(small_env_links).unionByName(
        join_func(materialize(large_env_links.distinct()))
    )
