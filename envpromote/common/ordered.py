"""Running aggregates over ordered groups of any size.

A window function sorts each group in a single task. To avoid that, groups are split into
contiguous blocks: one window aggregates within each block, and a second accumulates the per-block
totals across the group.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, spark_partition_id, struct, when

from envpromote.common.scratch import materialize
from envpromote.common.skew import fits_broadcast_threshold
from envpromote.functions.columns import all_of

_BLOCK_COLUMN = "_block"
_CARRY_COLUMN = "_carried"


def with_preceding_sum(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[str],
    block_id: Column | None = None,
) -> DataFrame:
    """Add the running sum of `value` over the preceding rows in each group (0 for the first row).

    `order_by` must be unique within a group. If given, `block_id` must number contiguous blocks of
    bounded size in ascending order; otherwise, blocks come from range partitioning. Rows with a
    null key belong to no group and get a null result.
    """

    def combine_sums(within_block: Column, prior_blocks: Column) -> Column:
        return coalesce(within_block, lit(0)) + coalesce(prior_blocks, lit(0))

    return _with_preceding_aggregate(
        df, output_col, F.sum, combine_sums, value, keys, order_by, block_id
    )


def with_preceding_last(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[str],
    block_id: Column | None = None,
) -> DataFrame:
    """Add the last non-null `value` from the preceding rows in each group, or null if none exists.

    See `with_preceding_sum` for the arguments.
    """
    sortable_value = when(value.isNotNull(), struct(*order_by, value.alias("_value")))

    def get_latest_value(within_block: Column, prior_blocks: Column) -> Column:
        return coalesce(within_block, prior_blocks)["_value"]

    return _with_preceding_aggregate(
        df,
        output_col,
        F.max,
        get_latest_value,
        sortable_value,
        keys,
        order_by,
        block_id,
    )


def _preceding_window(keys: Sequence[str], order_by: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _with_preceding_aggregate(
    df: DataFrame,
    output_col: str,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[str],
    block_id: Column | None,
) -> DataFrame:
    keys_not_null = all_of(col(key).isNotNull() for key in keys)
    if block_id is None and fits_broadcast_threshold(df):
        running_agg = aggregate(value).over(_preceding_window(keys, order_by))
        return df.withColumn(
            output_col, when(keys_not_null, combine(running_agg, lit(None)))
        )

    if block_id is None:
        # Range boundaries are sampled, so materialize the rows to keep block ids stable.
        partitioned_df = df.repartitionByRange(*keys, *order_by)
        blocks_df = materialize(
            partitioned_df.withColumn(_BLOCK_COLUMN, spark_partition_id())
        )
    else:
        blocks_df = df.withColumn(_BLOCK_COLUMN, block_id)
    block_keys = [*keys, _BLOCK_COLUMN]
    carry_df = (
        blocks_df.groupBy(*block_keys)
        .agg(aggregate(value).alias(_CARRY_COLUMN))
        .withColumn(
            _CARRY_COLUMN,
            aggregate(col(_CARRY_COLUMN)).over(
                _preceding_window(keys, [_BLOCK_COLUMN])
            ),
        )
        .filter(col(_CARRY_COLUMN).isNotNull())
    )
    running_agg = aggregate(value).over(_preceding_window(block_keys, order_by))
    return (
        blocks_df.join(carry_df, block_keys, "left")
        .withColumn(
            output_col, when(keys_not_null, combine(running_agg, col(_CARRY_COLUMN)))
        )
        .drop(_BLOCK_COLUMN, _CARRY_COLUMN)
    )
