"""Column expression helpers for tables whose schema is known only at runtime."""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    lit,
    sort_array,
    transform,
    when,
)


def named(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def column_or_null(df: DataFrame, name: str, data_type: str) -> Column:
    """Return the column if it exists in `df`, otherwise a `data_type` null aliased to `name`."""
    return named(name) if name in df.columns else lit(None).cast(data_type).alias(name)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. An empty input evaluates to false."""
    return reduce(operator.or_, conditions, lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. An empty input evaluates to true."""
    return reduce(operator.and_, conditions, lit(True))


def holds(condition: Column) -> Column:
    """Evaluate the condition, treating null as false."""
    return coalesce(condition, lit(False))


def is_distinct_from(left: Column, right: Column) -> Column:
    """Test for null-safe inequality, like SQL's `IS DISTINCT FROM`."""
    return ~left.eqNullSafe(right)


def sum_if(condition: Column, amount: Column) -> Column:
    """Sum `amount` over the rows that match the condition, counting other rows as 0."""
    return F.sum(when(condition, amount).otherwise(0))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, in input order."""
    return concat_ws(
        ",", *(when(condition, name) for name, condition in conditions.items())
    )


def sorted_string_agg(values: Column, separator: str) -> Column:
    """Aggregate non-null values into one string in code point order, or null if there are none."""
    sorted_values = sort_array(collect_list(values))
    return when(count(values) > 0, array_join(sorted_values, separator))


def classify_change(in_source: Column, in_target: Column, is_edited: Column) -> Column:
    """Label a row `new`, `deleted` or `edited` relative to the target, or null if unchanged."""
    return when(~in_target, "new").when(~in_source, "deleted").when(is_edited, "edited")


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to an expensive `value`, evaluating it once however often it is referenced."""
    return transform(array(value), lambda x: func(x))[0]
