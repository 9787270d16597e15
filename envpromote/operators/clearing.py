"""Predict how target tables can be cleared before an import.

Tables are cleared sequentially in name order and without CASCADE, which could empty protected
tables. TRUNCATE fails if another table declares a foreign key to the table, and DELETE fails if a
row still references the table through such a key.
"""

from collections import defaultdict
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from envpromote.common.frames import (
    Tables,
    prepend_labels,
    row_id,
    union_tables,
    union_all,
)
from envpromote.common.scratch import materialize_if_large
from envpromote.common.skew import join_skewed
from envpromote.functions.columns import named
from envpromote.model import ENV
from envpromote.operators.catalog import (
    is_listed,
    get_public_tables,
    get_stored_columns,
)
from envpromote.operators.pairs import PAIR_KEY, align_source_and_target
from envpromote.operators.validation import compute_table_sizes

_TABLE_KEY = [ENV, "table_name"]
_OUTCOMES_TYPE = "array<struct<table_name:string,outcome:string,blocking_rows:bigint,rows_left:bigint>>"


def compute_clear_outcomes(
    tables: Tables, catalog: DataFrame, pairs: DataFrame, protected: Collection[str]
) -> DataFrame:
    """Classify each pair's imported tables as `absent`, `truncate`, `delete` or `blocked`.

    Outcomes include row counts, which are computed once per environment. Each pair then folds over
    its small list of tables.
    """
    tables_to_clear = tables.keys() - set(protected)
    foreign_keys = (
        get_stored_columns(catalog, tables)
        .filter(
            is_listed(tables_to_clear, "ref_table")
            & (col("ref_table") != col("table_name"))
        )
        .select(ENV, col("table_name").alias("child"), "column_name", "ref_table")
        .withColumnRenamed("ref_table", "table_name")
    )
    children = (
        _count_referencing_rows(tables, foreign_keys)
        .groupBy(*_TABLE_KEY)
        .agg(collect_list(struct("child", "rows")).alias("children"))
    )
    table_stats = (
        get_public_tables(catalog)
        .filter(is_listed(tables_to_clear))
        .join(compute_table_sizes(tables), _TABLE_KEY, "left")
        .fillna(0)
        .join(children, _TABLE_KEY, "left")
    )
    sorted_tables = sort_array(collect_list(struct("table_name", "target")))
    return (
        align_source_and_target(table_stats, pairs, ["table_name"])
        .filter("in_source")
        .groupBy(*PAIR_KEY)
        .agg(
            aggregate(
                sorted_tables, array().cast(_OUTCOMES_TYPE), _append_clear_outcome
            ).alias("outcomes")
        )
        .select(*PAIR_KEY, inline("outcomes"))
    )


def _append_clear_outcome(done: Column, table: Column) -> Column:
    """Append the outcome for `table` to the outcomes accumulated in `done`."""
    target = table["target"]
    cleared_tables = F.filter(done, lambda x: x["outcome"] != "blocked")["table_name"]
    remaining_children = F.filter(
        target["children"], lambda x: ~array_contains(cleared_tables, x["child"])
    )
    zero = lit(0).cast("bigint")
    blocking_rows = coalesce(
        aggregate(remaining_children, zero, lambda acc, x: acc + x["rows"]), zero
    )
    outcome = (
        when(target.isNull(), "absent")
        .when(target["children"].isNull(), "truncate")
        .when(blocking_rows == 0, "delete")
        .otherwise("blocked")
    )
    table_result = struct(
        table["table_name"].alias("table_name"),
        outcome.alias("outcome"),
        blocking_rows.alias("blocking_rows"),
        when(blocking_rows > 0, target["row_count"]).otherwise(zero).alias("rows_left"),
    )
    return concat(done, array(table_result))


def _count_referencing_rows(tables: Tables, foreign_keys: DataFrame) -> DataFrame:
    """Count referencing `rows` per `env`, parent table and `child` with a foreign key to it."""
    fk_fields = ["child", "table_name", "column_name"]
    fk_columns = defaultdict(list)
    # Collects at most one row per stored column and table, regardless of the environment count.
    for child, parent, column in sorted(
        foreign_keys.select(*fk_fields).distinct().collect()
    ):
        fk_columns[child, parent].append(column)
    zero_counts = foreign_keys.select(
        *_TABLE_KEY, "child", lit(0).cast("bigint").alias("rows")
    )
    if not fk_columns:
        return zero_counts

    def select_fk_values(child: str, parent: str) -> DataFrame:
        # Rows with identical foreign key values match the same parents and can be pre-aggregated.
        values = (
            struct(
                lit(name).alias("column_name"),
                named(name).cast("string").alias("row_id"),
            )
            for name in fk_columns[child, parent]
        )
        df = tables[child].select(ENV, array(*values).alias("values"))
        return prepend_labels(df, child=child, table_name=parent)

    group_key = [*_TABLE_KEY, "child", "values"]
    references = (
        union_all(select_fk_values(child, parent) for child, parent in fk_columns)
        .groupBy(*group_key)
        .agg(count("*").alias("rows"))
        .select("*", inline("values"))
    )
    parents = {parent: tables[parent] for _, parent in fk_columns}
    parent_ids = union_tables(parents, lambda df: df.select(ENV, row_id()))
    enforced_refs = join_skewed(
        references, foreign_keys, [ENV, *fk_fields], ["values"], "left_semi"
    )
    enforced_refs = materialize_if_large(enforced_refs)
    matched_refs = join_skewed(
        enforced_refs, parent_ids, [*_TABLE_KEY, "row_id"], ["values"], "left_semi"
    )
    distinct_refs = matched_refs.select(*group_key, "rows").distinct().drop("values")
    by_child = union_all([zero_counts, distinct_refs]).groupBy(*_TABLE_KEY, "child")
    return by_child.agg(F.sum("rows").alias("rows"))
