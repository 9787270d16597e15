"""Apply ON DELETE rules to dangling references left by loads that ran with constraints disabled."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_and,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    inline,
    isnotnull,
    lit,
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
from envpromote.common.parallel import map_concurrently
from envpromote.common.scratch import materialize, materialize_measured
from envpromote.common.skew import (
    broadcast_if_few_rows,
    is_broadcastable,
    join_skewed_by_row_count,
    hint_shuffle_join,
)
from envpromote.functions.columns import holds, named
from envpromote.model import DELETED, ENV, ID
from envpromote.operators.catalog import is_listed, get_stored_columns

ROW_KEY = [ENV, "table_name", "row_id"]
_COLUMN_KEY = [ENV, "table_name", "column_name"]

# Sort-merge joins are fastest when the highest-cardinality join key comes first.
_CHILD_KEY = ["row_id", "table_name", ENV]
_PARENT_KEY = ["value", "ref_table", ENV]


def get_foreign_keys(tables: Tables, catalog: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the stored columns that reference one of `tables`, with their `ref_table` and `rule`.

    The delete rule configured in the CMS takes precedence over the one declared in the database.
    """
    declared_keys = get_stored_columns(catalog, tables).filter(
        is_listed(tables, "ref_table")
    )
    configured_rules = rules.groupBy(*_COLUMN_KEY).agg(
        F.max("on_delete").alias("configured")
    )
    rule = coalesce("configured", "on_delete").alias("rule")
    foreign_keys = declared_keys.join(
        hint_shuffle_join(configured_rules), _COLUMN_KEY, "left"
    )
    return foreign_keys.select(*_COLUMN_KEY, "ref_table", rule).distinct()


def references(tables: Tables, foreign_keys: DataFrame) -> DataFrame:
    """List non-null foreign key values as strings, with the row key and a parent `present` flag."""
    # Safe to collect: bounded by the number of tables and columns.
    relations = (
        foreign_keys.select("table_name", "column_name", "ref_table")
        .distinct()
        .collect()
    )
    fk_columns = {(relation.table_name, relation.column_name) for relation in relations}

    fk_struct = struct("column_name", "ref_table", "rule")

    def unpivot_references(name: str) -> DataFrame:
        """Join each row to its environment's foreign key array, then explode to one row per key."""
        columns = [
            column for column in tables[name].columns if (name, column) in fk_columns
        ]
        string_values = (
            named(c).cast("string").alias(f"_{i}") for i, c in enumerate(columns)
        )
        df = (
            tables[name]
            .filter(lit(bool(columns)))
            .select(ENV, row_id(), *string_values)
        )
        by_env = foreign_keys.filter(col("table_name") == name).groupBy(ENV)
        table_keys = by_env.agg(collect_list(fk_struct).alias("keys"))
        cases = (
            when(col("column_name") == c, col(f"_{i}")) for i, c in enumerate(columns)
        )
        value = coalesce(*cases, lit(None).cast("string")).alias("value")
        joined = join_skewed_by_row_count(df, table_keys, [ENV], ["row_id"], "inner")
        joined = prepend_labels(joined, table_name=name).select("*", inline("keys"))
        return joined.select(*ROW_KEY, "column_name", "ref_table", "rule", value)

    fk_values = union_all(
        map_concurrently(foreign_keys.sparkSession, tables, unpivot_references).values()
    )
    ids = union_tables(tables, lambda df: df.select(ENV, row_id()))
    ids = ids.filter(is_listed({relation.ref_table for relation in relations}))
    parents = ids.select(*_CHILD_KEY, lit(True)).toDF(*_PARENT_KEY, "present")
    # Spark splits skewed partitions in this join itself, so no hot key detection pass is needed.
    refs = fk_values.dropna(subset=["value"]).join(
        broadcast_if_few_rows(parents), _PARENT_KEY, "left"
    )
    return refs.fillna({"present": False})


def plan_repair_actions(
    refs: DataFrame, foreign_keys: DataFrame | None = None
) -> DataFrame:
    """Plan a repair action for each of the `references` left dangling after cascading deletes.

    `action` is `deleted` if the row is deleted, else `nulled` under SET NULL, else `blocked`.
    `parent_deleted` is true if the parent originally existed, and `env_ready` if nothing in the
    environment is blocked. Passing the underlying `foreign_keys` avoids an extra scan of `refs`.
    """
    # Only referenced tables can propagate a delete. References that neither dangle nor cascade
    # into such a table are resolved in one pass, after the deleted parents are known.
    is_cascade = col("rule") == "CASCADE"
    propagates_delete = is_cascade & is_listed(
        _collect_table_names(
            refs if foreign_keys is None else foreign_keys, "ref_table"
        )
    )
    candidate_refs = materialize(refs.filter(~col("present") | propagates_delete))
    deleted_parents = _find_cascade_deletes(candidate_refs.filter(propagates_delete))
    affected_tables = _collect_table_names(deleted_parents, "table_name")
    at_risk_refs = refs.filter(col("present") & is_listed(affected_tables, "ref_table"))
    dangling_refs = candidate_refs.filter("not present").unionByName(
        _filter_links_to(deleted_parents, at_risk_refs)
    )

    # Window partitions stay small because a row has at most one reference per column.
    is_deleted = bool_or(is_cascade).over(Window.partitionBy(*_CHILD_KEY)) & isnotnull(
        "row_id"
    )
    action = when(is_deleted, "deleted").when(col("rule") == "SET NULL", "nulled")
    actions = materialize(
        dangling_refs.select(
            *ROW_KEY,
            "column_name",
            col("value").alias("missing_id"),
            action.otherwise("blocked").alias("action"),
            col("present").alias("parent_deleted"),
        )
    )
    readiness = actions.groupBy(ENV).agg(
        bool_and(col("action") != "blocked").alias("env_ready")
    )
    return join_skewed_by_row_count(actions, readiness, [ENV], ["row_id"], "inner")


def apply_actions(df: DataFrame, actions: DataFrame) -> DataFrame:
    """Apply `plan_repair_actions` output to a table; deleted rows are only flagged as `DELETED`."""
    is_nulled = col("action") == "nulled"
    changes = actions.filter(col("action") != "blocked")
    changes_by_row = (
        changes.groupBy(
            ENV, col("row_id").try_cast(df.schema[ID].dataType).alias(ID)
        ).agg(
            bool_or(~is_nulled).alias(DELETED),
            collect_set(when(is_nulled, col("column_name"))).alias("_nulled"),
        )
        # A hash join avoids sorting the full-width table rows.
        .hint("broadcast" if is_broadcastable(changes) else "shuffle_hash")
    )
    repaired_columns = (
        when(~holds(array_contains("_nulled", name)), named(name)).alias(name)
        for name in df.columns
    )
    is_deleted = holds(col(DELETED)).alias(DELETED)
    return df.join(changes_by_row, [ENV, ID], "left").select(
        *repaired_columns, is_deleted
    )


def _collect_table_names(df: DataFrame, column: str) -> set[str]:
    return {name for (name,) in df.select(column).distinct().collect()}


def _filter_links_to(parents: DataFrame, refs: DataFrame) -> DataFrame:
    """Keep the references that point to a row in `parents`."""
    return join_skewed_by_row_count(
        refs,
        parents.select(_CHILD_KEY).toDF(*_PARENT_KEY),
        _PARENT_KEY,
        ["row_id"],
        "left_semi",
    )


def _find_children(parents: DataFrame, refs: DataFrame) -> DataFrame:
    """Find the direct children of `parents`, excluding rows already in `parents`."""
    children = _filter_links_to(parents, refs).select(_CHILD_KEY)
    return children.join(hint_shuffle_join(parents), _CHILD_KEY, "left_anti").distinct()


def _find_cascade_deletes(refs: DataFrame) -> DataFrame:
    """Find rows that directly or transitively reference a missing parent."""
    dangling_refs = refs.filter("not present")
    valid_refs = refs.filter("present").drop("present", "rule")
    return _with_descendants(dangling_refs, valid_refs)


def _with_descendants(roots: DataFrame, refs: DataFrame) -> DataFrame:
    """Return the distinct row keys of `roots` and all of their descendants.

    Each iteration traverses one edge. Self-referencing foreign keys can form long chains, so
    pointer jumping adds shortcut edges whose length doubles with every iteration.
    """
    visited, new_count = materialize_measured(
        roots.select(_CHILD_KEY).distinct(), count("*")
    )
    if not new_count:
        return visited
    edges = refs = materialize(refs)
    shortcuts = refs.filter(col("ref_table") == col("table_name"))
    while True:
        children, new_count = materialize_measured(
            _find_children(visited, edges), count("*")
        )
        if not new_count:
            return visited
        visited = visited.unionByName(children)
        next_hops = shortcuts.select(*_COLUMN_KEY, "row_id", "value").toDF(
            *_COLUMN_KEY, "value", "onward"
        )
        two_hops = join_skewed_by_row_count(
            shortcuts, next_hops, ["value", *_COLUMN_KEY], ["row_id"], "inner"
        )
        shortcuts = materialize(
            two_hops.drop("value").withColumnRenamed("onward", "value").distinct()
        )
        edges = refs.unionByName(shortcuts)
