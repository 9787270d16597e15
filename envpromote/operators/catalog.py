"""Inventory queries over the column catalog of all environments."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    array_join,
    bool_or,
    col,
    collect_set,
    concat,
    count,
    explode,
    lit,
    size,
    sort_array,
    transform,
    when,
)

from envpromote.common.frames import Tables, typed_literal, create_literal_df, union_all
from envpromote.common.skew import with_group_size
from envpromote.functions.columns import any_of
from envpromote.model import ACTOR_COLUMNS, ENV, PUBLIC_SCHEMA, SYSTEM_PREFIX
from envpromote.policies import Policies


def is_listed(names: Collection[str], column: str = "table_name") -> Column:
    """Return true if `column` exactly matches one of `names`."""
    return col(column).isin(sorted(names))


def is_public() -> Column:
    """Return true for catalog rows in the public schema, the only schema that is promoted."""
    return col("table_schema") == PUBLIC_SCHEMA


def environments(catalog: DataFrame) -> DataFrame:
    """Return the distinct `env` values in the catalog, across all schemas."""
    return catalog.select(ENV).distinct()


def get_public_columns(
    catalog: DataFrame, protected: Collection[str] = ()
) -> DataFrame:
    """Return the catalog rows for public tables, excluding `protected` tables."""
    return catalog.filter(is_public() & ~is_listed(protected))


def get_public_tables(catalog: DataFrame) -> DataFrame:
    """Return one row per `env` and public `table_name`."""
    return get_public_columns(catalog).select(ENV, "table_name").distinct()


def get_stored_columns(catalog: DataFrame, tables: Tables) -> DataFrame:
    """Return the public catalog rows for the columns present in `tables`."""
    return get_public_columns(catalog).filter(
        any_of(
            (col("table_name") == name)
            & is_listed(set(df.columns) - {ENV}, "column_name")
            for name, df in tables.items()
        )
    )


def list_content_tables(catalog: DataFrame, policies: Policies) -> DataFrame:
    """Count and list the unprotected tables per `env` and `policy`."""
    protected_by_policy = {
        policy: sorted(names) for policy, names in policies.lists.items()
    }
    table_names = sort_array(collect_set(when(is_public(), col("table_name"))))
    exploded_policies = explode(
        typed_literal(protected_by_policy, "map<string,array<string>>")
    )
    qualified_names = transform(
        "content", lambda name: concat(lit(f"{PUBLIC_SCHEMA}."), name)
    )
    return (
        catalog.groupBy(ENV)
        .agg(table_names.alias("names"))
        .select("*", exploded_policies.alias("policy", "protected"))
        .withColumn("content", array_except("names", "protected"))
        .select(
            ENV,
            "policy",
            size("content").cast("bigint").alias("table_count"),
            when(size("content") > 0, array_join(qualified_names, " ")).alias(
                "table_list"
            ),
        )
    )


def find_actor_column_tables(catalog: DataFrame, exempt: Collection[str]) -> DataFrame:
    """Find non-exempt tables with a created-by or updated-by column, with a count per `env`."""
    created_by, updated_by = ACTOR_COLUMNS
    tables = (
        get_public_columns(catalog, exempt)
        .filter(is_listed(ACTOR_COLUMNS, "column_name"))
        .groupBy(ENV, "table_name")
        .agg(
            bool_or(col("column_name") == created_by).alias("has_created"),
            bool_or(col("column_name") == updated_by).alias("has_updated"),
        )
    )
    return with_group_size(tables, [ENV], ["table_name"], "table_count")


def compute_policy_coverage(catalog: DataFrame, policies: Policies) -> DataFrame:
    """Report which policies list each table name and how many environments contain it."""
    name_rows = [(name,) for name in sorted(set().union(*policies.lists.values()))]
    policy_tables = create_literal_df(
        catalog.sparkSession, name_rows, "table_name string"
    )
    in_narrow, in_wide, in_scrub = map(
        is_listed, (policies.narrow, policies.wide, policies.scrub)
    )
    is_system = col("table_name").startswith(SYSTEM_PREFIX)
    return (
        union_all([get_public_tables(catalog), policy_tables])
        .groupBy("table_name")
        .agg(count(ENV).alias("env_count"))
        .select(
            "table_name",
            in_narrow.alias("in_narrow"),
            in_wide.alias("in_wide"),
            in_scrub.alias("in_scrub"),
            ((in_narrow == in_wide) & (in_wide == in_scrub)).alias("agrees"),
            "env_count",
            (is_system & ~(in_narrow | in_wide | in_scrub)).alias("unlisted_system"),
        )
    )


def find_dropped_foreign_keys(
    catalog: DataFrame, protected: Collection[str]
) -> DataFrame:
    """Find foreign keys from protected tables to tables that a replacement drops.

    Dropping the parent with CASCADE removes the constraint. The export cannot restore it because
    the protected child table is excluded.
    """
    dropped_tables = get_public_columns(catalog, protected).select(
        ENV, col("table_name").alias("parent_table")
    )
    foreign_keys = get_public_columns(catalog).filter(is_listed(protected))
    foreign_keys = foreign_keys.select(
        ENV,
        col("table_name").alias("child_table"),
        col("column_name").alias("child_column"),
        col("ref_table").alias("parent_table"),
        col("ref_column").alias("parent_column"),
        "on_delete",
    )
    return foreign_keys.join(
        dropped_tables.distinct(), [ENV, "parent_table"], "left_semi"
    ).select(foreign_keys.columns)
