"""Preflight checks, and post-promotion row counts and validation."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    when,
)

from envpromote.common.frames import (
    Tables,
    unpivot_columns,
    fill_missing_labels,
    select_tables,
    union_tables,
    union_all,
)
from envpromote.functions.columns import any_of, holds, sum_if
from envpromote.functions.times import file_stamp
from envpromote.model import (
    ACTOR_COLUMNS,
    ARTICLES,
    ENV,
    FILES,
    ID,
    NATURAL_KEYS,
    SETTINGS,
    TRANSLATIONS,
    USERS,
)
from envpromote.operators.assets import count_valid_references
from envpromote.operators.catalog import is_listed, is_public
from envpromote.operators.run_history import has_usable_backup, latest_runs
from envpromote.policies import Policies

# Severity of a table being empty after a promotion, highest first. Without users nobody can sign
# in; without settings the site falls back on its defaults.
CRITICAL = "CRITICAL"
SEVERITY_IF_EMPTY = {USERS: CRITICAL, SETTINGS: "WARNING"}
OK = "OK"


def get_table_severity(row_count: Column) -> Column:
    """Return a table's post-promotion severity based on `table_name` and `row_count`."""
    levels = (
        when((col("table_name") == name) & (row_count == 0), severity)
        for name, severity in SEVERITY_IF_EMPTY.items()
    )
    return coalesce(*levels, lit(OK))


def get_environment_severity() -> Column:
    """Return an environment's severity based on `user_count` and `settings_count`."""
    count_columns = {USERS: "user_count", SETTINGS: "settings_count"}
    levels = (
        when(col(count_columns[name]) == 0, level)
        for name, level in SEVERITY_IF_EMPTY.items()
    )
    return coalesce(*levels, lit(OK))


def compute_table_sizes(tables: Tables) -> DataFrame:
    """Compute the `row_count` per `env` and `table_name`, omitting empty tables."""
    envs_df = union_tables(tables, lambda df: df.select(ENV))
    return envs_df.groupBy(ENV, "table_name").agg(count("*").alias("row_count"))


def _sum_table_rows(table: str) -> Column:
    return sum_if(col("table_name") == table, col("row_count"))


def find_invalid_ids(tables: Tables) -> DataFrame:
    """Return the tables with null or duplicate ids, and the number of affected `rows`.

    Each input holds `id` and the columns that scope its uniqueness. Tables with the same id type
    share a shuffle.
    """
    tables_by_id_type = defaultdict(dict)
    for name, df in tables.items():
        tables_by_id_type[df.schema[ID].dataType][name] = df
    unioned_dfs = (
        union_tables(group, lambda df: df) for group in tables_by_id_type.values()
    )
    is_invalid = col(ID).isNull() | (col("count") > 1)
    invalid_df = union_all(
        df.groupBy(df.columns).count().filter(is_invalid).drop(ID) for df in unioned_dfs
    )
    return invalid_df.groupBy("table_name").agg(F.sum("count").alias("rows"))


def get_row_counts(tables: Tables, catalog: DataFrame) -> DataFrame:
    """Return each table's row count per `env`, and whether it is present in the catalog."""
    table_name = when(is_public() & is_listed(tables), col("table_name")).alias(
        "table_name"
    )
    listed_df = catalog.select(ENV, table_name, lit(True).alias("listed"))
    counts_df = (
        union_all([listed_df, union_tables(tables, lambda df: df.select(ENV))])
        .groupBy(ENV, "table_name")
        .agg(
            F.max("listed").alias("present"),
            count_if(col("listed").isNull()).alias("row_count"),
        )
    )
    complete_df = fill_missing_labels(counts_df, [ENV], "table_name", list(tables))
    return complete_df.fillna({"present": False, "row_count": 0})


def validate_environments(
    tables: Tables, catalog: DataFrame, runs: DataFrame
) -> DataFrame:
    """Run final validation on every `env`, reporting the backup to restore for unhealthy ones."""
    count_columns = {USERS: "user_count", SETTINGS: "settings_count"}
    listed_df = catalog.groupBy(ENV).agg(
        *(
            bool_or(is_public() & (col("table_name") == name)).alias(name)
            for name in count_columns
        )
    )
    sizes_df = (
        compute_table_sizes(select_tables(tables, count_columns))
        .groupBy(ENV)
        .agg(
            *(
                _sum_table_rows(name).alias(column)
                for name, column in count_columns.items()
            )
        )
    )
    backups_df = latest_runs(runs.filter(has_usable_backup()), ["target_env"])
    severity = get_environment_severity()
    return (
        listed_df.join(sizes_df, ENV, "left")
        .withColumns(
            {
                column: when(col(name), col(column))
                for name, column in count_columns.items()
            }
        )
        .fillna(0)
        .join(backups_df.withColumnRenamed("target_env", ENV), ENV, "left")
        .select(
            ENV,
            *count_columns.values(),
            severity.alias("severity"),
            (severity != CRITICAL).alias("passed"),
            when(severity != OK, col("run_id")).alias("backup_run_id"),
        )
    )


def build_status_report(tables: Tables, runs: DataFrame) -> DataFrame:
    """Report the final status of every environment that has had a data import."""
    count_columns = {
        USERS: "user_count",
        SETTINGS: "settings_count",
        FILES: "file_count",
    }
    imports_df = latest_runs(
        runs.dropna(subset=["import_exit"]), ["target_env"], "backup_bytes"
    )
    sizes_df = (
        compute_table_sizes(select_tables(tables, count_columns))
        .groupBy(ENV)
        .agg(
            *(
                _sum_table_rows(name).alias(column)
                for name, column in count_columns.items()
            )
        )
    )
    references_df = count_valid_references(tables[TRANSLATIONS], tables[FILES], [ENV])
    backup_name = concat(
        ENV, lit("_full_backup_"), file_stamp(col("started_at")), lit(".dump")
    )
    return (
        imports_df.withColumnRenamed("target_env", ENV)
        .join(sizes_df, ENV, "left")
        .join(references_df, ENV, "left")
        .select(
            col(ENV).alias("target_env"),
            "run_id",
            *count_columns.values(),
            col("working").alias("working_refs"),
            when(has_usable_backup(), backup_name).alias("backup_name"),
        )
        .fillna(0)
    )


def _count_key_violations(df: DataFrame, key: tuple[str, ...], check: str) -> DataFrame:
    """Count, per `env`, rows with a null key column and rows with a duplicate non-null key."""
    has_null_key = any_of(col(name).isNull() for name in key)
    row_count = col("count")
    return (
        df.groupBy(ENV, *key)
        .count()
        .groupBy(ENV)
        .agg(
            sum_if(has_null_key, row_count).alias(f"{check}_filled"),
            sum_if(~has_null_key & (row_count > 1), row_count).alias(f"{check}_unique"),
        )
    )


def run_preflight_checks(
    tables: Tables, catalog: DataFrame, policies: Policies
) -> DataFrame:
    """Return one row per `env` and check, with its `failures` count and whether all checks pass."""
    system_table = when(is_public() & is_listed(policies.wide), col("table_name"))
    is_actor = is_public() & is_listed(ACTOR_COLUMNS, "column_name")
    schema_checks_df = catalog.groupBy(ENV).agg(
        (len(policies.wide) - count_distinct(system_table)).alias(
            "protected_tables_exist"
        ),
        count_if(is_actor & (col("data_type") != "uuid")).alias("actor_types"),
    )
    envs_with_users_df = (
        tables[USERS].select(ENV, lit(True).alias("users_present")).distinct()
    )
    translation_checks_df = _count_key_violations(
        tables[TRANSLATIONS], NATURAL_KEYS[TRANSLATIONS], "translation_key"
    )
    failures_df = (
        schema_checks_df.join(envs_with_users_df, ENV, "left")
        .withColumn("users_present", (~holds(col("users_present"))).cast("bigint"))
        .join(_count_key_violations(tables[ARTICLES], ("slug",), "slug"), ENV, "left")
        .join(translation_checks_df, ENV, "left")
        .fillna(0)
    )
    checks = [name for name in failures_df.columns if name != ENV]
    results = {
        name: [col(name).alias("failures"), (col(name) == 0).alias("ok")]
        for name in checks
    }
    is_ready = greatest(*checks) == 0
    return failures_df.select(
        ENV, unpivot_columns("check_name", results), is_ready.alias("env_ready")
    )
