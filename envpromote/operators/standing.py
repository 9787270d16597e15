"""Point-in-time metrics for an environment: size, schema drift from a source, and health."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, lit

from envpromote.common.frames import create_literal_df, union_all
from envpromote.environment import Environment
from envpromote.model import ARTICLES, ENV, FILES, ID, SETTINGS, USERS
from envpromote.operators.actors import names_actor
from envpromote.operators.catalog import get_public_columns
from envpromote.operators.validation import get_environment_severity
from envpromote.policies import Policies

COUNT_COLUMNS = (
    "table_count",
    "column_count",
    "pending_fields",
    "content_rows",
    "actor_rows",
    "working_images",
)
_ALL_COUNT_COLUMNS = (*COUNT_COLUMNS, "user_count", "settings_count")


def build_facts(
    target: Environment, catalog: DataFrame, source: str, policies: Policies
) -> DataFrame:
    """Build additive facts, so `summarise_facts` can aggregate many points in time in one job."""
    is_target = col(ENV) == target.name
    one = lit(1)
    schema_counts_df = (
        get_public_columns(catalog)
        .filter(col(ENV).isin(source, target.name))
        .groupBy("table_name", "column_name", "data_type")
        .agg(bool_or(is_target).alias("own"))
        .groupBy("table_name")
        .agg(
            bool_or("own").cast("int").alias("table_count"),
            count_if("own").alias("column_count"),
            count_if(~col("own")).alias("pending_fields"),
        )
    )
    schema = ", ".join(f"{name} bigint" for name in _ALL_COUNT_COLUMNS)
    fact_dfs = [
        create_literal_df(
            catalog.sparkSession, [[0] * len(_ALL_COUNT_COLUMNS)], schema
        ),
        schema_counts_df,
    ]
    for df in target.without(policies.wide).rows.values():
        has_actor = names_actor(df).cast("int").alias("actor_rows")
        fact_dfs.append(df.select(one.alias("content_rows"), has_actor))
    for name, count_col in ((USERS, "user_count"), (SETTINGS, "settings_count")):
        fact_dfs += [
            df.select(one.alias(count_col)) for df in target.only([name]).rows.values()
        ]
    if {ARTICLES, FILES} <= target.tables.keys() and "hero_image" in target.rows[
        ARTICLES
    ].columns:
        image_counts_df = (
            target.rows[ARTICLES].groupBy(col("hero_image").alias(ID)).count()
        )
        valid_images_df = image_counts_df.join(target.rows[FILES], ID, "left_semi")
        fact_dfs.append(valid_images_df.select(col("count").alias("working_images")))
    return union_all(fact_dfs)


def summarise_facts(facts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum `COUNT_COLUMNS` by `keys` and compute each group's `severity`.

    `pending_fields` counts source columns that are missing or have a different type in the target.
    `content_rows` counts rows outside the wide policy, and `actor_rows` the subset that reference a
    user. `working_images` counts articles whose hero image exists in the environment's files.
    """
    totals_df = facts_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in _ALL_COUNT_COLUMNS)
    )
    return totals_df.select(
        *keys, *COUNT_COLUMNS, get_environment_severity().alias("severity")
    )
