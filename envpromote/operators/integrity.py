"""Referential integrity checks for promotions, which load data with constraints disabled."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, struct, when

from envpromote.common.frames import Tables, unpivot_columns, row_id, union_tables
from envpromote.common.skew import join_skewed
from envpromote.model import ID, REFERENCES


def orphans(tables: Tables, references: Mapping[str, str] = REFERENCES) -> DataFrame:
    """Return the non-null foreign key values in one environment that have no parent row.

    `references` maps column names to parent tables. All of them are checked in a single join.
    """

    def unpivot_references(df: DataFrame) -> DataFrame:
        exprs_by_column = {
            name: [
                lit(references[name]).alias("parent_table"),
                col(name).cast("string").alias("missing_id"),
            ]
            for name in df.columns
            if name in references
        }
        return df.select(row_id(), unpivot_columns("column_name", exprs_by_column))

    tables = {name: df for name, df in tables.items() if ID in df.columns}
    child_tables = {
        name: df for name, df in tables.items() if references.keys() & set(df.columns)
    }
    fk_values = union_tables(child_tables, unpivot_references).dropna(
        subset=["missing_id"]
    )
    parent_ids = (
        union_tables(tables, lambda df: df.select(row_id()))
        .toDF("parent_table", "missing_id")
        .filter(col("parent_table").isin(sorted(set(references.values()))))
        .withColumn("found", lit(True))
    )
    # Use a left join and filter, since Spark would repeat an anti join for each table in the union.
    joined = join_skewed(
        fk_values, parent_ids, ["parent_table", "missing_id"], ["row_id"], "left"
    )
    return joined.filter(col("found").isNull()).select(fk_values.columns)


def find_misattached_comments(
    comments: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Find commented articles whose id is missing from `after` or reused by a different article.

    Ids auto-increment independently per environment, so a different creation time indicates reuse.
    """

    def select_article_details(df: DataFrame, side: str) -> DataFrame:
        details = struct("slug", "date_created").alias(side)
        return df.select(col(ID).alias("articles_id"), details)

    is_id_reused = col("after.date_created") != col("before.date_created")
    problem = when(col("after").isNull(), "orphaned").when(is_id_reused, "id_reused")
    return (
        comments.groupBy("articles_id")
        .agg(count("*").alias("comment_count"))
        .join(select_article_details(before, "before"), "articles_id")
        .join(select_article_details(after, "after"), "articles_id", "left")
        .filter(problem.isNotNull())
        .select(
            "articles_id",
            problem.alias("problem"),
            "comment_count",
            col("before.slug").alias("slug_before"),
            col("after.slug").alias("slug_after"),
        )
    )
