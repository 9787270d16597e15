"""Select records and their dependencies for a partial transfer."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from envpromote.common.frames import Tables
from envpromote.common.skew import join_skewed
from envpromote.model import ARTICLES, BLOCKS, FILES, ID, TRANSLATIONS
from envpromote.operators.hierarchy import find_ancestors_and_descendants

TRANSFER_REASON = "transfer_reason"


def select_records(tables: Tables, predicate: Column) -> dict[str, DataFrame]:
    """Return full rows to transfer, by table, for one environment's articles matching `predicate`.

    Adds a `transfer_reason` column: `root` for matching articles; `child` for their descendants
    and for the translations and blocks of both; `needed` for their ancestors and for files
    referenced by any included article or block.
    """
    reason = when(col("chosen"), "root").when(col("below"), "child").otherwise("needed")
    related = find_ancestors_and_descendants(tables[ARTICLES], "parent_id", predicate)
    articles = tables[ARTICLES].join(
        related.select(ID, reason.alias(TRANSFER_REASON)), ID
    )
    subtree_ids = related.filter("below").select(col(ID).alias("articles_id"))

    def select_child_rows(df: DataFrame) -> DataFrame:
        child_rows = join_skewed(df, subtree_ids, ["articles_id"], [ID], "left_semi")
        return child_rows.select(*df.columns, lit("child").alias(TRANSFER_REASON))

    blocks = select_child_rows(tables[BLOCKS])
    file_ids = articles.select(col("hero_image").alias(ID)).union(
        blocks.select("file_id")
    )
    files = tables[FILES].join(file_ids.distinct(), ID, "left_semi")
    return {
        ARTICLES: articles,
        TRANSLATIONS: select_child_rows(tables[TRANSLATIONS]),
        BLOCKS: blocks,
        FILES: files.withColumn(TRANSFER_REASON, lit("needed")),
    }
