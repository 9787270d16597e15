"""Remap source article ids that collide with different articles in the target.

Ids auto-increment independently per environment, so a different creation time indicates reuse.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_element_at

from envpromote.common.frames import Tables, typed_literal, prepend_labels, union_all
from envpromote.common.ordered import with_preceding_sum
from envpromote.common.skew import join_skewed
from envpromote.errors import RefusedError
from envpromote.model import ARTICLES, ID

MAX_ID = 2**63 - 1


def get_article_reference_column(table: str) -> str:
    """Return the name of the table's foreign key column that references articles."""
    return "parent_id" if table == ARTICLES else "articles_id"


def build_id_map(source: Tables, target: Tables) -> DataFrame:
    """Assign a `new_id` to each colliding source row, keyed by `table_name` and `old_id`.

    The inputs are the articles table and its child tables. A child row collides if its article
    does and its own id also exists in the target. New ids are assigned in `old_id` order, starting
    after the highest id used or referenced on either side, so no dangling reference matches one.
    """
    target_articles = target[ARTICLES].select(ID, col("date_created").alias("theirs"))
    colliding_articles = (
        source[ARTICLES]
        .join(target_articles, ID)
        .filter(col("date_created") != col("theirs"))
    )

    def find_collisions(name: str) -> DataFrame:
        if name == ARTICLES:
            return colliding_articles
        article_ids = colliding_articles.select(col(ID).alias("articles_id"))
        child_rows = join_skewed(
            source[name], article_ids, ["articles_id"], [ID], "left_semi"
        )
        return child_rows.join(target[name], ID, "left_semi")

    collisions = union_all(
        prepend_labels(find_collisions(name).select(ID), table_name=name)
        for name in source
    )
    used_ids = [
        prepend_labels(df.select(col(column).alias("used")), table_name=id_table)
        for name, df in (*source.items(), *target.items())
        for column, id_table in (
            (ID, name),
            (get_article_reference_column(name), ARTICLES),
        )
    ]
    id_stats = (
        union_all([collisions, *used_ids])
        .groupBy("table_name")
        .agg(F.max("used"), F.count(ID))
    )
    max_used_ids = {}
    for name, max_used_id, count in id_stats.collect():
        if count and max_used_id + count > MAX_ID:
            raise RefusedError(
                f"{count} new ids after {max_used_id} do not fit into 64 bits in {name}"
            )
        max_used_ids[name] = max_used_id

    max_used_id = try_element_at(
        typed_literal(max_used_ids, "map<string,bigint>"), col("table_name")
    )
    ranked = with_preceding_sum(collisions, "earlier", lit(1), ["table_name"], [ID])
    new_id = max_used_id + col("earlier") + 1
    return ranked.select("table_name", col(ID).alias("old_id"), new_id.alias("new_id"))


def apply_id_map(df: DataFrame, table: str, id_map: DataFrame) -> DataFrame:
    """Remap ids and article references, keeping the originals as `old_id` and `old_ref`."""

    def get_table_mapping(name: str, *columns: str) -> DataFrame:
        return (
            id_map.filter(col("table_name") == name)
            .select("old_id", "new_id")
            .toDF(*columns)
        )

    fk_column = get_article_reference_column(table)
    with_old_ids = df.withColumns({"old_id": col(ID), "old_ref": col(fk_column)})
    joined = with_old_ids.join(
        get_table_mapping(table, "old_id", "_id"), "old_id", "left"
    )
    joined = join_skewed(
        joined,
        get_table_mapping(ARTICLES, "old_ref", "_ref"),
        ["old_ref"],
        [ID],
        "left",
    )
    updates = {ID: coalesce("_id", "old_id"), fk_column: coalesce("_ref", "old_ref")}
    return joined.withColumns(updates).select(with_old_ids.columns)
