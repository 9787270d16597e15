from pyspark.sql.functions import col, lit

from envpromote.llm.corpus import KEY_COLUMNS, Corpus
from tests.llm.samples import to_multiset


def test_updates_only_matching_rows_regardless_of_extra_columns(spark, either_size):
    rows = [(1, "a", "many", {"k": 1}), (1, "b", None, None), (None, "a", "", {})]
    docs = spark.createDataFrame(
        rows, "DOC_ID int, Text string, n_chars string, m map<string,int>"
    )
    corpus = Corpus(docs)
    updates_df = corpus.rows.filter("text = 'a'").select(
        *KEY_COLUMNS, lit("new").alias("found")
    )
    result_df = corpus.documents(corpus.join(updates_df), col("found"))
    assert result_df.dtypes == docs.dtypes
    assert set(to_multiset(result_df.drop("m"))) == {
        (1, "new", "many"),
        (1, "b", None),
        (None, "new", ""),
    }
