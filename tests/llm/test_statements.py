import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from envpromote.llm import queries, statements
from tests.llm.samples import documents, make_edge_case_rows, generate_text
from tests.support import assert_same_rows

SQL_BY_QUERY = {
    queries.quality_verdicts: statements.QUALITY_VERDICTS_SQL,
    queries.repeated_passages: statements.REPEATED_PASSAGES_SQL,
    queries.benchmark_overlap: statements.BENCHMARK_OVERLAP_SQL,
}


@pytest.fixture(scope="module")
def data_dir(spark, sample_dir, sample_rows, tmp_path_factory) -> str:
    """Write the sample tables plus edge-case documents and benchmark items; return the directory."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = documents(spark, sample_rows + make_edge_case_rows()).toArrow()
    pq.write_table(docs, corpus_dir / "documents.parquet")
    sample_items = pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    items = [(str(item["item_id"]), item["text"]) for item in sample_items]
    items += [
        (None, generate_text("twice", 12)),
        ("short", "One!"),
        ("short", "One!"),
        ("blank", None),
    ]
    pq.write_table(
        pa.table(list(zip(*items)), ["item_id", "text"]),
        corpus_dir / "benchmark.parquet",
    )
    return str(corpus_dir)


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_spark_query_matches_duckdb_sql(spark, data_dir, query):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.sql(SQL_BY_QUERY[query])
        expected = [dict(zip(result.columns, row)) for row in result.fetchall()]
    assert_same_rows(query(spark, data_dir), expected)
