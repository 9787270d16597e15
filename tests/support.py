"""Helpers for building small test tables and comparing results."""

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from envpromote.environment import Environment
from envpromote.sources.fleet import SCHEMAS

ROW_SCHEMAS = {
    "articles": """
        id bigint, env string, slug string, status string, parent_id bigint, hero_image string,
        reviewer string, reading_time string, publish_on string, subtitle string,
        legacy_code string, tags array<string>, user_created string, user_updated string,
        date_created timestamp_ntz, date_updated timestamp_ntz""",
    "articles_translations": """
        id bigint, env string, articles_id bigint, languages_code string, title string,
        body string, articles_image string, user_updated string, date_updated timestamp_ntz""",
    "article_blocks": """
        id bigint, env string, articles_id bigint, sort_order int, block_type string,
        file_id string, props string, user_created string, user_updated string,
        date_updated timestamp_ntz""",
    "reader_comments": """
        id bigint, env string, articles_id bigint, status string, message string,
        user_created string, user_updated string, date_created timestamp_ntz""",
    "cms_files": """
        id string, env string, storage string, filename_download string, mime_type string,
        filesize bigint, metadata string, uploaded_by string, uploaded_on timestamp_ntz""",
    "cms_users": """
        id string, env string, email string, first_name string, last_name string, status string,
        role_id string, avatar string, last_access timestamp_ntz""",
    "cms_settings": """
        id bigint, env string, project_name string, project_url string, default_language string,
        project_logo string""",
}
ALL_SCHEMAS = ROW_SCHEMAS | SCHEMAS


def _create_arrow_table(schema: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence | Mapping]
) -> DataFrame:
    """Create a DataFrame from tuples or mappings, filling missing columns with nulls."""
    return spark.createDataFrame(
        _create_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_fleet(
    output_dir: Path, tables: Mapping[str, Iterable[Sequence | Mapping]]
) -> str:
    """Write every fleet table as Parquet and return the directory. Omitted tables are empty."""
    output_dir.mkdir(exist_ok=True)
    for name, schema in ALL_SCHEMAS.items():
        pq.write_table(
            _create_arrow_table(schema, tables.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def to_multiset(rows: DataFrame | Iterable[Sequence], *columns: str) -> Counter:
    """Convert rows to a multiset of tuples, so comparisons ignore order but count duplicates."""
    if isinstance(rows, DataFrame):
        rows = rows.select(*columns or "*").collect()
    return Counter(
        tuple(tuple(v) if isinstance(v, list) else v for v in row) for row in rows
    )


def state_of(environment: Environment) -> dict[str, tuple[set, Counter]]:
    """Return each table's schema and declared column values, ignoring row and column order."""
    return {
        name: (
            set(table.structure),
            to_multiset(table.rows, *sorted(table.declared_columns)),
        )
        for name, table in environment.tables.items()
    }


def run_sql(data_dir: str, statement: str) -> list[dict]:
    """Run a DuckDB statement against a fleet's Parquet tables and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in ALL_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        result = connection.execute(statement)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def assert_same_rows(actual: DataFrame, expected: Sequence[Mapping]) -> None:
    """Assert that `actual` has the expected columns and rows, ignoring row order."""
    assert all(list(row) == actual.columns for row in expected)
    assert to_multiset(actual) == to_multiset(row.values() for row in expected)
