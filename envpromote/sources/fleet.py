"""Input dataset for all jobs: a directory of tables, catalogs and run records for many sites."""

from collections.abc import Iterable, Sequence
from functools import cached_property
from itertools import groupby

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from envpromote.common.locations import Location
from envpromote.common.parallel import map_concurrently
from envpromote.environment import ColumnSpec, Environment, TableSchema, Table
from envpromote.errors import RefusedError
from envpromote.model import ENV, PUBLIC_SCHEMA, ROW_TABLES
from envpromote.operators.validation import compute_table_sizes
from envpromote.policies import Policies

CATALOG = "db_columns"
POLICIES = "protected_tables"
DELETE_RULES = "delete_rules"
RUNS = "promotion_runs"
LISTINGS = "archive_toc"
IMPORT_LOG = "import_log"

# Metadata tables have fixed schemas. Data table schemas are inferred from their files,
# so backups and exports never omit a column.
SCHEMAS = {
    CATALOG: """
        env string, table_schema string, table_name string, column_name string,
        ordinal_position int, data_type string, is_nullable string, column_default string,
        is_primary boolean, ref_table string, ref_column string, on_delete string""",
    POLICIES: "policy string, table_name string",
    DELETE_RULES: "env string, table_name string, column_name string, on_delete string",
    RUNS: """
        run_id bigint, started_at timestamp_ntz, run_mode string, source_env string,
        target_env string, confirmation string, source_ping boolean, target_ping boolean,
        source_access int, target_access int, snapshot_status int, snapshot_body string,
        diff_status int, diff_body string, apply_status int, db_reachable boolean,
        backup_bytes bigint, export_bytes bigint, import_exit int, import_seconds double""",
    LISTINGS: "run_id bigint, line_no bigint, line string",
    IMPORT_LOG: "run_id bigint, line_no bigint, logged_at timestamp_ntz, line string",
}

# PostgreSQL's per-table column limit, which bounds the catalog rows collected per environment.
MAX_COLUMNS_PER_TABLE = 1600


class Fleet:
    """A read-only directory that stores each table as `NAME.parquet`.

    Data tables contain rows for all environments, identified by the `env` column. Partitioning
    them by `env` enables partition pruning for single-environment jobs.
    """

    def __init__(
        self, spark: SparkSession, path: str, row_tables: Sequence[str] = ROW_TABLES
    ):
        self.spark = spark
        self.row_tables = tuple(row_tables)
        self._folder = Location(spark, path)
        self._opened: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        """Return the named table, with rows for all environments."""
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def tables(self, names: Iterable[str] | None = None) -> dict[str, DataFrame]:
        """Return the requested tables keyed by name, defaulting to all data tables."""
        return map_concurrently(
            self.spark, self.row_tables if names is None else names, self.table
        )

    def sizes(self) -> DataFrame:
        """Return `row_count` per `env` and `table_name`, omitting empty tables."""
        return compute_table_sizes(self.tables())

    def rows_of(self, env: str) -> dict[str, DataFrame]:
        """Return every data table filtered to `env`, including tables missing from its catalog."""
        env_filter = col(ENV) == env
        return {
            name: df.filter(env_filter).drop(ENV) for name, df in self.tables().items()
        }

    @property
    def catalog(self) -> DataFrame:
        """The column catalog, with one row per environment, table and column."""
        return self.table(CATALOG)

    @property
    def runs(self) -> DataFrame:
        """The run history, with one row per run and the responses it received."""
        return self.table(RUNS)

    @property
    def listings(self) -> DataFrame:
        """The table-of-contents lines for each run's export."""
        return self.table(LISTINGS)

    @property
    def import_log(self) -> DataFrame:
        """The import log lines for each run."""
        return self.table(IMPORT_LOG)

    @cached_property
    def policies(self) -> Policies:
        """The table protection policies."""
        return Policies.load(self.table(POLICIES))

    def environment(self, env: str) -> Environment:
        """Return the data tables in the catalog for `env`, with their declared schemas."""
        schemas = self.structures(env)
        dataframes = self.rows_of(env)
        return Environment(
            env, {name: Table(dataframes[name], schemas[name]) for name in schemas}
        )

    def stored_environment(self, env: str) -> Environment:
        """Return all data tables for `env` as stored, for jobs that do not need the catalog."""
        dataframes = self.rows_of(env)
        return Environment(
            env, {name: Table.as_stored(dataframes[name]) for name in dataframes}
        )

    def structures(self, env: str) -> dict[str, TableSchema]:
        """Return the schema declared in the catalog for each data table in `env`."""
        max_columns = MAX_COLUMNS_PER_TABLE * len(self.row_tables)
        catalog_rows = self.catalog.filter(
            (col(ENV) == env)
            & (col("table_schema") == PUBLIC_SCHEMA)
            & col("table_name").isin(*self.row_tables)
        ).take(max_columns + 1)
        if len(catalog_rows) > max_columns:
            raise RefusedError(
                f"the catalog lists more columns for {env!r} than tables can have"
            )
        if not catalog_rows and self.catalog.filter(col(ENV) == env).isEmpty():
            raise RefusedError(f"the catalog knows no environment {env!r}")
        catalog_rows = sorted(set(catalog_rows), key=_catalog_sort_key)
        return {
            name: tuple(map(_build_column_spec, group))
            for name, group in groupby(
                catalog_rows, key=lambda column: column.table_name
            )
        }

    def _open(self, name: str) -> DataFrame:
        return (self._folder / f"{name}.parquet").read(SCHEMAS.get(name))


def _catalog_sort_key(column: Row) -> tuple[str, int, str]:
    return column.table_name, column.ordinal_position, column.column_name


def _build_column_spec(column: Row) -> ColumnSpec:
    return ColumnSpec(
        name=column.column_name,
        data_type=column.data_type,
        nullable=column.is_nullable == "YES",
        default=column.column_default,
        primary=column.is_primary,
        ref_table=column.ref_table,
        ref_column=column.ref_column,
        on_delete=column.on_delete,
    )
