"""Environments backed by live databases, read and written over JDBC.

Executors transfer rows over parallel connections. Rows are written to staging tables and
published in a single transaction, so the site sees each promotion atomically.
"""

import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import closing
from dataclasses import dataclass, field, replace
from graphlib import CycleError, TopologicalSorter
from itertools import pairwise

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

from envpromote.common.parallel import map_concurrently
from envpromote.environment import (
    ColumnSpec,
    Environment,
    StoredTable,
    TableSchema,
    Table,
)
from envpromote.errors import ConflictError, PromotionError, RefusedError
from envpromote.functions.columns import named
from envpromote.functions.sql_text import quoted_identifier as quoted
from envpromote.model import ID
from envpromote.sources.dialects import (
    AUTO_INCREMENT_TYPES,
    POSTGRESQL,
    Dialect,
    build_create_table_sql,
    build_staging_from_clause,
)

JDBC_BATCH_SIZE = 2000
MAX_STAGING_ATTEMPTS = 3
STAGING_PREFIX = "envpromote_staged_"

# java.sql.Types codes for types with a standard name and for types that take a length.
_STANDARD_TYPES = {4: "integer", -5: "bigint", 5: "smallint", 91: "date"}
_TEXT_TYPES = (1, 12)
_DECIMAL_TYPES = (2, 3)
_UNLIMITED = 2**31 - 1

# Key column types that may hold a UUID.
_UUID_TYPES = ("uuid", "varchar", "char", "text")

# java.sql.DatabaseMetaData codes for the ON DELETE rules that do not modify child rows.
_RESTRICT, _NO_ACTION = 1, 3


@dataclass(frozen=True)
class Database:
    """A JDBC database. `connections` limits the concurrent read or write tasks per table."""

    spark: SparkSession = field(repr=False)
    url: str = field(repr=False)
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @property
    def dialect(self) -> Dialect:
        """The SQL dialect inferred from the JDBC URL."""
        return POSTGRESQL if self.url.startswith("jdbc:postgresql:") else Dialect()

    def table_names(self) -> list[str]:
        """List the tables in the connection's current schema."""
        with closing(self._connect()) as connection:
            result_set = connection.getMetaData().getTables(
                None, connection.getSchema(), None, None
            )
            return [
                row.getString("TABLE_NAME")
                for row in _iter_rows(result_set)
                if row.getString("TABLE_TYPE") == "TABLE"
            ]

    def structure(self, table: str) -> TableSchema:
        """Return the table's column specs, or an empty tuple if it is not in the current schema."""
        with closing(self._connect()) as connection:
            metadata = connection.getMetaData()
            schema = connection.getSchema()
            pk_result_set = metadata.getPrimaryKeys(None, schema, table)
            pk_columns = {
                row.getString("COLUMN_NAME") for row in _iter_rows(pk_result_set)
            }
            # getColumns treats the table name as a LIKE pattern, where an underscore is a wildcard.
            return tuple(
                _build_column_spec(row, pk_columns)
                for row in _iter_rows(metadata.getColumns(None, schema, table, None))
                if row.getString("TABLE_NAME") == table
            )

    def referrers(self, table: str) -> set[tuple[str, int]]:
        """Return (child table, ON DELETE rule code) pairs for foreign keys referencing `table`."""
        with closing(self._connect()) as connection:
            fk_result_set = connection.getMetaData().getExportedKeys(
                None, connection.getSchema(), table
            )
            rows = _iter_rows(fk_result_set)
            return {
                (row.getString("FKTABLE_NAME"), row.getInt("DELETE_RULE"))
                for row in rows
            }

    def read(self, table: str) -> Table:
        """Read the table over parallel connections, partitioned by key range."""
        table_schema = self.structure(table)
        predicates = self._key_ranges(table, table_schema)
        options = self._options
        df = self.spark.read.jdbc(
            self.url, quoted(table), predicates=predicates, properties=options
        )
        return Table(df, table_schema)

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to an existing table, casting them to its column types."""
        options = self._options | {"numPartitions": str(self.connections)}
        target_schema = self.spark.read.jdbc(
            self.url, quoted(table), properties=options
        ).schema
        cast_df = df.withColumns(
            {
                name: named(name).cast(target_schema[name].dataType)
                for name in df.columns
            }
        )
        cast_df.write.jdbc(self.url, quoted(table), "append", options)

    def count(self, table: str, condition: str = "1 = 1") -> int:
        """Count the rows matching `condition` directly in the database."""
        return self._numbers(f"SELECT COUNT(*) FROM {quoted(table)} WHERE {condition}")[
            0
        ]

    def execute(self, statements: Iterable[str]) -> None:
        """Execute the statements in a single transaction."""
        with closing(self._connect()) as connection:
            connection.setAutoCommit(False)
            try:
                with closing(connection.createStatement()) as jdbc_statement:
                    for sql in statements:
                        jdbc_statement.execute(sql)
                connection.commit()
            finally:
                connection.rollback()

    @property
    def _options(self) -> dict[str, str]:
        batch_options = dict.fromkeys(("fetchsize", "batchsize"), str(JDBC_BATCH_SIZE))
        return {
            "preferTimestampNTZ": "true",
            **batch_options,
            **self.dialect.properties,
            **self.properties,
        }

    def _connect(self) -> JavaObject:
        properties = self.spark._jvm.java.util.Properties()
        for name, value in {**self.dialect.properties, **self.properties}.items():
            properties.setProperty(name, value)
        try:
            return self.spark._jvm.java.sql.DriverManager.getConnection(
                self.url, properties
            )
        except Py4JJavaError as error:
            # Report only the exception class: its message may include the URL and a password.
            error_type = error.java_exception.getClass().getSimpleName()
            raise RefusedError(
                f"cannot connect to the database ({error_type})"
            ) from error

    def _numbers(self, query: str) -> list[int]:
        with closing(self._connect()) as connection:
            with closing(
                connection.createStatement().executeQuery(query)
            ) as result_set:
                result_set.next()
                return [
                    result_set.getLong(i + 1)
                    for i in range(result_set.getMetaData().getColumnCount())
                ]

    def _key_ranges(self, table: str, table_schema: TableSchema) -> list[str] | None:
        """Build partition predicates matching each row exactly once; split text keys as UUIDs."""
        candidates = (
            spec
            for spec in table_schema
            if spec.data_type.startswith(AUTO_INCREMENT_TYPES + _UUID_TYPES)
        )
        partition_column = next(
            (spec for spec in candidates if spec.primary or spec.name == ID), None
        )
        if partition_column is None or self.connections == 1:
            return None
        key = quoted(partition_column.name)
        split_indices = range(1, self.connections)
        if partition_column.data_type in AUTO_INCREMENT_TYPES:
            low, high = self._numbers(
                f"SELECT MIN({key}), MAX({key}) FROM {quoted(table)}"
            )
            bounds = sorted(
                {low + (high - low) * i // self.connections for i in split_indices}
            )
        else:
            bounds = [
                f"'{uuid.UUID(int=2**128 * i // self.connections)}'"
                for i in split_indices
            ]
        inner_predicates = [
            f"{key} >= {low} AND {key} < {high}" for low, high in pairwise(bounds)
        ]
        return [
            f"{key} < {bounds[0]} OR {key} IS NULL",
            *inner_predicates,
            f"{key} >= {bounds[-1]}",
        ]


class DatabaseStore:
    """An `EnvironmentStore` with one database per environment.

    Only tables loaded from another source are cleared and reloaded. All others are altered and
    updated in place, preserving concurrently written rows. The target's defaults, indexes and
    foreign keys are unchanged. Pause content edits while a job reads, since the connections do not
    share a consistent snapshot.
    """

    def __init__(self, databases: Mapping[str, Database]):
        self._databases = databases

    def read(self, env: str) -> Environment:
        """Read all tables in the environment's database, excluding staging tables."""
        if env not in self._databases:
            raise RefusedError(f"no database is given for environment {env!r}")
        database = self._databases[env]
        names = (
            name
            for name in database.table_names()
            if not name.startswith(STAGING_PREFIX)
        )
        return Environment(env, map_concurrently(database.spark, names, database.read))

    def stage(self, env: str, name: str, table: Table) -> StoredTable:
        """Stage the table's rows, or only keys and converted values for an in-place alteration."""
        if table.amendment is None:
            return self._upload(env, name, table.declared(), with_key=False)
        cleared_columns = tuple(
            column
            for column in table.amendment.cleared
            if column in table.declared_columns
        )
        altered_table = StoredTable(
            table.structure, amendment=replace(table.amendment, cleared=cleared_columns)
        )
        if not table.amendment.converted:
            return altered_table
        if not table.key or set(table.key) & set(table.amendment.converted):
            raise RefusedError(
                f"{name} has no stable key by which to convert its values in place"
            )
        required_specs = (
            spec
            for spec in table.structure
            if spec.name in (*table.key, *table.amendment.converted)
        )
        updates = Table(
            table.rows,
            tuple(
                replace(spec, primary=spec.name in table.key) for spec in required_specs
            ),
        )
        staged_updates = self._upload(env, name, updates.declared(), with_key=True)
        return replace(
            altered_table,
            location=staged_updates.location,
            schema=staged_updates.schema,
        )

    def publish(
        self,
        env: str,
        staged: Mapping[str, StoredTable],
        dropped: Collection[str],
        after: int,
        structure_from: str | None = None,
    ) -> None:
        """Apply all staged changes and drop the staging tables in a single transaction.

        Databases have no release numbers; database locks isolate concurrent writers instead.
        """
        database = self._databases[env]
        dialect = database.dialect
        existing_tables = set(database.table_names())
        staging_tables = {table.location for table in staged.values()} - {None}
        if staging_tables and staging_tables.isdisjoint(existing_tables):
            return  # Idempotent retry: this transaction has already committed.
        if not staging_tables <= existing_tables:
            raise ConflictError(
                f"some of the tables staged in {env!r} have been dropped"
            )
        tables_to_alter = sorted(
            name
            for name, table in staged.items()
            if table.amendment or not table.location
        )
        tables_to_reload = _sort_topologically(
            database, sorted(staged.keys() - set(tables_to_alter))
        )
        _require_safe_clearing(database, tables_to_reload, dropped)
        for name in (name for name in tables_to_alter if staged[name].location):
            if database.count(
                name,
                f"NOT EXISTS (SELECT 1 {build_staging_from_clause(name, staged[name])})",
            ):
                raise ConflictError(
                    f"{name} has gained rows since its values were converted"
                )

        statements = list(dialect.turn_keys_off)
        statements += (
            dialect.drop_table.format(table=quoted(n))
            for n in dropped
            if n in existing_tables
        )
        statements += (
            f"DELETE FROM {quoted(n)}"
            for n in reversed(tables_to_reload)
            if n in existing_tables
        )
        for names, build_statements in (
            (tables_to_alter, dialect.amend),
            (tables_to_reload, dialect.refill),
        ):
            for name in names:
                statements += build_statements(
                    name, database.structure(name), staged[name]
                )
        database.execute(
            [
                *statements,
                *(f"DROP TABLE {quoted(name)}" for name in sorted(staging_tables)),
            ]
        )

    def _upload(self, env: str, name: str, table: Table, with_key: bool) -> StoredTable:
        """Write the rows to a new staging table.

        A task lost just after committing is retried and inserts duplicates. A row count check
        detects this and restages the table, so the index is created only after the check passes.
        """
        database, df = self._databases[env], table.rows
        expected_count = df.count()
        for _ in range(MAX_STAGING_ATTEMPTS):
            staging_table = STAGING_PREFIX + uuid.uuid4().hex
            database.execute(
                [build_create_table_sql(staging_table, table.structure, with_key=False)]
            )
            database.append(staging_table, df)
            if database.count(staging_table) == expected_count:
                key_columns = ", ".join(map(quoted, table.key))
                index_sql = f"CREATE INDEX {quoted(staging_table + '_key')} ON {quoted(staging_table)} ({key_columns})"
                database.execute([index_sql] if with_key else [])
                return StoredTable(table.structure, staging_table, df.schema)
            database.execute([f"DROP TABLE {quoted(staging_table)}"])
        raise PromotionError(
            f"{name} did not arrive in {env!r} with its {expected_count} rows"
        )


def _iter_rows(result_set: JavaObject) -> Iterator[JavaObject]:
    with closing(result_set):
        while result_set.next():
            yield result_set


def _build_column_spec(row: JavaObject, pk_columns: Collection[str]) -> ColumnSpec:
    name = row.getString("COLUMN_NAME")
    type_code = row.getInt("DATA_TYPE")
    size = row.getInt("COLUMN_SIZE")
    data_type = _STANDARD_TYPES.get(type_code) or row.getString("TYPE_NAME").lower()
    if type_code in _TEXT_TYPES and 0 < size < _UNLIMITED:
        data_type += f"({size})"
    elif type_code in _DECIMAL_TYPES and size > 0:
        data_type += f"({size},{row.getInt('DECIMAL_DIGITS')})"
    nullable = row.getString("IS_NULLABLE") != "NO"
    return ColumnSpec(name, data_type, nullable, primary=name in pk_columns)


def _require_safe_clearing(
    database: Database, tables_to_reload: list[str], dropped: Collection[str]
) -> None:
    """Raise `RefusedError` if clearing a table would cascade into one that must be preserved."""
    for name in () if database.dialect.turn_keys_off else tables_to_reload:
        for child, delete_rule in database.referrers(name):
            if delete_rule not in (_RESTRICT, _NO_ACTION) and child not in (
                *tables_to_reload,
                *dropped,
            ):
                raise RefusedError(
                    f"clearing {name} would cascade into {child}, which has to stay"
                )


def _sort_topologically(database: Database, names: list[str]) -> list[str]:
    """Sort tables by foreign key dependency, parents first; keep the input order on a cycle."""
    children = {
        name: {child for child, _ in database.referrers(name)} & set(names) - {name}
        for name in names
    }
    try:
        return [*TopologicalSorter(children).static_order()][::-1]
    except CycleError:
        return names
