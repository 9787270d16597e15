"""SQL generation for applying staged changes to a live database."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

from envpromote.environment import TableAlteration, ColumnSpec, StoredTable, TableSchema
from envpromote.functions.sql_text import quoted_identifier as quoted
from envpromote.model import ID

# Column types used for auto-increment keys.
AUTO_INCREMENT_TYPES = ("smallint", "integer", "bigint")


def build_create_table_sql(name: str, table_schema: TableSchema, with_key: bool) -> str:
    """Build a CREATE TABLE statement for the given schema."""
    definitions = [f"{quoted(spec.name)} {spec.data_type}" for spec in table_schema]
    pk_columns = [quoted(spec.name) for spec in table_schema if spec.primary]
    if with_key and pk_columns:
        definitions.append(f"PRIMARY KEY ({', '.join(pk_columns)})")
    return f"CREATE TABLE {quoted(name)} ({', '.join(definitions)})"


def build_staging_from_clause(name: str, staged: StoredTable) -> str:
    """Build the correlated FROM clause that looks up a target row's staged, converted values."""
    join_keys = (
        quoted(column)
        for column in staged.schema.names
        if column not in staged.amendment.converted
    )
    join_condition = " AND ".join(
        f"staged.{column} = {quoted(name)}.{column}" for column in join_keys
    )
    return f"FROM {quoted(staged.location)} staged WHERE {join_condition}"


@dataclass(frozen=True)
class Dialect:
    """Database-specific SQL templates and the statement builders that use them.

    The defaults target Apache Derby, which cannot disable foreign key checks during a load.
    """

    turn_keys_off: tuple[str, ...] = ()
    drop_table: str = "DROP TABLE {table}"
    retype_empty_column: tuple[str, ...] = (
        "ALTER TABLE {table} DROP COLUMN {column}",
        "ALTER TABLE {table} ADD COLUMN {column} {data_type}",
    )
    retype_column: tuple[str, ...] = (
        "ALTER TABLE {table} ADD COLUMN envpromote_retyped {data_type}",
        "UPDATE {table} SET envpromote_retyped = CAST({column} AS {data_type})",
        "ALTER TABLE {table} DROP COLUMN {column} RESTRICT",
        "RENAME COLUMN {table}.envpromote_retyped TO {column}",
    )
    advance_id_sequence: str | None = None
    properties: Mapping[str, str] = field(default_factory=dict)

    def refill(
        self, name: str, old_schema: TableSchema, staged: StoredTable
    ) -> Iterator[str]:
        """Yield SQL to load the staged schema and rows into a new or cleared table."""
        table = quoted(name)
        columns = ", ".join(map(quoted, staged.schema.names))
        if old_schema:
            yield from self._alter(
                table, old_schema, staged.structure, {spec.name for spec in old_schema}
            )
        else:
            yield build_create_table_sql(name, staged.structure, with_key=True)
        yield f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {quoted(staged.location)}"
        integer_columns = [
            spec.name
            for spec in staged.structure
            if spec.data_type in AUTO_INCREMENT_TYPES
        ]
        if self.advance_id_sequence and ID in integer_columns:
            yield self.advance_id_sequence.format(table=table)

    def amend(
        self, name: str, old_schema: TableSchema, staged: StoredTable
    ) -> Iterator[str]:
        """Yield SQL to alter a table's schema and update columns in place without deleting rows."""
        table = quoted(name)
        alteration = staged.amendment or TableAlteration()
        yield from self._alter(
            table, old_schema, staged.structure, set(alteration.converted)
        )
        for column in map(quoted, alteration.converted):
            subquery = (
                f"SELECT staged.{column} {build_staging_from_clause(name, staged)}"
            )
            yield f"UPDATE {table} SET {column} = ({subquery})"
        if cleared_columns := [quoted(column) for column in alteration.cleared]:
            set_clause = ", ".join(f"{column} = NULL" for column in cleared_columns)
            where_clause = " OR ".join(
                f"{column} IS NOT NULL" for column in cleared_columns
            )
            yield f"UPDATE {table} SET {set_clause} WHERE {where_clause}"

    def _alter(
        self,
        table: str,
        old_schema: TableSchema,
        new_schema: TableSchema,
        overwritten_columns: set[str],
    ) -> Iterator[str]:
        """Yield DDL to add, retype and drop columns. Retyping clears only `overwritten_columns`."""

        def build_type_change_sql(spec: ColumnSpec) -> Iterator[str]:
            templates = (
                self.retype_empty_column
                if spec.name in overwritten_columns
                else self.retype_column
            )
            params = {
                "table": table,
                "column": quoted(spec.name),
                "data_type": spec.data_type,
            }
            return (template.format(**params) for template in templates)

        old_types = {spec.name: spec.data_type for spec in old_schema}
        for spec in new_schema:
            if spec.name not in old_types:
                yield f"ALTER TABLE {table} ADD COLUMN {quoted(spec.name)} {spec.data_type}"
            elif spec.data_type != old_types[spec.name]:
                yield from build_type_change_sql(spec)
        for column in sorted(old_types.keys() - {spec.name for spec in new_schema}):
            yield f"ALTER TABLE {table} DROP COLUMN {quoted(column)}"


POSTGRESQL = Dialect(
    turn_keys_off=("SET LOCAL session_replication_role = replica",),
    drop_table="DROP TABLE {table} CASCADE",
    retype_empty_column=(
        "ALTER TABLE {table} ALTER COLUMN {column} TYPE {data_type} USING NULL",
    ),
    retype_column=(
        "ALTER TABLE {table} ALTER COLUMN {column} TYPE {data_type} USING {column}::{data_type}",
    ),
    advance_id_sequence=(
        "SELECT setval(pg_get_serial_sequence($name${table}$name$, 'id'), max(id)) FROM {table}"
    ),
    # Let the server implicitly cast Spark strings when writing to uuid or json columns.
    properties={"stringtype": "unspecified"},
)
