"""Data model for an environment: named tables, each with a DataFrame and a declared schema."""

from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass, replace
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct
from pyspark.sql.types import StructType

from envpromote.functions.columns import named
from envpromote.model import ID


@dataclass(frozen=True)
class ColumnSpec:
    """A database column definition. `data_type` is the database's own type name."""

    name: str
    data_type: str
    nullable: bool = True
    default: str | None = None
    primary: bool = False
    ref_table: str | None = None
    ref_column: str | None = None
    on_delete: str | None = None


TableSchema = tuple[ColumnSpec, ...]


@dataclass(frozen=True)
class TableAlteration:
    """An in-place change: `converted` columns get new values and `cleared` columns become null."""

    converted: tuple[str, ...] = ()
    cleared: tuple[str, ...] = ()


@dataclass(frozen=True)
class Table:
    """A DataFrame and its declared schema.

    The two may differ: shared storage contains the columns of all environments, and a catalog
    may declare columns that have no stored data.

    Two optional fields let a store skip writing the rows. If `amendment` is set, the environment
    already has these rows, apart from the altered columns. `copy_at` is a directory that contains
    an exact copy of them.
    """

    rows: DataFrame
    structure: TableSchema
    amendment: TableAlteration | None = None
    copy_at: str | None = None

    @classmethod
    def as_stored(cls, df: DataFrame) -> "Table":
        """Create a table whose declared schema is derived from the DataFrame's schema."""
        specs = (
            ColumnSpec(field.name, field.dataType.simpleString()) for field in df.schema
        )
        return cls(df, tuple(specs))

    @property
    def declared_columns(self) -> list[str]:
        """The columns that are both declared and stored, in declared order."""
        return [spec.name for spec in self.structure if spec.name in self.rows.columns]

    @property
    def key(self) -> list[str]:
        """The key columns: `id` if present, otherwise any stored primary key columns."""
        pk_cols = (spec.name for spec in self.structure if spec.primary)
        return (
            [ID]
            if ID in self.rows.columns
            else [n for n in pk_cols if n in self.rows.columns]
        )

    @property
    def identity(self) -> Column:
        """The row key as a single column. Uses all declared columns if the table has no key."""
        key_cols = [named(name) for name in self.key or self.declared_columns]
        return key_cols[0] if len(key_cols) == 1 else F.to_json(struct(*key_cols))

    @property
    def ids(self) -> DataFrame:
        """A DataFrame with each row's `identity` in a single `id` column."""
        return self.rows.select(self.identity.alias(ID))

    def declared(self) -> "Table":
        """Return the table with undeclared columns dropped."""
        return self.with_rows(self.rows.select(*map(named, self.declared_columns)))

    def with_rows(self, df: DataFrame) -> "Table":
        """Return a table with the same declared schema and the rows of `df`."""
        return Table(df, self.structure)

    def amended(self) -> "Table":
        """Return the table marked as an in-place alteration of the environment's existing rows."""
        return replace(self, amendment=self.amendment or TableAlteration())

    def with_nulls(self, names: Collection[str]) -> "Table":
        """Return the table with the given columns set to null, preserving their types."""
        null_cols = {
            name: lit(None).cast(self.rows.schema[name].dataType) for name in names
        }
        alteration = self.amendment and replace(self.amendment, cleared=tuple(names))
        return Table(self.rows.withColumns(null_cols), self.structure, alteration)

    def without_undeclared_values(self) -> "Table":
        """Return the table with undeclared non-key columns set to null."""
        return self.with_nulls(
            set(self.rows.columns) - {*self.declared_columns, *self.key}
        )

    def as_copied(self) -> "StoredTable | None":
        """Return a `StoredTable` pointing to `copy_at`, or None if there is no copy."""
        return (
            StoredTable(self.structure, self.copy_at, self.rows.schema)
            if self.copy_at
            else None
        )

    def emptied(self) -> "Table":
        """Return an empty table with the same schema."""
        return self.with_rows(self.rows.filter("false"))

    def extended(self, df: DataFrame) -> "Table":
        """Return the table with `df` appended. The column types must match the table's."""
        return self.with_rows(self.rows.unionByName(df, allowMissingColumns=True))


@dataclass(frozen=True)
class Environment:
    """A point-in-time view of an environment's tables. `release` counts published changes."""

    name: str
    tables: Mapping[str, Table]
    release: int = 0

    @property
    def rows(self) -> dict[str, DataFrame]:
        """Each table's DataFrame, keyed by table name."""
        return {name: table.rows for name, table in self.tables.items()}

    @property
    def ids(self) -> dict[str, DataFrame]:
        """Each table's `ids`, keyed by table name."""
        return {name: table.ids for name, table in self.tables.items()}

    def declared(self) -> "Environment":
        """Return the environment with undeclared columns dropped from every table."""
        return replace(
            self, tables={name: table.declared() for name, table in self.tables.items()}
        )

    def structure_of(self, name: str) -> TableSchema:
        """Return a table's declared schema, or an empty schema if the table does not exist."""
        return self.tables[name].structure if name in self.tables else ()

    def only(self, names: Collection[str]) -> "Environment":
        """Return the environment restricted to the given tables."""
        return replace(
            self, tables={n: table for n, table in self.tables.items() if n in names}
        )

    def without(self, names: Collection[str]) -> "Environment":
        """Return the environment with the given tables excluded."""
        return self.only(self.tables.keys() - set(names))


@dataclass(frozen=True)
class StoredTable:
    """Storage metadata for a written table. A missing `location` means a schema-only change.

    If `amendment` is set, the existing rows are kept and `location` contains only keys and
    converted values.
    """

    structure: TableSchema
    location: str | None = None
    schema: StructType | None = None
    amendment: TableAlteration | None = None

    def to_json(self) -> dict:
        """Serialize to the JSON-compatible dict used in manifests and run records."""
        document = {"structure": [asdict(spec) for spec in self.structure]}
        if self.location is not None:
            document |= {"location": self.location, "schema": self.schema.jsonValue()}
        if self.amendment is not None:
            document["amendment"] = asdict(self.amendment)
        return document

    @classmethod
    def from_json(cls, document: Mapping) -> "StoredTable":
        """Deserialize a dict produced by `to_json`."""
        specs = tuple(ColumnSpec(**spec) for spec in document["structure"])
        schema = (
            StructType.fromJson(document["schema"]) if "schema" in document else None
        )
        altered_cols = {
            kind: tuple(names) for kind, names in document.get("amendment", {}).items()
        }
        alteration = TableAlteration(**altered_cols) if altered_cols else None
        return cls(specs, document.get("location"), schema, alteration)


class EnvironmentStore(Protocol):
    """Environment storage that stages and then publishes changes, so updates appear atomic."""

    def read(self, env: str) -> Environment:
        """Read the latest published release of the environment."""

    def stage(self, env: str, name: str, table: Table) -> StoredTable:
        """Write a table to a staging location that is not yet visible to readers."""

    def publish(
        self,
        env: str,
        staged: Mapping[str, StoredTable],
        dropped: Collection[str],
        after: int,
        structure_from: str | None = None,
    ) -> None:
        """Atomically publish staged tables and remove dropped ones, on top of release `after`.

        If the store's catalog lists tables that `read` does not return, it also copies those
        entries from the `structure_from` environment. Retrying a successful call is a no-op.
        """
