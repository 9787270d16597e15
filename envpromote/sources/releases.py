"""File-based environment storage, versioned as releases on top of a read-only origin."""

from collections.abc import Callable, Collection, Mapping
from functools import cache

from envpromote.common.locations import Location, escape_path_segment
from envpromote.environment import Environment, StoredTable, Table
from envpromote.sources.journal import Journal


class ReleaseStore:
    """An `EnvironmentStore` in which a release maps each table to its Parquet directory.

    A table that no release has rewritten is still read from `origin`, so a promotion writes only
    the tables that it changes. Earlier releases stay readable.
    """

    def __init__(self, root: Location, origin: Callable[[str], Environment]):
        self._root = root
        self._origin = cache(origin)

    def read(self, env: str, release: int | None = None) -> Environment:
        """Read the environment at `release` (default: latest). Release 0 is the origin."""
        journal = self._journal(env)
        release = journal.last_number() if release is None else release
        if release == 0:
            return self._origin(env)
        tables = {
            name: self._open(env, name, StoredTable.from_json(entry))
            for name, entry in journal.entry(release).items()
        }
        return Environment(env, tables, release)

    def stage(self, env: str, name: str, table: Table) -> StoredTable:
        """Write the table to a new, unpublished directory, or reuse its existing copy."""
        if table.copy_at:
            return table.as_copied()
        folder = self._tables(env).fresh(name)
        return StoredTable(
            table.structure, folder.path, folder.write(table.rows).schema
        )

    def publish(
        self,
        env: str,
        staged: Mapping[str, StoredTable],
        dropped: Collection[str],
        after: int,
        structure_from: str | None = None,
    ) -> None:
        """Publish release `after + 1`; raise `ConflictError` if a different one already exists."""
        if not staged and not dropped:
            return
        tables = {
            n: entry
            for n, entry in self._entries(env, after).items()
            if n not in dropped
        }
        for name, table in staged.items():
            tables[name] = tables.get(name, {}) | table.to_json()
        self._journal(env).append(tables, after)

    def _journal(self, env: str) -> Journal:
        return Journal(self._root / escape_path_segment(env) / "releases")

    def _tables(self, env: str) -> Location:
        return self._root / escape_path_segment(env) / "tables"

    def _entries(self, env: str, release: int) -> dict[str, dict]:
        if release:
            return self._journal(env).entry(release)
        tables = self._origin(env).tables
        return {
            name: StoredTable(table.structure).to_json()
            for name, table in tables.items()
        }

    def _open(self, env: str, name: str, stored_table: StoredTable) -> Table:
        if stored_table.location is None:
            return Table(self._origin(env).tables[name].rows, stored_table.structure)
        df = Location(self._root.spark, stored_table.location).read(stored_table.schema)
        return Table(df, stored_table.structure)
