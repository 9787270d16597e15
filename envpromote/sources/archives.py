"""Backup and export archives, each stored as a directory of Parquet tables with a manifest."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from typing import Any

from pyspark.sql.functions import count

from envpromote.common.frames import write_and_observe
from envpromote.common.locations import Location, escape_path_segment
from envpromote.common.parallel import map_concurrently
from envpromote.environment import Environment, StoredTable, Table
from envpromote.errors import ArchiveError, ConflictError

MANIFEST = "manifest.json"
_CLAIM_FILE = "started.json"
_TIMESTAMP_FORMAT = "%Y%m%d_%H%M%S"


def create_timestamped_file(
    parent: Location, prefix: str, suffix: str, document: Any
) -> str:
    """Create the JSON file PREFIX_TIME + `suffix` in `parent`, and return the PREFIX_TIME stem.

    On a name collision, retry with the timestamp advanced by one second to avoid overwriting.
    """
    timestamp = datetime.now(UTC)
    while True:
        stem = f"{escape_path_segment(prefix)}_{timestamp:{_TIMESTAMP_FORMAT}}"
        try:
            (parent / (stem + suffix)).create_json(document)
            return stem
        except ConflictError:
            timestamp += timedelta(seconds=1)


@dataclass(frozen=True)
class Archive:
    """A complete archive. The manifest is written last and serves as the commit marker.

    The manifest holds `env`, `kind` and, under `tables`, each table's path, Spark schema, declared
    schema, `row_count`, `file_count` and `total_bytes`. Relative paths keep the archive portable.
    """

    folder: Location
    manifest: dict

    @classmethod
    def write(
        cls, parent: Location, kind: str, environment: Environment, with_structure: bool
    ) -> "Archive":
        """Write all tables to a new ENV_KIND_TIME directory and verify their row counts."""
        if not environment.tables:
            raise ArchiveError(f"the {kind} of {environment.name!r} would be empty")
        metadata = {"env": environment.name, "kind": kind}
        archive_dir = parent / create_timestamped_file(
            parent, f"{environment.name}_{kind}", f"/{_CLAIM_FILE}", metadata
        )
        table_entries = map_concurrently(
            parent.spark,
            sorted(environment.tables),
            lambda name: _write_table(
                archive_dir, name, environment.tables[name], with_structure
            ),
        )
        manifest = metadata | {"tables": table_entries}
        (archive_dir / MANIFEST).create_json(manifest)
        return cls(archive_dir, manifest)

    @classmethod
    def open(cls, archive_dir: Location) -> "Archive":
        """Open an archive, checking that its manifest exists and matches file counts and sizes."""
        if not (archive_dir / MANIFEST).exists():
            raise ArchiveError(f"there is no finished archive at {archive_dir.path}")
        manifest = (archive_dir / MANIFEST).read_json()
        for name, entry in manifest["tables"].items():
            if (archive_dir / entry["location"]).size() != (
                entry["file_count"],
                entry["total_bytes"],
            ):
                raise ArchiveError(
                    f"the files of {name} in {archive_dir.path} are not those written"
                )
        return cls(archive_dir, manifest)

    @property
    def contents(self) -> dict[str, dict]:
        """Manifest entries keyed by table name."""
        return self.manifest["tables"]

    def folder_of(self, name: str) -> Location:
        """Return the table's data directory."""
        return self.folder / self.contents[name]["location"]

    def read(self) -> Environment:
        """Read the archived tables. Tables in a data-only archive have no declared schema."""
        tables = {}
        for name, entry in self.contents.items():
            stored_table = StoredTable.from_json(entry)
            df = self.folder_of(name).read(stored_table.schema)
            tables[name] = Table(df, stored_table.structure)
        return Environment(self.manifest["env"], tables)


def _write_table(
    archive_dir: Location, name: str, table: Table, with_structure: bool
) -> dict:
    table_dir = archive_dir / escape_path_segment(name)
    written_df, row_count = write_and_observe(table_dir.write, table.rows, count("*"))
    file_count, total_bytes = table_dir.size()
    if total_bytes == 0 or written_df.count() != row_count:
        raise ArchiveError(
            f"{table_dir.path} does not hold the {row_count} rows written to it"
        )
    stored_table = StoredTable(
        table.structure if with_structure else (),
        escape_path_segment(name),
        written_df.schema,
    )
    stats = {
        "row_count": row_count,
        "file_count": file_count,
        "total_bytes": total_bytes,
    }
    return stored_table.to_json() | stats
