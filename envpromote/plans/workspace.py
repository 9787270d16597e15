"""The job workspace: an environment store and a root directory for job outputs."""

import logging
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from envpromote.common.frames import Tables
from envpromote.common.locations import Location
from envpromote.common.parallel import map_concurrently
from envpromote.environment import Environment, EnvironmentStore, Table
from envpromote.errors import RefusedError
from envpromote.operators.validation import find_invalid_ids
from envpromote.policies import Policies
from envpromote.sources.archives import Archive
from envpromote.sources.databases import Database, DatabaseStore
from envpromote.sources.fleet_releases import FleetStore, ReleasedFleet
from envpromote.sources.releases import ReleaseStore

FULL_BACKUP = "full_backup"
PARTIAL_BACKUP = "partial_backup"

log = logging.getLogger(__name__)


def require_distinct_environments(source: str | None, target: str | None) -> None:
    """Raise `RefusedError` if the source or target is missing, or if they are the same."""
    if not source or not target:
        raise RefusedError("both a source and a target environment are needed")
    if source == target:
        raise RefusedError("the source and the target environment must differ")


def require_valid_ids(*environments: Environment) -> None:
    """Raise `RefusedError` if any keyed table in the environments has null or duplicate ids."""
    ids_by_table = {
        f"{environment.name}.{name}": table.ids
        for environment in environments
        for name, table in environment.tables.items()
        if table.key
    }
    require_unique_ids(ids_by_table)


def require_unique_ids(ids_by_table: Tables) -> None:
    """Raise `RefusedError` if any of the id DataFrames has a null id or a duplicate row."""
    if ids_by_table and (
        invalid_counts := sorted(find_invalid_ids(ids_by_table).collect())
    ):
        details = ", ".join(f"{count} in {name}" for name, count in invalid_counts)
        raise RefusedError(f"rows with a missing or repeated id: {details}")


@dataclass(frozen=True)
class Workspace:
    """Job context that writes backups, exports, snapshots, quarantine and run records to `root`."""

    root: Location
    store: EnvironmentStore

    @classmethod
    def over(cls, origin: Callable[[str], Environment], root: Location) -> "Workspace":
        """Create a workspace that reads environments from `origin` and publishes under `root`."""
        return cls(root, ReleaseStore(root / "environments", origin))

    @classmethod
    def over_fleet(cls, fleet: ReleasedFleet) -> "Workspace":
        """Create a workspace whose jobs publish fleet releases, including the catalog."""
        return cls(fleet.root, FleetStore(fleet))

    @classmethod
    def over_databases(
        cls, databases: Mapping[str, Database], root: Location
    ) -> "Workspace":
        """Create a workspace backed by live databases, which its jobs modify in place."""
        return cls(root, DatabaseStore(databases))

    @property
    def spark(self) -> SparkSession:
        """The Spark session used to run jobs."""
        return self.root.spark

    def read_pair(self, source: str, target: str) -> tuple[Environment, Environment]:
        """Read the latest published source and target environments."""
        require_distinct_environments(source, target)
        return self.store.read(source), self.store.read(target)

    def back_up(self, environment: Environment) -> Archive:
        """Back up every table, protected or not, with its schema and declared columns."""
        return self._archive("backups", FULL_BACKUP, environment.declared(), True)

    def back_up_tables(
        self, environment: Environment, table_names: Collection[str]
    ) -> Archive:
        """Back up the given tables with their schemas, before a change that affects only them."""
        return self._archive(
            "backups", PARTIAL_BACKUP, environment.only(table_names), True
        )

    def export_data(self, source: Environment, policies: Policies) -> Archive:
        """Export the rows for a full promotion; the schema is transferred as a snapshot."""
        return self._archive(
            "exports", "data_export", source.without(policies.wide), False
        )

    def export_content(self, source: Environment, policies: Policies) -> Archive:
        """Export the tables for a content replacement, including their schemas."""
        return self._archive(
            "exports", "content_only", source.without(policies.narrow), True
        )

    def export_protected(self, target: Environment, policies: Policies) -> Archive:
        """Export the rows that a content replacement must not change."""
        return self._archive(
            "exports", "system_tables", target.only(policies.narrow), False
        )

    def export_selection(self, selection: Environment) -> Archive:
        """Export the records selected for a partial transfer."""
        return self._archive("exports", "selection", selection, False)

    def set_aside(self, label: str, df: DataFrame) -> Location:
        """Write rejected rows or values to a new quarantine table and return its location."""
        quarantine_dir = (self.root / "quarantine").fresh(label)
        quarantine_dir.write(df)
        return quarantine_dir

    def keep_report(self, label: str, df: DataFrame) -> DataFrame:
        """Save a job report and return the stored DataFrame."""
        return (self.root / "reports").fresh(label).write(df)

    def publish(
        self,
        base: Environment,
        tables: Mapping[str, Table],
        dropped: Collection[str] = (),
    ) -> Environment:
        """Stage the tables, publish them atomically, and return the updated environment."""
        staged_tables = map_concurrently(
            self.spark,
            tables,
            lambda name: self.store.stage(base.name, name, tables[name]),
        )
        self.store.publish(base.name, staged_tables, dropped, base.release)
        return self.store.read(base.name)

    def _archive(
        self, subdir: str, kind: str, environment: Environment, with_structure: bool
    ) -> Archive:
        archive = Archive.write(
            self.root / subdir, kind, environment, with_structure=with_structure
        )
        log.info("wrote %s", archive.folder.path)
        return archive
