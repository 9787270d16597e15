"""Read and publish fleet releases, covering both single-site and fleet-wide promotions."""

import json
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_set,
    count,
    isnull,
    lit,
    substring_index,
)
from pyspark.sql.types import StructType

from envpromote.common.frames import (
    prepend_labels,
    create_literal_df,
    write_and_observe,
    union_all,
)
from envpromote.common.locations import Location, escape_path_segment
from envpromote.common.parallel import map_concurrently, run_concurrently
from envpromote.common.skew import (
    broadcast_if_few_rows,
    join_skewed_by_row_count,
    hint_shuffle_join,
)
from envpromote.environment import Environment, StoredTable, Table
from envpromote.errors import ConflictError
from envpromote.functions.columns import named
from envpromote.model import DELETED, ENV, ID, PUBLIC_SCHEMA, ROW_TABLES
from envpromote.operators import catalog_changes
from envpromote.operators.catalog import is_listed
from envpromote.operators.structure import cast_to_stored_types
from envpromote.sources.fleet import CATALOG, SCHEMAS, Fleet
from envpromote.sources.journal import Journal

_TABLE_KEY = [ENV, "table_name"]
_PART_OWNERS_SCHEMA = "env string, table_name string, _part string"


def open_fleet(
    spark: SparkSession, path: str, row_tables: Sequence[str] = ROW_TABLES
) -> Fleet:
    """Open the fleet in a data directory, or the latest release if `path` is a workspace."""
    root = Location(spark, path)
    if not _journal(root).last_number():
        return Fleet(spark, path, row_tables)
    return ReleasedFleet(spark, _journal(root).entry(1)["origin"], root, row_tables)


def _journal(root: Location) -> Journal:
    return Journal(root / "fleet" / "releases")


def _get_part_name(path: str) -> str:
    """Return the last two segments of a part's path; one is unique to the run that wrote it."""
    return "/".join(path.split("/")[-2:])


def _get_owner_join_keys(part_df: DataFrame) -> list[str]:
    """Return the keys for joining a part to the owners table. Single-site parts have no `env`."""
    return [key for key in (ENV, "_part") if key in part_df.columns]


class ReleasedFleet(Fleet):
    """An immutable view of the fleet at `path` as of the latest release under `root`.

    A release references the full catalog and an owners table (`holders`), which maps each replaced
    table of an environment to the part (a Parquet directory) containing its rows. All other rows
    are still read from `path`. A release therefore writes only the rows it changes, and read cost
    does not grow with the number of releases.

    Cross-environment tables use the column types of `path`. `environment` returns the types
    written by that site's promotion.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        root: Location,
        row_tables: Sequence[str] = ROW_TABLES,
    ):
        super().__init__(spark, path, row_tables)
        self.root = root
        self.release = _journal(root).last_number()
        self._state = {"origin": path, "parts": {}} | _journal(root).entry(self.release)
        origin_is_root = self._state["origin"].rstrip("/") == root.path.rstrip("/")
        self._origin = (Fleet if origin_is_root else open_fleet)(
            spark, self._state["origin"], row_tables
        )

    def latest(self) -> "ReleasedFleet":
        """Return a new view of this fleet at its latest release."""
        return ReleasedFleet(
            self.spark, self._state["origin"], self.root, self.row_tables
        )

    def environment(self, env: str) -> Environment:
        """Load the tables in the catalog for `env`. Columns missing from the catalog are null."""
        env_owners = self._holders.filter(col(ENV) == env).select("table_name", "_part")
        part_by_table = dict(env_owners.collect()) if "holders" in self._state else {}
        origin_dfs, tables = self._origin.rows_of(env), {}
        for name, structure in self.structures(env).items():
            df = origin_dfs[name].filter(lit(name not in part_by_table))
            if part_by_table.get(name):
                part = StoredTable.from_json(self._state["parts"][part_by_table[name]])
                df = Location(self.spark, part.location).read(part.schema)
                df = df.filter(col(ENV) == env).drop(ENV) if ENV in df.columns else df
            tables[name] = Table(df, structure).without_undeclared_values()
        return Environment(env, tables, self.release)

    def sizes(self) -> DataFrame:
        """Count rows per environment and table, aggregating before the join to the owners table."""
        origin_sizes = self._origin.sizes()
        owners = self._holders
        if "holders" not in self._state:
            return origin_sizes
        scans_by_keys = defaultdict(list)
        for name in self.row_tables:
            for part_df in self._parts_by_schema(name):
                labeled_df = prepend_labels(
                    part_df.select(_get_owner_join_keys(part_df)), table_name=name
                )
                scans_by_keys[tuple(labeled_df.columns)].append(labeled_df)
        # Avoid an anti join: Spark would push it below the aggregation and shuffle every row.
        replaced = hint_shuffle_join(
            owners.select(*_TABLE_KEY, lit(True).alias("_replaced"))
        )
        size_dfs = [
            origin_sizes.join(replaced, _TABLE_KEY, "left").filter(isnull("_replaced"))
        ]
        for join_keys, scans in scans_by_keys.items():
            counts = (
                union_all(scans).groupBy(*join_keys).agg(count("*").alias("row_count"))
            )
            size_dfs.append(counts.join(hint_shuffle_join(owners), list(join_keys)))
        return union_all(size_dfs).select(origin_sizes.columns)

    def write_part(
        self, name: str, table: Table, aside: Location | None = None
    ) -> StoredTable:
        """Write the table to a new directory that no release references yet.

        If `aside` is given, rows flagged as `DELETED` are written to table `name` there instead.
        """
        folder = (self.root / "fleet" / "tables").fresh(name)
        if aside is None:
            written_df = folder.write(table.rows)
        else:
            written_df = folder.write_apart(
                table.rows, DELETED, aside / escape_path_segment(name)
            )
        return StoredTable(table.structure, folder.path, written_df.schema)

    def publish(
        self,
        replaced: DataFrame,
        rows: Mapping[str, DataFrame],
        aside: Location | None = None,
    ) -> "ReleasedFleet":
        """Atomically replace the tables listed in `replaced` by `env` and `table_name`.

        `rows` maps each row table to its replacement rows, and may include their catalog rows.
        If `aside` is given, rows flagged as `DELETED` are archived there first and not published.
        """
        tables = {name: Table(rows[name], ()) for name in rows.keys() - {CATALOG}}
        parts = map_concurrently(
            self.spark, tables, lambda n: self.write_part(n, tables[n], aside)
        )
        catalog = None
        if CATALOG in rows:
            catalog = catalog_changes.with_tables_replaced(
                self.catalog, replaced, rows[CATALOG]
            )
        return self.add_release(catalog, replaced, parts)

    def add_release(
        self,
        catalog: DataFrame | None,
        replaced: DataFrame | None = None,
        parts: Mapping[str, StoredTable] | None = None,
        site_change: dict | None = None,
    ) -> "ReleasedFleet":
        """Publish a release with the full `catalog` and with `parts` backing the `replaced` tables.

        Raises `ConflictError` if a newer release has already been published.
        """
        folder = (self.root / "fleet" / "tables").fresh("release")

        def write_catalog() -> dict:
            if catalog is None:
                return {}
            (folder / CATALOG).write(catalog)
            return {"catalog": (folder / CATALOG).path}

        def write_owners() -> dict:
            if replaced is None:
                return {}
            return self._write_holders(folder / "holders", replaced, parts)

        catalog_state, owners_state = run_concurrently(
            self.spark, write_catalog, write_owners
        )
        state = (
            self._state | catalog_state | owners_state | {"site_change": site_change}
        )
        _journal(self.root).append(state, self.release)
        return self.latest()

    @property
    def _holders(self) -> DataFrame:
        if "holders" not in self._state:
            return create_literal_df(self.spark, [], _PART_OWNERS_SCHEMA)
        return Location(self.spark, self._state["holders"]).read(_PART_OWNERS_SCHEMA)

    def _write_holders(
        self, folder: Location, replaced: DataFrame, parts: Mapping[str, StoredTable]
    ) -> dict:
        """Write the updated owners table and return its path and the parts it still references."""
        added_parts = {
            _get_part_name(part.location): part.to_json()
            | {"table": name, "structure": []}
            for name, part in parts.items()
        }
        part_rows = [(part["table"], key) for key, part in added_parts.items()]
        new_parts = create_literal_df(
            self.spark, part_rows, "table_name string, _part string"
        )
        retained = self._holders.join(
            broadcast_if_few_rows(replaced), _TABLE_KEY, "left_anti"
        )
        owners = retained.unionByName(
            replaced.join(broadcast(new_parts), "table_name", "left")
        )
        _, referenced = write_and_observe(folder.write, owners, collect_set("_part"))
        all_parts = self._state["parts"] | added_parts
        return {
            "holders": folder.path,
            "parts": {key: all_parts[key] for key in sorted(referenced)},
        }

    def _open(self, name: str) -> DataFrame:
        if name == CATALOG and "catalog" in self._state:
            return Location(self.spark, self._state["catalog"]).read(SCHEMAS[CATALOG])
        origin_df = self._origin.table(name)
        if name not in self.row_tables or "holders" not in self._state:
            return origin_df

        owners = self._holders.filter(col("table_name") == name).drop("table_name")
        unchanged_df = join_skewed_by_row_count(
            origin_df, owners, [ENV], [ID], "left_anti"
        )
        dfs = [unchanged_df.select(*map(named, origin_df.columns))]
        for part_df in self._parts_by_schema(name):
            active_df = join_skewed_by_row_count(
                part_df, owners, _get_owner_join_keys(part_df), [ID], "inner"
            ).drop("_part")
            dfs.append(cast_to_stored_types(active_df, origin_df))
        return union_all(dfs)

    def _parts_by_schema(self, name: str) -> list[DataFrame]:
        """Read a table's parts, using one scan per distinct schema."""
        paths_by_schema = defaultdict(list)
        for part in self._state["parts"].values():
            if part["table"] == name:
                paths_by_schema[json.dumps(part["schema"])].append(part["location"])
        # This is evaluated for every row, so a regular expression would cost more than the scan.
        part_name = substring_index(
            substring_index("_metadata.file_path", "/", -3), "/", 2
        )
        return [
            self.spark.read.schema(StructType.fromJson(json.loads(schema)))
            .parquet(*paths)
            .withColumn("_part", part_name)
            for schema, paths in paths_by_schema.items()
        ]


class FleetStore:
    """An `EnvironmentStore` that publishes fleet releases, visible to all jobs and reports."""

    def __init__(self, fleet: ReleasedFleet):
        self._fleet = fleet

    def current(self) -> ReleasedFleet:
        """Return the fleet at its latest release."""
        if self._fleet.release != _journal(self._fleet.root).last_number():
            self._fleet = self._fleet.latest()
        return self._fleet

    def read(self, env: str) -> Environment:
        """Read the environment at the latest release."""
        return self.current().environment(env)

    def stage(self, env: str, name: str, table: Table) -> StoredTable:
        """Write the table to a new part, or reuse a completed copy if there is one."""
        return table.as_copied() or self._fleet.write_part(name, table)

    def publish(
        self,
        env: str,
        staged: Mapping[str, StoredTable],
        dropped: Collection[str],
        after: int,
        structure_from: str | None = None,
    ) -> None:
        """Publish a release with the site's new tables and the updated catalog.

        Releases newer than `after` raise `ConflictError`, unless they are single-site releases of
        other sites.
        """
        fleet = self.current()
        change = {
            "env": env,
            "staged": {name: table.to_json() for name, table in staged.items()},
            "dropped": sorted(dropped),
            "structure_from": structure_from,
        }
        for release in range(after + 1, fleet.release + 1):
            published_change = _journal(fleet.root).entry(release)["site_change"]
            if published_change == change:
                return
            if published_change is None or published_change["env"] == env:
                raise ConflictError(f"{env!r} has changed since release {after}")

        def build_table_keys(names: Collection[str]) -> DataFrame:
            rows = [(env, name) for name in names]
            return create_literal_df(fleet.spark, rows, "env string, table_name string")

        columns = [
            row
            for name, table in staged.items()
            for row in _build_catalog_rows(env, name, table)
        ]
        columns = create_literal_df(fleet.spark, columns, SCHEMAS[CATALOG])
        changed_tables = build_table_keys({*staged, *dropped})
        if structure_from:
            other_columns = self._other_columns(fleet, structure_from, env)
            columns = columns.unionByName(other_columns)
            changed_tables = changed_tables.unionByName(
                other_columns.select(_TABLE_KEY)
            )
        if staged or dropped or not columns.isEmpty():
            catalog = catalog_changes.with_tables_replaced(
                fleet.catalog, changed_tables, columns
            )
            parts = {name: table for name, table in staged.items() if table.location}
            self._fleet = fleet.add_release(
                catalog, build_table_keys({*parts, *dropped}), parts, change
            )

    @staticmethod
    def _other_columns(fleet: Fleet, source: str, target: str) -> DataFrame:
        """Return promoted catalog rows for the target's changed tables outside `row_tables`."""
        env_pair = create_literal_df(
            fleet.spark, [(source, target)], "source_env string, target_env string"
        )
        columns = fleet.catalog.filter(
            col(ENV).isin(source, target) & ~is_listed(fleet.row_tables)
        )
        return catalog_changes.get_changed_tables(
            catalog_changes.get_promoted_columns(columns, env_pair)
        )


def _build_catalog_rows(env: str, name: str, table: StoredTable) -> list[tuple]:
    return [
        (env, PUBLIC_SCHEMA, name, spec.name, position, spec.data_type)
        + ("YES" if spec.nullable else "NO", spec.default, spec.primary)
        + (spec.ref_table, spec.ref_column, spec.on_delete)
        for position, spec in enumerate(table.structure, 1)
    ]
