"""Parquet sink tables for streaming queries, with exactly-once writes per batch."""

from collections import deque
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from envpromote.common.locations import Location
from envpromote.sources.journal import Journal

# Tables up to this size are fully rewritten on every batch.
SMALL_PART_BYTES = 32 * 2**20
# Number of batches to retain a superseded part, since readers may still be using it.
GRACE_BATCHES = 100
# Parts from previous runs are never deleted, so only compact them once they exceed this count.
MAX_INHERITED_PARTS = 32


class StreamTable:
    """A table that merges incoming batches, or appends each as a new part if `merge` is not set.

    `merge` must reduce its input to one row per key and give the same result when a subset of the
    rows is pre-merged. This allows merging a batch with only the newest parts of a large table.
    Each retained part is larger than all later parts combined, which keeps the part count low and
    rewrites each row a logarithmic number of times rather than on every batch.
    """

    def __init__(
        self,
        location: Location,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        small_part_bytes: int = SMALL_PART_BYTES,
        grace_batches: int = GRACE_BATCHES,
    ):
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._parts = location / "parts"
        self._merge = merge
        self._small_part_bytes = small_part_bytes
        self._grace_batches = grace_batches
        self._journal = Journal(location / "batches")
        self._own_parts: list[Location] = []
        self._merged_away: deque[list[Location]] = deque()

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        version = self._journal.last_number()
        if self._merge is None:
            entries = map(self._journal.entry, range(1, version + 1))
            return self._read([part for entry in entries for part in entry["parts"]])
        parts = self._journal.entry(version).get("parts", [])
        return self._merge(self._read(parts)) if len(parts) > 1 else self._read(parts)

    def start_with(self, df: DataFrame) -> None:
        """Seed a new table with initial rows, which must be unique by key and are not merged."""
        if self._journal.last_number() == 0:
            self._journal.append({"batch_id": -1, "parts": [self._write(df)]}, 0)

    def add(self, batch_df: DataFrame, batch_id: int) -> bool:
        """Commit a batch idempotently; return False without writing if it is already committed."""
        version = self._journal.last_number()
        last_commit = self._journal.entry(version)
        if batch_id <= last_commit.get("batch_id", -1):
            return False
        if self._merge is None:
            self._journal.append(
                {"batch_id": batch_id, "parts": [self._write(batch_df)]}, version
            )
            self._own_parts.clear()
            return True
        parts = last_commit.get("parts", [])
        n_retained = self._parts_that_stay([part["bytes"] for part in parts])
        merged_part = self._write(
            self._merge(self._read(parts[n_retained:]).unionByName(batch_df))
        )
        parts = [*parts[:n_retained], merged_part]
        self._journal.append({"batch_id": batch_id, "parts": parts}, version)
        self._retire_all_but(parts)
        return True

    def _read(self, parts: Sequence[dict]) -> DataFrame:
        if not parts:
            nulls = (
                lit(None).cast(field.dataType).alias(field.name)
                for field in self._schema
            )
            return self._parts.spark.range(0).select(*nulls)
        paths = ((self._parts / part["name"]).path for part in parts)
        return self._parts.spark.read.schema(self._schema).parquet(*paths)

    def _write(self, df: DataFrame) -> dict:
        part = self._parts.fresh("part")
        part.write(df)
        self._own_parts.append(part)
        _, total_bytes = part.size()
        return {"name": part.name, "bytes": total_bytes}

    def _parts_that_stay(self, sizes: Sequence[int]) -> int:
        n_inherited = max(len(sizes) - len(self._own_parts), 0)
        for index in range(
            n_inherited if n_inherited <= MAX_INHERITED_PARTS else 0, len(sizes)
        ):
            if sizes[index] <= max(self._small_part_bytes, sum(sizes[index + 1 :])):
                return index
        return len(sizes)

    def _retire_all_but(self, parts: Sequence[dict]) -> None:
        """Delete superseded parts after the grace period or at exit, if this instance wrote them."""
        in_use = {part["name"] for part in parts}
        self._merged_away.append(
            [part for part in self._own_parts if part.name not in in_use]
        )
        for part in self._merged_away[-1]:
            part.remove_at_exit()
        self._own_parts = [part for part in self._own_parts if part.name in in_use]
        if len(self._merged_away) > self._grace_batches:
            for part in self._merged_away.popleft():
                part.remove()
