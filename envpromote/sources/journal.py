"""A commit log of numbered JSON entries, where the latest entry describes the current state.

Data is first written to new directories, then referenced from a new entry. Creating that single
small file commits the change, so any number of tables can be updated atomically.
"""

from dataclasses import dataclass

from envpromote.common.locations import Location
from envpromote.errors import ConflictError


@dataclass(frozen=True)
class Journal:
    """An append-only log of immutable entries, numbered consecutively from 1."""

    folder: Location

    def last_number(self) -> int:
        """Return the latest entry number, or 0. Uses binary search because journals grow long."""
        low, high = 0, 1
        while self._file(high).exists():
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._file(mid).exists():
                low = mid
            else:
                high = mid
        return low

    def entry(self, number: int) -> dict:
        """Read the entry with the given number. Entry 0 is the empty initial state."""
        return self._file(number).read_json() if number else {}

    def append(self, entry: dict, after: int) -> None:
        """Write `entry` as number `after + 1`.

        Retrying the same append is a no-op. Raises `ConflictError` if a different entry already
        has that number, since `entry` was then built from stale state.
        """
        try:
            self._file(after + 1).create_json(entry)
        except ConflictError:
            if self.entry(after + 1) != entry:
                raise

    def _file(self, number: int) -> Location:
        return self.folder / f"{number:010d}.json"
