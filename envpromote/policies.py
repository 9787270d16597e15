"""Protection policies: the system tables that each job type must not modify."""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from envpromote.errors import RefusedError

# Policies are configuration: a few dozen names, regardless of environment count or data volume.
MAX_POLICY_ENTRIES = 100_000


@dataclass(frozen=True)
class Policies:
    """Protected table names by policy. An undefined policy protects no tables."""

    lists: Mapping[str, frozenset[str]]

    @classmethod
    def load(cls, entries_df: DataFrame) -> "Policies":
        """Load policies from a DataFrame with `policy` and `table_name` columns."""
        rows = entries_df.select("policy", "table_name").take(MAX_POLICY_ENTRIES + 1)
        if len(rows) > MAX_POLICY_ENTRIES:
            raise RefusedError(
                f"the policies have more than {MAX_POLICY_ENTRIES} entries"
            )
        tables_by_policy = defaultdict(set)
        for policy, table_name in rows:
            tables_by_policy[policy].add(table_name)
        return cls(
            {policy: frozenset(names) for policy, names in tables_by_policy.items()}
        )

    def __getitem__(self, policy: str) -> frozenset[str]:
        return self.lists.get(policy, frozenset())

    @property
    def narrow(self) -> frozenset[str]:
        """Tables a content replacement preserves: users, access rules, settings and automation."""
        return self["narrow"]

    @property
    def wide(self) -> frozenset[str]:
        """Tables a full promotion preserves: all system tables, including files."""
        return self["wide"]

    @property
    def scrub(self) -> frozenset[str]:
        """Tables that are exempt when user references are cleared from the content."""
        return self["scrub"]
