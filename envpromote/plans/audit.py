"""Row-level audits of a promoted environment that scan the data the final row counts skip."""

from collections.abc import Collection
from typing import NamedTuple

from pyspark.sql import DataFrame

from envpromote.common.locations import Location
from envpromote.errors import ArchiveError
from envpromote.operators.drift import preservation
from envpromote.operators.integrity import orphans
from envpromote.plans.workspace import Workspace
from envpromote.sources.archives import Archive


class AuditResult(NamedTuple):
    """The `preserved` status of each protected table, and all orphaned references."""

    preservation: DataFrame
    orphans: DataFrame


def audit_promotion(
    workspace: Workspace,
    env: str,
    baseline: Location,
    protected_tables: Collection[str],
) -> AuditResult:
    """Compare `env` with an earlier backup or protected export, and save the audit reports."""
    before = Archive.open(baseline).read().only(protected_tables)
    if before.name != env or not before.tables:
        raise ArchiveError(f"{baseline.path} holds no protected tables of {env!r}")
    current = workspace.store.read(env)
    # Ignore columns added since the baseline, as they do not count as changes to the saved rows.
    after = {
        name: df.drop(*set(df.columns) - set(before.rows[name].columns))
        for name, df in current.only(before.tables).rows.items()
    }
    return AuditResult(
        workspace.keep_report(f"{env}_preservation", preservation(before.rows, after)),
        workspace.keep_report(f"{env}_orphans", orphans(current.rows)),
    )
