"""Dry-run a promotion without publishing it, to see what it would break or preserve."""

from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from envpromote.common.frames import Tables, prepend_labels, union_tables, union_all
from envpromote.common.parallel import run_concurrently
from envpromote.common.scratch import materialize
from envpromote.environment import Environment
from envpromote.operators.actors import clear_actors
from envpromote.operators.drift import digests, id_changes, preservation
from envpromote.plans.workspace import Workspace


def simulate_full_promotion(
    source: Tables, target: Tables, protected: Collection[str]
) -> Tables:
    """Overlay unprotected source tables on the target and clear the content's user references."""
    content_tables = {
        name: df for name, df in {**target, **source}.items() if name not in protected
    }
    return {**target, **{name: clear_actors(df) for name, df in content_tables.items()}}


def simulate_replacement(
    source: Tables, target: Tables, protected: Collection[str]
) -> Tables:
    """Combine the target's protected tables with the source's unprotected tables."""
    protected_tables = {name: df for name, df in target.items() if name in protected}
    return protected_tables | {
        name: df for name, df in source.items() if name not in protected
    }


def verify_preservation(
    workspace: Workspace,
    source: str,
    target: str,
    protected_by_policy: Mapping[str, Collection[str]],
) -> DataFrame:
    """Back up the target and compare the backup with a simulated load under each `policy`."""
    source_env, target_env = workspace.read_pair(source, target)
    backup_env = workspace.back_up_tables(target_env, target_env.tables).read()

    def compute_digests(environment: Environment) -> dict[str, DataFrame]:
        digests_df = (
            materialize(union_tables(environment.rows, digests))
            if environment.tables
            else None
        )
        return {
            name: digests_df.filter(col("table_name") == name)
            for name in environment.tables
        }

    tasks = (
        partial(compute_digests, env)
        for env in (backup_env, target_env, source_env.only(backup_env.tables))
    )
    backup_digests, target_digests, source_digests = run_concurrently(
        workspace.spark, *tasks
    )

    def verify_policy(policy: str) -> DataFrame:
        simulated_digests = target_digests | {
            name: source_digests[name]
            for name in source_digests
            if name not in protected_by_policy[policy]
        }
        return prepend_labels(
            preservation(backup_digests, simulated_digests, id_changes), policy=policy
        )

    return union_all(map(verify_policy, protected_by_policy))
