"""Run promotions in sequence, each against the state published by the previous one."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame

from envpromote.common.frames import prepend_labels, union_all
from envpromote.errors import RefusedError
from envpromote.model import FULL_MODE, REPLACE_MODE, SCHEMA_MODE
from envpromote.operators import standing
from envpromote.plans.full import promote_full
from envpromote.plans.replace import replace_content, require_confirmation
from envpromote.plans.schema import promote_schema
from envpromote.plans.workspace import Workspace, require_distinct_environments
from envpromote.sources.fleet_releases import FleetStore, ReleasedFleet


class PromotionStep(NamedTuple):
    """A promotion in `schema`, `full` or `replace` mode; `replace` needs a confirmation word."""

    mode: str
    source: str
    target: str
    confirmation: str | None = None


def promote_in_sequence(
    fleet: ReleasedFleet, steps: Iterable[PromotionStep]
) -> DataFrame:
    """Run the steps in order and report each target's published state `before` and `after`.

    Modes, environment names and confirmations are validated before the first step runs. A target
    that fails validation does not stop later steps; its `severity` appears in the saved report.
    """
    steps = list(steps)
    store = FleetStore(fleet)
    policies = fleet.policies
    _require_valid_steps(steps)
    workspace = Workspace(fleet.root, store)
    fact_dfs = []

    def record_target_state(step_number: int, phase: str, step: PromotionStep) -> None:
        state = store.current()
        facts_df = standing.build_facts(
            state.environment(step.target), state.catalog, step.source, policies
        )
        fact_dfs.append(
            prepend_labels(
                facts_df, step=step_number, moment=phase, target_env=step.target
            )
        )

    for step_number, step in enumerate(steps, 1):
        record_target_state(step_number, "before", step)
        if step.mode == SCHEMA_MODE:
            promote_schema(workspace, step.source, step.target)
        elif step.mode == FULL_MODE:
            promote_full(workspace, step.source, step.target, policies)
        else:
            replace_content(
                workspace, step.source, step.target, policies, step.confirmation
            )
        record_target_state(step_number, "after", step)
    report_df = standing.summarise_facts(
        union_all(fact_dfs), ["step", "moment", "target_env"]
    )
    return workspace.keep_report("sequence", report_df)


def _require_valid_steps(steps: list[PromotionStep]) -> None:
    if not steps:
        raise RefusedError("a sequence needs at least one promotion")
    for step in steps:
        require_distinct_environments(step.source, step.target)
        if step.mode == REPLACE_MODE:
            require_confirmation(step.confirmation)
        elif step.mode not in (SCHEMA_MODE, FULL_MODE):
            raise RefusedError(f"there is no promotion of the kind {step.mode!r}")
