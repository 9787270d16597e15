"""Default environment names and sandbox helpers for the queries."""

from collections.abc import Sequence

from pyspark.sql import SparkSession

from envpromote.common.scratch import create_scratch_dir
from envpromote.plans.workspace import Workspace
from envpromote.sources.fleet import Fleet
from envpromote.sources.fleet_releases import ReleasedFleet, open_fleet

DEV = "dev"
STAGING = "staging"
PROD = "prod"


def create_sandbox(spark: SparkSession, data_dir: str) -> tuple[Fleet, Workspace]:
    """Return the fleet and a scratch workspace whose environments are defined by their catalogs."""
    fleet = open_fleet(spark, data_dir)
    return fleet, Workspace.over(
        fleet.environment, create_scratch_dir(spark, "workspace")
    )


def create_sandbox_from_tables(
    spark: SparkSession, data_dir: str, table_names: Sequence[str]
) -> tuple[Fleet, Workspace]:
    """Return the fleet and a scratch workspace limited to the given tables, as stored."""
    fleet = open_fleet(spark, data_dir, table_names)
    return fleet, Workspace.over(
        fleet.stored_environment, create_scratch_dir(spark, "workspace")
    )


def create_fleet_sandbox(spark: SparkSession, data_dir: str) -> ReleasedFleet:
    """Return a fleet that publishes its releases to a new scratch workspace."""
    return ReleasedFleet(spark, data_dir, create_scratch_dir(spark, "workspace"))
