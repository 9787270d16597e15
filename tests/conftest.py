import os
from collections.abc import Callable
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from envpromote.common.locations import Location
from envpromote.common.session import build_session
from envpromote.plans.workspace import Workspace
from envpromote.sources.fleet import Fleet
from envpromote.sources.fleet_releases import ReleasedFleet
from tests.small_site import build_small_site
from tests.support import write_fleet


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        # Use a time zone with daylight saving to expose unintended timestamp conversions.
        "spark.sql.session.timeZone": "Europe/Berlin",
        # The JVM's optimising compiler is not worth its overhead for thousands of tiny jobs.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "4g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    if session.sparkContext.getCheckpointDir() is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with the sample tables", pytrace=False
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path))


@pytest.fixture
def site() -> dict[str, list]:
    """Return the small site's rows, which a test can modify before requesting `fleet`."""
    return build_small_site()


@pytest.fixture
def fleet(spark, site, tmp_path) -> Fleet:
    return Fleet(spark, write_fleet(tmp_path / "fleet", site))


@pytest.fixture
def workspace(fleet, folder) -> Workspace:
    return Workspace.over(fleet.environment, folder / "workspace")


@pytest.fixture
def released(fleet, folder) -> ReleasedFleet:
    """Return the small site as a fleet whose jobs publish releases."""
    return ReleasedFleet(fleet.spark, (folder / "fleet").path, folder / "workspace")


@pytest.fixture
def configure(spark, request) -> Callable[[str, str], None]:
    """Return a function that sets a Spark config value for the duration of the test."""

    def set_conf(key: str, value: str) -> None:
        spark.conf.set(key, value)
        request.addfinalizer(lambda: spark.conf.unset(key))

    return set_conf


@pytest.fixture
def nothing_is_small(configure) -> None:
    """Disable automatic broadcast joins so operators use their large-table code paths."""
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def plans_of_writes(monkeypatch) -> dict[str, str]:
    """Capture the physical plan of every table the test writes, keyed by output path."""
    plans, original_write = {}, Location.write

    def capture_plan_and_write(location: Location, df: DataFrame) -> DataFrame:
        plans[location.path] = df._jdf.queryExecution().sparkPlan().toString()
        return original_write(location, df)

    monkeypatch.setattr(Location, "write", capture_plan_and_write)
    return plans


@pytest.fixture(params=["small", "large"])
def either_size(request) -> None:
    """Run a test with both the small-table and large-table query plans."""
    if request.param == "large":
        request.getfixturevalue("nothing_is_small")
