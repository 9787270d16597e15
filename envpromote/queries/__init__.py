"""All jobs and reports, exposed as functions of a Spark session and a fleet's data directory.

A workspace can also be passed as the data directory, in which case its published state is used.

The data directory is never modified. Queries write to a new directory under `spark.checkpoint.dir`,
so they act as dry runs. To change an environment permanently, run the job from `envpromote.plans`
or the command line with your own workspace.

`sql/` contains equivalent DuckDB SQL that the tests use to compute expected results.
"""

from collections.abc import Callable
from importlib import import_module, resources
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame

TOPICS = ("transfers", "catalog", "schemas", "content", "checks", "runs", "streams")

# Queries whose results include file names, sizes, hashes or estimates. Their SQL covers only the
# remaining columns, or returns the exact values that an estimate must approximate.
PARTIAL_SQL_QUERIES = frozenset(
    {
        "approx_drift_estimate",
        "import_time_model",
        "import_time_percentiles",
        "table_fingerprints",
    }
)


def get_available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    modules = [import_module(f"{__name__}.{topic}") for topic in TOPICS]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def with_shared_definitions(statement: str) -> str:
    """Prepend the shared definitions from `sql/` to make a statement self-contained."""
    definitions = (resources.files(__name__) / "sql" / "_definitions.sql").read_text(
        "utf-8"
    )
    return f"{definitions}SELECT * FROM (\n{statement})"


def get_expected_sql(query_name: str) -> str | None:
    """Return the query's reference SQL, if any. It reads from views named after the tables."""
    sql_file = resources.files(__name__) / "sql" / f"{query_name}.sql"
    return (
        with_shared_definitions(sql_file.read_text("utf-8"))
        if sql_file.is_file()
        else None
    )
