"""Run independent Spark actions concurrently so that small tables do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run the actions concurrently and return their results in input order.

    Exceptions are raised only after all actions have finished, so no writes are still in progress
    while the caller handles the failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, names: Iterable[str], action: Callable[[str], Result]
) -> dict[str, Result]:
    """Call `action` concurrently for each name and return the results keyed by name."""
    names = list(names)
    return dict(
        zip(names, run_concurrently(spark, *(partial(action, name) for name in names)))
    )
