"""Concurrent submission of independent Spark actions, so that small jobs do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")


def run_concurrently(
    spark: SparkSession, action: Callable[[str], T], names: Iterable[str]
) -> dict[str, T]:
    """Run ``action`` concurrently for each name in the caller's job group, and return the results by name.

    If an action fails, its exception is raised after all actions have finished.
    """
    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(action), name)
            for name in names
        }
    return {name: future.result() for name, future in futures.items()}
