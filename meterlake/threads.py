"""Concurrent submission of Spark jobs."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, tasks: Sequence[Callable[[], Result]], max_workers: int
) -> list[Result]:
    """Run `tasks` in the caller's job group, `max_workers` at a time, and return their results."""
    if min(max_workers, len(tasks)) <= 1:
        return [task() for task in tasks]
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
        return [future.result() for future in futures]
