"""Inter-process locking through a shared directory."""

import random
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from meterlake.warehouse.folders import ManagedFolder, glob_paths

WAIT_SECONDS = 120

_HOLDER = "holder"


class LockTimeoutError(RuntimeError):
    """Timed out waiting for another writer's lock. Nothing was changed, so it is safe to retry."""


@contextmanager
def exclusively(spark: SparkSession, folder: str) -> Iterator[None]:
    """Hold an exclusive inter-process lock on `folder` for the duration of the `with` block.

    Each process creates a marker and then checks for others; in a race, at least one sees the other
    and backs off. This needs no atomic file operations, so it also works on object stores. Markers
    never expire, since the holder might still write: a killed process's must be removed manually.
    """
    deadline = time.monotonic() + WAIT_SECONDS
    while True:
        marker = ManagedFolder(spark, folder, _HOLDER)
        try:
            marker_paths = (
                f"{folder}/{name}" for name in glob_paths(spark, folder, f"{_HOLDER}_*")
            )
            if not (
                other_markers := [path for path in marker_paths if path != marker.path]
            ):
                yield
                return
        finally:
            marker.remove()
        if time.monotonic() > deadline:
            raise LockTimeoutError(
                f"{other_markers[0]} is in the way; remove it if its process has died"
            )
        time.sleep(random.uniform(0.05, 0.3))
