"""Run snapshots: the raw output of each load, retained for auditing and rollback."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from meterlake.functions.names import path_segment
from meterlake.operators.bags import multiset_difference
from meterlake.warehouse.folders import ManagedFolder, glob_paths
from meterlake.warehouse.table import RowCounter, Table


@dataclass(frozen=True)
class Snapshot:
    """A persisted snapshot. `rows` reads from `path` and has no lineage to the source."""

    path: str
    rows: DataFrame
    row_count: int


@dataclass(frozen=True)
class SnapshotStore:
    """Stores Parquet snapshots under `<root>/<catalog>/<schema>/<table>/<run id>`.

    Each write creates an immutable `<increment>-<attempt>_<random>` directory that becomes visible
    only once complete. A run's snapshot consists of the latest attempt for each increment, so only
    a successful rerun supersedes it and every path recorded in the log remains readable.
    """

    spark: SparkSession
    root: str

    def write(
        self, df: DataFrame, target: Table, run_id: str, increment: int = 0
    ) -> Snapshot:
        """Write `df`, even if empty, superseding earlier attempts for this run and increment."""
        attempt = len(self._names(target, run_id)) + 1
        name = f"{increment:06d}-{attempt:06d}"
        folder = ManagedFolder(
            self.spark, self._folder(target, run_id), name, hidden=True
        )
        counter = RowCounter(df)
        with folder.removed_on_error():
            counter.rows.write.parquet(folder.path, mode="append")
        path = folder.reveal()
        return Snapshot(
            path, self.spark.read.schema(df.schema).parquet(path), counter.total
        )

    def attempts(self, target: Table, run_id: str) -> list[str]:
        """Return all snapshot paths for a target and run, ordered by increment, then attempt."""
        if not (names := sorted(self._names(target, run_id))):
            raise LookupError(f"run {run_id!r} saved no snapshot of {target.name}")
        return [f"{self._folder(target, run_id)}/{name}" for name in names]

    def read(self, target: Table, run_id: str) -> DataFrame:
        """Read a run's snapshot of a target, using the latest attempt for each increment."""
        latest_paths = {
            path.rpartition("-")[0]: path for path in self.attempts(target, run_id)
        }
        return self.spark.read.parquet(*latest_paths.values())

    def diff(self, target: Table, old_run_id: str, new_run_id: str) -> DataFrame:
        """Return rows that were added, removed or changed in multiplicity between two runs."""
        return multiset_difference(
            self.read(target, old_run_id), self.read(target, new_run_id)
        )

    def _folder(self, target: Table, run_id: str) -> str:
        return f"{self.root.rstrip('/')}/{target.key}/{path_segment(run_id)}"

    def _names(self, target: Table, run_id: str) -> list[str]:
        return glob_paths(self.spark, self._folder(target, run_id), "[0-9]*")
