"""Job run metadata and reporting."""

import getpass
import secrets
from collections.abc import Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from meterlake.clock import Clock, utc_now
from meterlake.codes import FAILED, SUCCEEDED
from meterlake.session import literal_frame
from meterlake.warehouse.control import Load

REPORTED_ERROR_LENGTH = 300

_REPORT_COLUMNS = """
    id_carga BIGINT, run_position INT, tabla_destino STRING, estado STRING, filas BIGINT,
    error_message STRING, total BIGINT, exitosas BIGINT, fallidas BIGINT"""


def manual_run_id() -> str:
    """Generate an id for a manually triggered run: 'manual_' followed by eight hex digits."""
    return f"manual_{secrets.token_hex(4)}"


@dataclass(frozen=True)
class Run:
    """The id, user and clock of a job run. Reuse the id to restart a run."""

    id: str = field(default_factory=manual_run_id)
    user: str = field(default_factory=getpass.getuser)
    clock: Clock = utc_now


@dataclass(frozen=True)
class LoadOutcome:
    """The outcome of a load: a row count and snapshot path on success, or an `error` on failure."""

    load: Load
    rows_written: int | None = None
    snapshot_path: str | None = None
    error: str | None = None

    @property
    def succeeded(self) -> bool:
        """Whether the target was written successfully."""
        return self.error is None


class LoadsFailedError(RuntimeError):
    """Raised when a run finishes with failed loads. `report` holds the outcome of every load."""

    def __init__(self, report: "RunReport"):
        failures = [
            f"{o.load.table}: {o.error}" for o in report.outcomes if not o.succeeded
        ]
        header = f"{len(failures)} of {len(report.outcomes)} loads of run {report.run_id} failed"
        super().__init__("\n".join([header, *failures]))
        self.report = report


@dataclass(frozen=True)
class RunReport:
    """The outcomes of a run's loads, in the order they were started."""

    run_id: str
    outcomes: Sequence[LoadOutcome]

    def summary(self) -> dict[str, Any]:
        """Return run totals and per-load details as a JSON-serializable dict."""
        return {"run_id": self.run_id, **self._totals(), "loads": self._details()}

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one row per load, each including the run totals."""
        totals = self._totals()
        return literal_frame(
            spark, (row | totals for row in self._details()), _REPORT_COLUMNS
        )

    def raise_if_failed(self) -> None:
        """Raise `LoadsFailedError` if any load failed, so the scheduler triggers an alert."""
        if not all(outcome.succeeded for outcome in self.outcomes):
            raise LoadsFailedError(self)

    def _totals(self) -> dict[str, int]:
        total = len(self.outcomes)
        succeeded = sum(o.succeeded for o in self.outcomes)
        return {"total": total, "exitosas": succeeded, "fallidas": total - succeeded}

    def _details(self) -> list[dict[str, Any]]:
        return [
            {
                "id_carga": outcome.load.id,
                "run_position": position,
                "tabla_destino": outcome.load.table,
                "estado": SUCCEEDED if outcome.succeeded else FAILED,
                "filas": outcome.rows_written,
                "parquet_path": outcome.snapshot_path,
                "error_message": outcome.error,
            }
            for position, outcome in enumerate(self.outcomes, start=1)
        ]
