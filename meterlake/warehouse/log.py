"""The load log: records each attempt before any work starts, and again with its outcome."""

import logging
import secrets
import time
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.codes import FAILED, STARTED, SUCCEEDED
from meterlake.functions.dates import seconds_between, utc_date
from meterlake.functions.names import quoted
from meterlake.operators.keyed import last_per_key
from meterlake.session import literal_frame
from meterlake.warehouse.control import Load
from meterlake.warehouse.layout import TableSpec
from meterlake.warehouse.schemas import LOG_COLUMNS
from meterlake.warehouse.table import Table

logger = logging.getLogger(__name__)

# The UTC date on which a row was written. Partitions for past dates receive no new rows.
LOG_DATE_COLUMN = "logged_on"

LOG_SPEC = TableSpec(
    f"{LOG_COLUMNS}, {LOG_DATE_COLUMN} DATE",
    comment="Load attempts. An attempt's closing row supersedes its opening row.",
    partition_by=(LOG_DATE_COLUMN,),
)

LOGGED_ERROR_LENGTH = 4_000
STALE_AFTER = timedelta(hours=24)
ABANDONED = "abandoned"

# Grace period for late-arriving rows timestamped just before midnight.
_MAX_WRITER_DELAY = timedelta(hours=1)

# A run's own completion row is final, even if the attempt was already marked as abandoned.
# These rows make up nearly all of the result, and only their IDs are shuffled.
_CURRENT_ATTEMPTS_SQL = f"""
    WITH marked AS (
        SELECT {{columns}},
            estado <=> '{STARTED}' OR mensaje_error <=> '{ABANDONED}' AS provisional
        FROM {{log}}),
    finished AS (SELECT * EXCEPT (provisional) FROM marked WHERE NOT provisional),
    unfinished AS (
        SELECT * EXCEPT (provisional) FROM marked ANTI JOIN finished USING (id_log)
        WHERE provisional)
    SELECT * FROM finished
    UNION ALL
    SELECT latest.* FROM (
        SELECT max_by(struct(*), struct(NOT estado <=> '{STARTED}', fecha_fin)) AS latest
        FROM unfinished GROUP BY id_log)"""


@dataclass(frozen=True)
class Attempt:
    """An in-progress load attempt. It is closed once, and only by the run that opened it."""

    id: int
    row: DataFrame


@dataclass(frozen=True)
class LoadLog:
    """An append-only log of load attempts that any number of jobs can write to concurrently."""

    table: Table

    def attempts(self, since: datetime | None = None) -> DataFrame:
        """Return one row per attempt with its current status.

        If `since` is given, keep attempts started at or after it and prune earlier date partitions.
        """
        log_df = self.table.read()
        if since is not None:
            log_df = log_df.where(F.col("fecha_inicio") >= since)
            if LOG_DATE_COLUMN in log_df.columns:
                log_df = log_df.where(
                    F.col(LOG_DATE_COLUMN) >= since.astimezone(UTC).date()
                )
        return self.table.spark.sql(self._attempts_from("{log}"), log=log_df)

    def loaded_snapshots(self, load: Load, run_id: str) -> set[str]:
        """Return the snapshot paths that a run successfully loaded into the target of `load`."""
        matches_load_run = (F.col("id_carga") == load.id) & (F.col("run_id") == run_id)
        succeeded_df = self.table.read().where(
            matches_load_run & (F.col("estado") == SUCCEEDED)
        )
        return {path for (path,) in succeeded_df.select("parquet_path").collect()}

    def feed(self) -> str:
        """Return a path glob for a streaming file source, under which each row appears once."""
        return f"{self.table.location()}/*"

    def record(self, df: DataFrame, few: bool = False) -> int:
        """Append rows that match the log schema and return the row count."""
        return self.table.append(df.withColumn(LOG_DATE_COLUMN, _get_write_date()), few)

    def ensure_view(self, name: str) -> None:
        """Expose `attempts` as the SQL view `name`, if the catalog allows it."""
        query = self._attempts_from(self.table.name)
        try:
            self.table.spark.sql(f"CREATE VIEW IF NOT EXISTS {name} AS {query}")
        except AnalysisException as error:
            logger.warning("could not create the view %s: %s", name, error)

    def open(self, load: Load, run_id: str, user: str, now: datetime) -> Attempt:
        """Log the start of a load attempt. If the run is killed, this is its only record."""
        values = {
            "id_log": _generate_attempt_id(),
            "id_carga": load.id,
            "tabla_destino": load.table,
            "query_key": load.query_key,
            "run_id": run_id,
            "fecha_inicio": now,
            "estado": STARTED,
            "usuario_ejecutor": user,
        }
        attempt = Attempt(
            values["id_log"], literal_frame(self.table.spark, [values], LOG_COLUMNS)
        )
        self.record(attempt.row, few=True)
        return attempt

    def succeed(
        self,
        attempt: Attempt,
        now: datetime,
        rows_read: int,
        rows_written: int,
        snapshot_path: str,
    ) -> None:
        """Mark an attempt as succeeded, recording its row counts and snapshot path."""
        outcome = {
            "estado": SUCCEEDED,
            "filas_leidas": rows_read,
            "filas_escritas": rows_written,
            "parquet_path": snapshot_path,
        }
        self._close(attempt.row, now, outcome)

    def fail(self, attempt: Attempt, now: datetime, error: str) -> None:
        """Mark an attempt as failed, truncating the error message to `LOGGED_ERROR_LENGTH`."""
        self._close(attempt.row, now, _build_failure_fields(error))

    def close_stale(self, now: datetime, older_than: timedelta = STALE_AFTER) -> int:
        """Mark stale attempts left open by killed runs as failed and return their count."""
        is_stale = (F.col("estado") == STARTED) & (
            F.col("fecha_inicio") < now - older_than
        )
        return self._close(
            self.attempts().where(is_stale), now, _build_failure_fields(ABANDONED)
        )

    def compact(self, now: datetime) -> int:
        """Compact small files in past date partitions and return the number of rows written.

        Jobs can run concurrently, since they write to the current date. Already compacted partitions
        are skipped. An attempt's start row is dropped if it was closed on the same date.
        """
        log_df = self.table.read()
        if LOG_DATE_COLUMN not in log_df.columns:
            raise ValueError(
                f"{self.table.name} is not partitioned by {LOG_DATE_COLUMN}; adopt it anew"
            )
        cutoff_date = str((now - _MAX_WRITER_DELAY).astimezone(UTC).date())
        file_counts = Counter(
            path.split("/")[-2].removeprefix(f"{LOG_DATE_COLUMN}=")
            for path in log_df.inputFiles()
        )
        days = [
            day for day, count in file_counts.items() if day < cutoff_date and count > 1
        ]
        uncompacted_df = log_df.where(
            F.col(LOG_DATE_COLUMN).isin([date.fromisoformat(day) for day in days])
        )
        compacted_df = last_per_key(
            uncompacted_df, [LOG_DATE_COLUMN, "id_log"], [finality(), "fecha_fin"]
        )
        return self.table.replace_partitions(compacted_df) if days else 0

    def _close(
        self, attempts_df: DataFrame, now: datetime, outcome: Mapping[str, Any]
    ) -> int:
        duration = seconds_between("fecha_inicio", F.lit(now)).cast("double")
        values = {
            name: F.lit(value) for name, value in {**outcome, "fecha_fin": now}.items()
        }
        return self.record(
            attempts_df.withColumns(values | {"duracion_segundos": duration}), few=True
        )

    def _attempts_from(self, log_table: str) -> str:
        columns = (
            quoted(name)
            for name in self.table.layout.schema.names
            if name != LOG_DATE_COLUMN
        )
        return _CURRENT_ATTEMPTS_SQL.format(columns=", ".join(columns), log=log_table)


def finality() -> Column:
    """Return a row's precedence within its attempt: started < abandoned < closed by its own run."""
    is_abandoned = F.col("mensaje_error").eqNullSafe(ABANDONED)
    return F.when(F.col("estado") == STARTED, 0).when(is_abandoned, 1).otherwise(2)


def _get_write_date() -> Column:
    return utc_date(F.greatest("fecha_inicio", "fecha_fin"))


def _build_failure_fields(error: str) -> dict[str, str]:
    return {"estado": FAILED, "mensaje_error": error[:LOGGED_ERROR_LENGTH]}


def _generate_attempt_id() -> int:
    """Generate an ID from the wall-clock time in microseconds followed by three random digits.

    IDs increase over time and need no counter shared between jobs on different clusters.
    """
    return time.time_ns() // 1_000 * 1_000 + secrets.randbelow(1_000)
