"""Streaming monitors for this warehouse's load log, or a log feed from another warehouse.

An attempt may arrive as several rows in any order, such as its start and end records. It is counted
once, and its end record determines its state.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlake.operators.keyed import lookup, sort_key
from meterlake.plans.operations.attempts import (
    START_ORDER,
    failed,
    start_order_struct,
    succeeded,
)
from meterlake.session import checkpointed
from meterlake.streaming.sinks import (
    COMPACTION_INTERVAL,
    TriggerInterval,
    KeyedSink,
    start_foreach_batch,
)
from meterlake.warehouse.catalog import Warehouse
from meterlake.warehouse.layout import TableSpec
from meterlake.warehouse.log import finality
from meterlake.warehouse.table import Table

WINDOW_LENGTH = "1 hour"
WINDOW_STEP = "15 minutes"

# Broadcast a control table of up to this many rows. Larger ones use a salted join, which
# replicates each row so that a hot load's attempts are spread across several tasks.
SMALL_CONTROL_ROWS = 500_000
_SALTS = 32

_WINDOW_COLUMNS = """
    job_name STRING, window_start TIMESTAMP,
    attempts BIGINT, failures BIGINT, last_failure_at TIMESTAMP"""

_FAILURE_COLUMNS = "id_carga BIGINT, fecha_inicio TIMESTAMP, id_log BIGINT"

_STATUS_COLUMNS = """
    id_carga BIGINT,
    latest STRUCT<fecha_inicio: TIMESTAMP, id_log: BIGINT, finality: INT, estado: STRING>,
    success STRUCT<fecha_inicio: TIMESTAMP, id_log: BIGINT, filas_escritas: BIGINT>,
    failures_since BIGINT"""


def failure_windows(warehouse: Warehouse) -> KeyedSink:
    """Return the sink that `start_failure_windows` upserts into."""
    table = warehouse.table("failure_windows")
    return KeyedSink(table, _WINDOW_COLUMNS, ["job_name", "window_start"])


def start_failure_windows(
    log: DataFrame,
    control: DataFrame,
    warehouse: Warehouse,
    every: TriggerInterval = None,
) -> list[StreamingQuery]:
    """Upsert each job's one-hour sliding windows that contain a failure.

    Loads without a job are grouped under a null job name. An attempt marked as abandoned still
    counts as a failure here, even if it later completes.
    """
    # Emit an attempt event for every row, plus a failure event for each failed row.
    is_failure = F.explode(
        F.array_distinct(F.array(F.lit(False), failed().eqNullSafe(True)))
    )
    events = log.select(
        "id_log", "id_carga", "fecha_inicio", is_failure.alias("is_failure")
    )
    updates_df = (
        _with_job_name(events.dropDuplicates(["id_log", "is_failure"]), control)
        .groupBy("job_name", F.window("fecha_inicio", WINDOW_LENGTH, WINDOW_STEP))
        .agg(
            F.count_if(~F.col("is_failure")).alias("attempts"),
            F.count_if("is_failure").alias("failures"),
            F.max(F.when(F.col("is_failure"), F.col("fecha_inicio"))).alias(
                "last_failure_at"
            ),
        )
        .where(F.col("failures") > 0)
        .withColumn("window_start", F.col("window.start"))
    )
    return [failure_windows(warehouse).start(updates_df, every)]


def _with_job_name(attempts: DataFrame, control: DataFrame) -> DataFrame:
    """Add `job_name` by broadcast or salted join, as stateful streams lack AQE skew handling."""
    jobs = control.select("id_carga", "job_name")
    if jobs.count() <= SMALL_CONTROL_ROWS:
        return attempts.join(F.broadcast(jobs), "id_carga", "left")
    salted_attempts = attempts.withColumn(
        "salt", F.pmod(F.hash("id_log"), F.lit(_SALTS))
    )
    replicated_jobs = jobs.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1)))
    )
    return salted_attempts.join(replicated_jobs, ["id_carga", "salt"], "left")


def start_load_status(
    log: DataFrame, warehouse: Warehouse, every: TriggerInterval = None
) -> list[StreamingQuery]:
    """Update the warehouse's `StatusBoard` from a stream of attempts."""
    board = StatusBoard(warehouse)
    return [start_foreach_batch(log, board.ensure(), board.apply, every)]


@dataclass(frozen=True)
class StatusBoard:
    """Tracks each load's latest attempt, last success and failure count since that success.

    A late-arriving success can fall between failures that were already counted, so a counter is
    not enough. Failures are stored as table rows to avoid an unbounded list per load.
    """

    warehouse: Warehouse
    compact_every: int = COMPACTION_INTERVAL

    def ensure(self) -> Table:
        """Create the status and failure tables if they do not exist, and return the status table."""
        self._failures.ensure(TableSpec(_FAILURE_COLUMNS))
        return self._status.ensure().table

    def read(self) -> DataFrame:
        """Return one status row per load seen so far."""
        return self._status.read().select(
            "id_carga",
            F.col("latest.id_log").alias("last_id_log"),
            F.col("latest.estado").alias("last_estado"),
            F.col("success.fecha_inicio").alias("last_success_at"),
            F.col("success.filas_escritas").alias("last_rows"),
            "failures_since",
        )

    def apply(self, attempts: DataFrame, batch_id: int) -> None:
        """Upsert the status of each load in `attempts`. Replaying a batch is idempotent."""
        self._failures.append(attempts.where(failed()))
        affected_loads = checkpointed(self._with_stored_extremes(attempts))
        failure_counts = (
            self._failures_since(affected_loads).groupBy("id_carga").count()
        )
        status = affected_loads.join(failure_counts, "id_carga", "left")
        self._status.upsert(
            status.withColumn("failures_since", F.zeroifnull("count")), batch_id
        )
        if self._status.compacts_after(batch_id):
            # A load's last success only moves forward, so older failures are safe to prune.
            self._failures.replace(self._failures_since(self._status.read()))

    def _failures_since(self, loads: DataFrame) -> DataFrame:
        """Return the distinct stored failures that follow each load's `success`."""
        after_success = sort_key(*START_ORDER) > sort_key(
            "success.fecha_inicio", "success.id_log"
        )
        failures = self._failures.read()
        recent_failures = lookup(failures, loads, ["id_carga"], "inner").where(
            after_success
        )
        return recent_failures.select(failures.columns).distinct()

    def _with_stored_extremes(self, attempts: DataFrame) -> DataFrame:
        """Return the latest attempt and success per load in `attempts`, including stored status."""
        incoming_df = attempts.withColumn("finality", finality()).select(
            "id_carga",
            start_order_struct("finality", "estado").alias("latest"),
            F.when(succeeded(), start_order_struct("filas_escritas")).alias("success"),
            F.lit(True).alias("touched"),
        )
        return (
            incoming_df.unionByName(self._status.table.read(), allowMissingColumns=True)
            .groupBy("id_carga")
            .agg(
                *(F.max(name).alias(name) for name in ("latest", "success", "touched"))
            )
            .where("touched")
        )

    @property
    def _status(self) -> KeyedSink:
        table = self.warehouse.table("load_status")
        return KeyedSink(table, _STATUS_COLUMNS, ["id_carga"], self.compact_every)

    @property
    def _failures(self) -> Table:
        return self.warehouse.table("load_status_failures")
