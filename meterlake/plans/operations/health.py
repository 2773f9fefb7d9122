"""Load health reports: freshness, row counts, durations and snapshot retention."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.numbers import is_finite
from meterlake.operators.keyed import last_per_key
from meterlake.operators.ordered import (
    max_preceding,
    with_row_number,
    with_running_aggregates,
)
from meterlake.plans.operations.attempts import (
    START_ORDER,
    failed,
    start_order_struct,
    succeeded,
)
from meterlake.plans.operations.control import get_enabled_loads
from meterlake.session import checkpointed

FRESHNESS_THRESHOLD = timedelta(hours=24)
VOLUME_JUMP_FACTOR = 2
MIN_RETAINED_SNAPSHOTS = 3
RETENTION_PERIOD = timedelta(days=14)

# Accuracy for `percentile_approx`: the relative rank error is at most 1 / DURATION_ACCURACY.
DURATION_ACCURACY = 2_000


def freshness(
    control: DataFrame,
    log: DataFrame,
    now: datetime,
    max_age: timedelta = FRESHNESS_THRESHOLD,
) -> DataFrame:
    """Return each enabled load's success rate and freshness: 'fresh', 'stale' or 'never'."""
    count_columns = ["attempts", "successes", "failures"]
    load_stats = log.groupBy("id_carga").agg(
        F.count("*").alias("attempts"),
        F.count_if(succeeded()).alias("successes"),
        F.count_if(failed()).alias("failures"),
        F.max(F.when(succeeded(), F.col("fecha_fin"))).alias("last_success_at"),
    )
    last_success_at = F.col("last_success_at")
    is_stale = last_success_at < now - max_age
    status = (
        F.when(last_success_at.isNull(), "never")
        .when(is_stale, "stale")
        .otherwise("fresh")
    )
    return (
        get_enabled_loads(control)
        .join(load_stats, "id_carga", "left")
        .fillna(0, count_columns)
        .select(
            "id_carga",
            "job_name",
            "tabla_destino",
            *count_columns,
            F.try_divide("successes", F.col("successes") + F.col("failures")).alias(
                "success_rate"
            ),
            last_success_at,
            status.alias("freshness"),
        )
    )


def find_volume_anomalies(
    log: DataFrame, jump_factor: int = VOLUME_JUMP_FACTOR
) -> DataFrame:
    """Return successful attempts with anomalous row counts.

    Flags missing or mismatched read/write counts, empty writes, and volumes that rose or fell by
    more than a factor of `jump_factor` since the load's previous success.
    """
    successes = log.where(succeeded()).select(
        *START_ORDER, "id_carga", "filas_leidas", "filas_escritas"
    )
    successes_with_previous = with_running_aggregates(
        successes,
        ["id_carga"],
        START_ORDER,
        previous=max_preceding(start_order_struct("filas_escritas")),
    )
    # Cast to decimal so the multiplications below are exact and cannot overflow.
    rows_written = F.col("filas_escritas").cast("decimal(20,0)")
    previous_rows = F.col("previous.filas_escritas").cast("decimal(20,0)")
    is_volume_jump = (rows_written > jump_factor * previous_rows) | (
        rows_written * jump_factor < previous_rows
    )
    flagged = successes_with_previous.select(
        "id_log",
        "id_carga",
        "filas_leidas",
        "filas_escritas",
        F.col("previous.filas_escritas").alias("previous_rows"),
        F.coalesce(F.col("filas_leidas") != rows_written, F.lit(True)).alias(
            "count_mismatch"
        ),
        rows_written.eqNullSafe(0).alias("emptied"),
        F.coalesce(is_volume_jump, F.lit(False)).alias("volume_jump"),
    )
    return flagged.where("count_mismatch OR emptied OR volume_jump")


def estimate_duration_quantiles(control: DataFrame, log: DataFrame) -> DataFrame:
    """Estimate p50, p95 and p99 durations of each job's successful loads, for scheduling."""
    seconds = F.col("duracion_segundos")
    valid_attempts = log.where(succeeded() & is_finite(seconds) & (seconds >= 0))
    quantiles = F.percentile_approx(seconds, [0.5, 0.95, 0.99], DURATION_ACCURACY)
    return (
        valid_attempts.join(control.select("id_carga", "job_name").dropna(), "id_carga")
        .groupBy("job_name")
        .agg(
            F.count("*").alias("attempts"),
            *(quantiles[i].alias(name) for i, name in enumerate(["p50", "p95", "p99"])),
            F.max(seconds).alias("max_seconds"),
        )
    )


def build_retention_plan(
    log: DataFrame,
    now: datetime,
    min_snapshots: int = MIN_RETAINED_SNAPSHOTS,
    retention_period: timedelta = RETENTION_PERIOD,
) -> DataFrame:
    """Return each logged snapshot with an `expired` flag.

    A snapshot expires when it is older than `retention_period` and is not among its load's latest
    `min_snapshots`. This is only a report; no snapshot files are read or deleted.
    """
    writes = log.where(succeeded() & F.isnotnull("parquet_path")).select(
        "parquet_path", "id_carga", *START_ORDER, "filas_leidas"
    )
    snapshots = last_per_key(writes, ["parquet_path"], START_ORDER)
    latest_first = [F.desc(name) for name in START_ORDER]
    is_expired = (F.col("recency") > min_snapshots) & (
        F.col("fecha_inicio") < now - retention_period
    )
    return with_row_number(
        checkpointed(snapshots), ["id_carga"], latest_first, "recency"
    ).select(
        "parquet_path",
        "id_carga",
        F.col("fecha_inicio").alias("written_at"),
        F.col("filas_leidas").alias("row_count"),
        "recency",
        is_expired.alias("expired"),
    )
