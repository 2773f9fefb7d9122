"""Run reports: recent attempts, load outcomes, run summaries and pending loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.operators.keyed import lookup
from meterlake.plans.operations.attempts import (
    START_ORDER,
    failed,
    start_order_struct,
    succeeded,
)
from meterlake.plans.operations.control import get_enabled_loads, with_run_position
from meterlake.session import checkpointed

RECENT_ATTEMPTS = 10


def get_latest_attempts(log: DataFrame, limit: int = RECENT_ATTEMPTS) -> DataFrame:
    """Return the `limit` most recently started attempts, latest first and numbered from 1."""
    detail_columns = [
        "tabla_destino",
        "query_key",
        "estado",
        "duracion_segundos",
        "filas_escritas",
    ]
    latest_attempts = log.orderBy(START_ORDER, ascending=False).limit(limit)
    sorted_attempts = F.sort_array(
        F.collect_list(start_order_struct(*detail_columns)), asc=False
    )
    return latest_attempts.select(
        F.posexplode(sorted_attempts).alias("index", "attempt")
    ).select(
        (F.col("index") + 1).alias("list_position"),
        *(f"attempt.{name}" for name in ["id_log", *detail_columns, "fecha_inicio"]),
    )


def get_load_outcomes(log: DataFrame) -> DataFrame:
    """Return one row per run and load with its final outcome.

    If a restart retries a load, `estado` and `filas_escritas` come from the attempt with the
    highest `id_log`. The attempt count and timestamps are aggregated over all attempts.
    """
    final_attempt = F.max(F.struct("id_log", "estado", "filas_escritas"))
    return (
        log.where(F.isnotnull("run_id"))
        .groupBy("run_id", "id_carga")
        .agg(
            final_attempt.alias("counted"),
            F.count("*").alias("attempts"),
            F.min("fecha_inicio").alias("started_at"),
            F.max("fecha_fin").alias("ended_at"),
        )
        .select("*", "counted.*")
        .drop("counted")
    )


def summarize_runs(log: DataFrame) -> DataFrame:
    """Return each run's load counts by outcome, rows written, and start and end times.

    A run passes if all its loads succeeded.
    """
    total = F.count("*")
    successes = F.count_if(succeeded())
    failures = F.count_if(failed())
    return (
        get_load_outcomes(log)
        .groupBy("run_id")
        .agg(
            F.sum("attempts").alias("attempts"),
            total.alias("total"),
            successes.alias("exitosas"),
            failures.alias("fallidas"),
            (total - successes - failures).alias("unfinished"),
            F.zeroifnull(F.sum(F.when(succeeded(), F.col("filas_escritas")))).alias(
                "rows_written"
            ),
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            (successes == total).alias("passed"),
        )
    )


def get_pending_loads(control: DataFrame, log: DataFrame) -> DataFrame:
    """Return enabled loads with no final success in their job's latest run, with run positions."""
    job_loads = control.where(F.isnotnull("job_name"))
    # Pre-aggregate to one row per load so that loads with many attempts do not skew the join.
    latest_runs = (
        log.where(F.isnotnull("run_id"))
        .groupBy("id_carga")
        .agg(F.max(start_order_struct("run_id")).alias("latest"))
        .join(job_loads, "id_carga")
        .groupBy("job_name")
        .agg(F.max("latest")["run_id"].alias("run_id"))
    )
    expected_loads = lookup(get_enabled_loads(job_loads), latest_runs, ["job_name"])
    reason = (
        F.when(F.isnull("id_log"), "not_started")
        .when(failed(), "failed")
        .when(succeeded(), None)
        .otherwise("unfinished")
    )
    pending_loads = (
        expected_loads.join(get_load_outcomes(log), ["run_id", "id_carga"], "left")
        .withColumn("reason", reason)
        .select("id_carga", "job_name", "run_id", "id_log", "reason", "orden_ejecucion")
        .where(F.isnotnull("reason"))
    )
    return with_run_position(checkpointed(pending_loads)).drop("orden_ejecucion")
