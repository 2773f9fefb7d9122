"""Incident reports: outages, recurring errors and overlapping load attempts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.dates import seconds_between
from meterlake.functions.text import error_signature
from meterlake.operators.ordered import sum_preceding, with_running_aggregates
from meterlake.plans.operations.attempts import (
    START_ORDER,
    failed,
    start_order_struct,
    succeeded,
)


def find_failure_streaks(log: DataFrame) -> DataFrame:
    """Return each load's streaks of consecutive failures and the time to recovery.

    Attempts that neither succeeded nor failed are ignored and do not end a streak.
    """
    completed_attempts = log.where(succeeded() | failed()).select(
        "id_carga", *START_ORDER, succeeded().alias("is_success")
    )
    is_success = F.col("is_success")
    # Gaps and islands: a streak and the success that ends it share a count of earlier successes.
    running_counts = with_running_aggregates(
        completed_attempts,
        ["id_carga"],
        START_ORDER,
        earlier=sum_preceding(is_success.cast("int")),
    )
    first_failure = F.min(F.when(~is_success, start_order_struct()))
    recovered_at = F.max(F.when(is_success, F.col("fecha_inicio")))
    streaks = running_counts.groupBy("id_carga", F.zeroifnull("earlier")).agg(
        first_failure["id_log"].alias("first_id_log"),
        first_failure["fecha_inicio"].alias("started_at"),
        F.count_if(~is_success).alias("failures"),
        recovered_at.alias("recovered_at"),
    )
    return streaks.where(F.col("failures") > 0).select(
        "first_id_log",
        "id_carga",
        "started_at",
        "failures",
        "recovered_at",
        seconds_between("started_at", "recovered_at").alias("outage_seconds"),
    )


def find_overlapping_attempts(log: DataFrame) -> DataFrame:
    """Return attempts that overlap others on the same table name, with their overlap counts.

    Uses a sweep line to avoid a self-join. An attempt overlaps every attempt that starts before it
    ends, excluding itself and those that ended by its start. Both numbers are running counts over
    the start and end events.
    """
    intervals = log.where(
        F.isnotnull("tabla_destino") & (F.col("fecha_fin") > F.col("fecha_inicio"))
    )
    attempt_columns = ["id_log", "tabla_destino", "fecha_inicio", "fecha_fin"]
    boundary_events = F.array(
        _boundary_event("fecha_inicio", is_start=1),
        _boundary_event("fecha_fin", is_start=0),
    )
    is_start = F.col("is_start")
    # Ends sort before starts at the same timestamp, so back-to-back attempts do not overlap.
    running_counts = with_running_aggregates(
        intervals.select(*attempt_columns, F.inline(boundary_events)),
        ["tabla_destino"],
        ["instant", "is_start", "id_log"],
        starts=sum_preceding(is_start),
        ends=sum_preceding(1 - is_start),
    )
    contribution = F.when(is_start == 1, -F.zeroifnull("ends")).otherwise(
        F.col("starts") - 1
    )
    overlap_counts = running_counts.groupBy(attempt_columns).agg(
        F.sum(contribution).alias("overlap_count")
    )
    return overlap_counts.where(F.col("overlap_count") > 0)


def group_errors_by_signature(log: DataFrame) -> DataFrame:
    """Group failed attempts by the last line of their traceback, with numbers masked."""
    return (
        log.where(failed())
        .groupBy(error_signature(F.col("mensaje_error")).alias("signature"))
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct("id_carga").alias("load_count"),
            F.min("fecha_inicio").alias("first_seen"),
            F.max("fecha_inicio").alias("last_seen"),
            F.max("id_log").alias("example_id_log"),
        )
    )


def _boundary_event(timestamp_column: str, is_start: int) -> Column:
    return F.struct(
        F.col(timestamp_column).alias("instant"), F.lit(is_start).alias("is_start")
    )
