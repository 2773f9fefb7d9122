"""Entry points for running the operations reports on a source or a directory of exported tables."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterlake.clock import EXTRACT_TIME
from meterlake.codes import FULL_OVERWRITE
from meterlake.plans.operations import control, dependencies, health, incidents, runs
from meterlake.sources.files import SourceLike, read_table


def active_loads(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Return the run plan for every job."""
    return control.build_run_plans(_read_control(spark, data))


def control_listing(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Return all control table rows in run order."""
    return control.list_loads(_read_control(spark, data))


def control_audit(
    spark: SparkSession,
    data: SourceLike,
    load_types: Collection[str] = (FULL_OVERWRITE,),
) -> DataFrame:
    """Return enabled loads that cannot run, share a target or have a missing or disabled parent."""
    return control.validate_control(_read_control(spark, data), load_types)


def recent_attempts(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Return the ten latest attempts across all jobs."""
    return runs.get_latest_attempts(_read_log(spark, data))


def latest_attempt_id(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Return the final attempt's id and the attempt count for each run and load."""
    return runs.get_load_outcomes(_read_log(spark, data)).select(
        "run_id", "id_carga", "id_log", "attempts"
    )


def run_summary(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Rebuild each run's summary from the load log."""
    return runs.summarize_runs(_read_log(spark, data))


def resume_plan(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Return the loads still pending in each job's latest run."""
    return runs.get_pending_loads(_read_control(spark, data), _read_log(spark, data))


def load_freshness(
    spark: SparkSession, data: SourceLike, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return each enabled load's success rate and whether it succeeded in the last 24 hours."""
    return health.freshness(_read_control(spark, data), _read_log(spark, data), now)


def load_volume_checks(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Return successful attempts with anomalous row counts."""
    return health.find_volume_anomalies(_read_log(spark, data))


def approx_load_durations(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Return approximate p50, p95 and p99 load durations for each job."""
    return health.estimate_duration_quantiles(
        _read_control(spark, data), _read_log(spark, data)
    )


def snapshot_retention(
    spark: SparkSession, data: SourceLike, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """List run snapshots and flag those eligible for deletion."""
    return health.build_retention_plan(_read_log(spark, data), now)


def failure_streaks(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Return each load's failure streaks and the time to recovery."""
    return incidents.find_failure_streaks(_read_log(spark, data))


def overlapping_attempts(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Return attempts that ran concurrently on the same table name."""
    return incidents.find_overlapping_attempts(_read_log(spark, data))


def error_signatures(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Count failures and affected loads for each error signature."""
    return incidents.group_errors_by_signature(_read_log(spark, data))


def load_dependency_levels(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Return each load's dependency level, flagging cycles and missing parents."""
    return dependencies.compute_dependency_levels(_read_control(spark, data))


def failure_impact(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Return the loads downstream of a failed load."""
    return dependencies.find_blocked_loads(
        _read_control(spark, data), _read_log(spark, data)
    )


def _read_control(spark: SparkSession, data: SourceLike) -> DataFrame:
    return read_table(spark, data, "load_control")


def _read_log(spark: SparkSession, data: SourceLike) -> DataFrame:
    return read_table(spark, data, "load_log")
