"""Post-load validation of a job's target tables and the load log."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterlake.jobs.definition import Job
from meterlake.operators.bags import union_all
from meterlake.plans.operations.runs import RECENT_ATTEMPTS, get_latest_attempts
from meterlake.plans.quality.checks import check_recent_failures, check_table
from meterlake.warehouse.catalog import LOG_TABLE, Warehouse

PREVIEW_ROWS = 5

_LOOKBACK_PERIOD = timedelta(days=7)


class ValidationError(RuntimeError):
    """Raised when at least one validation check fails."""


@dataclass(frozen=True)
class ValidationReport:
    """Check results, with sample rows from each target and the log for manual review."""

    checks: DataFrame
    previews: Mapping[str, list[Row]]
    recent_attempts: list[Row]

    def raise_if_failed(self) -> None:
        """Raise a `ValidationError` listing all failed checks, if there are any."""
        failures = self.checks.where(~F.col("passed")).collect()
        if failures:
            errors = (
                f"{name} of {table} saw {observed}"
                for name, table, observed, _ in failures
            )
            raise ValidationError("; ".join(sorted(errors)))


def validate(
    warehouse: Warehouse, job: Job, now: datetime, log_df: DataFrame | None = None
) -> ValidationReport:
    """Check for empty targets, missing columns, null keys and recent load failures.

    All checks run even if some fail. If given, `log_df` is used instead of the warehouse's log.
    """
    attempts_df = _get_recent_attempts(warehouse, now) if log_df is None else log_df
    checks = [check_recent_failures(attempts_df, LOG_TABLE, now)]
    previews = {}
    for load in job.loads:
        target_df = warehouse.table(load.table).read()
        required_cols = StructType.fromDDL(load.target_spec.columns).names
        checks.append(
            check_table(target_df, load.table, required_cols, load.key_column)
        )
        previews[load.table] = target_df.take(PREVIEW_ROWS)
    return ValidationReport(
        union_all(checks), previews, get_latest_attempts(attempts_df).collect()
    )


def _get_recent_attempts(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Return attempts within the lookback period, or the full log if there are too few."""
    attempts_df = warehouse.log.attempts(since=now - _LOOKBACK_PERIOD)
    return (
        attempts_df
        if attempts_df.count() >= RECENT_ATTEMPTS
        else warehouse.log.attempts()
    )
