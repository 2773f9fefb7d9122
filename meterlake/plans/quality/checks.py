"""Data quality checks that return result rows instead of raising on failure.

Each result has the columns `check_name`, `table_name`, `observed` and `passed`.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.operators.bags import union_all
from meterlake.plans.operations.attempts import failed
from meterlake.sources import Source
from meterlake.sources.schemas import BILLING_TABLES, PRIMARY_KEYS, column_types

FAILURE_LOOKBACK = timedelta(hours=1)


def check_table(
    df: DataFrame,
    table_name: str,
    required_columns: Sequence[str],
    key_column: str | None,
) -> DataFrame:
    """Check in one scan that the table is non-empty, has its required columns and no null keys.

    Required columns are matched case-sensitively. If the key column itself is missing, every row
    counts as having a null key.
    """
    missing_column_count = F.lit(len(set(required_columns) - set(df.columns)))
    checks = [
        _build_check("not_empty", table_name, F.count("*"), expect_some=True),
        _build_check("required_columns", table_name, missing_column_count),
    ]
    if key_column is not None:
        has_key_column = key_column.lower() in map(str.lower, df.columns)
        null_key_count = (
            F.count_if(F.isnull(key_column)) if has_key_column else F.count("*")
        )
        checks.append(_build_check("key_not_null", table_name, null_key_count))
    return _evaluate_checks(df, checks)


def check_billing_tables(source: Source) -> DataFrame:
    """Run `check_table` on each billing table, since a broken extract would empty the baselines."""
    return union_all(
        check_table(
            source.table(name), name, list(column_types(name)), PRIMARY_KEYS.get(name)
        )
        for name in BILLING_TABLES
    )


def check_recent_failures(
    log_df: DataFrame,
    table_name: str,
    now: datetime,
    lookback: timedelta = FAILURE_LOOKBACK,
) -> DataFrame:
    """Check that no attempt started at or after `now - lookback` has failed, across all jobs."""
    failed_df = log_df.where(failed() & (F.col("fecha_inicio") >= now - lookback))
    return _evaluate_checks(
        failed_df, [_build_check("recent_failures", table_name, F.count("*"))]
    )


def _build_check(
    name: str, table_name: str, observed: Column, expect_some: bool = False
) -> Column:
    return F.struct(
        F.lit(name).alias("check_name"),
        F.lit(table_name).alias("table_name"),
        observed.cast("bigint").alias("observed"),
        (observed > 0 if expect_some else observed == 0).alias("passed"),
    )


def _evaluate_checks(df: DataFrame, checks: Sequence[Column]) -> DataFrame:
    return df.agg(F.array(*checks).alias("checks")).select(F.inline("checks"))
