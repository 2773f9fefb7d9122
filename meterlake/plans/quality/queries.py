"""Entry points for running the quality audits on a source or a directory of exported tables."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterlake.clock import EXTRACT_TIME
from meterlake.plans.quality import calendars, checks, field_work, keys, profile
from meterlake.sources.files import SourceLike, ParquetSource, open_source, read_table
from meterlake.sources.schemas import BILLING_TABLES


def source_profile(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Compute counts and min/max statistics for every column of the billing tables."""
    return profile.profile_columns(
        {name: read_table(spark, data, name) for name in BILLING_TABLES}
    )


def source_checks(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Check for empty billing tables, missing columns and null keys. Run this before loading."""
    source = open_source(spark, data)
    raw_source = (
        replace(source, schemas={}) if isinstance(source, ParquetSource) else source
    )
    return checks.check_billing_tables(raw_source)


def source_key_audit(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Count the duplicate keys that cause fan-out in the baseline joins."""
    return keys.repeated_keys(open_source(spark, data))


def source_orphan_audit(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Count the null and orphaned foreign keys that cause the baseline joins to drop rows."""
    return keys.audit_foreign_keys(open_source(spark, data))


def approx_hot_products(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Find the products that account for at least 1% of a large table's rows."""
    return keys.find_hot_products(open_source(spark, data))


def calendar_audit(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Report gaps, overlaps and out-of-order billing dates in each cycle's periods."""
    return calendars.audit_calendar(open_source(spark, data))


def history_gaps(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Find the ranges of billing periods for which a subscription has no stored average."""
    return calendars.find_history_gaps(open_source(spark, data))


def review_backlog_daily(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Compute the size of the quality-review backlog for each day."""
    return field_work.compute_daily_backlog(open_source(spark, data))


def approx_visited_products(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Estimate the number of distinct products visited for each activity type."""
    return field_work.estimate_visited_products(read_table(spark, data, "activities"))


def review_audit_sample(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Draw a reproducible sample of review activities, stratified by category and subcategory."""
    return field_work.draw_audit_sample(open_source(spark, data))


def check_recent_failures(
    spark: SparkSession, data: SourceLike, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Check whether any load started in the last hour has failed."""
    return checks.check_recent_failures(
        read_table(spark, data, "load_log"), "load_log", now
    )
