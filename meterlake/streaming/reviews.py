"""Ingestion of the review feed and its stream-stream join with the activity feed."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterlake.codes import QUALITY_REVIEW
from meterlake.streaming.sinks import TriggerInterval, start_append_stream
from meterlake.warehouse.catalog import Warehouse

INGESTED_TABLE = "ingested_reviews"
QUARANTINE_TABLE = "ingested_reviews_quarantine"
MATCH_TABLE = "review_matches"

REQUIRED_COLUMNS = ["orcrsesu", "orcracti", "orcrpeco", "orcrtico", "created_at"]
MAX_REVIEW_DELAY = timedelta(hours=24)

_MICROSECOND = timedelta(microseconds=1)


def start_ingest(
    reviews: DataFrame, warehouse: Warehouse, every: TriggerInterval = None
) -> list[StreamingQuery]:
    """Ingest and deduplicate reviews, however often or late they are redelivered.

    Reviews with a null required column go to `QUARANTINE_TABLE`, with the first such column named
    in `null_column`. Each table has its own query, and each review is in only one query's state.
    """
    first_null = F.coalesce(
        *(F.when(F.isnull(name), name) for name in REQUIRED_COLUMNS)
    )
    valid_df = reviews.where(first_null.isNull()).dropDuplicates()
    invalid_df = reviews.where(first_null.isNotNull()).dropDuplicates()
    quarantine_df = invalid_df.withColumn("null_column", first_null)
    return [
        start_append_stream(valid_df, warehouse.table(INGESTED_TABLE), every),
        start_append_stream(quarantine_df, warehouse.table(QUARANTINE_TABLE), every),
    ]


def read_ingested(warehouse: Warehouse) -> DataFrame:
    """Return all reviews ingested so far; `null_column` is set for quarantined rows."""
    valid_df, quarantine_df = (
        warehouse.table(name).read() for name in (INGESTED_TABLE, QUARANTINE_TABLE)
    )
    return valid_df.unionByName(quarantine_df, allowMissingColumns=True)


def start_matching(
    activities: DataFrame,
    reviews: DataFrame,
    warehouse: Warehouse,
    every: TriggerInterval = None,
) -> list[StreamingQuery]:
    """Join each quality activity to its reviews from the next 24 hours, in any arrival order.

    A stream-stream outer join needs a watermark to emit unmatched rows, which would drop late
    reviews. Instead, each activity is also stored as a placeholder row, which `read_matches`
    filters out once there is a match.
    """
    tasks = activities.where(
        (F.col("activity_id") == QUALITY_REVIEW) & F.isnotnull("registered_at")
    )
    tasks = tasks.select("order_activity_id", "product_id", "registered_at")
    start_us = F.unix_micros("registered_at")
    created_us = F.unix_micros("created_at")
    end_us = start_us + MAX_REVIEW_DELAY // _MICROSECOND
    # Add the week to the join key to spread one activity's reviews across state store partitions.
    bucketed_tasks = tasks.withColumn(
        "week", F.explode(F.sequence(_week_bucket(start_us), _week_bucket(end_us)))
    )
    join_conditions = [
        F.col("orcracti") == F.col("order_activity_id"),
        F.col("orcrsesu") == F.col("product_id"),
        _week_bucket(created_us) == F.col("week"),
        created_us.between(start_us, end_us),
    ]
    joined_df = bucketed_tasks.join(reviews, join_conditions)
    matched_df = joined_df.select(*tasks.columns, "orcrpeco", "orcrtico", "created_at")
    output_df = matched_df.unionByName(tasks, allowMissingColumns=True)
    return [start_append_stream(output_df, warehouse.table(MATCH_TABLE), every)]


def read_matches(warehouse: Warehouse) -> DataFrame:
    """Return one row per activity-review match, plus a null-padded row per unmatched activity."""
    stored_df = warehouse.table(MATCH_TABLE).read()
    matched_df = stored_df.where(F.isnotnull("created_at"))
    matched_ids = matched_df.select("order_activity_id").distinct()
    placeholder_df = stored_df.where(F.isnull("created_at"))
    unmatched_df = placeholder_df.join(matched_ids, "order_activity_id", "left_anti")
    return matched_df.unionByName(unmatched_df)


def _week_bucket(microseconds: Column) -> Column:
    return F.floor(microseconds / (timedelta(weeks=1) // _MICROSECOND))
