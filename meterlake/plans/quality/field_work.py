"""Reports on quality-review field work: backlog, product coverage and audit sampling."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.codes import QUALITY_REVIEW
from meterlake.functions.dates import utc_date
from meterlake.operators.ordered import (
    max_preceding,
    sum_preceding,
    with_running_aggregates,
)
from meterlake.operators.sampling import stratified_sample
from meterlake.sources import Source

SAMPLE_SIZE = 20
SAMPLE_SEED = 42

# A HyperLogLog sketch with 2^14 registers has a standard error of about 0.8%.
HLL_LG_CONFIG_K = 14


def compute_daily_backlog(source: Source) -> DataFrame:
    """Count the review orders opened, closed and still open at the end of each calendar day.

    Days without events are included. An order whose close date precedes its open date is treated
    as closed on the day it was opened.
    """
    review_activities_df = source.table("activities").where(
        F.col("activity_id") == QUALITY_REVIEW
    )
    orders_df = (
        source.table("work_orders")
        .where(F.isnotnull("created_at"))
        .join(review_activities_df.select("order_id").distinct(), "order_id")
    )
    open_date = utc_date("created_at")
    close_date = F.when(
        F.isnotnull("closed_at"), F.greatest(utc_date("closed_at"), open_date)
    )
    events_df = orders_df.select(
        F.inline(
            F.array(_backlog_event(open_date, True), _backlog_event(close_date, False))
        )
    ).dropna()
    daily_counts_df = events_df.groupBy("day").agg(
        F.count_if("opens").alias("opened"), F.count_if(~F.col("opens")).alias("closed")
    )
    running_totals_df = with_running_aggregates(
        daily_counts_df,
        [],
        ["day"],
        carried=sum_preceding(F.col("opened") - F.col("closed")),
        day_before=max_preceding(F.col("day")),
    )
    # Fill date gaps by expanding each row to include the days since the previous event date.
    date_range = F.sequence(F.coalesce(F.col("day_before") + 1, "day"), "day")
    has_events = F.col("calendar_day") == F.col("day")
    opened, closed = (
        F.when(has_events, F.col(name)).otherwise(0) for name in ("opened", "closed")
    )
    return running_totals_df.withColumn("calendar_day", F.explode(date_range)).select(
        "calendar_day",
        opened.alias("opened"),
        closed.alias("closed"),
        (F.zeroifnull("carried") + opened - closed).alias("backlog"),
    )


def estimate_visited_products(activities_df: DataFrame) -> DataFrame:
    """Estimate the monthly and all-time distinct product counts for each activity type.

    All-time rows have a null `month_start`. They merge the monthly HyperLogLog sketches, so the
    activities are read only once.
    """
    sketch = F.hll_sketch_agg("product_id", HLL_LG_CONFIG_K)
    monthly_df = (
        activities_df.dropna(subset=["activity_id", "product_id", "registered_at"])
        .groupBy(
            "activity_id",
            F.trunc(utc_date("registered_at"), "month").alias("month_start"),
        )
        .agg(F.count("*").alias("rows"), sketch.alias("sketch"))
    )
    grouping_sets = [["activity_id", "month_start"], ["activity_id"]]
    return monthly_df.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.sum("rows").alias("activity_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("product_estimate"),
    )


def draw_audit_sample(
    source: Source, size: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Draw a random sample of review activities, stratified by category and subcategory.

    Every stratum is represented, regardless of its size.
    """
    strata_columns = ["sesucate", "sesusuca"]
    population_df = (
        source.table("activities")
        .where(F.col("activity_id") == QUALITY_REVIEW)
        .join(source.table("subscriptions"), F.col("product_id") == F.col("sesunuse"))
    )
    sample_df = stratified_sample(
        population_df, strata_columns, "order_activity_id", size, seed
    )
    return sample_df.select(
        *strata_columns, "draw", "order_activity_id", "product_id", "stratum_size"
    )


def _backlog_event(event_date: Column, is_open_event: bool) -> Column:
    return F.struct(event_date.alias("day"), F.lit(is_open_event).alias("opens"))
