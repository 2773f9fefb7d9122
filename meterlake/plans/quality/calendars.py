"""Detect gaps and out-of-order periods in the billing calendar, and gaps in consumption history."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.dates import utc_date
from meterlake.operators.ordered import (
    max_preceding,
    with_row_number,
    with_running_aggregates,
)
from meterlake.operators.skew import repartition_unless_skewed
from meterlake.plans.baselines.individual import HISTORY_KEY, SERIES
from meterlake.plans.baselines.periods import billing_calendar
from meterlake.sources import Source


def audit_calendar(source: Source) -> DataFrame:
    """Compare each period with the preceding period of its cycle, ordered by period id.

    `out_of_order` is true if `ranked_period`, the period the individual baseline would use,
    differs from the preceding period. `gap_days` is 0 for contiguous periods, positive for
    unmetered days between them and negative for an overlap.
    """
    period_dates_df = source.table("consumption_periods").select(
        F.col("pecscons").alias("pefapecs"),
        utc_date("pecsfeci").alias("starts"),
        utc_date("pecsfecf").alias("ends"),
    )
    with_preceding_df = with_running_aggregates(
        billing_calendar(source.table("billing_periods")).join(
            period_dates_df, "pefapecs", "left"
        ),
        ["pefacicl"],
        ["pefapecs"],
        preceding=max_preceding(F.struct("pefapecs", "ends")),
        ranked=max_preceding(F.col("billing_rank")),
    )
    preceding_period = F.col("preceding.pefapecs")
    ranked_period = F.col("ranked.pefapecs")
    return with_preceding_df.select(
        "pefacicl",
        "pefapecs",
        preceding_period.alias("preceding_period"),
        ranked_period.alias("ranked_period"),
        (~preceding_period.eqNullSafe(ranked_period)).alias("out_of_order"),
        (F.datediff("starts", "preceding.ends") - 1).alias("gap_days"),
    )


def find_history_gaps(source: Source) -> DataFrame:
    """Find ranges of periods with no average in each series, excluding leading and trailing gaps.

    Gaps are detected from jumps in a series' calendar positions, which avoids expanding each
    series to all its periods. A window partition has at most one row per period of the cycle.
    """
    periods_df = (
        source.table("billing_periods")
        .select("pefacicl", "pefapecs")
        .dropna()
        .distinct()
    )
    calendar_df = with_row_number(
        periods_df, ["pefacicl"], ["pefapecs"], "position"
    ).select(F.col("pefacicl").alias("sesucicl"), "pefapecs", "position")
    cycles_df = source.table("subscriptions").select(
        F.col("sesunuse").alias("hcppsesu"), "sesucicl"
    )
    history_df = source.table("consumption_history").dropna(
        subset=[*HISTORY_KEY, "hcppcopr"]
    )
    positions_df = (
        repartition_unless_skewed(history_df.select(HISTORY_KEY), ["hcppsesu"])
        .distinct()
        .join(cycles_df, "hcppsesu")
        .join(
            calendar_df.toDF("sesucicl", "hcpppeco", "position"),
            ["sesucicl", "hcpppeco"],
        )
    )
    prev_position = F.lag("position").over(
        Window.partitionBy(SERIES).orderBy("position")
    )
    gaps_df = positions_df.withColumns(
        {"first": prev_position + 1, "last": F.col("position") - 1}
    )
    gap_length = (F.col("last") - F.col("first") + 1).cast("int")
    return (
        gaps_df.where(gap_length > 0)
        .join(
            calendar_df.toDF("sesucicl", "first_missing", "first"),
            ["sesucicl", "first"],
        )
        .join(
            calendar_df.toDF("sesucicl", "last_missing", "last"), ["sesucicl", "last"]
        )
        .select(
            *SERIES,
            "first_missing",
            "last_missing",
            gap_length.alias("missing_periods")
        )
    )
