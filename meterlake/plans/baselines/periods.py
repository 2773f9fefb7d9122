"""Month attribution for metering periods and previous billing period lookup."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.functions.dates import attributed_month, belongs_to_end_month, utc_date
from meterlake.operators.as_of import with_as_of_max
from meterlake.operators.keyed import nulls_highest

# Maximum billing calendar size, in rows, for the broadcast range join.
SMALL_CALENDAR_ROWS = 20_000

# The range join compares each reading with every range in its cycle, so the sort-based lookup is
# faster for cycles with more rows than this.
SHORT_CYCLE_ROWS = 1_000


def period_months(consumption_periods: DataFrame) -> DataFrame:
    """Add `month` (first day of the attributed month) and `taken_from` ('start' or 'end')."""
    start = utc_date("pecsfeci")
    end = utc_date("pecsfecf")
    in_end_month = belongs_to_end_month(start, end)
    return consumption_periods.select(
        "*",
        attributed_month(start, end).alias("month"),
        F.when(in_end_month, "end").when(~in_end_month, "start").alias("taken_from"),
    )


def with_month(
    readings: DataFrame, consumption_periods: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join readings to `period_months` on their metering period, `orcrpeco`."""
    months = period_months(consumption_periods)
    return readings.join(months, F.col("orcrpeco") == F.col("pecscons"), how)


def billing_rank() -> Column:
    """Return a sort key that orders by billing date (nulls highest), then period `pefapecs`."""
    is_undated, billed_at = nulls_highest("pefafimo")
    return F.struct(is_undated.alias("undated"), billed_at, "pefapecs")


def billing_calendar(billing_periods: DataFrame) -> DataFrame:
    """Return the highest `billing_rank` for each cycle `pefacicl` and period `pefapecs`."""
    return (
        billing_periods.dropna(subset=["pefacicl", "pefapecs"])
        .groupBy("pefacicl", "pefapecs")
        .agg(F.max(billing_rank()).alias("billing_rank"))
    )


def with_previous_period(
    readings: DataFrame,
    billing_periods: DataFrame,
    max_broadcast_rows: int = SMALL_CALENDAR_ROWS,
) -> DataFrame:
    """Add `previous_period` for each reading's cycle `sesucicl` and period `orcrpeco`.

    The previous period is the most recently billed one among the cycle's lower period ids, or null
    if there is none. It is not always the next lower id. Unbilled periods rank as most recent, and
    ties go to the higher id.

    Small calendars use a broadcast range join, which neither shuffles nor duplicates the readings.
    Larger calendars use a sort-based as-of join.
    """
    cycle_counts = billing_periods.groupBy("pefacicl").count()
    total_rows, max_cycle_rows = (
        size or 0 for size in cycle_counts.agg(F.sum("count"), F.max("count")).first()
    )
    use_broadcast = (
        total_rows <= max_broadcast_rows and max_cycle_rows <= SHORT_CYCLE_ROWS
    )
    join_strategy = (
        _previous_period_by_range_join if use_broadcast else _previous_period_by_sort
    )
    return join_strategy(readings, billing_calendar(billing_periods))


def _previous_period_by_range_join(
    readings: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Add `previous_period` using a broadcast range join.

    Within a cycle, all ids in the range (period, next period] share the same previous period.
    """
    cycle_window = Window.partitionBy("pefacicl").orderBy("pefapecs")
    period_ranges = calendar.select(
        "pefacicl",
        F.col("pefapecs").alias("span_after"),
        F.lead("pefapecs").over(cycle_window).alias("span_through"),
        F.max("billing_rank").over(cycle_window)["pefapecs"].alias("previous_period"),
    )
    period = F.col("orcrpeco")
    join_condition = [
        F.col("sesucicl") == F.col("pefacicl"),
        period > F.col("span_after"),
        F.isnull("span_through") | (period <= F.col("span_through")),
    ]
    joined = readings.join(F.broadcast(period_ranges), join_condition, "left")
    return joined.select(*readings.columns, "previous_period")


def _previous_period_by_sort(readings: DataFrame, calendar: DataFrame) -> DataFrame:
    periods = calendar.withColumnsRenamed(
        {"pefacicl": "sesucicl", "pefapecs": "orcrpeco"}
    )
    rank = F.col("billing_rank")
    ranked = with_as_of_max(readings, periods, ["sesucicl"], "orcrpeco", rank)
    previous_period = F.col("highest_so_far.pefapecs")
    return ranked.select(*readings.columns, previous_period.alias("previous_period"))
