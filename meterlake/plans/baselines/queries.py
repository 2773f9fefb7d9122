"""Entry points for running the baseline queries on a source or a directory of exported tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterlake.functions.dates import subtract_months
from meterlake.operators.repeats import replicate_rows
from meterlake.plans.baselines import (
    cohort,
    individual,
    peer,
    peer_groups,
    periods,
    worksheet,
)
from meterlake.plans.baselines.cohort import READING_KEY, UNDER_REVIEW, ReviewScope
from meterlake.sources import Source
from meterlake.sources.files import SourceLike, open_source, read_table


def review_order_filter(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Return the quality-review activities of assigned orders."""
    return cohort.review_activities(open_source(spark, data))


def review_cohort(
    spark: SparkSession, data: SourceLike, scope: ReviewScope = UNDER_REVIEW
) -> DataFrame:
    """Return the readings under quality review with their subscriptions."""
    readings = cohort.counted_cohort(open_source(spark, data), scope)
    subscription_columns = ["sesunuse", "sesuserv", "sesucate", "sesusuca", "sesucicl"]
    return replicate_rows(readings, [*subscription_columns, "orcrpeco", "orcrtico"])


def period_lookup(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Return the readings under review with the start and end of their metering periods."""
    readings, source = _cohort_and_source(spark, data)
    readings_with_month = periods.with_month(
        readings, source.table("consumption_periods")
    )
    return replicate_rows(readings_with_month, [*READING_KEY, "pecsfeci", "pecsfecf"])


def location_lookup(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Return the readings under review with the address and location of their meters."""
    readings = peer.with_location(*_cohort_and_source(spark, data))
    return replicate_rows(readings, [*READING_KEY, "address_id", "geograp_location_id"])


def period_month_attribution(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Return each metering period's year and month, and whether they come from its start or end."""
    months = periods.period_months(read_table(spark, data, "consumption_periods"))
    return months.select(
        "pecscons",
        F.year("month").alias("anno"),
        F.month("month").alias("mes"),
        "taken_from",
    )


def reference_month_shift(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Return the readings under review with their attributed month and latest settled month."""
    readings_with_month = peer.with_peer_month(*_cohort_and_source(spark, data))
    settled_month = subtract_months("month", peer.SETTLEMENT_MONTHS)
    shifted = readings_with_month.withColumns(
        {"anno_r": F.year(settled_month), "mes_r": F.month(settled_month)}
    )
    return replicate_rows(shifted, [*READING_KEY, "anno", "mes", "anno_r", "mes_r"])


def previous_period_lookup(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Return the previous billing period for every subscription and period ever reviewed."""
    source = open_source(spark, data)
    review_keys = (
        source.table("reviews").select("orcrsesu", "orcrpeco").dropna().distinct()
    )
    return individual.reviews_with_previous_period(review_keys, source).drop("sesunuse")


def peer_stats_join(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Return the inputs to each peer average: group, month, total and product count."""
    matches = peer.match_peer_baselines(*_cohort_and_source(spark, data))
    return replicate_rows(
        matches, ["sesunuse", "orcrpeco", *peer.PEER_KEY, "cpsccoto", "cpscprod"]
    )


def history_lookup(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Return each individual average with its source period and the time it was recorded."""
    matches = individual.match_individual_baselines(*_cohort_and_source(spark, data))
    return replicate_rows(
        matches, [*READING_KEY, "previous_period", "hcppcopr", "recorded_at"]
    )


def peer_average(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Return the peer baseline for each reading under review without writing it."""
    return peer.peer_baseline(*_cohort_and_source(spark, data))


def individual_average(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Return the individual baseline for each reading under review without writing it."""
    return individual.individual_baseline(*_cohort_and_source(spark, data))


def peer_average_lagged(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Return the peer baseline lagged by two months, so that its totals are final."""
    matches = peer.match_peer_baselines(
        *_cohort_and_source(spark, data), peer.SETTLEMENT_MONTHS
    )
    shifted = matches.withColumnsRenamed({"anno": "anno_r", "mes": "mes_r"})
    return replicate_rows(shifted, [*READING_KEY, "anno_r", "mes_r", "prom"])


def individual_average_as_of(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Return the point-in-time and current individual baselines for each past review."""
    return individual.compare_as_of_and_current_averages(open_source(spark, data))


def baseline_comparison(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Compare each reading under review with its peer and individual baselines."""
    return worksheet.compare_with_baselines(open_source(spark, data))


def peer_baseline_gaps(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Return the readings under review that have no peer baseline, with the reason."""
    return worksheet.explain_missing_peer_baselines(open_source(spark, data))


def individual_baseline_gaps(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Return the readings under review that have no individual baseline, with the reason."""
    return worksheet.explain_missing_individual_baselines(open_source(spark, data))


def peer_average_rollup(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Roll up fallback peer averages by subcategory, category, location and overall."""
    return peer_groups.roll_up_averages(read_table(spark, data, "peer_stats"))


def peer_average_fallback(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Return a peer baseline for each reading under review at the finest available grain."""
    return peer_groups.averages_with_fallback(open_source(spark, data))


def peer_group_outliers(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Return the stored averages that are at least three times their peer group's mean."""
    return peer_groups.find_heavy_consumers(open_source(spark, data))


def approx_peer_quantiles(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Return approximate consumption quantiles for each peer group."""
    return peer_groups.estimate_peer_quantiles(open_source(spark, data))


def _cohort_and_source(
    spark: SparkSession, data: SourceLike
) -> tuple[DataFrame, Source]:
    source = open_source(spark, data)
    return cohort.counted_cohort(source), source
