"""Baseline comparison for each reading, and diagnostics for missing baselines.

The daily loads duplicate a reading for every matching source row and drop unmatched readings.
These plans aggregate the source rows before joining, so each reading appears exactly once. Only
rows that match a reading's join key are aggregated, which is a few percent of the history.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.numbers import ratio_is_undefined, try_rounded_ratio
from meterlake.operators.keyed import lookup
from meterlake.operators.narrowing import filter_by_keys
from meterlake.operators.repeats import COUNT_COLUMN, apply_per_distinct_key
from meterlake.plans.baselines import individual, peer
from meterlake.plans.baselines.cohort import (
    READING_KEY,
    counted_cohort,
    reviews_in_scope,
    with_subscription,
)
from meterlake.plans.baselines.periods import with_previous_period
from meterlake.session import checkpointed
from meterlake.sources import Source


def compare_with_baselines(source: Source) -> DataFrame:
    """Build the inspector's worksheet: each reading under review with its baselines and ratios.

    Each baseline is the mean of the values its daily load produces for the reading, or null if
    there are none. As in the daily load, a zero divisor or overflow in the peer totals fails the
    job.
    """

    def with_baselines(readings: DataFrame) -> DataFrame:
        cohort = peer.with_peer_key(
            with_subscription(readings, source), source, how="left"
        )
        keyed_readings = checkpointed(_with_history_key(cohort, source))
        return _with_history_summary(
            _with_peer_summary(keyed_readings, source), keyed_readings, source
        )

    reviews = reviews_in_scope(source, details=["measured"])
    peer_error = F.raise_error(
        "zero divisor or overflow in the peer totals of a reading under review"
    )
    peer_baseline = F.when(F.col("peer_undefined"), peer_error).otherwise(
        F.col("peer_baseline")
    )
    measured = F.col("measured").cast("double")
    return apply_per_distinct_key(reviews, READING_KEY, with_baselines).select(
        "sesunuse",
        "orcracti",
        "orcrpeco",
        "orcrtico",
        "measured",
        peer_baseline.alias("peer_baseline"),
        "own_baseline",
        F.try_divide(measured, peer_baseline).alias("peer_ratio"),
        F.try_divide(measured, "own_baseline").alias("own_ratio"),
    )


def explain_missing_peer_baselines(source: Source) -> DataFrame:
    """Report the first failed check for readings under review with no usable peer average."""
    keyed_readings = checkpointed(
        peer.with_peer_key(counted_cohort(source), source, how="left")
    )
    readings = _with_peer_summary(keyed_readings, source)
    reason = (
        F.when(F.isnull("pecscons"), "no_period")
        .when(F.isnull("month"), "no_month")
        .when(F.isnull("product_id"), "no_product")
        .when(F.isnull("address_id"), "no_address")
        .when(F.isnull("geograp_location_id"), "no_location")
        .when(
            F.isnull("sesucate") | F.isnull("sesusuca") | F.isnull("orcrtico"),
            "null_class",
        )
        .when(F.isnull("peer_rows"), "no_peer_row")
        .when(F.col("zero_divisor"), "zero_divisor")
        .when(~F.col("has_figures"), "null_value")
    )
    return _count_missing_baselines(readings.withColumn("reason", reason), READING_KEY)


def explain_missing_individual_baselines(source: Source) -> DataFrame:
    """Report the first failed check for readings under review with no usable individual average."""
    keyed_readings = checkpointed(_with_history_key(counted_cohort(source), source))
    readings = _with_history_summary(keyed_readings, keyed_readings, source)
    reason = (
        F.when(
            F.isnull("sesucicl") | F.isnull("orcrpeco") | F.isnull("orcrtico"),
            "null_key",
        )
        .when(F.isnull("previous_period"), "no_previous_period")
        .when(F.isnull("history_rows"), "no_history")
        .when(F.isnull("own_baseline"), "null_value")
    )
    return _count_missing_baselines(
        readings.withColumn("reason", reason), [*READING_KEY, "previous_period"]
    )


def _count_missing_baselines(
    readings: DataFrame, group_columns: list[str]
) -> DataFrame:
    gaps = readings.where(F.isnotnull("reason"))
    return gaps.groupBy(*group_columns, "reason").agg(
        F.sum(COUNT_COLUMN).alias("review_rows")
    )


def _with_peer_summary(readings: DataFrame, source: Source) -> DataFrame:
    total = F.col("cpsccoto")
    product_count = F.col("cpscprod")
    average = try_rounded_ratio(total, product_count, peer.AVERAGE_PRECISION)
    is_undefined = ratio_is_undefined(total, product_count, peer.AVERAGE_PRECISION)
    summary = (
        filter_by_keys(peer.read_peer_totals(source), readings, peer.PEER_KEY)
        .dropna(subset=peer.PEER_KEY)
        .groupBy(peer.PEER_KEY)
        .agg(
            F.count("*").alias("peer_rows"),
            F.try_divide(F.sum(average).cast("double"), F.count(average)).alias(
                "peer_baseline"
            ),
            F.bool_or(is_undefined).alias("peer_undefined"),
            F.bool_or(total.isNotNull() & (product_count == 0)).alias("zero_divisor"),
            F.bool_or(total.isNotNull() & product_count.isNotNull()).alias(
                "has_figures"
            ),
        )
    )
    return lookup(readings, summary, peer.PEER_KEY)


def _with_history_key(cohort: DataFrame, source: Source) -> DataFrame:
    readings = with_previous_period(cohort, source.table("billing_periods"))
    return individual.with_history_key(readings)


def _with_history_summary(
    readings: DataFrame, history_keys: DataFrame, source: Source
) -> DataFrame:
    """Add the row count and mean of each reading's matching consumption history.

    `history_keys` must contain the history keys of `readings` and should be cheap to rescan.
    """
    mean = F.try_divide(F.sum("hcppcopr").cast("double"), F.count("hcppcopr"))
    summary = (
        filter_by_keys(
            source.table("consumption_history"), history_keys, individual.HISTORY_KEY
        )
        .dropna(subset=individual.HISTORY_KEY)
        .groupBy(individual.HISTORY_KEY)
        .agg(F.count("*").alias("history_rows"), mean.alias("own_baseline"))
    )
    return lookup(readings, summary, individual.HISTORY_KEY)
