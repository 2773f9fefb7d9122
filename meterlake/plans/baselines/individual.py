"""Individual baseline: the subscription's own stored average for the previous period."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.operators.as_of import with_as_of_max
from meterlake.operators.keyed import last_per_key
from meterlake.operators.repeats import apply_per_distinct_key, replicate_rows
from meterlake.plans.baselines.periods import with_previous_period
from meterlake.sources import Source

# Product and consumption type identify a series of stored averages; the period selects one of them.
SERIES = ["hcppsesu", "hcpptico"]
HISTORY_KEY = [*SERIES, "hcpppeco"]

# When rows share a `HISTORY_KEY`, the one that sorts last by these columns is the current version.
RECALCULATION_ORDER = ["recorded_at", "hcppcopr"]


def standing_averages(history: DataFrame) -> DataFrame:
    """Return the latest recalculation per `HISTORY_KEY`, dropping rows with a null key column."""
    return last_per_key(
        history.dropna(subset=HISTORY_KEY), HISTORY_KEY, RECALCULATION_ORDER
    )


def with_history_key(readings: DataFrame) -> DataFrame:
    """Add the `HISTORY_KEY` columns used to look up the baseline. Requires `previous_period`."""
    source_cols = ["sesunuse", "orcrtico", "previous_period"]
    return readings.withColumns(
        {key: F.col(name) for key, name in zip(HISTORY_KEY, source_cols)}
    )


def with_stored_average(readings: DataFrame, history: DataFrame) -> DataFrame:
    """Join each reading to all history rows for its `previous_period`, including recalculations."""
    return with_history_key(readings).join(history, HISTORY_KEY)


def match_individual_baselines(cohort: DataFrame, source: Source) -> DataFrame:
    """Join each reading in `cohort` to all stored averages for its previous period."""
    readings = with_previous_period(cohort, source.table("billing_periods"))
    return with_stored_average(readings, source.table("consumption_history"))


def individual_baseline(cohort: DataFrame, source: Source) -> DataFrame:
    """Build a counted cohort's daily load: average, subscription, period and type per review.

    The period is the previous one, and the average is the billing system's precomputed six-month
    value; nothing is averaged here. Readings with no previous period or no history are dropped.
    """
    columns = ["hcppcopr", "sesunuse", "hcpppeco", "hcpptico"]
    return replicate_rows(match_individual_baselines(cohort, source), columns).toDF(
        *map(str.upper, columns)
    )


def reviews_with_previous_period(reviews: DataFrame, source: Source) -> DataFrame:
    """Return reviews of known subscriptions (any order status) with cycle and `previous_period`."""
    cycles = source.table("subscriptions").select("sesunuse", "sesucicl")
    reviews_with_cycle = reviews.join(cycles, F.col("orcrsesu") == F.col("sesunuse"))
    return with_previous_period(reviews_with_cycle, source.table("billing_periods"))


def compare_as_of_and_current_averages(source: Source) -> DataFrame:
    """Return each review with its baseline as of creation time and its current baseline.

    The billing system recalculates averages up to a year later, so a decision that looks wrong now
    may have been correct given the value the inspector saw.
    """
    reviews = source.table("reviews").select(
        "orcrsesu", "orcrpeco", "orcrtico", "created_at"
    )
    readings = apply_per_distinct_key(
        reviews,
        ["orcrsesu", "orcrpeco"],
        lambda df: reviews_with_previous_period(df, source).drop(
            "sesunuse", "sesucicl"
        ),
    )
    keys = ["orcrsesu", "orcrtico", "previous_period"]
    versions = source.table("consumption_history").withColumnsRenamed(
        dict(zip(HISTORY_KEY, keys))
    )
    versions = versions.withColumn("created_at", F.col("recorded_at"))
    joined = with_as_of_max(
        readings,
        versions,
        keys,
        "created_at",
        F.struct(*RECALCULATION_ORDER),
        inclusive=True,
    )
    return joined.select(
        *readings.columns,
        F.col("highest_so_far.hcppcopr").alias("average_then"),
        F.col("highest_ever.hcppcopr").alias("average_now"),
    )
