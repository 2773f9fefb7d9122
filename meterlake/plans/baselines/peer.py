"""Peer baseline: average consumption of subscriptions with the same location, class and month."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.dates import subtract_months
from meterlake.functions.numbers import rounded_ratio
from meterlake.operators.repeats import replicate_rows
from meterlake.plans.baselines.cohort import READING_KEY
from meterlake.plans.baselines.periods import with_month
from meterlake.sources import Source

# The peer average is a DECIMAL(20,6).
AVERAGE_PRECISION = 20

# Number of months until a month's peer totals are final.
SETTLEMENT_MONTHS = 2

# Maps the `peer_stats` key columns (peer group and month) to the corresponding reading columns.
_PEER_KEY_NAMES = {
    "cpscubge": "geograp_location_id",
    "cpsccate": "sesucate",
    "cpscsuca": "sesusuca",
    "cpsctcon": "orcrtico",
    "cpscanco": "anno",
    "cpscmeco": "mes",
}
PEER_KEY = list(_PEER_KEY_NAMES.values())


def with_location(df: DataFrame, source: Source, how: str = "inner") -> DataFrame:
    """Look up `product_id`, `address_id` and `geograp_location_id` by `sesunuse`.

    Products and addresses are joined first so that `df` is shuffled only once. With `how="left"`,
    all rows are kept and the first null among the three columns shows which lookup failed.
    """
    products = source.table("products").select(
        "product_id", F.col("address_id").alias("_at")
    )
    addresses = source.table("addresses").select("address_id", "geograp_location_id")
    locations = products.join(addresses, F.col("_at") == F.col("address_id"), how).drop(
        "_at"
    )
    return df.join(locations, F.col("sesunuse") == F.col("product_id"), how)


def with_peer_month(
    readings: DataFrame, source: Source, months_back: int = 0, how: str = "inner"
) -> DataFrame:
    """Add the year (`anno`) and month (`mes`) used to look up each reading's peer totals."""
    readings_with_month = with_month(readings, source.table("consumption_periods"), how)
    month = subtract_months("month", months_back)
    return readings_with_month.withColumns(
        {"anno": F.year(month), "mes": F.month(month)}
    )


def read_peer_totals(source: Source) -> DataFrame:
    """Read `peer_stats` with its key columns renamed to match `PEER_KEY`."""
    return source.table("peer_stats").withColumnsRenamed(_PEER_KEY_NAMES)


def peer_mean() -> Column:
    """Compute the average for a row of peer totals. A zero count or an overflow fails the job."""
    return rounded_ratio(F.col("cpsccoto"), F.col("cpscprod"), AVERAGE_PRECISION)


def with_peer_average(readings: DataFrame, totals: DataFrame) -> DataFrame:
    """Join each reading to all peer totals with its `PEER_KEY` and add the average as `prom`.

    Unmatched readings are dropped. The division runs after the join so that a zero count in a
    group with no readings cannot fail the job.
    """
    return readings.join(totals, PEER_KEY).withColumn("prom", peer_mean())


def with_peer_key(
    cohort: DataFrame, source: Source, months_back: int = 0, how: str = "inner"
) -> DataFrame:
    """Add the remaining `PEER_KEY` columns. With `how="left"`, failed lookups leave nulls."""
    return with_peer_month(with_location(cohort, source, how), source, months_back, how)


def match_peer_baselines(
    cohort: DataFrame, source: Source, months_back: int = 0
) -> DataFrame:
    """Join each reading in `cohort` to its peer average, keeping the intermediate join columns."""
    return with_peer_average(
        with_peer_key(cohort, source, months_back), read_peer_totals(source)
    )


def peer_baseline(cohort: DataFrame, source: Source) -> DataFrame:
    """Build a counted cohort's daily load: average, subscription, period and type per review."""
    columns = ["prom", *READING_KEY]
    return replicate_rows(match_peer_baselines(cohort, source), columns).toDF(
        *map(str.upper, columns)
    )
