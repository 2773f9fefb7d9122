"""Peer group statistics: rolled-up fallback averages, percentile bands and heavy consumers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.functions.numbers import rounded_ratio, sum_of_amounts
from meterlake.operators.keyed import lookup
from meterlake.operators.repeats import replicate_rows
from meterlake.plans.baselines import peer
from meterlake.plans.baselines.cohort import READING_KEY, counted_cohort
from meterlake.plans.baselines.individual import HISTORY_KEY, standing_averages
from meterlake.session import checkpointed
from meterlake.sources import Source

OUTLIER_FACTOR = 3

# Accuracy for `percentile_approx`: the relative rank error is at most 1 / BAND_ACCURACY.
BAND_ACCURACY = 1_000

_TYPE_AND_MONTH = ["cpsctcon", "cpscanco", "cpscmeco"]
_HIERARCHY = ["cpscubge", "cpsccate", "cpscsuca"]
_PEER_CLASS = peer.PEER_KEY[: len(_HIERARCHY)]
_PEER_MONTH = [*_PEER_CLASS, "orcrtico", "month_number"]

# Relative tolerance, well above the rounding error of a few double-precision operations.
_ROUNDING_MARGIN = 1e-9

# Number of hierarchy levels in each grain, from finest to coarsest.
GRAINS = {"subcategory": 3, "category": 2, "location": 1, "all": 0}


def roll_up_averages(peer_stats: DataFrame) -> DataFrame:
    """Roll up peer averages per type and month at four grains, as fallbacks for missing groups.

    Each average is total consumption divided by product count, never an average of averages.
    """
    grouping_sets = [_TYPE_AND_MONTH + _HIERARCHY[:depth] for depth in GRAINS.values()]
    sums = (
        _filter_valid_stats(peer_stats)
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(*_sum_aggregates())
    )
    grain = (
        F.when(F.isnull("cpscubge"), "all")
        .when(F.isnull("cpsccate"), "location")
        .when(F.isnull("cpscsuca"), "category")
        .otherwise("subcategory")
    )
    return sums.select(grain.alias("grain"), "*", _weighted_mean().alias("prom"))


def averages_with_fallback(source: Source) -> DataFrame:
    """Return each reading under review with the average `prom` at the finest available `grain`.

    The daily load drops readings whose peer group is unknown or has no statistics. Here the average
    is null only if the reading has no type or month, or its month has no statistics at all.
    """
    readings = peer.with_peer_key(counted_cohort(source), source, how="left")
    valid_stats = _filter_valid_stats(peer.read_peer_totals(source))
    for grain, depth in GRAINS.items():
        keys = [*peer.PEER_KEY[:depth], *peer.PEER_KEY[len(_HIERARCHY) :]]
        averages = (
            valid_stats.groupBy(keys)
            .agg(*_sum_aggregates())
            .select(*keys, _weighted_mean().alias(grain))
        )
        readings = lookup(readings, averages, keys)
    finest_grain = F.coalesce(*(F.when(F.isnotnull(grain), grain) for grain in GRAINS))
    resolved = readings.withColumns(
        {"grain": finest_grain, "prom": F.coalesce(*GRAINS)}
    )
    return replicate_rows(resolved, [*READING_KEY, "grain", "prom"])


def find_heavy_consumers(source: Source, factor: int = OUTLIER_FACTOR) -> DataFrame:
    """Find current averages of at least `factor` times their peer mean, where that is positive.

    Averages below the threshold for every month are filtered out as soon as their class is known.
    Only the remaining candidates and the peer sums they need are shuffled for the final join.
    """
    averages = standing_averages(source.table("consumption_history")).withColumns(
        {"orcrpeco": F.col("hcpppeco"), "orcrtico": F.col("hcpptico")}
    )
    valid_stats = _with_month_number(_filter_valid_stats(peer.read_peer_totals(source)))
    average = F.col("hcppcopr")
    total = F.col("total")
    product_count = F.col("product_count")
    with_class = _with_peer_class(
        averages, source, _compute_min_thresholds(valid_stats, factor)
    )
    readings = peer.with_peer_month(
        with_class.where(average >= F.col("lowest_threshold")), source
    )
    candidates = checkpointed(
        _with_month_number(readings).select(*HISTORY_KEY, average, *_PEER_MONTH)
    )
    peer_totals = _aggregate_for_readings(valid_stats, candidates).where(total > 0)
    peer_mean = total.cast("double") / product_count.cast("double")
    return (
        lookup(candidates, peer_totals, _PEER_MONTH, "inner")
        # Cross-multiply so that rounding cannot exclude a value exactly on the threshold.
        .where(average * product_count >= factor * total).select(
            *HISTORY_KEY,
            average,
            peer_mean.alias("peer_mean"),
            (average.cast("double") / peer_mean).alias("ratio"),
        )
    )


def estimate_peer_quantiles(source: Source) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of each peer group's stored averages.

    Unlike the mean, percentiles are robust to a few 1000x data entry errors. Each task reduces its
    rows to a mergeable sketch, so even the largest city does not cause skew.
    """
    group_keys = ["geograp_location_id", "sesucate", "sesusuca", "hcpptico"]
    history = source.table("consumption_history").where(F.isnotnull("hcppcopr"))
    quantiles = F.percentile_approx("hcppcopr", [0.1, 0.5, 0.9], BAND_ACCURACY)
    quantile_columns = (
        quantiles[i].alias(name) for i, name in enumerate(["p10", "p50", "p90"])
    )
    return (
        _with_peer_class(history, source)
        .dropna(subset=group_keys)
        .groupBy(group_keys)
        .agg(F.count("*").alias("value_count"), *quantile_columns)
    )


def _filter_valid_stats(peer_stats: DataFrame) -> DataFrame:
    return peer_stats.dropna().where(F.col("cpscprod") > 0)


def _sum_aggregates() -> list[Column]:
    return [
        sum_of_amounts(F.col("cpsccoto")).alias("total"),
        F.sum(F.col("cpscprod").cast("bigint")).alias("product_count"),
    ]


def _weighted_mean() -> Column:
    return rounded_ratio(F.col("total"), F.col("product_count"), precision=21)


def _with_month_number(rows: DataFrame) -> DataFrame:
    """Encode `anno` and `mes` as one compact key, `month_number`, dropping invalid months."""
    month_number = F.col("anno").cast("bigint") * 12 + F.col("mes")
    return rows.where(F.col("mes").between(1, 12)).withColumn(
        "month_number", month_number
    )


def _compute_min_thresholds(valid_stats: DataFrame, factor: int) -> DataFrame:
    """Compute `lowest_threshold` per class and type, at most `factor` times any month's mean.

    A weighted mean is bounded by its per-row means, so duplicate keys need not be summed first.
    """
    minimum = F.min(
        factor * F.col("cpsccoto").cast("double") / F.col("cpscprod").cast("double")
    )
    lower_bound = minimum - F.abs(minimum) * _ROUNDING_MARGIN
    return valid_stats.groupBy(*_PEER_CLASS, "orcrtico").agg(
        lower_bound.alias("lowest_threshold")
    )


def _aggregate_for_readings(valid_stats: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute `_sum_aggregates` per class, type and month in `readings`; null if no stats exist.

    The requested keys are unioned into the aggregation, because a preceding semi join would shuffle
    hot keys without pre-aggregating them.
    """
    requested_keys = readings.select(*_PEER_MONTH, F.lit(True).alias("is_asked"))
    combined = valid_stats.unionByName(requested_keys, allowMissingColumns=True)
    sums = combined.groupBy(_PEER_MONTH).agg(
        *_sum_aggregates(), F.bool_or("is_asked").alias("is_asked")
    )
    return sums.where("is_asked").drop("is_asked")


def _with_peer_class(
    history: DataFrame, source: Source, class_stats: DataFrame | None = None
) -> DataFrame:
    """Add the category, subcategory and location of each row's product.

    If given, `class_stats` (keyed by class and type `orcrtico`) is added in the same join, and rows
    with no matching statistics are dropped.
    """
    subscriptions = peer.with_location(source.table("subscriptions"), source)
    keys = ["hcppsesu"]
    if class_stats is not None:
        subscriptions = lookup(subscriptions, class_stats, _PEER_CLASS, "inner")
        keys = [*keys, "orcrtico"]
    return lookup(
        history, subscriptions.withColumnRenamed("sesunuse", "hcppsesu"), keys, "inner"
    )
