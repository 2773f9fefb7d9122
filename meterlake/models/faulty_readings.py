"""Predict which readings under review are faulty, so that inspectors can prioritize them."""

import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterlake.operators.keyed import lookup
from meterlake.session import checkpointed

# Knots of the piecewise linear log-odds, as absolute log ratios to the median consumption.
HINGE_KNOTS = (0.5, 1.0, 1.5, 2.0, 4.0)

# Features are quantized to this step, so identical rows collapse into one count-weighted example.
FEATURE_STEP = 0.05

REGULARIZATION = 1e-3
MEDIAN_ACCURACY = 1_000


@dataclass(frozen=True)
class FaultModel:
    """A logistic regression model over the features from `with_features`."""

    intercept: float
    weights: tuple[float, ...] = ()

    def score(self) -> Column:
        """Return the probability that a reading is faulty; never null."""
        terms = (weight * F.col("features")[i] for i, weight in enumerate(self.weights))
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))


def score_reviews(
    reviews: DataFrame, history: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on labelled reviews created before `cutoff`, and score those created on or after it."""
    featurized = checkpointed(with_features(reviews, history))
    model = fit(
        featurized.where((F.col("created_at") < cutoff) & F.isnotnull("faulty"))
    )
    to_score = featurized.where(F.col("created_at") >= cutoff)
    return to_score.select(*reviews.columns, model.score().alias("score"))


def with_features(reviews: DataFrame, history: DataFrame) -> DataFrame:
    """Add a `features` array describing how `measured` deviates from its product's usual consumption.

    The usual level is the median, which is robust to extreme data entry errors in the history.
    """
    series_keys = ["orcrsesu", "orcrtico"]
    stored_average = F.col("hcppcopr").cast("double")
    series_stats = (
        history.select("hcppsesu", "hcpptico", "hcppcopr")
        .toDF(*series_keys, "hcppcopr")
        .dropna()
        .groupBy(series_keys)
        .agg(
            F.percentile_approx(stored_average, 0.5, MEDIAN_ACCURACY).alias("usual"),
            F.avg("hcppcopr").cast("double").alias("mean"),
        )
    )
    measured = F.col("measured").cast("double")
    median = F.col("usual")
    mean = F.col("mean")
    log_ratio = _quantize(F.log(measured) - F.log(median))
    abs_deviation = F.abs(measured - mean)
    features = [
        *(F.least(F.zeroifnull(F.abs(log_ratio)), F.lit(knot)) for knot in HINGE_KNOTS),
        _quantize(abs_deviation / (abs_deviation + F.abs(mean) + 1)),
        log_ratio > 0,
        measured <= 0,
        median <= 0,
        measured.isNull(),
        median.isNull(),
    ]
    vector = F.array(*(F.zeroifnull(feature.cast("double")) for feature in features))
    return lookup(reviews, series_stats, series_keys).select(
        *reviews.columns, vector.alias("features")
    )


def fit(labelled: DataFrame) -> FaultModel:
    """Fit `faulty` on `features`, falling back to the smoothed base rate if a class is missing.

    The input is scanned once. The optimiser iterates over the distinct quantized feature vectors (a
    few thousand at most) in a fixed order, so that the fit is reproducible.
    """
    label = F.col("faulty").cast("double").alias("label")
    weighted = labelled.groupBy("features", label).agg(F.count("*").alias("rows"))
    examples = checkpointed(
        weighted.repartition(1).sortWithinPartitions("features", "label")
    )
    class_counts = dict(examples.groupBy("label").agg(F.sum("rows")).collect())
    if len(class_counts) < 2:
        return FaultModel(
            math.log((class_counts.get(1.0, 0) + 1) / (class_counts.get(0.0, 0) + 1))
        )
    estimator = LogisticRegression(weightCol="rows", regParam=REGULARIZATION, tol=1e-4)
    model = estimator.fit(examples.withColumn("features", array_to_vector("features")))
    return FaultModel(model.intercept, tuple(map(float, model.coefficients.toArray())))


def _quantize(value: Column) -> Column:
    return F.rint(value / FEATURE_STEP) * FEATURE_STEP
