"""Entry points that run the models on a source or a directory of exported tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from meterlake.clock import utc
from meterlake.models import (
    failure_causes,
    faulty_readings,
    forecast,
    load_duration,
    profiles,
)
from meterlake.sources.files import SourceLike, read_table

TRAINING_CUTOFF = utc(2025, 1, 1)


def faulty_reading_model(
    spark: SparkSession, data: SourceLike, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Score each review since `cutoff` with the probability that its reading is faulty."""
    reviews = read_table(spark, data, "reviews")
    history = read_table(spark, data, "consumption_history")
    return faulty_readings.score_reviews(reviews, history, cutoff)


def baseline_forecast(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Return each series' last stored average alongside its out-of-sample forecast."""
    return forecast.backtest(read_table(spark, data, "consumption_history"))


def consumption_profile_clusters(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Cluster subscriptions by the normalized profile of their last twelve averages."""
    return profiles.cluster_profiles(read_table(spark, data, "consumption_history"))


def load_duration_model(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Estimate each load's fixed overhead and time per row."""
    return load_duration.fit_durations(read_table(spark, data, "load_log"))


def failure_cause_clusters(spark: SparkSession, data: SourceLike) -> DataFrame:
    """Cluster failed attempts by cause, returning one row per attempt."""
    return failure_causes.cluster_failures(read_table(spark, data, "load_log"))
