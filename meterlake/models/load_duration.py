"""Model load duration as a linear function of row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlake.functions.numbers import is_finite
from meterlake.plans.operations.attempts import succeeded

MIN_ATTEMPTS = 5


def fit_durations(load_log: DataFrame, min_attempts: int = MIN_ATTEMPTS) -> DataFrame:
    """Regress each load's duration on rows read, and predict it at twice the maximum row count.

    Loads with a constant row count or duration are excluded. All regressions are computed in one
    aggregation, so a load with millions of attempts is never collected into a single partition.
    """
    seconds = F.col("duracion_segundos")
    rows_read = F.col("filas_leidas")
    intercept = F.regr_intercept(seconds, rows_read)
    slope = F.regr_slope(seconds, rows_read)
    has_variance = (F.min(rows_read) < F.max(rows_read)) & (
        F.min(seconds) < F.max(seconds)
    )
    return (
        load_log.where(succeeded() & rows_read.isNotNull() & is_finite(seconds))
        .groupBy("id_carga")
        .agg(
            F.count("*").alias("attempts"),
            intercept.alias("overhead_seconds"),
            slope.alias("seconds_per_row"),
            (intercept + 2 * slope * F.max(rows_read)).alias("doubled_seconds"),
            has_variance.alias("varied"),
        )
        .where(F.col("varied") & (F.col("attempts") >= min_attempts))
        .drop("varied")
    )
