"""Forecast a subscription's next stored average, as a fallback for a missing individual baseline.

A single autoregressive model is fitted across all series. It uses log values relative to each
series' recent median, so it applies to households and factories alike and can exclude outliers.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterlake.operators.skew import repartition_unless_skewed
from meterlake.plans.baselines.individual import HISTORY_KEY, SERIES, standing_averages
from meterlake.session import checkpointed

# The last six months capture the trend; the lags around one year capture seasonality.
RECENT_LAGS = (1, 2, 3, 4, 5, 6)
LAGS = (*RECENT_LAGS, 11, 12, 13)

# A value this far from the recent median is a data entry error or a stopped meter, not a trend.
OUTLIER_LOG_THRESHOLD = math.log(4)

# Averages are stored with three decimals. Adding the smallest increment avoids log(0).
DECIMALS = 3
MIN_POSITIVE_VALUE = 10.0**-DECIMALS


def backtest(history: DataFrame) -> DataFrame:
    """Return the `actual` and `predicted` last value of each series with at least seven values.

    The last value of every series is held out from training, so the errors are out-of-sample.
    """
    examples = checkpointed(_build_lag_features(history))
    weights = _fit_least_squares(
        examples.where(~F.col("is_last") & F.isnotnull("change"))
    )
    change = sum(weight * F.col(f"lag_{lag}") for lag, weight in zip(LAGS, weights))
    predicted_log = F.col("level") + change
    predicted = F.round(
        F.greatest(F.exp(predicted_log) - MIN_POSITIVE_VALUE, F.lit(0.0)), DECIMALS
    )
    return examples.where("is_last").select(
        *HISTORY_KEY,
        F.col("hcppcopr").alias("actual"),
        "previous_value",
        predicted.alias("predicted"),
    )


def _build_lag_features(history: DataFrame) -> DataFrame:
    """Compute `level`, the lag features and the target `change` for each value with six prior values.

    Recalculations are deduplicated first, so each window partition has one row per period.
    """
    averages = standing_averages(repartition_unless_skewed(history, SERIES)).where(
        F.col("hcppcopr") >= 0
    )
    window = Window.partitionBy(SERIES).orderBy("hcpppeco")
    lagged = averages.withColumn(
        "log", F.log(F.col("hcppcopr").cast("double") + MIN_POSITIVE_VALUE)
    ).select(
        "*",
        F.lag("hcppcopr").over(window).alias("previous_value"),
        F.lead("hcpppeco").over(window).isNull().alias("is_last"),
        *(F.lag("log", lag).over(window).alias(f"lag_{lag}") for lag in LAGS),
    )
    median = F.sort_array(F.array("lag_1", "lag_2", "lag_3"))[1]
    return (
        lagged.where(F.isnotnull(f"lag_{max(RECENT_LAGS)}"))
        .withColumn("level", median)
        .select(
            *HISTORY_KEY,
            "hcppcopr",
            "previous_value",
            "is_last",
            "level",
            _deviation_from_level("log").alias("change"),
            *(
                F.zeroifnull(_deviation_from_level(f"lag_{lag}")).alias(f"lag_{lag}")
                for lag in LAGS
            ),
        )
    )


def _deviation_from_level(col_name: str) -> Column:
    """Return a log value's deviation from the series' level, or null if it is an outlier."""
    deviation = F.col(col_name) - F.col("level")
    return F.when(F.abs(deviation) < OUTLIER_LOG_THRESHOLD, deviation)


def _fit_least_squares(examples: DataFrame) -> Sequence[float]:
    """Fit the lag weights via the normal equations, collecting only their sums to the driver."""
    lag_cols = [f"lag_{lag}" for lag in LAGS]
    sum_exprs = [
        f"sum({left} * {right})" for left in lag_cols for right in [*lag_cols, "change"]
    ]
    sums = np.array([value or 0.0 for value in examples.selectExpr(*sum_exprs).first()])
    equations = sums.reshape(len(lag_cols), -1)
    # A ridge penalty of 1 keeps the weights small with few examples, and zero with none.
    return np.linalg.solve(
        equations[:, :-1] + np.eye(len(lag_cols)), equations[:, -1]
    ).tolist()
