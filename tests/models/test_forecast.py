from statistics import mean

import pytest
from pyspark.sql import functions as F

from meterlake.functions.numbers import is_finite
from meterlake.models.forecast import backtest
from meterlake.models.queries import baseline_forecast
from meterlake.plans.baselines.sql import STANDING_AVERAGES_SQL
from tests.models.support import create_history_df
from tests.support import assert_matches_sql, records, collect_tuples

LAST_VALUES_SQL = f"""
    SELECT hcppsesu, hcpptico, max(hcpppeco) AS hcpppeco, max_by(hcppcopr, hcpppeco) AS actual,
        list(hcppcopr ORDER BY hcpppeco)[-2] AS previous_value
    FROM ({STANDING_AVERAGES_SQL}) WHERE hcppcopr >= 0 GROUP BY ALL HAVING count(*) >= 7"""


def get_backtest_predictions(spark, series):
    return dict(
        collect_tuples(
            backtest(create_history_df(spark, series)).select("hcppsesu", "predicted")
        )
    )


def test_every_series_with_enough_history_gets_a_finite_forecast(spark, dataset):
    predicted = F.col("predicted")
    valid_df = baseline_forecast(spark, dataset).where(
        is_finite(predicted) & (predicted >= 0)
    )
    assert_matches_sql(valid_df.drop("predicted"), dataset, LAST_VALUES_SQL)


def test_forecast_outperforms_naive_baseline_on_holdout(spark, realistic_dataset):
    rows = records(baseline_forecast(spark, realistic_dataset))

    def compute_smape(column):
        pairs = [(float(row[column]), float(row["actual"])) for row in rows]
        return mean(
            abs(forecast - actual) / (forecast + actual or 1)
            for forecast, actual in pairs
        )

    assert compute_smape("predicted") < 0.9 * compute_smape("previous_value")


def test_holdout_values_do_not_leak_into_predictions(spark):
    train_series = [[10 + i + step * step for step in range(6 + i)] for i in range(5)]
    low, high = (
        [[*values, holdout] for values in train_series] for holdout in (60, 90)
    )
    assert get_backtest_predictions(spark, low) == get_backtest_predictions(spark, high)


def test_forecast_ignores_outlier_and_predicts_zero_for_all_zero_series(spark):
    predictions = get_backtest_predictions(spark, [[5] * 8 + [5000, 5], [0] * 9])
    assert predictions == {0: pytest.approx(5), 1: 0}
