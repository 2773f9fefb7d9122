import calendar
from datetime import date, timedelta

from pyspark.sql import functions as F

from meterlake.clock import utc
from meterlake.functions.dates import (
    attributed_month,
    subtract_months,
    seconds_between,
    utc_date,
)
from tests.support import create_df, collect_tuples


def get_attributed_months(spark, periods):
    df = create_df(spark, "starts DATE, ends DATE", *periods)
    return [
        month
        for (month,) in collect_tuples(df.select(attributed_month(df.starts, df.ends)))
    ]


def test_period_is_attributed_to_month_with_most_days(spark):
    cases = {
        (date(2024, 1, 5), date(2024, 2, 4)): date(2024, 1, 1),
        (date(2024, 1, 20), date(2024, 2, 19)): date(2024, 2, 1),
        (date(2024, 1, 16), date(2024, 2, 15)): date(2024, 1, 1),
        (date(2023, 12, 20), date(2024, 1, 19)): date(2024, 1, 1),
        (date(2024, 1, 31), date(2024, 2, 29)): date(2024, 1, 1),
        (date(2023, 3, 31), date(2023, 4, 30)): date(2023, 4, 1),
        (date(2024, 1, 20), date(2024, 6, 19)): date(2024, 6, 1),
        (date(2024, 3, 20), date(2024, 2, 19)): date(2024, 2, 1),
        (date(2024, 1, 20), None): date(2024, 1, 1),
        (None, date(2024, 2, 19)): None,
    }
    assert get_attributed_months(spark, cases) == list(cases.values())


def test_attributed_month_for_every_start_date_over_two_years(spark):
    def expected_month(start, end):
        remaining_days = calendar.monthrange(start.year, start.month)[1] - start.day
        credited_days = remaining_days or (start.replace(day=1) - timedelta(1)).day
        return (end if end.day > credited_days else start).replace(day=1)

    starts = [date(2023, 1, 1) + timedelta(day) for day in range(731)]
    periods = [
        (start, start + timedelta(length))
        for start in starts
        for length in range(27, 33)
    ]
    assert get_attributed_months(spark, periods) == [
        expected_month(*period) for period in periods
    ]


def test_subtract_months_crosses_year_boundary(spark):
    df = create_df(
        spark, "month DATE", *[(date(2024, month, 1),) for month in (1, 2, 3)], ()
    )
    actual = [
        month for (month,) in collect_tuples(df.select(subtract_months("month", 2)))
    ]
    assert actual == [date(2023, 11, 1), date(2023, 12, 1), date(2024, 1, 1), None]


def test_utc_date_ignores_session_time_zone_and_handles_pre_epoch_timestamps(spark):
    timestamps = [
        utc(2024, 1, 31, 23, 59),
        utc(2024, 2, 1),
        utc(1970, 1, 1) - timedelta.resolution,
    ]
    df = create_df(spark, "instant TIMESTAMP", *[(ts,) for ts in timestamps])
    assert collect_tuples(df.select(utc_date("instant"))) == [
        (ts.date(),) for ts in timestamps
    ]


def test_seconds_between_truncates_timestamps_to_whole_seconds(spark):
    start, end = (
        F.lit(utc(2025, 1, 1) + timedelta(seconds=seconds)) for seconds in (0.9, 1.1)
    )
    assert collect_tuples(spark.range(1).select(seconds_between(start, end))) == [(1,)]
