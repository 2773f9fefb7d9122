"""Test baseline queries for a single subscription against hand-computed results."""

from decimal import Decimal

import pytest

from meterlake.clock import utc
from meterlake.jobs.queries import daily_job, post_load_validation
from meterlake.plans.baselines import queries
from meterlake.plans.baselines.cohort import ReviewScope
from meterlake.plans.baselines.periods import SMALL_CALENDAR_ROWS, with_previous_period
from meterlake.sources.schemas import BILLING_TABLES
from tests.support import assert_rows, create_df, write_tables

PEER_GROUP = (30, 2, 3, 1)
TABLES = {
    "work_orders": [(1, 5), (2, 8)],
    "activities": [(10, 1, 102010, 7), (11, 2, 102010, 7), (12, 1, 102011, 7)],
    "reviews": [(7, 10, 4, 1, None, 20), (7, 11, 3, 1), (7, 12, 2, 1), (8, 10, 4, 1)],
    "subscriptions": [(7, 1, 2, 3, 9), (8, 1, 2, 3, 9)],
    "products": [(7, 70)],
    "addresses": [(70, 30)],
    "consumption_periods": [(4, utc(2024, 1, 20), utc(2024, 2, 19))],
    "peer_stats": [
        (*PEER_GROUP, 2024, 2, 10, 3),
        (*PEER_GROUP, 2024, 2, None, 0),
        (*PEER_GROUP, 2024, 1, 10, 0),
        (*PEER_GROUP, 2023, 12, 9, 2),
    ],
    "billing_periods": [
        (9, 2, utc(2024, 1, 30)),
        (9, 3, utc(2024, 1, 20)),
        (9, 4, None),
    ],
    "consumption_history": [(7, 1, 2, 4), (7, 1, 2, 6), (7, 1, 3, 99), (7, 2, 2, 99)],
}


@pytest.fixture
def folder(tmp_path):
    return write_tables(tmp_path, **TABLES)


@pytest.fixture
def zero_divisor(tmp_path):
    return write_tables(
        tmp_path, **TABLES | {"peer_stats": [(*PEER_GROUP, 2024, 2, 10, 0)]}
    )


def test_peer_average_uses_reading_month_and_ignores_unmatched_zero_counts(
    spark, folder
):
    expected_avg = Decimal("3.333333")
    assert_rows(
        queries.peer_average(spark, folder), (expected_avg, 7, 4, 1), (None, 7, 4, 1)
    )
    assert_rows(
        queries.peer_average_lagged(spark, folder), (7, 4, 1, 2023, 12, Decimal("4.5"))
    )


def test_individual_average_returns_all_stored_averages_for_last_billed_period(
    spark, folder
):
    assert_rows(queries.individual_average(spark, folder), (4, 7, 2, 1), (6, 7, 2, 1))


def test_baseline_comparison_returns_one_row_per_reading(spark, folder):
    expected_row = (7, 10, 4, 1, 20, 3.333333, 5.0, 20 / 3.333333, 4.0)
    assert_rows(queries.baseline_comparison(spark, folder), expected_row)


def test_cohort_order_status_and_activity_type_are_configurable(spark, folder):
    for scope, period in [
        (ReviewScope(order_status=8), 3),
        (ReviewScope(activity_type=102011), 2),
    ]:
        assert_rows(
            queries.review_cohort(spark, folder, scope), (7, 1, 2, 3, 9, period, 1)
        )


@pytest.mark.parametrize("query", [queries.peer_average, queries.baseline_comparison])
def test_matched_zero_divisor_raises(spark, zero_divisor, query):
    with pytest.raises(Exception, match="zero divisor"):
        query(spark, zero_divisor).collect()


def test_matched_zero_divisor_is_reported_and_does_not_block_other_load(
    spark, zero_divisor
):
    assert_rows(
        queries.peer_baseline_gaps(spark, zero_divisor), (7, 4, 1, "zero_divisor", 1)
    )
    loaded_df = daily_job(spark, zero_divisor).select("tabla_destino", "baseline")
    assert_rows(loaded_df, ("promedio_individual_6m", 4), ("promedio_individual_6m", 6))
    failed_checks_df = post_load_validation(spark, zero_divisor).where("NOT passed")
    assert_rows(failed_checks_df, ("not_empty", "promedio_subcategoria", 0, False))


@pytest.mark.parametrize("small_calendar", [SMALL_CALENDAR_ROWS, 0])
def test_previous_period_with_small_and_large_calendars(spark, small_calendar):
    days = {
        (1, 1): 10,
        (1, 2): 30,
        (1, 3): 20,
        (2, 1): None,
        (2, 2): 30,
        (3, 1): 30,
        (3, 2): 30,
    }
    days |= {(None, 1): 5, (1, None): None}
    rows = [(*key, day and utc(2024, 1, day)) for key, day in days.items()]
    calendar_df = create_df(spark, BILLING_TABLES["billing_periods"], *rows, *rows)
    expected = [(1, 4, 2), (1, 4, 2), (1, 2, 1), (1, 1, None), (2, 3, 1), (3, 3, 2)]
    expected += [(1, None, None), (None, 2, None), (4, 2, None)]
    readings_df = create_df(spark, "sesucicl BIGINT, orcrpeco BIGINT", *expected)
    assert_rows(
        with_previous_period(readings_df, calendar_df, small_calendar), *expected
    )
