"""Tests for peer group aggregates: correctness on edge cases and low shuffle volume."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from meterlake.clock import utc
from meterlake.functions.numbers import sum_of_amounts
from meterlake.plans.baselines import queries, sql
from tests.plans.test_baselines import PEER_GROUP, TABLES
from tests.support import (
    LARGE_DATA_CONF,
    assert_matches_sql,
    assert_rows,
    create_df,
    collect_plan_nodes,
    session_settings,
    get_shuffle_row_counts,
    collect_tuples,
    write_tables,
)

MAX_DECIMAL = Decimal("999999999999999.999")
FEBRUARY_GROUP_KEY = (*PEER_GROUP, 2024, 2)


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_sum_of_amounts_matches_builtin_decimal_sum(spark, ansi):
    groups = [
        [MAX_DECIMAL] * 20_000,
        [-MAX_DECIMAL] * 20,
        [MAX_DECIMAL, -MAX_DECIMAL, Decimal("-0.001")],
        [Decimal("999999.999"), Decimal("0.001"), None],
        [Decimal("-1000000.001"), Decimal("999999.999")],
        [None],
    ]
    rows = ((key, amount) for key, group in enumerate(groups) for amount in group)
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        grouped = create_df(spark, "k INT, v DECIMAL(18,3)", *rows).groupBy("k")
        actual, expected = (
            grouped.agg(fn(F.col("v")).alias("v")) for fn in (sum_of_amounts, F.sum)
        )
        assert actual.schema == expected.schema
        assert_rows(actual, *collect_tuples(expected))


def test_rollup_counts_duplicates_and_skips_incomplete_rows(spark, tmp_path):
    complete = (*FEBRUARY_GROUP_KEY, MAX_DECIMAL, 7)
    incomplete = [
        (*complete[:i], None, *complete[i + 1 :]) for i in range(len(complete))
    ]
    others = [
        (*FEBRUARY_GROUP_KEY, 5, 0),
        (31, *FEBRUARY_GROUP_KEY[1:], Decimal("-0.001"), 1),
    ]
    folder = write_tables(tmp_path, peer_stats=[complete] * 20 + incomplete + others)
    rollup_df = queries.peer_average_rollup(spark, folder)
    grand_total_df = rollup_df.where("grain = 'all'").select("total", "product_count")
    assert_rows(grand_total_df, (20 * MAX_DECIMAL - Decimal("0.001"), 141))
    assert_matches_sql(rollup_df, folder, sql.PEER_AVERAGE_ROLLUP_SQL)


def test_rollup_shuffles_only_integer_columns(spark, small_dataset):
    nodes = collect_plan_nodes(queries.peer_average_rollup(spark, small_dataset))
    (shuffle,) = (node for node in nodes if node.nodeName() == "Exchange")
    types = {field.dataType().simpleString() for field in shuffle.schema().fields()}
    assert types == {"int", "bigint"}


def compute_outliers(spark, folder, **tables):
    """Compute outliers with subscription 7 in `PEER_GROUP` and periods 0-199 in February 2024."""
    _, start, end = TABLES["consumption_periods"][0]
    periods = {"consumption_periods": [(period, start, end) for period in range(200)]}
    df = queries.peer_group_outliers(
        spark, write_tables(folder, **TABLES | periods | tables)
    )
    return df.select("hcpppeco", "hcppcopr")


def test_final_join_shuffles_only_outlier_candidates_and_their_peers(spark, tmp_path):
    history = [(7, 1, period, 10 if period else 30) for period in range(200)]
    peers = [(location, *FEBRUARY_GROUP_KEY[1:], 100, 10) for location in range(200)]
    with session_settings(spark, LARGE_DATA_CONF):
        outliers_df = compute_outliers(
            spark, tmp_path, consumption_history=history, peer_stats=peers
        )
        assert sorted(get_shuffle_row_counts(outliers_df)) == [1, 1, len(peers) + 1]
    assert_rows(outliers_df, (0, 30))


@pytest.mark.parametrize(
    ("figures", "threshold"),
    [
        # In double precision, 3 * 0.1 is greater than 0.3.
        ([(Decimal("0.1"), 1)], "0.3"),
        ([(100, 1), (-98, 1)], "3"),
        ([(10, 1), (10, 1), (0, 3), (None, 1), (1, None), (1, 0)], "12"),
        ([(10**15 - 1, 3_000)], "999999999999.999"),
    ],
)
def test_outlier_threshold_is_inclusive(spark, tmp_path, figures, threshold):
    boundary = Decimal(threshold)
    below = Decimal(threshold) - Decimal("0.001")
    peers = [(*FEBRUARY_GROUP_KEY, *stats) for stats in figures]
    history = [(7, 1, 0, boundary), (7, 1, 1, below)]
    assert_rows(
        compute_outliers(
            spark, tmp_path, consumption_history=history, peer_stats=peers
        ),
        (0, boundary),
    )


def test_outliers_compare_latest_average_with_same_month_peers(spark, tmp_path):
    early, late = utc(2024, 3, 1), utc(2024, 4, 1)
    versions = [
        [(99, early), (1, late)],
        [(99, early), (None, late)],
        [(99, None), (1, early)],
        [(29, late)],
        [(1, early), (40, late), (40, late)],
        [(50, None), (None, None), (1, None)],
    ]
    history = [
        (7, 1, period, *row) for period, rows in enumerate(versions) for row in rows
    ]
    peers = [
        (*PEER_GROUP, 2024, month, total, 1)
        for month, total in [(1, 5), (2, 10), (3, 90)]
    ]
    outliers_df = compute_outliers(
        spark, tmp_path, consumption_history=history, peer_stats=peers
    )
    assert_rows(outliers_df, (4, 40), (5, 50))


def test_null_join_keys_do_not_match_and_duplicate_products_fan_out(spark, tmp_path):
    keys = [(7, 1, 0), (8, 1, 1), (None, 1, 2), (7, None, 3), (7, 1, None)]
    groups = [PEER_GROUP, (30, 2, None, 1), (30, 2, 3, None)]
    outliers_df = compute_outliers(
        spark,
        tmp_path,
        subscriptions=[(7, 1, 2, 3), (8, 1, 2, None), (None, 1, 2, 3)],
        products=[(7, 70), (7, 70), (8, 70), (None, 70)],
        consumption_history=[(*key, 99) for key in keys],
        peer_stats=[(*group, 2024, 2, 10, 1) for group in groups],
    )
    assert_rows(outliers_df, (0, 99), (0, 99))


def test_peer_stats_with_invalid_year_or_month_do_not_match(spark, tmp_path):
    invalid_months = [(2023, 14), (2025, -10), (2024, None), (2**31 - 1, 2)]
    outliers_df = compute_outliers(
        spark,
        tmp_path,
        consumption_periods=[*TABLES["consumption_periods"], (5, None, None)],
        consumption_history=[(7, 1, 4, 99), (7, 1, 5, 99)],
        peer_stats=[(*PEER_GROUP, *month, 10, 1) for month in invalid_months],
    )
    assert_rows(outliers_df)
