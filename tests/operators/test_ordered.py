import random

import pytest
from pyspark.sql import functions as F

from meterlake.operators.as_of import with_as_of_max
from meterlake.operators.ordered import (
    max_preceding,
    max_over_group,
    sum_preceding,
    with_rank,
    with_row_number,
    with_running_aggregates,
)
from meterlake.operators.skew import GROUP_LIMIT_SETTING, repartition_unless_skewed
from tests.support import assert_rows, get_final_plan, create_df, session_settings


@pytest.fixture(params=["whole groups", "slices"])
def either_method(request):
    if request.param == "slices":
        request.getfixturevalue("tiny_groups")


@pytest.mark.parametrize("keys", [["k"], []])
def test_running_aggregates_match_python_reference(spark, either_method, keys):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot"] * 6 + [None] * 3 + ["a", "b"]),
            i,
            rng.choice([None, -3, 0, i]),
        )
        for i in rng.sample(range(300), 300)
    ]

    def get_expected_row(key, position, value):
        group = [
            row for row in rows if (not keys or row[0] == key) and row[2] is not None
        ]
        preceding = [row[2] for row in group if row[1] < position]
        preceding_aggs = (sum(preceding), max(preceding)) if preceding else (None, None)
        return key, position, value, *preceding_aggs, max(row[2] for row in group)

    v = F.col("v")
    df = create_df(spark, "k STRING, i INT, v INT", *rows)
    result_df = with_running_aggregates(
        df, keys, ["i"], a=sum_preceding(v), b=max_preceding(v), c=max_over_group(v)
    )
    assert_rows(result_df, *(get_expected_row(*row) for row in rows))


def test_row_numbers_follow_descending_order_and_null_placement(spark, either_method):
    df = create_df(spark, "k INT, v INT", (1, 5), (1, None), (1, 7), (2, 1))
    numbered_df = with_row_number(df, ["k"], [F.desc_nulls_first("v")], "n")
    assert_rows(numbered_df, (1, None, 1), (1, 7, 2), (1, 5, 3), (2, 1, 1))


def test_rank_leaves_gaps_after_ties_and_sorts_nulls_first(spark):
    df = create_df(spark, "v INT", (), (), (5,), (5,), (9,))
    assert_rows(
        with_rank(df, "v", "rank"), (None, 1), (None, 1), (5, 3), (5, 3), (9, 5)
    )


def test_skewed_group_is_split_across_tasks(spark):
    df = spark.range(90_000).withColumn("k", F.expr("if(id < 30000, 0, id)"))
    settings = {
        "spark.sql.shuffle.partitions": "24",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings):
        numbered_df = with_row_number(df, ["k"], ["id"], "n")
        hot_df = numbered_df.withColumn("task", F.spark_partition_id()).where("k = 0")
        mismatch_count, task_count = hot_df.agg(
            F.count_if(hot_df.n != hot_df.id + 1), F.count_distinct("task")
        ).first()
    assert mismatch_count == 0
    assert task_count >= 5


def test_small_groups_use_a_single_shuffle(spark):
    df = spark.range(1000).withColumn("k", F.expr("id div 10"))
    assert (
        get_final_plan(with_row_number(df, ["k"], ["id"], "n")).count("Exchange") == 1
    )


def test_aggregations_share_one_shuffle_unless_skewed(spark):
    def count_shuffles(key):
        df = repartition_unless_skewed(
            spark.range(3000).selectExpr(f"{key} AS k", "id % 7 AS v"), ["k"]
        )
        plan = get_final_plan(df.groupBy("k", "v").count().groupBy("k").max("count"))
        return plan.count("Exchange")

    with session_settings(spark, {GROUP_LIMIT_SETTING: "500"}):
        assert (
            count_shuffles("id div 10"),
            count_shuffles("if(id < 1000, 0, id)"),
        ) == (1, 2)


@pytest.mark.parametrize("inclusive", [True, False])
def test_as_of_join_matches_brute_force(spark, either_method, inclusive):
    rng = random.Random(2)
    points = [
        (rng.choice([1, 1, 2, 3, None]), rng.choice([None, *range(9)]))
        for _ in range(160)
    ]
    left_rows = points[:120] + [(9, 4)]
    right_rows = [(*point, rng.choice([None, *range(99)])) for point in points[120:]]

    def get_expected_row(key, time):
        matches = [(t, v) for k, t, v in right_rows if k == key and None not in (k, v)]
        as_of_values = [
            v for t, v in matches if None not in (t, time) and t < time + inclusive
        ]
        return (
            key,
            time,
            max(as_of_values, default=None),
            max((v for _, v in matches), default=None),
        )

    left_df = create_df(spark, "k INT, t INT", *left_rows)
    right_df = create_df(spark, "k INT, t INT, v INT", *right_rows)
    result_df = with_as_of_max(left_df, right_df, ["k"], "t", F.col("v"), inclusive)
    assert_rows(result_df, *(get_expected_row(*row) for row in left_rows))
