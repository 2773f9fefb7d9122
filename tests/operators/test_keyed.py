from pyspark.sql import functions as F

from meterlake.operators.bags import multiset_difference
from meterlake.operators.keyed import first_per_key, last_per_key, lookup, nulls_highest
from tests.support import (
    LARGE_DATA_CONF,
    assert_rows,
    get_final_plan,
    create_df,
    collect_plan_nodes,
    session_settings,
)

VERSIONED_ROWS = [
    (1, None, 9),
    (1, 2, None),
    (1, 2, 3),
    (1, 1, 7),
    (2, None, None),
    (None, 5, 5),
]


def test_last_per_key_sorts_nulls_first(spark):
    df = create_df(spark, "k INT, t INT, v INT", *VERSIONED_ROWS)
    assert_rows(
        last_per_key(df, ["k"], ["t", "v"]), (1, 2, 3), (2, None, None), (None, 5, 5)
    )


def test_first_per_key_can_sort_nulls_last(spark):
    df = create_df(spark, "k INT, t INT, v INT", *VERSIONED_ROWS)
    result_df = first_per_key(df, ["k"], nulls_highest("t", "v"))
    assert_rows(result_df, (1, 1, 7), (2, None, None), (None, 5, 5))


def test_ordering_columns_are_not_duplicated_in_shuffle(spark):
    df = create_df(spark, "k INT, t INT, v INT", *VERSIONED_ROWS, *VERSIONED_ROWS)
    for deduplicate, expected_row in [
        (last_per_key, (1, None, 9)),
        (first_per_key, (1, 2, None)),
    ]:
        result_df = deduplicate(df, ["k"], ["v", "t"])
        (shuffle,) = (
            node
            for node in collect_plan_nodes(result_df)
            if node.nodeName() == "Exchange"
        )
        assert shuffle.output().size() == 2
        assert_rows(result_df, expected_row, (2, None, None), (None, 5, 5))


def test_last_per_key_preserves_non_ordering_columns(spark):
    df = create_df(spark, "k INT, t INT, v INT", *VERSIONED_ROWS)
    assert_rows(
        last_per_key(df, ["k"], ["v"]), (1, None, 9), (2, None, None), (None, 5, 5)
    )


def test_lookup_is_null_safe_and_distinguishes_null_from_zero(spark):
    df = create_df(spark, "k INT", (), (0,), (1,))
    sizes_df = create_df(spark, "k INT, size INT", (None, 10), (1, 11))
    assert_rows(lookup(df, sizes_df, ["k"]), (None, 10), (0, None), (1, 11))


def test_lookup_enables_skew_join_optimization_unlike_plain_join(spark):
    df = spark.range(0, 90_000, 1, 8).withColumn("k", F.expr("if(id % 3 = 0, 0, id)"))
    sizes_df = df.groupBy("k").count()
    with session_settings(spark, LARGE_DATA_CONF):
        assert "skew=true" in get_final_plan(lookup(df, sizes_df, ["k"]))
        assert "skew=true" not in get_final_plan(df.join(sizes_df, "k", "left"))


def test_multiset_difference_compares_row_counts(spark):
    old_df = create_df(spark, "k INT", (1,), (2,), (), (), (4,))
    new_df = create_df(spark, "k INT", (1,), (3,), (), (4,), (4,))
    assert_rows(
        multiset_difference(old_df, new_df),
        (2, 1, 0, "removed"),
        (3, 0, 1, "added"),
        (None, 2, 1, "recounted"),
        (4, 1, 2, "recounted"),
    )
