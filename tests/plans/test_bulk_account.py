"""Skew tests with a third of all reviews on one product, using Spark's default skew thresholds."""

import pytest
from pyspark.sql import functions as F

from meterlake.operators import narrowing
from meterlake.operators.skew import GROUP_LIMIT_SETTING
from meterlake.plans.baselines import queries, sql
from tests.plans.test_baselines import PEER_GROUP, TABLES
from tests.support import (
    assert_matches_sql,
    collect_plan_nodes,
    session_settings,
    get_shuffle_row_counts,
    write_tables,
)

REVIEW_COUNT = 6000
SPARK_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    GROUP_LIMIT_SETTING: "100",
}


@pytest.fixture(scope="module", params=["many activities", "one activity"])
def folder(request, tmp_path_factory):
    review_products = [i if i % 3 else 0 for i in range(REVIEW_COUNT)]
    activities = (
        review_products if request.param == "one activity" else range(REVIEW_COUNT)
    )
    products, (_, start, end) = (
        sorted(set(review_products)),
        TABLES["consumption_periods"][0],
    )
    tables = {
        "work_orders": [(i, 5) for i in range(REVIEW_COUNT)],
        "activities": [
            (i, i, 102010, product) for i, product in enumerate(review_products)
        ],
        "reviews": [
            (p, n, 4 + p % 200, 1, None, n) for n, p in zip(activities, review_products)
        ],
        "consumption_periods": [(period, start, end) for period in range(204)],
        "subscriptions": [(product, 1, 2, 3, 9) for product in products],
        "products": [(product, product) for product in products],
        "addresses": [(product, product) for product in products],
        "peer_stats": [
            (product, *PEER_GROUP[1:], 2024, 2, 10, 3) for product in products
        ],
        "consumption_history": [
            (p, 1, period, 4) for p in products for period in range(12)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("bulk"), **TABLES | tables)


def _get_max_partition_fraction(shuffle):
    """Return the fraction of a shuffle's rows in its largest partition, or 0 for small shuffles."""
    sizes = [
        partition.size() for partition in shuffle.execute().toJavaRDD().glom().collect()
    ]
    return max(sizes) / sum(sizes) if sum(sizes) > REVIEW_COUNT / 2 else 0


@pytest.mark.parametrize(
    "name", ["peer_average", "individual_average", "baseline_comparison"]
)
def test_hot_key_is_spread_across_partitions(spark, folder, name):
    with session_settings(spark, SPARK_CONF):
        df = getattr(queries, name)(spark, folder)
        shuffles = [
            node for node in collect_plan_nodes(df) if node.nodeName() == "Exchange"
        ]
        assert 0 < max(map(_get_max_partition_fraction, shuffles)) < 0.12
        max_partition_rows = (
            df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        )
        assert max_partition_rows < 0.12 * REVIEW_COUNT
        assert_matches_sql(df, folder, getattr(sql, f"{name.upper()}_SQL"))


@pytest.mark.parametrize("most_keys", [narrowing.MOST_KEYS, 0])
def test_history_is_filtered_before_shuffle(spark, folder, monkeypatch, most_keys):
    monkeypatch.setattr(narrowing, "MOST_KEYS", most_keys)
    df = queries.baseline_comparison(spark, folder)
    assert (max(get_shuffle_row_counts(df)) <= REVIEW_COUNT) == (most_keys > 0)
    assert_matches_sql(df, folder, sql.BASELINE_COMPARISON_SQL)
