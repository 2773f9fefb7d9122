"""Physical plan tests for performance at scale: pushdown, shuffle counts and skew join handling."""

import re

import pytest
from pyspark.sql import functions as F

from meterlake.cli.commands import REPORTS
from meterlake.plans.baselines import peer_groups, queries
from meterlake.plans.baselines.cohort import EVER_REVIEWED, counted_cohort
from meterlake.plans.baselines.peer import match_peer_baselines
from meterlake.sources.files import ParquetSource
from tests.support import LARGE_DATA_CONF, get_final_plan, session_settings

# Quality reports, operations reports and baselines. Models are excluded because they fit eagerly.
PLANS = {
    name: query for name, query in REPORTS.items() if ".plans." in query.__module__
}


@pytest.fixture(autouse=True)
def as_if_large(spark):
    with session_settings(
        spark, LARGE_DATA_CONF | {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        yield


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLANS)
def test_no_plan_pairs_all_rows_calls_python_or_sorts_in_one_task(
    spark, awkward_dataset, name
):
    plan = get_physical_plan(PLANS[name](spark, awkward_dataset))
    assert not re.search("CartesianProduct|NestedLoopJoin|Python|Pandas", plan)
    assert not re.search(r"Sort .*\n.*Exchange SinglePartition", plan)


@pytest.mark.parametrize("name", [name for name in PLANS if hasattr(queries, name)])
def test_every_join_of_a_baseline_can_split_a_hot_key(spark, awkward_dataset, name):
    def get_children(node):
        return [node.children().apply(i) for i in range(node.children().size())]

    stack = [PLANS[name](spark, awkward_dataset)._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "SortMergeJoin":
            assert [
                get_children(side)[0].nodeName() for side in get_children(node)
            ] == ["Exchange"] * 2
        is_adaptive = node.nodeName() == "AdaptiveSparkPlan"
        stack += [node.executedPlan()] if is_adaptive else get_children(node)


def test_peer_group_outliers_plan_shape_before_checkpoint(
    spark, awkward_dataset, monkeypatch
):
    monkeypatch.setattr(peer_groups, "checkpointed", lambda df: df)
    args = spark, awkward_dataset, "peer_group_outliers"
    test_no_plan_pairs_all_rows_calls_python_or_sorts_in_one_task(*args)
    test_every_join_of_a_baseline_can_split_a_hot_key(*args)


@pytest.mark.parametrize("query", [queries.peer_average, queries.individual_average])
def test_baselines_push_down_filters_and_prune_columns(spark, small_dataset, query):
    plan = get_physical_plan(query(spark, small_dataset))
    assert (
        "EqualTo(order_status_id,5)" in plan and "EqualTo(activity_id,102010)" in plan
    )
    assert not re.search("remarks|reading_text|created_at|measured", plan)


def test_month_filter_is_pushed_down_to_peer_totals(spark, small_dataset):
    source = ParquetSource(spark, small_dataset)
    matched_df = match_peer_baselines(counted_cohort(source, EVER_REVIEWED), source)
    plan = get_physical_plan(
        matched_df.where(F.col("anno").eqNullSafe(2025) & F.col("mes").eqNullSafe(3))
    )
    assert "(cpscanco,2025)" in plan and "(cpscmeco,3)" in plan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("failure_streaks", 1),
        ("overlapping_attempts", 1),
        ("load_volume_checks", 1),
        ("peer_average_rollup", 1),
        ("run_summary", 2),
        ("recent_attempts", 0),
    ],
)
def test_number_of_shuffles(spark, small_dataset, name, shuffles):
    assert (
        get_final_plan(PLANS[name](spark, small_dataset)).count("Exchange") == shuffles
    )
