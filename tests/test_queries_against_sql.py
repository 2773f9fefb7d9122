"""Check that every query with a SQL equivalent matches DuckDB's result for that SQL."""

from importlib import import_module

import pytest

from tests.support import assert_matches_sql

PACKAGES = [
    "plans.baselines",
    "plans.operations",
    "plans.quality",
    "sources",
    "jobs",
    "models",
]

# Queries that process ordered groups and use a different code path for large groups.
ORDERED_QUERIES = [
    "active_loads",
    "calendar_audit",
    "failure_streaks",
    "history_gaps",
    "individual_average_as_of",
    "load_volume_checks",
    "overlapping_attempts",
    "resume_plan",
    "review_backlog_daily",
    "snapshot_retention",
]


def _discover_queries_with_sql():
    for package in PACKAGES:
        statements = vars(import_module(f"meterlake.{package}.sql"))
        for name, query in vars(import_module(f"meterlake.{package}.queries")).items():
            if f"{name.upper()}_SQL" in statements:
                yield name, (query, statements[f"{name.upper()}_SQL"])


QUERIES_WITH_SQL = dict(_discover_queries_with_sql())


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql(spark, dataset, name):
    query, sql = QUERIES_WITH_SQL[name]
    assert_matches_sql(query(spark, dataset), dataset, sql)


@pytest.mark.parametrize("name", ORDERED_QUERIES)
def test_query_matches_sql_when_groups_are_split(
    spark, awkward_dataset, tiny_groups, name
):
    query, sql = QUERIES_WITH_SQL[name]
    assert_matches_sql(query(spark, awkward_dataset), awkward_dataset, sql)
