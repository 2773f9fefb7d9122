from datetime import timedelta

import pytest

from meterlake.clock import EXTRACT_TIME
from meterlake.jobs.daily import BASELINE_JOB, INDIVIDUAL_LOAD, PEER_LOAD
from meterlake.jobs.setup import set_up
from meterlake.jobs.validation import ValidationError, validate
from meterlake.warehouse.layout import TableSpec
from tests.support import assert_rows, create_df


def test_reports_all_checks_even_when_some_fail(spark, warehouse):
    drifted_schema = "PROM INT, sesunuse BIGINT, extra INT"
    warehouse.table(PEER_LOAD.table).ensure(TableSpec(drifted_schema)).append(
        create_df(spark, drifted_schema, (1, 1), *[(1, None)] * 6)
    )
    load = set_up(warehouse, BASELINE_JOB, EXTRACT_TIME)[0]
    for age in (timedelta(hours=1), timedelta(hours=1, microseconds=1)):
        attempt = warehouse.log.open(load, "run", "someone", EXTRACT_TIME - age)
        warehouse.log.fail(attempt, EXTRACT_TIME, "made up")

    result = validate(warehouse, BASELINE_JOB, EXTRACT_TIME)
    assert_rows(
        result.checks,
        ("not_empty", PEER_LOAD.table, 7, True),
        ("required_columns", PEER_LOAD.table, 5, False),
        ("key_not_null", PEER_LOAD.table, 6, False),
        ("not_empty", INDIVIDUAL_LOAD.table, 0, False),
        ("required_columns", INDIVIDUAL_LOAD.table, 0, True),
        ("key_not_null", INDIVIDUAL_LOAD.table, 0, True),
        ("recent_failures", "load_log", 1, False),
    )
    assert [len(rows) for rows in result.previews.values()] == [5, 0]
    assert [row.list_position for row in result.recent_attempts] == [1, 2]
    with pytest.raises(ValidationError, match="recent_failures of load_log saw 1"):
        result.raise_if_failed()
