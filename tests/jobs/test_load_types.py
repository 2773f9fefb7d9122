import pytest
from pyspark.sql import functions as F

from meterlake.clock import EXTRACT_TIME
from meterlake.codes import CHILD, INCREMENTAL, QUARANTINE
from meterlake.jobs.definition import Job
from meterlake.jobs.setup import set_up
from meterlake.warehouse import mutations
from tests.jobs.support import (
    content,
    die,
    get_load_errors,
    load,
    get_logged_attempts,
    refresh,
    saved,
    values,
)
from tests.support import assert_rows, reopen_warehouse


def make_incremental_load(*numbers):
    return load(
        "a", values(*numbers), "v INT", load_type=INCREMENTAL, filter_column="v"
    )


def child(table, parent, query, **options):
    return load(
        table, query, load_type=CHILD, parent=parent, **{"join_column": "v", **options}
    )


def test_incremental_load_ingests_rows_above_watermark_and_null_rows_once(warehouse):
    refresh(warehouse, "r1", make_incremental_load(None))
    refresh(warehouse, "r2", make_incremental_load(None, 1, 2, 2))
    refresh(warehouse, "r3", make_incremental_load(None, 1, 2, 2))
    refresh(warehouse, "r4", make_incremental_load(None, 1, 2, 2, 3))
    expected = [(None, "r1"), (1, "r2"), (2, "r2"), (2, "r2"), (3, "r4")]
    assert_rows(content(warehouse, "a"), *expected)
    assert get_logged_attempts(warehouse, "filas_escritas") == [(1,), (3,), (0,), (1,)]


def test_rerunning_completed_increment_preserves_snapshot(warehouse):
    for numbers in [(1, 2), (1, 2), (1, 2, 3)]:
        refresh(warehouse, "r1", make_incremental_load(*numbers))
    assert_rows(saved(warehouse, "a", "r1"), (1,), (2,), (3,))


@pytest.mark.parametrize("next_run", ["r2", "r3"])
def test_next_run_does_not_duplicate_rows_written_before_crash(
    warehouse, monkeypatch, next_run
):
    refresh(warehouse, "r1", make_incremental_load(1))
    monkeypatch.setattr(warehouse.table("a_mark"), "replace", die)
    with pytest.raises(KeyboardInterrupt):
        refresh(warehouse, "r2", make_incremental_load(1, 2))
    assert_rows(content(warehouse, "a"), (1, "r1"), (2, "r2"))
    refresh(reopen_warehouse(warehouse), next_run, make_incremental_load(1, 2, 3))
    assert_rows(content(warehouse, "a"), (1, "r1"), (2, next_run), (3, next_run))


def test_child_load_runs_after_parent_and_is_filtered_by_semi_join(warehouse):
    parent_load = load(
        "parent", f"SELECT v AS w FROM ({values(1, 1, 2, None)})", "w INT", order=9
    )
    child_load = child(
        "child", "parent", values(1, 2, 2, 3, None), order=1, join_column="v = w"
    )
    assert get_load_errors(refresh(warehouse, "r1", parent_load, child_load)) == [
        ("parent", None),
        ("child", None),
    ]
    assert_rows(content(warehouse, "child"), (1, "r1"), (2, "r1"), (2, "r1"))


def test_failed_parent_blocks_downstream_loads(warehouse):
    loads = [load("a", values(None)), child("b", "a", die), child("c", "b", die)]
    report = refresh(warehouse, "r1", *loads)
    assert all("has not succeeded" in error for _, error in get_load_errors(report)[1:])
    assert get_logged_attempts(warehouse, "estado") == [("FALLIDO",)] * 3


def test_dependency_cycle_fails_instead_of_hanging(warehouse):
    loads = [
        load("a", values(1)),
        child("b", "a", values(1)),
        child("c", "b", values(1)),
    ]
    set_up(warehouse, Job("job", loads), EXTRACT_TIME)
    is_b = F.col("tabla_destino") == "b"
    mutations.update_where(warehouse.control.table, is_b, {"query_padre_id": F.lit(3)})
    report = refresh(warehouse, "r1", *loads, parallel=2)
    assert [outcome.succeeded for outcome in report.outcomes] == [True, False, False]


def test_invalid_rows_are_quarantined_with_raw_values(warehouse):
    query = "SELECT explode(array('1', 'one', NULL)) AS v"
    refresh(warehouse, "r1", load("a", query, load_type=QUARANTINE)).raise_if_failed()
    assert_rows(content(warehouse, "a"), (1, "r1"))
    quarantined_df = (
        warehouse.table("a_quarantine").read().select("v", "reason", "raw.v")
    )
    assert_rows(quarantined_df, (None, "bad_cast", "one"), (None, "null_key", None))
    assert get_logged_attempts(warehouse, "filas_leidas", "filas_escritas") == [(3, 1)]
    report = refresh(
        warehouse, "r2", load("a", "SELECT 1 AS other", load_type=QUARANTINE)
    )
    assert "are missing" in report.outcomes[0].error
