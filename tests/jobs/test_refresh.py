import re
from dataclasses import replace
from functools import partial
from threading import Barrier

import pytest

from meterlake.clock import EXTRACT_TIME
from meterlake.codes import FULL_OVERWRITE
from meterlake.jobs.daily import INDIVIDUAL_LOAD, PEER_LOAD, run_job
from meterlake.jobs.definition import Job
from meterlake.jobs.queries import control_driven_refresh, fixed_clock_run
from meterlake.jobs.refresh import Refresher, replay
from meterlake.jobs.registry import QueryRegistry, TwoStepQuery
from meterlake.jobs.run import LoadsFailedError, Run
from meterlake.jobs.setup import set_up
from meterlake.jobs.sql import BASELINE_SIZES_SQL
from meterlake.sources.warehouse import WarehouseSource
from meterlake.threads import run_concurrently
from meterlake.warehouse.schemas import CONTROL_COLUMNS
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
from tests.plans.test_baselines import TABLES
from tests.support import (
    assert_rows,
    create_df,
    reopen_warehouse,
    run_sql,
    collect_tuples,
    write_tables,
)


def test_failed_load_preserves_target_and_snapshot_without_blocking_other_loads(
    warehouse,
):
    refresh(warehouse, "r1", load("a", values(1)), load("b", values(1)))
    job = Job("job", [load("a", values(2, None)), load("b", values(2, 2))])
    with pytest.raises(LoadsFailedError, match="1 of 2 loads"):
        run_job(job, WarehouseSource(warehouse), warehouse, fixed_clock_run("r2"))
    assert_rows(content(warehouse, "a"), (1, "r1"))
    assert_rows(content(warehouse, "b"), (2, "r2"), (2, "r2"))
    assert_rows(saved(warehouse, "a", "r2"), (2,), (None,))
    log_columns = ["estado", "filas_leidas", "parquet_path", "mensaje_error"]
    failure, success = get_logged_attempts(warehouse, *log_columns)[2:]
    (path,) = warehouse.snapshots.attempts(warehouse.table("b"), "r2")
    assert success == ("EXITOSO", 2, path, None)
    assert failure[:3] == ("FALLIDO", None, None)
    assert (
        failure[3].startswith("Traceback") and "required column v is null" in failure[3]
    )


def test_control_table_determines_load_selection_and_order(warehouse):
    overrides = {
        "unordered": {"order": None},
        "second": {"order": 20},
        "first": {"order": 10},
        "disabled": {"enabled": False},
        "foreign": {"job_name": "Job"},
        "bad_key": {"order": 20, "query_key": "absent"},
        "bad_type": {"order": 30, "load_type": "QUERY_INCREMENTAL"},
    }
    loads = [load(table, values(1)) for table in overrides]
    rows = set_up(warehouse, Job("job", loads), EXTRACT_TIME)
    warehouse.control.reset(
        [replace(row, **overrides[row.table]) for row in rows], EXTRACT_TIME
    )
    summary = refresh(warehouse, "r1", *loads).summary()
    assert get_logged_attempts(warehouse, "tabla_destino", "estado") == [
        ("first", "EXITOSO"),
        ("second", "EXITOSO"),
        ("bad_key", "FALLIDO"),
        ("bad_type", "FALLIDO"),
        ("unordered", "EXITOSO"),
    ]
    assert (summary["total"], summary["exitosas"], summary["fallidas"]) == (5, 3, 2)
    assert all(content(warehouse, table).isEmpty() for table in list(overrides)[3:])


def test_restarting_killed_run_with_same_id_does_not_duplicate_rows(
    warehouse, monkeypatch
):
    refresh(warehouse, "r0", load("a", values(0)))
    monkeypatch.setattr(warehouse.table("a"), "replace", die)
    with pytest.raises(KeyboardInterrupt):
        refresh(warehouse, "r1", load("a", values(1, 1)))
    warehouse = reopen_warehouse(warehouse)
    assert_rows(content(warehouse, "a"), (0, "r0"))
    refresh(warehouse, "r1", load("a", values(1, 1)))
    assert_rows(content(warehouse, "a"), (1, "r1"), (1, "r1"))
    assert_rows(saved(warehouse, "a", "r1"), (1,), (1,))
    assert get_logged_attempts(warehouse, "estado") == [
        ("EXITOSO",),
        ("INICIADO",),
        ("EXITOSO",),
    ]


def test_empty_result_succeeds_and_replay_restores_previous_rows(warehouse):
    refresh(warehouse, "r1", load("a", values(1)))
    assert get_load_errors(refresh(warehouse, "r2", load("a", values()))) == [
        ("a", None)
    ]
    assert content(warehouse, "a").isEmpty()
    row = warehouse.control.find("job", "a")
    replay(warehouse, row, "r1", fixed_clock_run("undo")).raise_if_failed()
    assert (
        not replay(warehouse, row, "never ran", fixed_clock_run("mistake"))
        .outcomes[0]
        .succeeded
    )
    assert_rows(content(warehouse, "a"), (1, "undo"))
    assert get_logged_attempts(warehouse, "run_id", "parquet_path")[2:] == [
        ("undo", *warehouse.snapshots.attempts(warehouse.table("a"), "r1")),
        ("mistake", None),
    ]


def test_replay_isolates_same_named_targets_in_different_schemas(spark, warehouse):
    job = Job("job", [load("north", values(1)), load("south", values(2))])
    warehouse.ensure_bookkeeping()
    control_rows = [
        (
            load_id,
            "c",
            definition.table,
            "t",
            FULL_OVERWRITE,
            definition.query_key,
            "job",
            True,
        )
        for load_id, definition in enumerate(job.loads)
    ]
    warehouse.control.table.append(create_df(spark, CONTROL_COLUMNS, *control_rows))
    north, south = warehouse.control.loads("job")
    targets = [
        warehouse.target(row).ensure(job.loads[0].target_spec) for row in (north, south)
    ]
    Refresher.of(job, warehouse, WarehouseSource(warehouse)).refresh(
        "job", fixed_clock_run("r1")
    )
    replay(warehouse, north, "r1", fixed_clock_run("undo")).raise_if_failed()
    assert [
        collect_tuples(target.read().select("v", "_run_id")) for target in targets
    ] == [
        [(1, "undo")],
        [(2, "r1")],
    ]


def test_replay_ignores_failed_reruns(warehouse):
    for query in (values(1), "SELECT int(raise_error('made up')) AS v", values(None)):
        refresh(warehouse, "r1", load("a", query))
    replay(warehouse, warehouse.control.find("job", "a"), "r1", fixed_clock_run("undo"))
    assert get_logged_attempts(warehouse, "estado") == [
        ("EXITOSO",),
        ("FALLIDO",),
        ("FALLIDO",),
        ("EXITOSO",),
    ]
    assert_rows(content(warehouse, "a"), (1, "undo"))


def test_empty_and_ambiguous_target_names_do_not_block_loads(spark, tmp_path):
    targets = [
        ("c", "s", ""),
        ("a__b", "c", "t"),
        ("a", "b__c", "t"),
        ("a", "b__c", "T"),
    ]
    targets += [("c", "s", "too long" * 99), ("", "", "t")]
    query_keys = [PEER_LOAD.query_key, INDIVIDUAL_LOAD.query_key]
    control_rows = [
        (
            load_id,
            *target,
            FULL_OVERWRITE,
            query_keys[load_id % 2],
            "baseline_daily",
            True,
        )
        for load_id, target in enumerate(targets)
    ]
    outcomes_df = control_driven_refresh(
        spark, write_tables(tmp_path, **TABLES, load_control=control_rows)
    )
    assert_rows(
        outcomes_df.select("id_carga", "filas"), *enumerate([2, 2, 2, 2, None, 2])
    )


def test_shared_first_step_is_computed_once_per_run(warehouse):
    calls = []

    def run_first_step(source):
        calls.append(len(calls))
        return source.query(values(calls[-1]))

    loads = [
        load(table, TwoStepQuery(run_first_step, lambda df, source: df))
        for table in ("a", "b")
    ]
    for run_id in ("r1", "r2"):
        refresh(warehouse, run_id, *loads)
    assert calls == [0, 1]
    assert_rows(
        content(warehouse, "a").union(content(warehouse, "b")), (1, "r2"), (1, "r2")
    )


def make_barrier_query(parties):
    """Build a query that blocks until `parties` loads are running it concurrently."""
    barrier = Barrier(parties, timeout=60)
    return lambda source: source.query(values(barrier.wait()))


def test_loads_with_same_order_run_concurrently_before_later_loads(warehouse):
    def union_upstream(source):
        return source.table("a").union(source.table("b"))

    barrier_query = make_barrier_query(2)
    loads = [load("a", barrier_query, order=1), load("b", barrier_query, order=1)]
    refresh(
        warehouse, "r1", *loads, load("c", union_upstream, order=2), parallel=3
    ).raise_if_failed()
    assert_rows(content(warehouse, "c"), (0, "r1"), (1, "r1"))


def test_concurrent_jobs_write_to_shared_log(spark, warehouse):
    barrier_query = make_barrier_query(2)
    jobs = [Job(name, [load(name, barrier_query)]) for name in ("a", "b")]
    for job in jobs:
        set_up(warehouse, job, EXTRACT_TIME)
    runs = [
        partial(
            refresh,
            reopen_warehouse(warehouse),
            job.name,
            *job.loads,
            job_name=job.name,
        )
        for job in jobs
    ]
    run_concurrently(spark, runs, 2)
    log_rows = get_logged_attempts(
        warehouse, "id_log", "run_id", "tabla_destino", "estado"
    )
    assert sorted(row[1:] for row in log_rows) == [
        ("a", "a", "EXITOSO"),
        ("b", "b", "EXITOSO"),
    ]
    assert log_rows[0][0] != log_rows[1][0]


def test_refresh_from_exported_control_table_runs_to_completion(spark, small_dataset):
    expected_sql = f"""
        SELECT id_carga, row_number() OVER (ORDER BY orden_ejecucion NULLS LAST, id_carga),
            tabla_destino, if(size IS NULL, 'FALLIDO', 'EXITOSO'), size, size IS NULL,
            count(*) OVER (), count(size) OVER (), count(*) OVER () - count(size) OVER ()
        FROM load_control LEFT JOIN ({BASELINE_SIZES_SQL})
            ON query_key = target_query AND tipo_carga = 'QUERY_FULL_OVERWRITE'
        WHERE activa AND job_name = 'baseline_daily'"""
    outcomes_df = control_driven_refresh(spark, small_dataset)
    actual_df = outcomes_df.withColumn(
        "error_message", outcomes_df.error_message.isNotNull()
    )
    assert_rows(actual_df, *collect_tuples(run_sql(small_dataset, expected_sql)))


def test_registry_rejects_conflicting_queries_for_same_key():
    registry = QueryRegistry()
    registry.register("key", "SELECT 1")
    with pytest.raises(ValueError, match="already registered"):
        registry.register("key", "SELECT 2")


def test_manual_run_gets_unique_id():
    assert re.fullmatch("manual_[0-9a-f]{8}", Run().id)
    assert Run().id != Run().id
