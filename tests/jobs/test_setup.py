from dataclasses import replace
from functools import partial
from pathlib import Path
from threading import Event

import pytest
from pyspark.sql import functions as F

from meterlake.clock import utc
from meterlake.jobs.daily import BASELINE_JOB, INDIVIDUAL_LOAD, PEER_LOAD
from meterlake.jobs.definition import Job
from meterlake.jobs.refresh import Refresher
from meterlake.jobs.run import Run
from meterlake.jobs.setup import NotReadyError, reseed, set_up
from meterlake.sources.warehouse import WarehouseSource
from meterlake.threads import run_concurrently
from meterlake.warehouse import locks, mutations
from meterlake.warehouse.control import CONTROL_SPEC
from tests.support import assert_rows, create_df, reopen_warehouse

MONDAY, TUESDAY = utc(2025, 6, 2), utc(2025, 6, 3)
CHECKED_COLUMNS = [
    "id_carga",
    "activa",
    "orden_ejecucion",
    "fecha_creacion",
    "fecha_modificacion",
]


def test_set_up_preserves_manual_edits_and_reseed_reverts_them(warehouse):
    set_up(warehouse, BASELINE_JOB, MONDAY)
    control_table = warehouse.control.table
    updates = {"activa": F.lit(False), "orden_ejecucion": F.lit(None)}
    mutations.update_where(control_table, F.col("id_carga") == 2, updates)
    loads = set_up(warehouse, BASELINE_JOB, TUESDAY)
    assert [(load.id, load.enabled) for load in loads] == [(2, False), (1, True)]
    reseed(warehouse, BASELINE_JOB, TUESDAY)
    expected = [(1, True, 10, MONDAY, TUESDAY), (2, True, 20, MONDAY, TUESDAY)]
    assert_rows(control_table.read().select(CHECKED_COLUMNS), *expected)


def test_set_up_raises_when_another_job_owns_all_tables(warehouse):
    set_up(warehouse, BASELINE_JOB, MONDAY)
    with pytest.raises(NotReadyError, match="has no control row"):
        set_up(warehouse, replace(BASELINE_JOB, name="latecomer"), MONDAY)


def _run_interleaved(spark, monkeypatch, table, method_name, slow_writer, fast_writer):
    """Pause `slow_writer` before it calls `method_name` on `table` so `fast_writer` can run."""
    write = getattr(table, method_name)
    write_reached = Event()
    fast_writer_done = Event()

    def delayed_write(df):
        write_reached.set()
        fast_writer_done.wait(4)
        write(df)

    def run_fast_writer():
        write_reached.wait(60)
        fast_writer()
        fast_writer_done.set()

    monkeypatch.setattr(table, method_name, delayed_write)
    run_concurrently(spark, [slow_writer, run_fast_writer], 2)


def test_concurrent_set_up_of_new_jobs_assigns_distinct_ids(
    spark, warehouse, monkeypatch
):
    slow = partial(set_up, warehouse, Job("slow", [PEER_LOAD]), MONDAY)
    fast = partial(
        set_up, reopen_warehouse(warehouse), Job("quick", [INDIVIDUAL_LOAD]), MONDAY
    )
    control_table = warehouse.control.table
    _run_interleaved(spark, monkeypatch, control_table, "append", slow, fast)
    assert_rows(
        control_table.read().select("job_name", "id_carga"), ("slow", 1), ("quick", 2)
    )


def test_concurrent_edit_and_seed_preserve_both_rows(spark, warehouse, monkeypatch):
    control = warehouse.control
    (load,) = set_up(warehouse, Job("edited", [PEER_LOAD]), MONDAY)
    edit = partial(control.edit, load, TUESDAY, enabled=False)
    seed = partial(
        set_up, reopen_warehouse(warehouse), Job("seeded", [INDIVIDUAL_LOAD]), MONDAY
    )
    _run_interleaved(spark, monkeypatch, control.table, "replace", edit, seed)
    control_df = control.table.read().select("job_name", "activa")
    assert_rows(control_df, ("edited", False), ("seeded", True))


def test_stale_lock_blocks_edits_but_not_daily_set_up(warehouse, monkeypatch):
    load, _ = set_up(warehouse, BASELINE_JOB, MONDAY)
    Path(
        warehouse.control.table.folder, "writers", "holder_of_a_killed_process"
    ).mkdir()
    monkeypatch.setattr(locks, "WAIT_SECONDS", 0)
    with pytest.raises(locks.LockTimeoutError, match="killed_process"):
        warehouse.control.edit(load, TUESDAY, enabled=False)
    assert all(load.enabled for load in set_up(warehouse, BASELINE_JOB, TUESDAY))


def test_sql_inserted_rows_get_timestamps_on_insert_and_ids_on_set_up(spark, warehouse):
    job = Job("by_hand", [])
    control_table = warehouse.ensure_bookkeeping()[0]
    spark.sql(f"""
        INSERT INTO {control_table.name} (
            catalog_destino, schema_destino, tabla_destino, tipo_carga, query_key, job_name, activa)
        SELECT 'c', 's', explode(array('t', 'u')), 'type', 'query', 'by_hand', true""")
    assert control_table.read().dropna(subset=list(CONTROL_SPEC.stamped)).count() == 2
    report = Refresher.of(job, warehouse, WarehouseSource(warehouse)).refresh(
        job.name, Run()
    )
    assert ["no id_carga" in outcome.error for outcome in report.outcomes] == [
        True,
        True,
    ]
    assert len({load.id for load in set_up(warehouse, job, MONDAY)} - {None}) == 2


def test_rejects_job_with_duplicate_target_tables(warehouse):
    with pytest.raises(ValueError, match="same table"):
        set_up(warehouse, replace(BASELINE_JOB, loads=[PEER_LOAD, PEER_LOAD]), MONDAY)


def test_migrating_control_table_without_job_name_is_idempotent(spark, warehouse):
    legacy_schema = CONTROL_SPEC.columns.replace("job_name STRING, ", "")
    control_table = warehouse.control.table.ensure(
        replace(CONTROL_SPEC, columns=legacy_schema)
    )
    tables = {4: "balances", 5: "Balances", 9: PEER_LOAD.table}
    rows = [
        (load_id, "c", "s", table, "old", "q", False)
        for load_id, table in tables.items()
    ]
    control_table.append(create_df(spark, legacy_schema, *rows))
    for _ in range(2):
        reseed(warehouse, BASELINE_JOB, TUESDAY, owners={"bronze": ["balances"]})
    assert_rows(
        control_table.read().select("job_name", "catalog_destino", *CHECKED_COLUMNS),
        ("bronze", "c", 4, False, None, None, None),
        (None, "c", 5, False, None, None, None),
        ("baseline_daily", "c", 9, True, 10, None, TUESDAY),
        ("baseline_daily", "lake_main", 10, True, 20, TUESDAY, TUESDAY),
    )
