from datetime import timedelta

import pytest

from meterlake.clock import utc
from meterlake.warehouse.catalog import ATTEMPTS_VIEW
from meterlake.warehouse.control import Load
from tests.support import assert_rows, collect_plan_nodes, records

LOAD = Load("lake", "sales", "orders", "all_orders", id=7)
START = utc(2025, 1, 1) + timedelta(seconds=0.9)
DAY = timedelta(hours=24)


@pytest.fixture
def log(warehouse):
    warehouse.ensure_bookkeeping()
    return warehouse.log


def test_attempt_has_single_row_before_and_after_completion(warehouse, log):
    attempt = log.open(LOAD, "run 'a'", "someone", START)
    (initial_record,) = records(log.attempts())
    assert {
        name: value for name, value in initial_record.items() if value is not None
    } == {
        "id_log": attempt.id,
        "id_carga": 7,
        "tabla_destino": "orders",
        "query_key": "all_orders",
        "run_id": "run 'a'",
        "fecha_inicio": START,
        "estado": "INICIADO",
        "usuario_ejecutor": "someone",
    }
    end = START + timedelta(seconds=0.2)
    log.succeed(attempt, end, 3, 2**40, "/snapshots/orders/a")
    outcome = {
        "fecha_fin": end,
        "duracion_segundos": 1.0,
        "estado": "EXITOSO",
        "filas_leidas": 3,
        "filas_escritas": 2**40,
        "parquet_path": "/snapshots/orders/a",
    }
    assert records(log.attempts()) == [initial_record | outcome]
    assert records(warehouse.table(ATTEMPTS_VIEW).read()) == [initial_record | outcome]


def test_fail_closes_only_given_attempt_and_truncates_error(log):
    # Synthetic error message that contains quotes and exceeds the log's length limit.
    error = 'it\'s "ñ"\n' * 600
    killed_attempt, retry_attempt = (
        log.open(LOAD, "a", "someone", START) for _ in range(2)
    )
    log.fail(retry_attempt, START, error)
    assert killed_attempt.id < retry_attempt.id
    assert_rows(
        log.attempts().select("id_log", "estado", "filas_escritas", "mensaje_error"),
        (killed_attempt.id, "INICIADO", None, None),
        (retry_attempt.id, "FALLIDO", None, error[:4000]),
    )


def test_close_stale_is_idempotent_and_late_success_takes_precedence(log):
    slow_attempt = log.open(LOAD, "slow", "someone", START)
    log.open(LOAD, "killed", "someone", START)
    assert log.close_stale(START + DAY) == 0
    assert [log.close_stale(START + 2 * DAY) for _ in range(2)] == [2, 0]
    log.succeed(slow_attempt, START + 3 * DAY, 1, 1, "/snapshots/orders/slow")
    expected_rows = [
        ("slow", "EXITOSO", 3 * 86400.0),
        ("killed", "FALLIDO", 2 * 86400.0),
    ]
    assert_rows(
        log.attempts().select("run_id", "estado", "duracion_segundos"), *expected_rows
    )
    log.compact(START + 9 * DAY)
    assert_rows(
        log.attempts().select("run_id", "estado", "duracion_segundos"), *expected_rows
    )


def test_compacting_past_days_preserves_concurrent_write(log, monkeypatch):
    for run_id in "ab":
        log.succeed(log.open(LOAD, run_id, "someone", START), START, 1, 1, "/snapshots")
    overnight_attempt = log.open(LOAD, "overnight", "someone", START)
    today = START + 1.5 * DAY
    original_replace_partitions = log.table.replace_partitions

    def replace_after_concurrent_write(df):
        log.fail(overnight_attempt, today, "made up")
        return original_replace_partitions(df)

    monkeypatch.setattr(log.table, "replace_partitions", replace_after_concurrent_write)
    assert [log.compact(today) for _ in range(2)] == [3, 0]
    assert len(log.table.read().inputFiles()) == 2
    expected_rows = [("a", "EXITOSO"), ("b", "EXITOSO"), ("overnight", "FALLIDO")]
    assert_rows(log.attempts().select("run_id", "estado"), *expected_rows)


def test_attempts_since_prunes_older_partitions(log):
    for day in range(4):
        log.fail(
            log.open(LOAD, f"day {day}", "someone", START + day * DAY),
            START + 3 * DAY,
            "x",
        )
    recent_df = log.attempts(since=START + 2 * DAY).select("run_id", "estado")
    scans = [
        node
        for node in collect_plan_nodes(recent_df)
        if node.nodeName().startswith("Scan")
    ]
    assert {scan.metrics().apply("numPartitions").value() for scan in scans} == {2}
    assert_rows(recent_df, ("day 2", "FALLIDO"), ("day 3", "FALLIDO"))
