"""Streaming tests covering out-of-order data, restarts between inputs and micro-batch replay."""

from dataclasses import replace
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from meterlake.clock import utc
from meterlake.sources.files import KNOWN_TABLES, ParquetSource
from meterlake.sources.warehouse import WarehouseSource
from meterlake.streaming import baselines, monitoring, reviews
from meterlake.streaming.inbox import Inbox
from meterlake.streaming.sinks import BatchSink, KeyedSink, await_all
from meterlake.warehouse.partitions import Partitions
from tests.jobs.support import load, refresh, values
from tests.plans.test_baselines import PEER_GROUP, TABLES
from tests.support import assert_rows, create_df, write_tables

NOON = utc(2025, 6, 1, 12)
DAY = timedelta(hours=24)
TICK = timedelta(microseconds=1)


@pytest.fixture
def inbox(spark, tmp_path, warehouse):
    names = ("catalog", "schema", "table", "type", "query")
    control_rows = [(1, *names, "nightly", False), (2, *names, None, True)]
    folder = write_tables(tmp_path / "source", **TABLES, load_control=control_rows)
    return Inbox(str(tmp_path / "inbox"), ParquetSource(spark, folder), warehouse)


def ingest_tables(inbox, stream_name, **tables):
    for name, rows in tables.items():
        df = create_df(inbox.warehouse.spark, KNOWN_TABLES[name], *rows)
        df.write.parquet(inbox.path(name), "append")
    await_all(inbox.start(stream_name))


def simulate_crash_before_commit(inbox):
    """Delete each checkpoint's last commit to simulate a crash between batch write and commit."""
    commit_dirs = list(Path(inbox.warehouse.root).glob("**/progress/commits"))
    assert commit_dirs
    for commit_dir in commit_dirs:
        last_commit = max(commit_dir.glob("[0-9]*"))
        last_commit.unlink()
        (commit_dir / f".{last_commit.name}.crc").unlink()


def attempt(log_id, offset_minutes, status, load=1, rows=None):
    return {
        "id_log": log_id,
        "id_carga": load,
        "fecha_inicio": NOON + timedelta(minutes=offset_minutes),
        "estado": status,
        "filas_escritas": rows,
    }


@pytest.mark.parametrize("small_batch", [baselines.SMALL_BATCH_ROWS, 0])
def test_peer_average(inbox, monkeypatch, small_batch):
    monkeypatch.setattr(baselines, "SMALL_BATCH_ROWS", small_batch)
    ingest_tables(
        inbox, "peer_average", reviews=[(7, 10, 4, 1, NOON), (7, 11, 4, 1), ()]
    )
    simulate_crash_before_commit(inbox)
    ingest_tables(inbox, "peer_average", reviews=[(7, 10, 4, 1, NOON)])
    batch_rows = [
        (average, 7, 4, 1, 10, NOON) for average in (Decimal("3.333333"), None)
    ]
    assert_rows(
        baselines.peer_average_sink(inbox.warehouse).read(), *batch_rows, *batch_rows
    )


def test_peer_stream_fails_on_matched_zero_product_count(inbox):
    write_tables(
        inbox.source.folder, **TABLES | {"peer_stats": [(*PEER_GROUP, 2024, 2, 1, 0)]}
    )
    with pytest.raises(Exception, match="zero divisor"):
        ingest_tables(inbox, "peer_average", reviews=[(7, 10, 4, 1)])
    assert baselines.peer_average_sink(inbox.warehouse).read().isEmpty()


@pytest.mark.parametrize("small_batch", [baselines.SMALL_BATCH_ROWS, 0])
def test_individual_average(inbox, monkeypatch, small_batch):
    monkeypatch.setattr(baselines, "SMALL_BATCH_ROWS", small_batch)
    ingest_tables(
        inbox, "individual_average", reviews=[(7, 10, 4, 2, NOON), (7, 10, 2, 1)]
    )
    ingest_tables(inbox, "individual_average", reviews=[(7, 10, 3, 1, None)])
    expected = [(99, 7, 2, 2, 10, NOON), (4, 7, 2, 1, 10, None), (6, 7, 2, 1, 10, None)]
    assert_rows(baselines.individual_average_sink(inbox.warehouse).read(), *expected)


def test_late_update_to_older_period_does_not_overwrite_current_average(inbox):
    initial = [
        (1, 1, 5, 3, NOON),
        (2, 1, 5, 3, NOON),
        (3, 1, 5, 3, None),
        (1, 1, None, 9, NOON),
    ]
    ingest_tables(inbox, "current_average", consumption_history=initial)
    simulate_crash_before_commit(inbox)
    late = [(1, 1, 4, 8, NOON + DAY), (2, 1, 5, None, NOON + DAY), (2, 1, 5, 3, NOON)]
    ingest_tables(inbox, "current_average", consumption_history=late)
    expected = [
        (1, 1, 5, 3, NOON, 2),
        (2, 1, 5, None, NOON + DAY, 3),
        (3, 1, 5, 3, None, 1),
    ]
    assert_rows(baselines.current_average_sink(inbox.warehouse).read(), *expected)


def test_running_stream_processes_backlog_in_batches_and_ingests_new_files(
    spark, inbox
):
    def append_history(period):
        df = create_df(
            spark, KNOWN_TABLES["consumption_history"], (1, 1, period, 3, NOON)
        )
        df.write.parquet(inbox.path("consumption_history"), "append")

    append_history(1)
    append_history(3)
    (query,) = replace(inbox, batch_bytes=1).start("current_average", every="1 second")
    try:
        query.processAllAvailable()
        append_history(2)
        query.processAllAvailable()
    finally:
        query.stop()
    sink = baselines.current_average_sink(inbox.warehouse)
    assert_rows(sink.read(), (1, 1, 3, 3, NOON, 3))
    assert_rows(sink.table.read().select("batch_id"), (0,), (1,), (2,))


def test_deduplicates_redelivered_reviews(inbox):
    valid = (1, 2, 3, 4, NOON, None, None)
    other = (1, 2, 3, 4, NOON, None, True)
    invalid = (1, None, None, 4, NOON, None, None)
    ingest_tables(inbox, "review_ingest", reviews=[valid, valid, invalid])
    simulate_crash_before_commit(inbox)
    ingest_tables(inbox, "review_ingest", reviews=[invalid, other, valid])
    data_file = next(
        Path(inbox.warehouse.table(reviews.INGESTED_TABLE).folder).rglob("*.parquet")
    )
    data_file.with_name("left-by-a-lost-task.parquet").write_bytes(
        data_file.read_bytes()
    )
    ingested_df = reviews.read_ingested(inbox.warehouse)
    assert not any("lost-task" in name for name in ingested_df.inputFiles())
    assert_rows(ingested_df, (*valid, None), (*other, None), (*invalid, "orcracti"))


def test_activity_is_unmatched_until_review_arrives(inbox):
    def make_activities(*activity_ids):
        return [(activity_id, 0, 102010, 7, NOON) for activity_id in activity_ids]

    def get_matches():
        return reviews.read_matches(inbox.warehouse).select(
            "order_activity_id", "created_at"
        )

    ingest_tables(
        inbox,
        "review_match",
        activities=make_activities(1, 3),
        reviews=[(7, 2, 0, 0, NOON)],
    )
    assert_rows(get_matches(), (1, None), (3, None))
    simulate_crash_before_commit(inbox)
    in_window = [(7, 1, None, None, NOON + DAY)] * 2
    unmatched = [
        (7, 3, 0, 0, NOON - TICK),
        (7, 3, 0, 0, NOON + DAY + TICK),
        (8, 3, 0, 0, NOON),
    ]
    ingest_tables(
        inbox,
        "review_match",
        activities=make_activities(2),
        reviews=in_window + unmatched,
    )
    assert_rows(get_matches(), (1, NOON + DAY), (1, NOON + DAY), (2, NOON), (3, None))


@pytest.mark.parametrize("small_control", [monitoring.SMALL_CONTROL_ROWS, 0])
def test_windows_for_late_failure_include_previously_ingested_attempts(
    inbox, monkeypatch, small_control
):
    monkeypatch.setattr(monitoring, "SMALL_CONTROL_ROWS", small_control)
    ingest_tables(
        inbox,
        "failure_windows",
        load_log=[attempt(1, 15, None), attempt(2, 9999, "EXITOSO")],
    )
    late = [
        attempt(3, 0, "FALLIDO"),
        attempt(4, 1, "FALLIDO", 2),
        attempt(5, 2, "FALLIDO", 99),
    ]
    ingest_tables(inbox, "failure_windows", load_log=late)
    starts = [NOON - timedelta(minutes=minutes) for minutes in (0, 15, 30, 45)]
    assert_rows(
        monitoring.failure_windows(inbox.warehouse).read(),
        *(
            ("nightly", start, attempts, 1, NOON)
            for start, attempts in zip(starts, [2, 2, 2, 1])
        ),
        *((None, start, 2, 2, NOON + timedelta(minutes=2)) for start in starts),
    )


def test_late_success_between_failures_corrects_load_status(inbox):
    board = monitoring.StatusBoard(inbox.warehouse)
    failures = [
        attempt(1, 0, "FALLIDO"),
        attempt(2, 5, "FALLIDO"),
        attempt(4, 5, "FALLIDO"),
    ]
    ingest_tables(
        inbox, "load_status", load_log=[*failures, attempt(9, 0, None, load=2)]
    )
    assert_rows(
        board.read(), (1, 4, "FALLIDO", None, None, 3), (2, 9, None, None, None, 0)
    )
    simulate_crash_before_commit(inbox)
    ingest_tables(inbox, "load_status", load_log=[attempt(3, 5, "EXITOSO", rows=8)])
    corrected_status = (1, 4, "FALLIDO", NOON + timedelta(minutes=5), 8, 1)
    assert_rows(board.read(), corrected_status, (2, 9, None, None, None, 0))


def test_monitoring_streams_read_warehouse_load_log(warehouse):
    log_inbox = Inbox(None, WarehouseSource(warehouse), warehouse)
    for run_id in ("r1", "r2"):
        refresh(
            warehouse, run_id, load("sound", values(1)), load("broken", values(None))
        )
        await_all(log_inbox.start("load_status") + log_inbox.start("failure_windows"))
    status_df = (
        monitoring.StatusBoard(warehouse).read().select("last_estado", "failures_since")
    )
    assert_rows(status_df, ("EXITOSO", 0), ("FALLIDO", 2))
    windows_df = monitoring.failure_windows(warehouse).read()
    assert_rows(
        windows_df.select("job_name", "attempts", "failures"), *[("job", 4, 2)] * 4
    )


def test_crash_during_batch_compaction_does_not_duplicate_rows(
    spark, warehouse, monkeypatch
):
    sink = BatchSink(warehouse.table("t"), "v INT", compact_every=2).ensure()
    for batch_id in range(4):
        sink.write(create_df(spark, "v INT", (batch_id,)), batch_id)
    with monkeypatch.context() as patch:
        patch.setattr(Partitions, "drop", lambda partitions, names: None)
        sink.write(create_df(spark, "v INT", (4,)), 4)
    assert_rows(sink.read(), *((n,) for n in range(5)))
    sink.write(create_df(spark, "v INT", (4,)), 4)
    assert_rows(sink.table.read(), (0, -2), (1, -2), (2, -4), (3, -4), (4, 4))


def test_status_board_prunes_failures_before_last_success(spark, warehouse):
    board = monitoring.StatusBoard(warehouse, compact_every=1)
    board.ensure()
    initial = [
        attempt(1, 1, "FALLIDO"),
        attempt(2, 2, "EXITOSO"),
        attempt(4, 4, "FALLIDO"),
    ]
    late = [attempt(0, 0, "FALLIDO"), attempt(3, 3, "FALLIDO")]
    for batch_id, batch in enumerate([initial, late]):
        board.apply(create_df(spark, KNOWN_TABLES["load_log"], *batch), batch_id)
    assert_rows(board.read().select("failures_since"), (2,))
    assert_rows(
        warehouse.table("load_status_failures").read().select("id_log"), (3,), (4,)
    )


def test_keyed_sink_compaction_drops_superseded_rows(spark, warehouse):
    sink = KeyedSink(
        warehouse.table("t"), "k INT, v INT", ["k"], compact_every=3
    ).ensure()
    for batch_id, row in enumerate([(1, 1), (None, 2), (1, 3), (None, 4)]):
        sink.upsert(create_df(spark, "k INT, v INT", row), batch_id)
    assert_rows(sink.read(), (1, 3), (None, 4))
    assert sink.table.read().count() == 3
