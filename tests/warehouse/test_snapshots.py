from pathlib import Path

import pytest

from tests.support import assert_rows, create_df


def test_write_overwrites_only_snapshot_with_same_run_id(spark, warehouse):
    store = warehouse.snapshots
    table = warehouse.table("t")
    for run_id, value in [("a", 1), ("b", 2), ("a", 3), ("..", 4), ("*", 5)]:
        snapshot = store.write(
            create_df(spark, "v INT", (value,), (value,)), table, run_id
        )
        assert snapshot.row_count == 2
        assert (
            Path(snapshot.path).resolve().parents[1]
            == Path(store.root) / "lake_main/consumos/t"
        )
    assert_rows(store.read(table, "a"), (3,), (3,))
    assert_rows(store.read(table, "*"), (5,), (5,))
    assert_rows(store.diff(table, "a", "b"), (3, 2, 0, "removed"), (2, 0, 2, "added"))


def test_failed_overwrite_preserves_previous_snapshot(spark, warehouse):
    store = warehouse.snapshots
    table = warehouse.table("t")
    previous_snapshot = store.write(
        create_df(spark, "v INT", (1,)), table, "2025-07-01"
    )
    with pytest.raises(Exception, match="made up"):
        store.write(
            spark.range(1).selectExpr("int(raise_error('made up')) v"),
            table,
            "2025-07-01",
        )
    assert_rows(store.read(table, "2025-07-01"), (1,))
    assert list(Path(previous_snapshot.path).parent.iterdir()) == [
        Path(previous_snapshot.path)
    ]


def test_empty_snapshot_preserves_schema(spark, warehouse):
    store = warehouse.snapshots
    table = warehouse.table("t")
    store.write(create_df(spark, "v INT, w DECIMAL(5,2)"), table, "a")
    assert store.read(table, "a").dtypes == [("v", "int"), ("w", "decimal(5,2)")]
