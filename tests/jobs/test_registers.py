from meterlake.clock import utc
from meterlake.jobs.registers import PERIOD_BUCKET, merge_averages, register_readings
from meterlake.sources.schemas import BILLING_TABLES
from tests.support import assert_rows, create_df

MAY, JUNE, JULY = (utc(2025, month, 1) for month in (5, 6, 7))


def test_register_readings_does_not_update_existing_records(spark, warehouse):
    extracts = {
        "r1": [
            (1, 0, 1, 1, None, 1),
            (1, 0, 1, 1, JUNE),
            (1, 0, 1, 1, JUNE, 9),
            (None, 0, 1, 1),
        ],
        "r2": [(1, 0, 1, 1, MAY, 5), (2, 0, 1, 1, None, None)],
    }
    for run_id, rows in extracts.items():
        table = register_readings(
            warehouse, create_df(spark, BILLING_TABLES["reviews"], *rows), run_id
        )
    assert_rows(table.read(), (1, 1, 1, JUNE, 9, "r1"), (2, 1, 1, None, None, "r2"))


def test_merge_averages_preserves_creation_metadata_and_is_idempotent(spark, warehouse):
    initial = [
        (1, 1, 1, 7, None),
        (1, 1, 1, 3, MAY),
        (1, 1, 1, 4, MAY),
        (2, 1, 1, 8, MAY),
    ]
    updates = [
        (1, 1, 1, None, JULY),
        (1, 1, 1, 5, JUNE),
        (3, 1, 1, 6, JUNE),
        (3, None, 1, 6, JUNE),
    ]
    for run_id, rows in [("r1", initial), ("r2", updates), ("r2", updates)]:
        batch_df = create_df(spark, BILLING_TABLES["consumption_history"], *rows)
        table = merge_averages(warehouse, batch_df, run_id)
    assert_rows(
        table.read().drop(PERIOD_BUCKET),
        (1, 1, 1, None, MAY, JULY, "r1", "r2"),
        (2, 1, 1, 8, MAY, MAY, "r1", "r1"),
        (3, 1, 1, 6, JUNE, JUNE, "r2", "r2"),
    )


def test_single_key_upsert_rewrites_only_one_bucket(spark, warehouse):
    history_df = create_df(
        spark, BILLING_TABLES["consumption_history"], *((1, 1, n) for n in range(40))
    )
    files_before = set(merge_averages(warehouse, history_df, "r1").read().inputFiles())
    table = merge_averages(warehouse, history_df.where("hcpppeco = 7"), "r2")
    assert (
        len(files_before) > 8
        and len(files_before - set(table.read().inputFiles())) == 1
    )
    assert_rows(table.read().groupBy("modified_run").count(), ("r1", 39), ("r2", 1))
