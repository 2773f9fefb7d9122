import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from meterlake.clock import utc
from meterlake.warehouse import mutations
from meterlake.warehouse.layout import TableSpec
from tests.support import assert_rows, create_df, records

COLUMNS = "k INT, amount INT, origin STRING"
EXISTING_ROWS = [(1, 10, "old"), (2, 20, "old"), (2, 21, "old"), (None, 0, "old")]
IDENTITY_SPEC = TableSpec(
    "k INT, n BIGINT NOT NULL, made TIMESTAMP", identity="n", stamped=("made",)
)


@pytest.fixture
def table(spark, warehouse):
    seeded_table = warehouse.table("t").ensure(TableSpec(COLUMNS))
    seeded_table.append(create_df(spark, COLUMNS, *EXISTING_ROWS))
    return seeded_table


def test_insert_missing_preserves_existing_rows(spark, table):
    source_df = create_df(
        spark, COLUMNS, (2, 99, "new"), (3, 31, "new"), (3, 30, "new")
    )
    counts = [
        mutations.insert_missing(table, source_df, ["k"], first_by=["amount"])
        for _ in range(2)
    ]
    assert counts == [1, 0]
    assert_rows(table.read(), *EXISTING_ROWS, (3, 30, "new"))


@pytest.mark.parametrize("small_batch", [0, 100])
def test_upsert_writes_nulls_and_preserves_other_columns(spark, table, small_batch):
    source_df = create_df(
        spark, COLUMNS, (2, None, "new"), (3, 30, "new"), (None, 5, "new")
    )
    mutations.upsert(table, source_df, ["k"], ["amount"], small_batch=small_batch)
    unchanged = [(1, 10, "old"), (None, 0, "old")]
    inserted = [(3, 30, "new"), (None, 5, "new")]
    assert_rows(table.read(), *unchanged, *inserted, (2, None, "old"), (2, None, "old"))


def test_merges_reject_duplicate_keys_and_leave_table_unchanged(spark, table):
    source_df = create_df(spark, COLUMNS, (3, 1, "new"), (3, 2, "new"), (4, 1, "new"))
    with pytest.raises(Exception, match="repeat the key"):
        mutations.upsert(table, source_df, ["k"], ["amount"])
    with pytest.raises(Exception, match="repeat the key"):
        mutations.insert_missing(table, source_df, ["k"])
    assert_rows(table.read(), *EXISTING_ROWS)


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    table = warehouse.table("t").ensure(TableSpec(COLUMNS, partition_by=("origin",)))
    table.replace(create_df(spark, COLUMNS, (1, 1, "a"), (1, 2, "b"), (2, 3, "b")))
    unaffected_files = {
        path for path in table.read().inputFiles() if "origin=a" in path
    }
    source_df = create_df(spark, COLUMNS, (1, 20, "b"), (1, 30, "c"))
    mutations.upsert(table, source_df, ["origin", "k"], ["amount"])
    assert_rows(table.read(), (1, 1, "a"), (1, 20, "b"), (2, 3, "b"), (1, 30, "c"))
    assert unaffected_files and unaffected_files < set(table.read().inputFiles())


def test_update_rewrites_only_partitions_with_matching_rows(spark, warehouse):
    table = warehouse.table("t").ensure(TableSpec(COLUMNS, partition_by=("origin",)))
    table.replace(create_df(spark, COLUMNS, (1, 1, "a"), (2, 2, None), (3, 3, None)))
    unaffected_files = {
        path for path in table.read().inputFiles() if "origin=a" in path
    }
    for key in (2, 99):
        mutations.update_where(table, F.col("k") == key, {"amount": F.lit(20)})
    assert unaffected_files and unaffected_files < set(table.read().inputFiles())
    mutations.update_where(table, F.col("k") == 3, {"origin": F.lit("a")})
    assert_rows(table.read(), (1, 1, "a"), (2, 20, None), (3, 3, "a"))


def test_update_skips_rows_whose_condition_is_null(table):
    mutations.update_where(table, F.col("k") != 2, {"origin": F.lit("set")})
    assert_rows(table.read(), (1, 10, "set"), *EXISTING_ROWS[1:])
    with pytest.raises(ValueError, match="misspelt"):
        mutations.update_where(table, F.lit(True), {"misspelt": F.lit(1)})


def test_inserted_rows_get_increasing_ids_and_insert_timestamp(spark, warehouse):
    table = warehouse.table("t").ensure(IDENTITY_SPEC)
    mutations.insert(table, spark.range(0, 50, 1, 5).toDF("k"), utc(2025, 1, 1))
    initial_rows = {row["k"]: row for row in records(table.read())}
    mutations.upsert(
        table, spark.range(40, 90, 1, 3).toDF("k"), ["k"], [], now=utc(2025, 2, 1)
    )
    final_rows = {row["k"]: row for row in records(table.read())}
    new_rows = [final_rows[k] for k in range(50, 90)]
    assert {k: final_rows[k] for k in initial_rows} == initial_rows
    assert len({row["n"] for row in final_rows.values()}) == 90
    assert min(row["n"] for row in initial_rows.values()) == 1
    assert min(row["n"] for row in new_rows) > max(
        row["n"] for row in initial_rows.values()
    )
    assert {row["made"] for row in new_rows} == {utc(2025, 2, 1)}


def test_task_retries_do_not_inflate_row_count_or_duplicate_ids(spark, warehouse):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("a lost executor, made up for the test")

    table = warehouse.table("t").ensure(IDENTITY_SPEC)
    source_df = (
        spark.range(0, 50_000, 1, 2)
        .mapInArrow(fail_first_attempt, "id BIGINT")
        .toDF("k")
    )
    assert mutations.insert(table, source_df) == 50_000
    counts_df = table.read().agg(
        F.count("*"), F.count_distinct("k"), F.count_distinct("n")
    )
    assert_rows(counts_df, (50_000,) * 3)
