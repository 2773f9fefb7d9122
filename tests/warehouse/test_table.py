from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from meterlake.session import unique_name
from meterlake.threads import run_concurrently
from meterlake.warehouse.catalog import Warehouse
from meterlake.warehouse.control import Load
from meterlake.warehouse.layout import TableSpec
from meterlake.warehouse.partitions import Partitions
from meterlake.warehouse.table import UnknownFilesError
from tests.support import assert_rows, create_df, reopen_warehouse, session_settings

COLUMNS = "id INT, note STRING"
SPEC = TableSpec("id INT NOT NULL, note STRING", comment="it's a test")
PARTITIONED_SPEC = TableSpec("id INT NOT NULL, note STRING", partition_by=("note",))


@pytest.fixture
def table(spark, warehouse):
    seeded_table = warehouse.table("t").ensure(SPEC)
    seeded_table.append(create_df(spark, COLUMNS, (1, "old")))
    return seeded_table


def test_ensure_existing_table_preserves_rows_and_updates_comment(spark, table):
    table.ensure(TableSpec("other STRING", comment="new \\ 'comment'"))
    assert_rows(table.read(), (1, "old"))
    assert spark.catalog.getTable(table.name).description == "new \\ 'comment'"


def test_failed_comment_update_warns_without_raising(table, monkeypatch, caplog):
    def raise_permission_error(statement):
        raise PermissionError("not the owner")

    monkeypatch.setattr(table.spark, "sql", raise_permission_error)
    table.ensure(SPEC)
    assert "not the owner" in caplog.text


@pytest.mark.parametrize("write", ["replace", "append"])
def test_write_leaves_table_unchanged_when_last_task_fails(
    spark, warehouse, table, write
):
    existing_paths = set(Path(table.folder).rglob("*"))
    invalid_df = spark.range(0, 16, 1, 16).selectExpr(
        "nullif(id, 15) AS id", "'new' AS note"
    )
    with pytest.raises(Exception, match="required column id"):
        getattr(reopen_warehouse(warehouse).table("t"), write)(invalid_df)
    assert_rows(table.read(), (1, "old"))
    orphan_files = set(Path(table.folder).rglob("*.parquet")) - existing_paths
    assert all("_temporary" in path.parts for path in orphan_files)


def test_replace_from_same_table_does_not_affect_existing_readers(table):
    original_df = table.read()
    assert (
        table.replace(original_df.withColumn("id", F.col("id") + 1).union(original_df))
        == 2
    )
    assert_rows(table.read(), (1, "old"), (2, "old"))
    assert_rows(original_df, (1, "old"))


def test_replace_with_empty_dataframe_preserves_schema(spark, table):
    assert table.replace(create_df(spark, COLUMNS)) == 0
    assert (table.read().count(), table.read().columns) == (0, ["id", "note"])


def test_concurrent_appends_preserve_all_rows(spark, warehouse, table):
    append_tasks = [
        partial(
            reopen_warehouse(warehouse).table("t").append,
            create_df(spark, COLUMNS, (i, "new")),
        )
        for i in range(12)
    ]
    run_concurrently(spark, append_tasks, len(append_tasks))
    assert_rows(table.read(), (1, "old"), *((i, "new") for i in range(12)))


def test_writer_deletes_only_versions_it_created(spark, warehouse, table):
    table.replace(create_df(spark, COLUMNS, (2, "from an earlier run")))
    existing_dirs = {str(path) for path in Path(table.folder).iterdir()}
    writer = reopen_warehouse(warehouse).table("t")
    for i in range(4):
        writer.replace(create_df(spark, COLUMNS, (i, "new")))
    superseded_dirs = set(writer.superseded_folders())
    assert existing_dirs < superseded_dirs and len(superseded_dirs - existing_dirs) == 1
    assert not any(writer.location().endswith(path) for path in superseded_dirs)


def test_add_column_is_idempotent_and_existing_rows_read_null(spark, table):
    table.add_column("size", "INT")
    table.append(create_df(spark, f"{COLUMNS}, size INT", (2, "new", 5)))
    table.add_column("SIZE", "INT")
    assert_rows(table.read(), (1, "old", None), (2, "new", 5))
    assert not table.layout.schema["id"].nullable


def test_replace_overwrites_or_clears_only_target_partition(spark, warehouse):
    table = warehouse.table("t").ensure(PARTITIONED_SPEC)
    special_chars = "a/b='c' %"
    table.replace(
        create_df(
            spark, COLUMNS, (1, "kept"), (2, special_chars), (3, "emptied"), (4, None)
        )
    )
    unaffected_files = (
        table.read().where("note = 'kept'").select(F.input_file_name()).collect()
    )
    assert (
        table.replace(
            create_df(spark, COLUMNS, (5, special_chars), (6, "elsewhere")),
            {"note": special_chars},
        )
        == 1
    )
    table.replace(create_df(spark, COLUMNS), {"note": "emptied"})
    assert_rows(table.read(), (1, "kept"), (5, special_chars), (4, None))
    assert (
        table.read().where("note = 'kept'").select(F.input_file_name()).collect()
        == unaffected_files
    )
    table.replace(create_df(spark, COLUMNS, (8, None)), {"note": None})
    assert_rows(table.read(), (1, "kept"), (5, special_chars), (8, None))
    table.replace(create_df(spark, COLUMNS, (7, "only")))
    assert_rows(table.read(), (7, "only"))


@pytest.mark.parametrize(
    "failing_step", [3, 4, 5], ids=["pointing", "adding", "dropping"]
)
def test_replace_rolls_back_partition_changes_on_catalog_error(
    spark, warehouse, monkeypatch, failing_step
):
    table = warehouse.table("t").ensure(PARTITIONED_SPEC)
    original_rows = [(1, note) for note in "abcd"]
    table.replace(create_df(spark, COLUMNS, *original_rows))
    original_alter = Partitions._alter
    alter_calls = []

    def fail_alter_once(partitions, change):
        alter_calls.append(change)
        if len(alter_calls) == failing_step:
            raise OSError("a catalog outage, made up for the test")
        original_alter(partitions, change)

    monkeypatch.setattr(Partitions, "_alter", fail_alter_once)
    with pytest.raises(OSError, match="outage"):
        table.replace(create_df(spark, COLUMNS, *((2, note) for note in "abce")))
    assert_rows(table.read(), *original_rows)


def test_concurrent_appends_to_existing_and_new_partitions_preserve_all_rows(
    spark, warehouse
):
    table = warehouse.table("t").ensure(PARTITIONED_SPEC)
    partition_values = ["a/b='c' %", None, "new"]
    table.replace(create_df(spark, COLUMNS, (-1, partition_values[0])))
    rows = [(i, partition_values[i % 3]) for i in range(9)]
    append_tasks = [
        partial(
            reopen_warehouse(warehouse).table("t").append,
            create_df(spark, COLUMNS, row),
        )
        for row in rows
    ]
    run_concurrently(spark, append_tasks, len(append_tasks))
    assert_rows(table.read(), (-1, partition_values[0]), *rows)
    assert table.superseded_folders() == []


def test_ensure_rejects_unregistered_table_with_existing_files(spark, warehouse, table):
    unregistered_table = Warehouse(
        spark, warehouse.root, sandbox=unique_name("other_catalog")
    ).table("t")
    with pytest.raises(UnknownFilesError):
        unregistered_table.ensure(SPEC)
    assert not unregistered_table.exists()


def test_replace_partition_raises_for_unpartitioned_table(spark, table):
    with pytest.raises(ValueError, match="not partitioned"):
        table.replace(create_df(spark, COLUMNS, (2, "new")), {"note": "new"})


def test_unsafe_table_names_resolve_within_warehouse_root(spark, warehouse):
    names = ["t", "t ", "../t", "a.b`; DROP", "t_x20_", ""]
    tables = [
        warehouse.target(Load("spark_catalog", "..", name, "q")) for name in names
    ]
    for index, table in enumerate(tables):
        table.ensure(SPEC).replace(create_df(spark, COLUMNS, (index, None)))
    assert [table.read().first().id for table in tables] == list(range(len(names)))
    assert all(
        Path(table.folder).resolve().is_relative_to(warehouse.root) for table in tables
    )
    assert warehouse.table("T") is warehouse.table("t")


def test_relative_roots_resolve_to_absolute_uris(spark):
    warehouse = Warehouse(spark, "lake/", snapshot_root="kept")
    assert warehouse.root.startswith("file:/") and warehouse.root.endswith("/lake")
    assert warehouse.snapshots.root.startswith("file:/")


def test_orc_table_supports_special_characters_in_path(spark, tmp_path):
    root = str(tmp_path / "it's 100% here")
    warehouse = Warehouse(spark, root, table_format="orc", sandbox=unique_name("test"))
    table = warehouse.table("t").ensure(SPEC)
    table.replace(create_df(spark, COLUMNS, (1, "a")))
    table.append(create_df(spark, COLUMNS, (2, "b")))
    assert_rows(table.read(), (1, "a"), (2, "b"))


def test_externally_created_parquet_table_is_writable(spark, tmp_path):
    name = unique_name("foreign")
    spark.sql(f"CREATE TABLE {name} ({COLUMNS}) USING parquet")
    table = Warehouse(spark, str(tmp_path), "spark_catalog.default").table(name)
    table.replace(create_df(spark, COLUMNS, (1, "a")))
    table.append(create_df(spark, COLUMNS, (2, "b")))
    assert_rows(spark.table(name), (1, "a"), (2, "b"))


def test_writes_are_delegated_to_external_catalog(spark, tmp_path, database_url):
    catalog = unique_name("other")
    settings = {
        f"spark.sql.catalog.{catalog}": (
            "org.apache.spark.sql.execution.datasources.v2.jdbc.JDBCTableCatalog"
        ),
        f"spark.sql.catalog.{catalog}.url": database_url,
    }
    create_df(spark, "ID INT", (1,)).write.jdbc(database_url, "T")
    with session_settings(spark, settings):
        table = Warehouse(spark, str(tmp_path)).target(Load(catalog, "APP", "T", "q"))
        assert table.replace(create_df(spark, COLUMNS, (2, "a"), (3, "b"))) == 2
        assert table.append(create_df(spark, COLUMNS, (4, "c"))) == 1
    assert_rows(spark.read.jdbc(database_url, "T"), (2,), (3,), (4,))
    assert not list(tmp_path.iterdir())
