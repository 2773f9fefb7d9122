"""Tests for null counts of stored tables, using Parquet footer statistics where possible."""

from pathlib import Path

import pytest

from meterlake.clock import utc
from meterlake.jobs.queries import source_mirror_refresh
from meterlake.jobs.sql import SOURCE_MIRROR_REFRESH_SQL
from meterlake.plans.quality.profile import count_null_cells
from meterlake.warehouse.layout import TableSpec
from tests.support import (
    assert_matches_sql,
    assert_rows,
    get_final_plan,
    create_df,
    write_tables,
)

LONG_TEXT = "é" * 4000
COLUMNS = "id INT, note STRING, seen TIMESTAMP, amount DECIMAL(15,3)"
ROWS = [(1, LONG_TEXT, utc(2024, 1, 1)), (1, ""), (1, ""), ()]
EXPECTED_NULL_COUNT = 9


def counted(**tables):
    return count_null_cells(tables, whole_files=True)


def test_mirror_report_does_not_scan_target_tables(spark, tmp_path):
    activities = [(1, None, 2, 3, None, "", LONG_TEXT), (2,), (2,)]
    folder = write_tables(tmp_path, activities=activities, reviews=[(), ()])
    report_df = source_mirror_refresh(spark, folder)
    assert ".raw_" not in get_final_plan(report_df)
    assert_matches_sql(report_df, folder, SOURCE_MIRROR_REFRESH_SQL)


def test_counts_nulls_from_parquet_footers_only(spark, warehouse, tmp_path):
    table = warehouse.table("t").ensure(TableSpec(COLUMNS))
    table.replace(create_df(spark, COLUMNS, *ROWS))
    # Deliberately corrupt copies of the files by zeroing every byte before the footer.
    footer_only_dir = tmp_path / "only footers"
    footer_only_dir.mkdir()
    for file in Path(table.folder).rglob("*.parquet"):
        content = file.read_bytes()
        footer = content[-8 - int.from_bytes(content[-8:-4], "little") :]
        (footer_only_dir / file.name).write_bytes(footer.rjust(len(content), b"\0"))
    assert_rows(
        counted(t=spark.read.parquet(str(footer_only_dir))),
        ("t", 4, EXPECTED_NULL_COUNT),
    )
    assert spark.conf.get("spark.sql.parquet.aggregatePushdown") == "false"


def test_null_count_is_zero_for_tables_without_rows_or_files(spark, warehouse):
    new, emptied = (
        warehouse.table(name).ensure(TableSpec(COLUMNS)) for name in ("a", "b")
    )
    emptied.replace(create_df(spark, COLUMNS))
    assert_rows(
        counted(new=new.read(), emptied=emptied.read()),
        ("new", 4, 0),
        ("emptied", 4, 0),
    )


def test_falls_back_to_scan_without_column_statistics(spark, tmp_path):
    folder = str(tmp_path / "t")
    options = {"parquet.column.statistics.enabled": "false"}
    create_df(spark, COLUMNS, *ROWS).write.options(**options).parquet(folder)
    assert_rows(counted(t=spark.read.parquet(folder)), ("t", 4, EXPECTED_NULL_COUNT))


@pytest.mark.parametrize("nested", ["struct(id, amount)", "array(id)"])
def test_ignores_nulls_inside_nested_values(spark, tmp_path, nested):
    folder = str(tmp_path / "t")
    create_df(spark, COLUMNS, *ROWS).selectExpr(
        f"{nested} AS parts", "seen"
    ).write.parquet(folder)
    assert_rows(counted(t=spark.read.parquet(folder)), ("t", 2, 3))


def test_null_count_respects_filter_and_projection(spark, warehouse):
    table = warehouse.table("t").ensure(TableSpec(COLUMNS))
    table.replace(create_df(spark, COLUMNS, *ROWS))
    assert_rows(
        count_null_cells({"t": table.read().where("id = 1").drop("amount")}),
        ("t", 3, 2),
    )
