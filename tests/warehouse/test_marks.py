import pytest

from meterlake.sources.conditions import all_of
from meterlake.warehouse.marks import Mark


@pytest.mark.parametrize(
    "value",
    [
        "9007199254740992 + id",
        "CAST(id / 1e9 AS DECIMAL(20,9))",
        "timestampadd(MICROSECOND, id, TIMESTAMP '2025-03-30 01:59:59.999998Z')",
        "timestampadd(MICROSECOND, id, TIMESTAMP_NTZ '2025-03-30 02:30:00')",
        "date_add(DATE '2024-02-28', CAST(id AS INT))",
    ],
)
def test_stored_watermark_preserves_precision(spark, warehouse, value):
    source_df = spark.range(3).selectExpr("id", f"{value} AS v")
    table, column = warehouse.table("mark"), "v"
    Mark.stored_in(table, column).advance(source_df.where("id < 2"))
    watermark = Mark.stored_in(table, column)
    increment_df = watermark.next_increment(
        lambda *conditions: source_df.where(all_of(conditions))
    )
    assert (watermark.increments, [row.id for row in increment_df.collect()]) == (
        1,
        [2],
    )
