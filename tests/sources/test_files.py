import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from meterlake.plans.quality.queries import source_checks
from meterlake.sources.files import ParquetSource
from tests.support import assert_rows, write_tables


@pytest.fixture
def source(spark, tmp_path):
    return ParquetSource(
        spark, write_tables(tmp_path, products=[(1, 7)], addresses=[(7, 30)])
    )


def test_query_supports_ctes_braces_comments_and_trailing_semicolon(source):
    sql = """
        WITH placed AS (SELECT * FROM Products JOIN addresses USING (address_id))
        SELECT product_id, '{x}' AS note, geograp_location_id FROM placed -- the end;
    """
    assert_rows(source.query(sql), (1, "{x}", 30))
    assert_rows(source.query("SELECT '{y}';"), ("{y}",))


def test_query_does_not_leak_temp_views(spark, source):
    source.query("SELECT * FROM products")
    assert not spark.catalog.tableExists("products")


def test_source_checks_detect_missing_column_before_it_loads_as_null(spark, source):
    pq.write_table(
        pa.table({"address_id": [7, None]}), f"{source.folder}/addresses.parquet"
    )
    assert_rows(
        source_checks(spark, source)
        .where("table_name = 'addresses'")
        .drop("table_name"),
        ("not_empty", 2, True),
        ("required_columns", 1, False),
        ("key_not_null", 1, False),
    )
