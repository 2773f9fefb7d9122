"""Helpers for building small test tables and comparing results."""

import math
from collections import Counter
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from meterlake.session import literal_frame
from meterlake.sources.files import KNOWN_TABLES
from meterlake.warehouse.catalog import Warehouse

# Make Spark plan queries on a few megabytes of test data as it would on terabytes.
LARGE_DATA_CONF = {
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def connect():
    conn = duckdb.connect()
    conn.execute("SET TimeZone = 'UTC'")
    return conn


def parse_arrow_schema(ddl):
    with connect() as conn:
        conn.execute(f"CREATE TABLE shape ({ddl.replace('TIMESTAMP', 'TIMESTAMPTZ')})")
        return conn.sql("FROM shape").to_arrow_table().schema


def as_dicts(rows, column_names):
    """Convert rows to dicts. Accepts dicts, or tuples that may omit trailing nulls."""
    return [
        row if isinstance(row, dict) else dict(zip(column_names, row)) for row in rows
    ]


def write_tables(folder, **tables):
    """Write all known tables to `folder` as Parquet. Tables not provided are written empty."""
    Path(folder).mkdir(exist_ok=True)
    for name, ddl in KNOWN_TABLES.items():
        schema = parse_arrow_schema(ddl)
        rows = as_dicts(tables.get(name, []), schema.names)
        pq.write_table(
            pa.Table.from_pylist(rows, schema), Path(folder) / f"{name}.parquet"
        )
    return str(folder)


def create_df(spark, schema, *rows):
    return literal_frame(
        spark, as_dicts(rows, parse_arrow_schema(schema).names), schema
    )


def records(df):
    """Collect a DataFrame as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_tuples(data):
    """Collect a DataFrame or Arrow table as tuples with timezone-aware timestamps."""
    table = data if isinstance(data, pa.Table) else data.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_rows(actual, *expected):
    assert Counter(collect_tuples(actual)) == Counter(expected)


def run_sql(folder, sql):
    with connect() as conn:
        for name in KNOWN_TABLES:
            conn.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(df, folder, sql):
    """Assert that schema and rows match DuckDB's result, in any row order, with floats to 1e-9."""
    actual = df.toArrow()
    expected = run_sql(folder, sql)
    assert _get_schema_signature(actual) == _get_schema_signature(expected), (
        _get_schema_signature(actual),
        _get_schema_signature(expected),
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        _to_sorted_tuples(actual), _to_sorted_tuples(expected)
    ):
        assert all(map(_values_match, actual_row, expected_row)), (
            actual_row,
            expected_row,
        )


def _get_schema_signature(table):
    return [
        (field.name, str(field.type).partition(", tz=")[0]) for field in table.schema
    ]


def _to_sorted_tuples(table):
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return collect_tuples(
        table.sort_by([(field.name, "ascending") for field in fields_floats_last])
    )


def _values_match(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def reopen_warehouse(warehouse):
    """Reopen the warehouse as another process would, sharing only the catalog and storage."""
    return Warehouse(warehouse.spark, warehouse.root, sandbox=warehouse.sandbox)


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_final_plan(df):
    """Execute `df` and return its final AQE physical plan as a string."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def collect_plan_nodes(df):
    """Execute `df` and return the operators in its final AQE physical plan."""
    df.collect()
    nodes = []
    stack = [df._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            stack.append(node.plan())
        else:
            nodes.append(node)
            stack += (node.children().apply(i) for i in range(node.children().size()))
    return nodes


def get_shuffle_row_counts(df):
    """Execute `df` and return the number of records written by each shuffle."""
    shuffles = (
        node for node in collect_plan_nodes(df) if node.nodeName() == "Exchange"
    )
    return [node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles]
