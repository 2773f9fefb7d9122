"""JDBC extraction tests using Derby embedded in Spark's JVM, with no server or open port."""

from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from meterlake.clock import utc
from meterlake.codes import INCREMENTAL
from meterlake.errors import redact_credentials
from meterlake.jobs.daily import BASELINE_JOB, PEER_LOAD, run_job
from meterlake.jobs.definition import Job, LoadDefinition
from meterlake.jobs.registry import TableQuery
from meterlake.jobs.run import Run
from meterlake.plans.baselines import sql
from meterlake.sources.conditions import Condition
from meterlake.sources.files import read_table
from meterlake.sources.jdbc import JdbcSource, SourceUnreachableError, get_jvm_time_zone
from meterlake.sources.ranges import PartitionSpec
from meterlake.sources.schemas import NATIVE_TABLE_NAMES
from meterlake.sources.statements import Statement
from tests.plans.test_baselines import PEER_GROUP, TABLES
from tests.support import (
    assert_matches_sql,
    assert_rows,
    connect,
    get_final_plan,
    create_df,
    write_tables,
)

# Dummy value for these tests, not a real credential.
PASSWORD = "made-up-9f3"


def insert_rows(url, table_name, df):
    """Append rows to a table, storing timestamps as UTC wall-clock values without a time zone."""
    zone = get_jvm_time_zone(df.sparkSession)
    utc_cols = {
        c: F.to_utc_timestamp(c, zone) for c, dtype in df.dtypes if dtype == "timestamp"
    }
    output_df = df.withColumns(utc_cols).toDF(*map(str.upper, df.columns))
    output_df.coalesce(1).write.jdbc(url, table_name, "append")


@pytest.fixture
def sent(monkeypatch):
    """Record the SQL statements prepared by any `JdbcSource` during the test."""
    statements, original_read = [], JdbcSource._read

    def spy_read(source, statement, *args, **kwargs):
        statements.append(statement.select)
        return original_read(source, statement, *args, **kwargs)

    monkeypatch.setattr(JdbcSource, "_read", spy_read)
    return statements


@pytest.fixture
def eastern_jvm(spark):
    time_zone_cls = spark._jvm.java.util.TimeZone
    original_zone = time_zone_cls.getDefault()
    time_zone_cls.setDefault(time_zone_cls.getTimeZone("Pacific/Kiritimati"))
    yield
    time_zone_cls.setDefault(original_zone)


@pytest.mark.parametrize(
    "split", [None, PartitionSpec("product", 3), PartitionSpec("product", 4, "id")]
)
def test_reads_each_row_exactly_once_and_unchanged(spark, database_url, split):
    rows = [
        (1, 2**63 - 1, utc(2025, 3, 30, 1, 30), ' it\'s "año"\n\t ', Decimal("-0.001")),
        (2, -(2**63), None, "", None),
        (3, None, utc(1999, 1, 1), None, Decimal("7")),
        *((i, i // 4, None, "007", None) for i in range(4, 40)),
    ]
    schema = (
        "id BIGINT, product BIGINT, seen TIMESTAMP, note STRING, amount DECIMAL(15,3)"
    )
    insert_rows(database_url, "tasks", create_df(spark, schema, *rows))
    assert_rows(
        JdbcSource(spark, database_url).query("SELECT * FROM tasks;", split=split),
        *rows,
    )


def test_skewed_key_is_read_across_multiple_partitions(spark, database_url):
    product = F.expr(
        "CASE WHEN id % 3 = 0 THEN 77 WHEN id = 1 THEN 9000000000 ELSE id END"
    )
    insert_rows(database_url, "tasks", spark.range(6000).withColumn("product", product))
    partition_spec = PartitionSpec("product", 12, "id")
    df = JdbcSource(spark, database_url).query(
        "SELECT * FROM tasks", split=partition_spec
    )
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 6000
    assert max(partition_sizes) <= 750


@pytest.mark.parametrize("split", [None, PartitionSpec("id", 4)])
def test_empty_result_preserves_schema(spark, database_url, split):
    insert_rows(
        database_url,
        "tasks",
        create_df(spark, "id DECIMAL(15,0), amount DECIMAL(15,3)"),
    )
    df = JdbcSource(spark, database_url).query("SELECT * FROM tasks", split=split)
    assert (df.dtypes, df.count()) == (
        [("ID", "bigint"), ("AMOUNT", "decimal(15,3)")],
        0,
    )


def test_table_casts_to_declared_types_and_pushes_down_filters(spark, database_url):
    schema = "order_id DECIMAL(15,0), order_status_id INT, unknown_to_us STRING"
    insert_rows(database_url, "field_orders", create_df(spark, schema, (1, 5), (2, 8)))
    source = JdbcSource(
        spark, database_url, table_names={"work_orders": "field_orders"}
    )
    assigned_df = source.table("work_orders").where("order_status_id = 5")
    assert assigned_df.dtypes == [("order_id", "bigint"), ("order_status_id", "int")]
    assert_rows(assigned_df, (1, 5))
    assert "EqualTo(ORDER_STATUS_ID,5)" in get_final_plan(assigned_df)


def test_pushes_down_filters_on_decimal_code_columns(spark, database_url, sent):
    schema = "order_id DECIMAL(15,0), order_status_id DECIMAL(4,0)"
    insert_rows(database_url, "or_order", create_df(spark, schema, (1, 5), (2, 8)))
    source = JdbcSource(spark, database_url)
    assert_rows(
        source.table("work_orders", Condition("order_status_id", "=", 5)), (1, 5)
    )
    assert '"ORDER_STATUS_ID" = 5' in sent[-1]


def test_partition_bounds_are_computed_once_on_filtered_rows(spark, database_url, sent):
    insert_rows(database_url, "or_order", spark.range(4000).toDF("order_id"))
    source = JdbcSource(spark, database_url)
    condition = Condition("order_id", ">", 3599)
    for _ in range(2):
        df = source.table("work_orders", condition)
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 400 and max(partition_sizes) <= 60
    stats_queries = [query for query in sent if "MIN(" in query]
    assert ['"ORDER_ID" > 3599' in query for query in stats_queries] == [True, True]


def test_incremental_load_pushes_down_watermark_in_source_time_zone(
    spark, database_url, warehouse, sent, eastern_jvm
):
    def create_orders(*hours):
        return create_df(
            spark, schema, *((hour, utc(2025, 1, 1, hour)) for hour in hours)
        )

    schema = "order_id BIGINT, created_at TIMESTAMP"
    load_options = {"load_type": INCREMENTAL, "filter_column": "created_at"}
    job = Job(
        "job",
        [LoadDefinition("t", schema, "q", TableQuery("work_orders"), **load_options)],
    )
    for run_id, hours in {"r1": (1, 2), "r2": (3,)}.items():
        insert_rows(database_url, "or_order", create_orders(*hours))
        source = JdbcSource(spark, database_url, time_zone="America/Bogota")
        run_job(job, source, warehouse, Run(run_id))
    assert all("> {ts '2025-01-01 02:00:00.000000'}" in query for query in sent[-3:])
    expected = [(n, utc(2025, 1, 1, n + 5), "r1" if n < 3 else "r2") for n in (1, 2, 3)]
    assert_rows(
        warehouse.table("t").read().select("order_id", "created_at", "_run_id"),
        *expected,
    )


def test_with_clause_is_sent_at_start_of_statement(spark, database_url):
    # Derby does not support WITH, but its syntax error reports the keyword's position.
    with pytest.raises(Exception, match='"WITH" at line 1, column 1'):
        JdbcSource(spark, database_url).check_connection(
            "WITH t (v) AS (VALUES 1) SELECT v FROM t"
        )


@pytest.mark.parametrize(
    "text",
    [
        "SELECT unnest([1, 2, 3]) AS v;",
        "WITH a AS (SELECT 2 v), b AS (WITH c AS (SELECT 3) FROM c) SELECT * FROM a UNION FROM b",
        """/* SELECT ( */ with "select )" (v) AS (SELECT length(')'')') - 1) -- ) SELECT
        select unnest([1, v, 3]) AS v FROM "select )" -- the end""",
    ],
)
def test_statement_composition_preserves_semantics(text):
    statement = Statement.of(text).where(["v > 1"]).selecting("sum(v)")
    assert "with" not in statement.select.lower()
    with connect() as conn:
        assert conn.sql(
            f"{statement.prelude} SELECT * FROM {statement.as_table}"
        ).fetchall() == [(5,)]


@pytest.mark.parametrize("joins_at_source", [True, False])
def test_daily_job_handles_decimal_only_numerics_and_missing_columns(
    spark, database_url, awkward_dataset, warehouse, sent, eastern_jvm, joins_at_source
):
    for name, native_name in NATIVE_TABLE_NAMES.items():
        df = read_table(spark, awkward_dataset, name).drop(
            "created_at", "remarks", "recorded_at"
        )
        int_columns = [column for column, dtype in df.dtypes if dtype.endswith("int")]
        decimal_casts = {
            column: F.col(column).cast("decimal(31,5)") for column in int_columns
        }
        insert_rows(database_url, native_name, df.withColumns(decimal_casts))
    source = JdbcSource(spark, database_url, joins_at_source=joins_at_source)
    run_job(BASELINE_JOB, source, warehouse, Run())
    assert (len(set(sent)) == 2) == joins_at_source
    assert source.table("consumption_history").rdd.getNumPartitions() > 4
    statements = [sql.PEER_AVERAGE_SQL, sql.INDIVIDUAL_AVERAGE_SQL]
    for load, statement in zip(BASELINE_JOB.loads, statements):
        loaded_df = (
            warehouse.table(load.table).read().drop("_ingestion_timestamp", "_run_id")
        )
        assert_matches_sql(loaded_df, awkward_dataset, statement)


@pytest.mark.parametrize("joins_at_source", [True, False])
def test_month_of_period_starting_at_midnight_is_time_zone_independent(
    spark, database_url, tmp_path, eastern_jvm, joins_at_source
):
    starts = [
        utc(year, 1, 1) + timedelta(n)
        for year in (2023, 2024, 2100)
        for n in range(366)
    ]
    periods = [
        (n, start, start + timedelta(days=27 + n % 5)) for n, start in enumerate(starts)
    ]
    months = {(ts.year, ts.month) for _, *bounds in periods for ts in bounds}
    tables = TABLES | {
        "consumption_periods": periods,
        "reviews": [(7, 10, period_id, 1) for period_id, _, _ in periods],
        "peer_stats": [
            (*PEER_GROUP, y, m, (-1) ** y * (100 * y + m), 128) for y, m in months
        ],
    }
    folder = write_tables(tmp_path, **tables)
    for name, native_name in NATIVE_TABLE_NAMES.items():
        insert_rows(database_url, native_name, read_table(spark, folder, name))
    source = JdbcSource(spark, database_url, splits={}, joins_at_source=joins_at_source)
    df = BASELINE_JOB.registry().evaluator(source)(PEER_LOAD.query_key)
    assert_matches_sql(df, folder, sql.PEER_AVERAGE_SQL)


def test_password_is_not_exposed_in_repr_or_query_plan(spark, database_url):
    source = JdbcSource(spark, database_url, {"user": "app", "password": PASSWORD})
    source.check_connection("VALUES 1")
    df = source.query("SELECT * FROM (VALUES 1) AS t (one)")
    assert PASSWORD not in repr(source) + get_final_plan(df)


def test_unreachable_source_error_redacts_password(spark):
    source = JdbcSource(spark, f"jdbc:derby:memory:absent;password={PASSWORD}")
    with pytest.raises(SourceUnreachableError, match="absent") as exc_info:
        source.check_connection("VALUES 1")
    assert PASSWORD not in str(exc_info.value)


@pytest.mark.parametrize(
    "url",
    [
        "jdbc:some://host/db?user=me&password={}&ssl=true",
        "jdbc:some://host;PWD={{{};x}};encrypt=true",
        "jdbc:some://me:{}@host:1/db",
        "jdbc:some:thin:me/{}@host:1/db",
    ],
)
def test_redacts_credentials_in_connection_strings(url):
    redacted = redact_credentials(f"cannot open {url.format(PASSWORD)} today")
    assert PASSWORD not in redacted
    assert "host" in redacted and redacted.endswith(" today")
