from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.types import StructType

from meterlake.clock import utc
from meterlake.operators.conform import (
    MissingColumnsError,
    conform,
    conform_or_reject,
    with_audit_columns,
)
from tests.support import create_df, records, session_settings


def test_selects_columns_case_insensitively_and_casts_to_schema(spark):
    row = ("x", utc(2025, 1, 1, 23), " 1.2345 ", "007")
    df = create_df(spark, "extra STRING, day TIMESTAMP, amount STRING, id STRING", row)
    result_df = conform(
        df, StructType.fromDDL("ID BIGINT NOT NULL, amount DECIMAL(6,3), Day DATE")
    )
    assert records(result_df) == [
        {"ID": 7, "amount": Decimal("1.235"), "Day": date(2025, 1, 1)}
    ]


def test_supports_dots_and_spaces_in_column_names(spark):
    df = create_df(spark, "a INT, b INT", (1, 2)).toDF("a.b", "c d")
    result_df = conform(df, StructType.fromDDL("`c d` INT, `a.b` BIGINT NOT NULL"))
    assert records(result_df) == [{"c d": 2, "a.b": 1}]


def test_missing_column_raises_before_execution(spark):
    with pytest.raises(MissingColumnsError, match="amount"):
        conform(create_df(spark, "id INT"), StructType.fromDDL("id INT, amount INT"))


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(
    ("value", "message"),
    [
        ("12,5", "cannot hold 12,5"),
        ("9" * 11, "cannot hold 999"),
        (None, "required column id"),
    ],
)
def test_invalid_value_raises_regardless_of_ansi_mode(spark, ansi, value, message):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(Exception, match=message):
            df = create_df(spark, "id STRING", ("1",), (value,))
            conform(df, StructType.fromDDL("id INT NOT NULL")).collect()


def test_rejected_rows_keep_their_raw_values_and_first_reason(spark):
    df = create_df(
        spark, "id INT, amount STRING", (1, "2.5"), (2, None), (3, "x"), (None, "x")
    )
    result_df = conform_or_reject(
        df, StructType.fromDDL("id INT NOT NULL, amount DECIMAL(3,0)")
    )
    assert [
        (row["amount"], row["reason"], row["raw"]["amount"])
        for row in records(result_df)
    ] == [
        (3, None, "2.5"),
        (None, None, None),
        (None, "bad_cast", "x"),
        (None, "null_key", "x"),
    ]


def test_audit_columns_overwrite_existing_values(spark):
    df = create_df(spark, "id INT, _run_id STRING", (1, "old"))
    result_df = with_audit_columns(df, "it's new", utc(2025, 1, 1))
    assert records(result_df) == [
        {"id": 1, "_run_id": "it's new", "_ingestion_timestamp": utc(2025, 1, 1)}
    ]
