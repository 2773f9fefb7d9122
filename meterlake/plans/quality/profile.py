"""Column profiling, used to choose the data types and required columns of target tables."""

import logging
from collections.abc import Mapping
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AtomicType,
    DecimalType,
    IntegralType,
    StringType,
    StructField,
    TimestampType,
)

from meterlake.errors import root_cause
from meterlake.functions.names import quoted
from meterlake.operators.bags import union_all
from meterlake.session import literal_frame

logger = logging.getLogger(__name__)

_NUMERIC_TYPE = "decimal(38,3)"


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null and exact distinct counts, plus min/max or max length, for each column.

    All cells go through a single aggregation by column and value, so each table is read once,
    frequent values are pre-aggregated before the shuffle, and later steps see only distinct values.
    """
    columns, cell_dfs = [], []
    for table_name, df in tables.items():
        indexed_fields = list(enumerate(df.schema, start=len(columns)))
        columns += [
            _describe_column(column_id, table_name, field)
            for column_id, field in indexed_fields
        ]
        cell_dfs.append(
            df.select(
                F.inline(F.array(*(_encode_cell(*column) for column in indexed_fields)))
            )
        )

    value_counts_df = (
        union_all(cell_dfs)
        .groupBy("number", "whole", "text")
        .agg(F.count("*").alias("rows"))
    )
    spark = value_counts_df.sparkSession
    metadata_df = literal_frame(
        spark, columns, "number INT, table_name STRING, column_name STRING"
    )

    def when_kind(kind: str, value: Column) -> Column:
        column_ids = [column["number"] for column in columns if column["kind"] == kind]
        return F.when(F.col("number").isin(column_ids), value)

    is_null = F.isnull("whole") & F.isnull("text")
    as_decimal = F.coalesce(
        F.col("whole").cast(_NUMERIC_TYPE), F.col("text").try_cast(_NUMERIC_TYPE)
    )
    numeric_value = when_kind("number", as_decimal)
    timestamp_value = F.timestamp_micros(when_kind("time", F.col("whole")))
    stats_df = value_counts_df.groupBy("number").agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.when(is_null, F.col("rows"))).alias("null_count"),
        F.count_if(~is_null).alias("distinct_count"),
        F.min(numeric_value).alias("min_number"),
        F.max(numeric_value).alias("max_number"),
        F.min(timestamp_value).alias("min_time"),
        F.max(timestamp_value).alias("max_time"),
        F.max(when_kind("text", F.length("text"))).alias("max_length"),
    )
    profile_df = metadata_df.join(stats_df, "number", "left").drop("number")
    return profile_df.fillna(0, ["row_count", "null_count", "distinct_count"])


def count_null_cells(
    tables: Mapping[str, DataFrame], whole_files: bool = False
) -> DataFrame:
    """Return the `column_count` and total number of `null_cells` for each `table_name`.

    Set `whole_files` only if each table has exactly the rows and columns of its Parquet files.
    Counts then come from footer statistics, falling back to a full scan if those are unusable.
    """
    # For a nested column, footers hold null counts for the leaf fields, not the column itself.
    data_types = (field.dataType for df in tables.values() for field in df.schema)
    if whole_files and all(
        isinstance(data_type, AtomicType) for data_type in data_types
    ):
        try:
            return _count_nulls_from_footers(tables)
        except (PySparkException, Py4JJavaError) as error:
            logger.warning(
                "reading all rows to count their nulls: %s", root_cause(error)
            )
    return _aggregate_null_counts(tables)


def _aggregate_null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count nulls using plain counts, the only kind Spark can push down to Parquet footers."""
    return union_all(
        df.agg(
            F.lit(table_name).alias("table_name"),
            F.lit(len(df.columns)).alias("column_count"),
            sum(F.count("*") - F.count(quoted(name)) for name in df.columns).alias(
                "null_cells"
            ),
        )
        for table_name, df in tables.items()
    )


def _count_nulls_from_footers(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count nulls via aggregate pushdown, in a separate session so other readers are unaffected."""
    spark = next(iter(tables.values())).sparkSession
    pushdown_session = spark.newSession()
    pushdown_session.conf.set("spark.sql.sources.useV1SourceList", "")
    pushdown_session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    parquet_tables = {
        table_name: pushdown_session.read.schema(df.schema).parquet(
            *map(unquote, df.inputFiles())
        )
        for table_name, df in tables.items()
    }
    counts_df = _aggregate_null_counts(parquet_tables)
    # A pushed-down count returns null for an empty table.
    records = (
        row.asDict() | {"null_cells": row.null_cells or 0}
        for row in counts_df.collect()
    )
    return literal_frame(spark, records, counts_df.schema.toDDL())


def _describe_column(column_id: int, table_name: str, field: StructField) -> dict:
    kinds = {
        "number": (IntegralType, DecimalType),
        "time": TimestampType,
        "text": StringType,
    }
    return {
        "number": column_id,
        "table_name": table_name.lower(),
        "column_name": field.name.lower(),
        "kind": next(
            (k for k, types in kinds.items() if isinstance(field.dataType, types)), None
        ),
    }


def _encode_cell(column_id: int, field: StructField) -> Column:
    """Encode a value losslessly as a bigint or string, in a struct type shared by all columns."""
    value = F.col(quoted(field.name))
    integer_value = F.lit(None)
    string_value = F.lit(None)
    if isinstance(field.dataType, IntegralType):
        integer_value = value
    elif isinstance(field.dataType, TimestampType):
        integer_value = F.unix_micros(value)
    else:
        string_value = value
    return F.struct(
        F.lit(column_id).alias("number"),
        integer_value.cast("bigint").alias("whole"),
        string_value.cast("string").alias("text"),
    )
