"""Read a directory of exported tables, each stored as a `<table>.parquet` file or directory."""

import os
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from meterlake.sources import Source
from meterlake.sources.conditions import Condition, all_of
from meterlake.sources.schemas import BILLING_TABLES
from meterlake.warehouse.schemas import METADATA_TABLES

KNOWN_TABLES = BILLING_TABLES | METADATA_TABLES

# Input to the predefined queries: the path to a directory of exported tables, or any `Source`.
SourceLike = str | os.PathLike | Source


@dataclass(frozen=True)
class ParquetSource:
    """A Parquet source that applies the declared `schemas` and infers the schema of other tables.

    Declared columns missing from the files are read as null; the `source_checks` report detects
    them.
    """

    spark: SparkSession
    folder: str
    schemas: Mapping[str, str] = field(default_factory=KNOWN_TABLES.copy)

    def table(self, name: str, *where: Condition) -> DataFrame:
        """Read a table, filtered by the `where` conditions."""
        reader = self.spark.read
        if name in self.schemas:
            reader = reader.schema(self.schemas[name])
        df = reader.parquet(f"{self.folder}/{name}.parquet")
        return df.where(all_of(where)) if where else df

    def query(self, sql: str, *where: Condition) -> DataFrame:
        """Run a Spark SQL query that can reference the declared tables by name."""
        return run_source_query(self.spark, self, self.schemas, sql).where(
            all_of(where)
        )


def run_source_query(
    spark: SparkSession, source: Source, table_names: Iterable[str], sql: str
) -> DataFrame:
    """Run a Spark SQL query, resolving `table_names` against `source`.

    The tables are bound as CTEs scoped to this statement. Session-wide views would let two jobs
    with different sources read each other's tables.
    """
    tokens = set(re.findall(r"\w+", sql.lower()))
    tables = {
        name: source.table(name) for name in table_names if name.lower() in tokens
    }
    statement = sql.strip().removesuffix(";")
    if not tables:
        return spark.sql(statement)
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    escaped_statement = statement.replace("{", "{{").replace("}", "}}")
    return spark.sql(f"WITH {ctes} SELECT * FROM (\n{escaped_statement}\n)", **tables)


def open_source(spark: SparkSession, data: SourceLike) -> Source:
    """Return a `ParquetSource` if `data` is a path, otherwise return `data` unchanged."""
    return (
        ParquetSource(spark, os.fspath(data))
        if isinstance(data, str | os.PathLike)
        else data
    )


def read_table(spark: SparkSession, data: SourceLike, name: str) -> DataFrame:
    """Read a table from a source or a directory of exported tables."""
    return open_source(spark, data).table(name)
