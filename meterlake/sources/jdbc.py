"""JDBC source for reading a relational database from the executors."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, TimestampNTZType

from meterlake.errors import root_cause, redact_credentials
from meterlake.functions.names import quoted
from meterlake.operators.conform import conform
from meterlake.sources.conditions import Condition, all_of
from meterlake.sources.normalize import cast_integral_decimals
from meterlake.sources.ranges import (
    HistogramBucket,
    PartitionSpec,
    build_partition_predicates,
)
from meterlake.sources.schemas import BILLING_TABLES, NATIVE_TABLE_NAMES
from meterlake.sources.statements import Statement, to_sql_literal

# Some databases default to fetching only ten rows per network round trip.
DEFAULT_OPTIONS = {"fetchsize": "10000"}

# Histogram buckets per partition, used to balance a partitioned read.
BUCKETS_PER_PARTITION = 32

DEFAULT_CONNECTIONS = 8

# For each growing billing table: the partition column and a secondary column to split hot keys.
_PARTITION_COLUMNS = {
    "work_orders": ("order_id", None),
    "activities": ("order_activity_id", None),
    "reviews": ("orcracti", "orcrpeco"),
    "subscriptions": ("sesunuse", None),
    "products": ("product_id", None),
    "addresses": ("address_id", None),
    "peer_stats": ("cpscubge", "cpscmeco"),
    "consumption_history": ("hcppsesu", "hcpppeco"),
}


def billing_splits(connections: int = DEFAULT_CONNECTIONS) -> dict[str, PartitionSpec]:
    """Return partition specs for the large billing tables, or none for a single connection."""
    if connections <= 1:
        return {}
    return {
        table: PartitionSpec(column, connections, secondary_column)
        for table, (column, secondary_column) in _PARTITION_COLUMNS.items()
    }


class SourceUnreachableError(ConnectionError):
    """Raised when the database connection check fails."""


@dataclass(frozen=True)
class JdbcSource:
    """A JDBC database at `url`. `options` are Spark JDBC options, such as `user` and `password`.

    `table_names` maps logical table names to native ones where they differ, and `splits` specifies
    which tables to read in parallel. Timestamps without a time zone are interpreted in `time_zone`,
    regardless of the zone the cluster's JVMs share. With `joins_at_source`, a load that defines a
    database query pushes it down instead of joining full tables in Spark.

    Partition predicates are cached per statement, so create a new source for each run.
    """

    spark: SparkSession
    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    table_names: Mapping[str, str] = field(default_factory=NATIVE_TABLE_NAMES.copy)
    splits: Mapping[str, PartitionSpec] = field(default_factory=billing_splits)
    time_zone: str = "UTC"
    joins_at_source: bool = True
    _ranges: dict = field(default_factory=dict, init=False, repr=False, compare=False)

    @property
    def kind(self) -> str:
        """The database type, taken from the JDBC URL's subprotocol."""
        return self.url.split(":")[1].lower()

    def table_name(self, name: str) -> str:
        """Return the table's native name in the database."""
        return self.table_names.get(name, name)

    def table(self, name: str, *where: Condition) -> DataFrame:
        """Read a table. For billing tables, conform the available columns to the declared types."""
        sql = f"SELECT * FROM {self.table_name(name)}"
        df = self.query(sql, *where, split=self.splits.get(name))
        if name not in BILLING_TABLES:
            return df
        source_columns = {column.lower() for column in df.columns}
        schema = StructType.fromDDL(BILLING_TABLES[name])
        return conform(
            df,
            StructType([column for column in schema if column.name in source_columns]),
        )

    def query(
        self, sql: str, *where: Condition, split: PartitionSpec | None = None
    ) -> DataFrame:
        """Push a SELECT down to the database. It may begin with a WITH clause.

        Without `split`, one task streams a single statement, which sees a consistent snapshot.
        With `split`, each partition runs its own statement: use it for large results while the
        source is idle. Partitions are balanced over the rows that match `where`.
        """
        statement = Statement.of(sql)
        # Used only for its schema: values read with this option still depend on the JVM time zone.
        schema_df = self._read(statement, preferTimestampNTZ="true")
        clauses = (self._clause(condition, schema_df) for condition in where)
        statement = statement.where([clause for clause in clauses if clause])
        if split and (statement, split) not in self._ranges:
            histogram = self._histogram(statement, split)
            self._ranges[statement, split] = build_partition_predicates(
                split, histogram
            )
        df = self._read(statement, self._ranges.get((statement, split)))
        return cast_integral_decimals(self._with_instants(df, schema_df.schema)).where(
            all_of(where)
        )

    def check_connection(self, probe_sql: str) -> None:
        """Run the SELECT `probe_sql` on an executor to fail fast on network or login errors."""
        try:
            self.query(probe_sql).count()
        except Exception as error:
            message = f"{redact_credentials(self.url)} gives {root_cause(error)}"
            raise SourceUnreachableError(message) from None

    def _clause(self, condition: Condition, schema_df: DataFrame) -> str | None:
        """Render a condition in the database's dialect, or return None if pushdown is unsafe."""
        columns = {column.name.lower(): column for column in schema_df.schema}
        column = columns.get(condition.column.lower())
        value = condition.value
        if column is None:
            raise ValueError(
                f"there is no column {condition.column!r} in {schema_df.columns}"
            )
        if (
            column.dataType == TimestampNTZType()
            and isinstance(value, datetime)
            and value.tzinfo
        ):
            value = value.astimezone(ZoneInfo(self.time_zone)).replace(tzinfo=None)
        if (literal := to_sql_literal(value)) is None:
            return None
        dialect = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(self.url)
        identifier = dialect.quoteIdentifier(column.name)
        predicate = f"{identifier} {condition.operator} {literal}"
        return (
            f"({predicate} OR {identifier} IS NULL)" if condition.or_null else predicate
        )

    def _with_instants(self, df: DataFrame, schema: StructType) -> DataFrame:
        """Reinterpret naive timestamps in the source time zone, since JDBC assumes the JVM's."""
        jvm_zone = get_jvm_time_zone(self.spark)
        if jvm_zone == self.time_zone:
            return df
        ntz_columns = (
            column.name for column in schema if column.dataType == TimestampNTZType()
        )
        local_times = {
            name: F.from_utc_timestamp(quoted(name), jvm_zone) for name in ntz_columns
        }
        return df.withColumns(
            {
                name: F.to_utc_timestamp(ts, self.time_zone)
                for name, ts in local_times.items()
            }
        )

    def _histogram(
        self, statement: Statement, split: PartitionSpec
    ) -> list[HistogramBucket]:
        """Compute a histogram in the database. The partition count alone bounds its size."""
        column = split.column
        bounds_df = self._read(
            statement.selecting(f"MIN({column}) AS low, MAX({column}) AS high")
        )
        low, high = (math.floor(value or 0) for value in bounds_df.collect()[0])
        width = (high - low) // (split.parts * BUCKETS_PER_PARTITION) + 1
        bucket_query = statement.selecting(
            f"FLOOR({column} / {width}) AS bar, {column} AS a, {split.second_column} AS b"
        )
        histogram_query = bucket_query.selecting(
            "MIN(a) AS low_a, COUNT(*) AS n, MIN(b) AS low_b, MAX(b) AS high_b",
            "GROUP BY bar",
        )
        return [
            HistogramBucket(start, int(count), *rest)
            for start, count, *rest in self._read(histogram_query).collect()
        ]

    def _read(
        self, statement: Statement, predicates: list[str] | None = None, **overrides
    ) -> DataFrame:
        options = {
            **DEFAULT_OPTIONS,
            **self.options,
            "preferTimestampNTZ": "false",
            **overrides,
        }
        if statement.prelude:
            options["prepareQuery"] = statement.prelude
        return self.spark.read.jdbc(
            self.url, statement.as_table, predicates=predicates, properties=options
        )


def get_jvm_time_zone(spark: SparkSession) -> str:
    """Return the JVM default time zone, which JDBC uses to read and write naive timestamps."""
    zone = spark._jvm.java.util.TimeZone.getDefault().getID()
    return "UTC" if zone == "Etc/UTC" else zone
