"""Schema enforcement for target tables: audit columns, casts by name and not-null checks."""

from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from meterlake.functions.dates import utc_date
from meterlake.functions.names import quoted
from meterlake.functions.numbers import parse_decimal

AUDIT_COLUMNS = "_ingestion_timestamp TIMESTAMP, _run_id STRING"

NULL_KEY = "null_key"
BAD_CAST = "bad_cast"


class MissingColumnsError(ValueError):
    """Raised when a DataFrame is missing columns declared in the target schema."""


def with_audit_columns(df: DataFrame, run_id: str, now: datetime) -> DataFrame:
    """Add the ingestion timestamp and run ID columns, overwriting any existing values."""
    return df.withColumns(
        {"_ingestion_timestamp": F.lit(now), "_run_id": F.lit(run_id)}
    )


def without_audit_columns(df: DataFrame) -> DataFrame:
    """Drop the audit columns, leaving the columns produced by the target's query."""
    return df.drop("_ingestion_timestamp", "_run_id")


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns by name to match `schema`, dropping any extras.

    A missing column raises immediately. A failed cast or a null in a non-nullable field fails the
    job when the result is evaluated, so validation needs no extra pass over the data.
    """
    mappings = _match_columns(df.schema, schema)
    validated = {m.given.name: m.strict() for m in mappings if m.can_fail}
    return (
        df.withColumns(validated)
        .selectExpr(*map(quoted, schema.names))
        .toDF(*schema.names)
    )


def conform_or_reject(df: DataFrame, schema: StructType) -> DataFrame:
    """Like `conform`, but flag invalid rows instead of failing the job.

    Values that cannot be cast become null. Adds two columns: `reason` (`NULL_KEY`, `BAD_CAST`, or
    null for a valid row) and `raw`, a struct of the values before casting.
    """
    mappings = _match_columns(df.schema, schema)
    null_key = reduce(or_, (m.lacks_required_value() for m in mappings))
    bad_cast = reduce(or_, (m.fails_to_convert() for m in mappings))
    return df.select(
        *(m.converted.alias(m.field.name) for m in mappings),
        F.when(null_key, NULL_KEY).when(bad_cast, BAD_CAST).alias("reason"),
        F.struct(*(m.raw.alias(m.field.name) for m in mappings)).alias("raw"),
    )


@dataclass(frozen=True)
class _ColumnMapping:
    """Mapping from a source column (`given`) to a field of the target schema (`field`)."""

    given: StructField
    field: StructField

    @property
    def changes_type(self) -> bool:
        return self.given.dataType.simpleString() != self.field.dataType.simpleString()

    @property
    def can_fail(self) -> bool:
        return self.changes_type or not self.field.nullable

    @cached_property
    def raw(self) -> Column:
        return F.col(quoted(self.given.name))

    @cached_property
    def converted(self) -> Column:
        """The value cast to the target type, or null if the cast fails."""
        source_type = self.given.dataType
        target_type = self.field.dataType
        if isinstance(source_type, StringType) and isinstance(target_type, DecimalType):
            return parse_decimal(self.raw, target_type)
        if isinstance(source_type, TimestampType) and isinstance(target_type, DateType):
            return utc_date(self.raw)
        return self.raw.try_cast(target_type) if self.changes_type else self.raw

    def lacks_required_value(self) -> Column:
        return F.lit(False) if self.field.nullable else self.raw.isNull()

    def fails_to_convert(self) -> Column:
        return (
            self.raw.isNotNull() & self.converted.isNull()
            if self.changes_type
            else F.lit(False)
        )

    def strict(self) -> Column:
        name, value = self.field.name, self.converted
        if self.changes_type:
            message = f"column {name} of type {self.field.dataType.simpleString()} cannot hold "
            cast_error = F.raise_error(
                F.concat(F.lit(message), self.raw.cast("string"))
            )
            value = F.coalesce(value, F.when(self.raw.isNotNull(), cast_error))
        if not self.field.nullable:
            value = F.coalesce(value, F.raise_error(f"required column {name} is null"))
        return value.alias(name)


def _match_columns(source: StructType, target: StructType) -> list[_ColumnMapping]:
    by_name = {field.name.lower(): field for field in source}
    missing = [field.name for field in target if field.name.lower() not in by_name]
    if missing:
        raise MissingColumnsError(f"columns {missing} are missing from {source.names}")
    return [_ColumnMapping(by_name[field.name.lower()], field) for field in target]
