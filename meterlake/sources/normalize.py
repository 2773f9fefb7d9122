"""Type normalization for extracted values that lack a usable type."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StructField

from meterlake.functions.names import quoted
from meterlake.functions.numbers import is_number, parse_decimal, integer_digits

# Any integer with up to this many digits fits in a BIGINT.
BIGINT_DIGITS = 18

SCALED_TYPE = DecimalType(25, 6)


def with_typed_values(df: DataFrame, column: str) -> DataFrame:
    """Parse the text in `column` into typed columns. Malformed values never fail the job.

    `kind` is 'null', 'number', 'overflow' (magnitude of 10^18 or more) or 'text'. Numbers get a
    `whole_value`, truncated toward zero, and a `scaled_value`, rounded to six decimal places. All
    other values are preserved verbatim in `text_value`.
    """
    text, digits = F.col(column), F.col("_digits")
    in_range = F.length(digits) <= BIGINT_DIGITS
    sign = F.when(F.trim(text).startswith("-"), "-0").otherwise("0")
    kind = (
        F.when(text.isNull(), "null")
        .when(in_range, "number")
        .when(~in_range, "overflow")
    )
    typed_columns = {
        "kind": kind.otherwise("text"),
        "whole_value": F.when(in_range, F.concat(sign, digits).try_cast("bigint")),
        "scaled_value": F.when(in_range, parse_decimal(text, SCALED_TYPE)),
        "text_value": F.when(in_range, None).otherwise(text),
    }
    digits_df = df.withColumn("_digits", F.when(is_number(text), integer_digits(text)))
    return digits_df.withColumns(typed_columns).drop("_digits")


def cast_integral_decimals(df: DataFrame) -> DataFrame:
    """Cast zero-scale decimal columns to BIGINT when their precision guarantees they fit.

    Some databases report every ID as a decimal. Casting by column type rather than by value is
    lossless: a string such as '007' stays a string, and an all-null column keeps its type.
    """
    return df.select([_cast_if_integral(field) for field in df.schema])


def _cast_if_integral(field: StructField) -> Column:
    column = F.col(quoted(field.name))
    dtype = field.dataType
    fits_bigint = (
        isinstance(dtype, DecimalType)
        and dtype.scale == 0
        and dtype.precision <= BIGINT_DIGITS
    )
    return column.cast("bigint").alias(field.name) if fits_bigint else column
