"""Exact decimal arithmetic and strict parsing of numeric strings."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType

RATIO_SCALE = 6

# Matches an ASCII decimal number. Capture groups: integer part, fractional part, exponent.
_NUMBER = r"\A[+-]?(?=\.?[0-9])([0-9]*+)\.?([0-9]*+)(?:[eE]([+-]?[0-9]{1,2}))?\z"
_ZERO = r"\A[+-]?[0.]++(?:[eE]|\z)"


def sum_of_amounts(amount: Column) -> Column:
    """Sum a DECIMAL(18,3) column exactly into a DECIMAL(28,3), at a lower cost than `F.sum`.

    Spark buffers a sum of more than 18 digits as a byte array and a flag, which are slow to update
    and increase shuffle size. Instead, this sums the millions and the remaining thousandths as two
    BIGINTs. Neither can overflow for groups of up to nine billion rows.
    """
    thousandths = (amount * 1_000).cast("bigint")
    thousandths_per_million = F.lit(1_000_000_000)
    millions = F.sum(F.call_function("div", thousandths, thousandths_per_million))
    remainder = F.sum(thousandths % thousandths_per_million)
    return (millions * Decimal(1_000_000) + remainder * Decimal("0.001")).cast(
        DecimalType(28, 3)
    )


def try_rounded_ratio(total: Column, count: Column, precision: int) -> Column:
    """Divide `total` by an integer `count`, rounding half away from zero to six decimal places.

    Returns null if `count` is zero or the result exceeds `precision` digits. The operand types
    make Spark round the quotient once, directly to six places. A larger intermediate scale would
    cause double rounding, which could change the last digit by one.
    """
    quotient = F.try_divide(
        total.cast(DecimalType(38, RATIO_SCALE)), count.cast(DecimalType(20))
    )
    return quotient.try_cast(DecimalType(precision, RATIO_SCALE))


def ratio_is_undefined(total: Column, count: Column, precision: int) -> Column:
    """Return whether non-null operands cause a division by zero or an overflow."""
    ratio = try_rounded_ratio(total, count, precision)
    return total.isNotNull() & count.isNotNull() & ratio.isNull()


def rounded_ratio(total: Column, count: Column, precision: int) -> Column:
    """Like `try_rounded_ratio`, but raise on division by zero or overflow. Nulls propagate."""
    error = F.raise_error(
        F.format_string("zero divisor or overflow in %s / %s", total, count)
    )
    return F.coalesce(
        try_rounded_ratio(total, count, precision),
        F.when(total.isNotNull() & count.isNotNull(), error),
    )


def is_number(text: Column) -> Column:
    """Return whether trimmed `text` is an ASCII number with an optional 1- or 2-digit exponent.

    This is stricter than a cast, which also accepts 'NaN', tabs and non-ASCII digits.
    """
    return F.trim(text).rlike(_NUMBER)


def parse_decimal(text: Column, data_type: DataType) -> Column:
    """Parse a decimal, rounding half away from zero. Return null on invalid input or overflow."""
    trimmed = F.trim(text)
    # Spark's cast treats zero with a large exponent, such as '0e99', as an overflow.
    normalized = F.when(trimmed.rlike(_ZERO), "0").otherwise(trimmed)
    return F.when(is_number(text), normalized.try_cast(data_type))


def integer_digits(text: Column) -> Column:
    """Return the integer digits after applying the exponent, without sign or leading zeros.

    `text` must satisfy `is_number`. String operations keep the result exact at any precision:
    '0.99...9' has no integer digits, even if every decimal type would round it up to 1.
    """
    integer, fraction, exponent = (
        F.regexp_extract(F.trim(text), _NUMBER, i) for i in (1, 2, 3)
    )
    point_pos = F.length(integer) + F.when(exponent == "", 0).otherwise(
        exponent.cast("int")
    )
    return F.ltrim(
        F.rpad(F.concat(integer, fraction), F.greatest(point_pos, F.lit(0)), "0"),
        F.lit("0"),
    )


def is_finite(value: Column) -> Column:
    """Return whether a double is neither NaN nor infinite. Nulls propagate."""
    return F.abs(value) < float("inf")
