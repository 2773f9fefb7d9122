from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from meterlake.functions.numbers import is_finite, rounded_ratio
from tests.support import create_df, session_settings, collect_tuples


def compute_ratios(spark, *pairs):
    rows = [
        tuple(None if text is None else Decimal(text) for text in pair)
        for pair in pairs
    ]
    df = create_df(spark, "total DECIMAL(18,3), products DECIMAL(10,0)", *rows)
    ratio = rounded_ratio(df.total, df.products, precision=20)
    return [
        value if value is None else str(value)
        for (value,) in collect_tuples(df.select(ratio))
    ]


def test_ratios_are_rounded_half_away_from_zero(spark):
    actual = compute_ratios(
        spark, ("1", "3"), ("2", "3"), ("1", "2000000"), ("-1", "2000000")
    )
    assert actual == ["0.333333", "0.666667", "0.000001", "-0.000001"]


def test_ratio_just_below_midpoint_avoids_double_rounding(spark):
    assert compute_ratios(spark, ("4000", "8000000001")) == ["0.000000"]


def test_null_operand_returns_null_even_with_zero_divisor(spark):
    assert compute_ratios(spark, (None, "2"), ("2", None), (None, "0")) == [None] * 3


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("pair", [("1", "0"), ("100000000000000", "1")])
def test_zero_divisor_or_overflow_raises_regardless_of_ansi_mode(spark, pair, ansi):
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        with pytest.raises(Exception, match="zero divisor or overflow"):
            compute_ratios(spark, pair)


def test_is_finite_excludes_nan_infinity_and_null(spark):
    df = create_df(
        spark, "x DOUBLE", *[(float(x),) for x in ("-1", "nan", "inf", "-inf")], ()
    )
    assert collect_tuples(df.where(is_finite(F.col("x")))) == [(-1.0,)]
