import random
import re
from decimal import ROUND_HALF_UP, Context, Decimal

from meterlake.sources.normalize import with_typed_values, cast_integral_decimals
from tests.awkward import READINGS
from tests.support import create_df, collect_tuples


def parse_typed_value(text):
    if text is None:
        return "null", None, None, None
    if not re.fullmatch(
        r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]{1,2})?", text.strip(" ")
    ):
        return "text", None, None, text
    number = Decimal(text)
    if number.copy_abs() >= 10**18:
        return "overflow", None, None, text
    scaled = number.quantize(Decimal("0.000001"), ROUND_HALF_UP, Context(prec=99))
    return "number", int(number), scaled, None


def test_typed_values_match_exact_decimal_arithmetic(spark):
    rng = random.Random(3)

    def generate_digits():
        return "".join(rng.choices("00599", k=rng.choice([0, 1, 2, 7, 17, 18, 19, 45])))

    def generate_reading():
        exponent = rng.choice(
            ["", "", "e", "E+3", "e-7", "e17", "e-44", "e99", "e-99", "e007"]
        )
        sign = rng.choice(["", "", "-", "+", " "])
        separator = rng.choice(["", ".", ".", ","])
        return sign + generate_digits() + separator + generate_digits() + exponent

    readings = [None, *READINGS, *(generate_reading() for _ in range(5000))]
    df = create_df(spark, "reading STRING", *[(text,) for text in readings])
    assert collect_tuples(with_typed_values(df, "reading")) == [
        (text, *parse_typed_value(text)) for text in readings
    ]


def test_casts_decimals_to_bigint_only_when_lossless(spark):
    df = create_df(spark, "a DECIMAL(18,0), b DECIMAL(19,0), c DECIMAL(5,1), d STRING")
    types = [dtype for _, dtype in cast_integral_decimals(df).dtypes]
    assert types == ["bigint", "decimal(19,0)", "decimal(5,1)", "string"]
