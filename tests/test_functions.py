import pytest
from pyspark.sql import functions as F

from riskbook.functions import pad_code, parse_number_text, round_half_even, round_to_ladder, strip_notes, strip_ws
from riskbook.functions.numeric import normal_constants, parse_decimal_text, safe_div


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("o")).first()["o"]


def test_round_half_even(spark):
    rows = spark.createDataFrame([(0.00125,), (2.5,), (3.5,), (-2.5,)], "v double")
    out = [r["o"] for r in rows.select(round_half_even(F.col("v"), 0).alias("o")).collect()]
    assert out[1:] == [2.0, 4.0, -2.0]


@pytest.mark.parametrize(
    "price,expected",
    [(2_000_500.0, 2_000_000.0), (1_000_250.0, 1_000_000.0), (100.5, 100.0), (101.5, 102.0), (19.685, 19.68)],
)
def test_tick_ladder_examples(spark, price, expected):
    got = one(spark, round_to_ladder, price, "v double")
    assert got == pytest.approx(expected, abs=1e-9)


@pytest.mark.parametrize(
    "text,expected",
    [("1,234", 1234.0), ("-120", -120.0), ("-", None), ("None", None), ("nan", None), ("", None), (" 12.5 ", 12.5), ("1d", None)],
)
def test_parse_number_text(spark, text, expected):
    assert one(spark, parse_number_text, text) == expected


def test_parse_decimal_text(spark):
    from decimal import Decimal

    assert one(spark, parse_decimal_text, "15,187,630,000") == Decimal("15187630000.0000")
    assert one(spark, parse_decimal_text, "-") is None


def test_strip_ws_unicode(spark):
    # made-up names with tab, no-break and ideographic spaces around them
    assert one(spark, strip_ws, "\t 가나다 라　 ") == "가나다 라"
    assert one(spark, strip_notes, " 가나(우선) 다(신) ") == "가나 다"
    assert one(spark, strip_ws, None) is None


def test_pad_code(spark):
    assert one(spark, pad_code, "5930") == "005930"
    assert one(spark, pad_code, "1234567") == "1234567"


def test_safe_div_null_on_zero(spark):
    df = spark.createDataFrame([(1.0, 0.0), (1.0, None), (3.0, 2.0)], "a double, b double")
    out = [r["q"] for r in df.select(safe_div(F.col("a"), F.col("b")).alias("q")).collect()]
    assert out == [None, None, 1.5]


def test_normal_constants():
    z, pdf = normal_constants(0.99)
    assert z == pytest.approx(2.326348, abs=1e-6)
    assert pdf / 0.01 == pytest.approx(2.665214, abs=1e-6)
