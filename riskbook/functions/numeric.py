"""Numeric column helpers: safe division, half-even rounding, text-to-number."""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskbook.functions.text import strip_ws

# An optionally signed decimal number: digits with at most one point.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"


def safe_div(num: Column, den: Column) -> Column:
    """num / den as a double; null for a null operand, a zero denominator or a
    non-finite result (never infinity or NaN)."""
    n = num.cast("double")
    d = den.cast("double")
    q = F.when(d != 0, n / d)
    return F.when(~F.isnan(q) & (F.abs(q) != F.lit(float("inf"))), q)


def round_half_even(col: Column, digits: int) -> Column:
    """Round a double half-to-even at ``digits`` decimals (NumPy's rounding)."""
    scale = 10.0 ** digits
    return F.rint(col.cast("double") * F.lit(scale)) / F.lit(scale)


def parse_number_text(col: Column, strip_commas: bool = True) -> Column:
    """Text such as '1,234' or '-120' as a double; '-', '', 'None', 'nan' and
    anything else that is not a plain signed decimal become null."""
    s = strip_ws(F.regexp_replace(col, ",", "") if strip_commas else col)
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def parse_decimal_text(col: Column, precision: int = 38, scale: int = 4) -> Column:
    """Comma-grouped amount text as an exact decimal; blanks, dashes and junk are null."""
    s = strip_ws(F.regexp_replace(col, ",", ""))
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast(f"decimal({precision},{scale})"))


def normal_constants(confidence: float) -> tuple[float, float]:
    """(z, phi(z)): the standard normal quantile at ``confidence`` and its density."""
    dist = NormalDist()
    z = dist.inv_cdf(confidence)
    return z, dist.pdf(z)
