"""Ranges of a column that hold about the same number of rows each."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quantile_borders(rows: DataFrame, column: str, ranges: int) -> list[int]:
    """Values that cut the column into at most ``ranges`` ranges; one that many
    rows share is a border once."""
    if ranges < 2:
        return []
    shares = [i / ranges for i in range(1, ranges)]
    return sorted(set(rows.agg(F.percentile_approx(column, shares, 10 * ranges)).first()[0] or []))


def range_number(value: Column, borders: list[int]) -> Column:
    """How many of the sorted ``borders`` are not above the value, by halving;
    null for null."""
    if not borders:
        return F.when(value.isNotNull(), 0)
    steps = F.array(*[F.lit(1 << bit) for bit in reversed(range(len(borders).bit_length()))])
    bounds = F.lit(borders)
    found = F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(bounds, at + step - 1) <= value, at + step).otherwise(at))
    return F.when(value.isNotNull(), found)
