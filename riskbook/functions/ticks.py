"""The exchange price ladder and rounding of prices onto it."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# Won-market price ladder: (inclusive lower bound, tick size), highest first;
# prices below the last bound use 1e-8.
TICK_LADDER: tuple[tuple[float, float], ...] = (
    (2_000_000, 1_000),
    (1_000_000, 500),
    (500_000, 100),
    (100_000, 50),
    (10_000, 10),
    (1_000, 1),
    (100, 1),
    (10, 0.01),
    (1, 0.001),
    (0.1, 1e-4),
    (0.01, 1e-5),
    (0.001, 1e-6),
    (0.0001, 1e-7),
)
BELOW_LADDER_TICK = 1e-8


def tick_size(price: Column, ladder=TICK_LADDER, floor_tick: float = BELOW_LADDER_TICK) -> Column:
    """Tick size of each price, from a ladder of (lower bound, tick) pairs."""
    expr = None
    for bound, tick in ladder:
        cond = price >= F.lit(float(bound))
        expr = F.when(cond, F.lit(float(tick))) if expr is None else expr.when(cond, F.lit(float(tick)))
    return expr.otherwise(F.lit(floor_tick))


def round_to_ladder(price: Column, ladder=TICK_LADDER, floor_tick: float = BELOW_LADDER_TICK) -> Column:
    """(price / tick) rounded half-to-even, times tick."""
    tick = tick_size(price, ladder, floor_tick)
    return F.rint(price / tick) * tick


def round_decimal_to_ladder(price: Column, ladder=TICK_LADDER, floor_tick: float = BELOW_LADDER_TICK) -> Column:
    """``round_to_ladder`` for decimal prices: a price halfway between two
    ticks is seen as such, which binary fractions can miss."""
    def by_bound(value) -> Column:
        def result(tick: float) -> Column:  # written out: Spark has no decimals with an exponent
            return F.lit(Decimal(f"{value(Decimal(str(tick))):f}"))

        expr = None
        for bound, tick in ladder:
            cond = price >= F.lit(Decimal(str(bound)))
            expr = F.when(cond, result(tick)) if expr is None else expr.when(cond, result(tick))
        return expr.otherwise(result(floor_tick))

    # Multiplying by the inverse tick is exact; a decimal division would round.
    return F.bround(price * by_bound(lambda tick: 1 / tick), 0) * by_bound(lambda tick: tick)
