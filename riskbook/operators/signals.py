"""Opening-surge signals over trade ticks.

A session is one local (Asia/Seoul) calendar day.  Screening runs from 08:50:00
to 08:59:50 and monitoring from 08:59:57 to 09:00:25 local time (half-open
intervals).  A market that rises 1.7% above its first screening price at any
point is excluded for the session; a non-excluded market signals at its first
monitoring tick up 1.06% or more from its first monitoring price; the first
three signals of a session are selected by time.

Tick volume is skewed (one market may carry a large share of all rows), so
per-market results are aggregates (partial aggregation on the map side), never
windows that pull a whole market-session into one task.  Order within a market
is (ts, seq), whatever the row order of the table.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskbook.functions.numeric import safe_div
from riskbook.functions.ticks import round_decimal_to_ladder, round_to_ladder, tick_size

LOCAL_ZONE = "Asia/Seoul"
# Won markets the strategy never trades.
DENY_LIST = (
    "KRW-SBD", "KRW-BORA", "KRW-MED", "KRW-LSK", "KRW-GRS",
    "KRW-SAFE", "KRW-CARV", "KRW-MOC", "KRW-STRAX", "KRW-GAME2",
)
QUOTE_PREFIX = "KRW"


@dataclass(frozen=True)
class SurgeParams:
    screening_start: str = "08:50:00"
    screening_end: str = "08:59:50"
    monitoring_start: str = "08:59:57"
    monitoring_end: str = "09:00:25"
    exclusion_rise: float = 0.017
    signal_rise: float = 0.0106
    selections: int = 3
    zone: str = LOCAL_ZONE


DEFAULTS = SurgeParams()


def _seconds(hms: str) -> int:
    h, m, sec = (int(x) for x in hms.split(":"))
    return 3600 * h + 60 * m + sec


def local_micros(ts: Column, zone: str) -> Column:
    """Wall-clock time in ``zone`` as microseconds since the local epoch."""
    return F.unix_micros(F.from_utc_timestamp(ts.cast("timestamp"), zone))


def second_of_day(micros: Column) -> Column:
    """Whole seconds since local midnight.  Phase bounds are whole seconds, so
    a half-open [start, end) test on the truncated second is exact."""
    return F.pmod(F.floor(micros / F.lit(1_000_000)), F.lit(86_400))


def local_date(micros: Column) -> Column:
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def phase_of(seconds: Column, p: SurgeParams) -> Column:
    """'screening', 'monitoring' or null from the local second of the day."""
    return (
        F.when((seconds >= _seconds(p.screening_start)) & (seconds < _seconds(p.screening_end)), "screening")
        .when((seconds >= _seconds(p.monitoring_start)) & (seconds < _seconds(p.monitoring_end)), "monitoring")
    )


def phase_ticks(ticks: DataFrame, p: SurgeParams = DEFAULTS) -> DataFrame:
    """Ticks with a positive price inside a phase, tagged with session date
    and phase; exact repeats are still present (see ``session_phases``).

    The local wall clock is one time-zone shift to epoch microseconds; the
    session date and the phase are integer arithmetic on it.
    """
    valid = ticks.where(F.col("trade_price").isNotNull() & (F.col("trade_price") > 0))
    staged = valid.select("ts", "seq", "market", "trade_price", local_micros(F.col("ts"), p.zone).alias("_lm"))
    tagged = staged.select(
        "ts", "seq", "market", "trade_price",
        local_date(F.col("_lm")).alias("session_date"),
        phase_of(second_of_day(F.col("_lm")), p).alias("phase"),
    )
    return tagged.where(F.col("phase").isNotNull())


def session_phases(ticks: DataFrame, p: SurgeParams = DEFAULTS) -> DataFrame:
    """Distinct valid ticks inside a phase, tagged with session date and phase.

    Repeats are removed after the phase filter, so only phase ticks are
    shuffled for it.
    """
    return phase_ticks(ticks, p).dropDuplicates(["market", "seq"])


def market_universe(ticks: DataFrame, deny=DENY_LIST) -> DataFrame:
    return (
        ticks.select("market")
        .where(F.col("market").startswith(QUOTE_PREFIX) & ~F.col("market").isin(*deny))
        .distinct()
    )


def baseline_change(ticks: DataFrame, p: SurgeParams = DEFAULTS, deny=DENY_LIST, distinct: bool = True) -> DataFrame:
    """Change of each phase tick from its market's first price in the phase.

    The base is an aggregate per (session, phase, market), combined on the map
    side before its small shuffle, so a market carrying a large share of the
    ticks never lands in one task.  Exact repeats of a tick do not change any
    base, maximum or first crossing, so the signal rules run with
    ``distinct=False`` and skip the shuffle that removing them would cost;
    per-tick output removes them.
    """
    phased = phase_ticks(ticks, p).where(F.col("market").startswith(QUOTE_PREFIX) & ~F.col("market").isin(*deny))
    keys = ["session_date", "phase", "market"]
    base = phased.groupBy(*keys).agg(F.min_by("trade_price", F.struct("ts", "seq")).alias("base"))
    changes = phased.join(base, keys).select(
        *keys, "ts", "seq", "trade_price", "base",
        ((F.col("trade_price") - F.col("base")) / F.col("base")).alias("change"),
    )
    return changes.dropDuplicates(["market", "seq"]) if distinct else changes


def pre_surge_exclusions(changes: DataFrame, p: SurgeParams = DEFAULTS) -> DataFrame:
    return (
        changes.where(F.col("phase") == "screening")
        .groupBy("session_date", "market")
        .agg(F.max("change").alias("max_change"))
        .where(F.col("max_change") >= p.exclusion_rise)
    )


def surge_signals(changes: DataFrame, exclusions: DataFrame, p: SurgeParams = DEFAULTS) -> DataFrame:
    """First crossing tick per non-excluded (session, market)."""
    crossings = changes.where((F.col("phase") == "monitoring") & (F.col("change") >= p.signal_rise))
    crossings = crossings.join(exclusions.select("session_date", "market"), ["session_date", "market"], "left_anti")
    first = crossings.groupBy("session_date", "market").agg(
        F.min(F.struct("ts", "seq", "trade_price", "base", "change")).alias("s")
    )
    return first.select("session_date", "market", *[F.col(f"s.{c}").alias(c) for c in ("ts", "seq", "trade_price", "base", "change")])


def first_k_signals(signals: DataFrame, k: int = DEFAULTS.selections,
                    order: tuple[str, ...] = ("ts", "seq", "market")) -> DataFrame:
    """First k signals per session; a session has at most one signal per
    market, so each window is small."""
    w = Window.partitionBy("session_date").orderBy(*order)
    return (
        signals.withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= k)
        .select("session_date", "rank", "market", "ts", "seq", "trade_price", "change")
    )


def round_to_tick(ticks: DataFrame) -> DataFrame:
    price = F.col("trade_price")
    return ticks.where(price.isNotNull()).select(
        "seq", "market", "trade_price", tick_size(price).alias("tick"), round_to_ladder(price).alias("rounded_price")
    )


def take_profit(fills: DataFrame, profit_rate: float = 0.004) -> DataFrame:
    """Limit price for each filled buy: amount x (1 + rate) / volume, and that
    price on the tick ladder."""
    target = safe_div(F.col("amount") * F.lit(1.0 + profit_rate), F.col("volume"))
    return (
        fills.where(F.col("side") == "bid")
        .select("order_id", "market", "amount", "volume", target.alias("target_price"))
        .withColumn("rounded_target", round_to_ladder(F.col("target_price")))
    )


def trade_results(ticks: DataFrame, selections: DataFrame, amount: float = 5_000_000.0, profit_rate: float = 0.004,
                  zone: str = LOCAL_ZONE) -> DataFrame:
    """What each selected signal earned: bought at its price for ``amount`` won,
    sold at the take-profit price by the first later tick of the day that
    reaches it, otherwise at the day's last price.

    The target is an exact decimal on the price ladder.  A trade's later ticks
    are reduced by aggregates that combine on the map side, so no market is
    sorted; selections are a few per calendar day and are sent to the ticks.
    """
    price = F.col("trade_price").cast("decimal(22,12)")
    target = round_decimal_to_ladder(price * F.lit(1 + Decimal(str(profit_rate))))
    trades = selections.select("session_date", "rank", "market", F.col("trade_price").alias("buy_price"),
                               target.cast("double").alias("target_price"), F.struct("ts", "seq").alias("bought"))
    at = F.struct("ts", "seq")
    later = (
        ticks.where(F.col("trade_price") > 0)
        .select(local_date(local_micros(F.col("ts"), zone)).alias("session_date"), "market", at.alias("at"), "trade_price")
        .join(F.broadcast(trades), ["session_date", "market"]).where(F.col("at") > F.col("bought"))
    )
    outcome = later.groupBy("session_date", "rank").agg(
        F.min(F.when(F.col("trade_price") >= F.col("target_price"), F.col("at"))).alias("sale"),
        F.max(F.struct("at", "trade_price")).alias("last"))
    sold = F.col("sale").isNotNull()
    exit_price = F.when(sold, F.col("target_price")).otherwise(F.coalesce("last.trade_price", "buy_price"))
    return trades.join(outcome, ["session_date", "rank"], "left").select(
        "session_date", "rank", "market", "buy_price", "target_price", sold.alias("sold"),
        F.coalesce("sale.ts", "last.at.ts", "bought.ts").alias("exit_ts"), exit_price.alias("exit_price"),
        (F.lit(float(amount)) * (exit_price / F.col("buy_price") - 1)).alias("profit"))
