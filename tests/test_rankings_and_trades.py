"""Peer comparisons and replayed trades against plain loops."""

import datetime as dt
from collections import defaultdict
from decimal import ROUND_HALF_EVEN, Decimal
from statistics import median

import pytest
from pyspark.sql import functions as F

from riskbook.functions.ticks import BELOW_LADDER_TICK, TICK_LADDER, round_decimal_to_ladder
from riskbook.operators import credit as cr
from riskbook.operators import signals as sg
from riskbook.operators import valuation as val
from riskbook.plans import signals


def on_ladder(price):
    tick = Decimal(str(next((t for bound, t in TICK_LADDER if price >= Decimal(str(bound))), BELOW_LADDER_TICK)))
    return (price / tick).quantize(Decimal(1), ROUND_HALF_EVEN) * tick


def test_halfway_prices_round_to_even_exactly(spark):
    prices = ["125.5", "126.5", "2000500", "2001500", "1.0005", "1.0015", "0.00010005", "0.00010015", "0.000000015", "10.005"]
    df = spark.createDataFrame([(p,) for p in prices], "p string").withColumn("d", F.col("p").cast("decimal(28,16)"))
    got = {r.p: r.r for r in df.select("p", round_decimal_to_ladder(F.col("d")).alias("r")).collect()}
    assert got == {p: on_ladder(Decimal(p)) for p in prices}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_trades_end_at_the_first_tick_that_reaches_the_target(spark, data_root, folder):
    base = f"{data_root}/{folder}"
    later = defaultdict(set)
    ticks = spark.read.parquet(f"{base}/ticks.parquet")
    for r in ticks.where("trade_price > 0").collect():
        later[(r.ts + dt.timedelta(hours=9)).date(), r.market].add((r.ts, r.seq, r.trade_price))
    expected = {}
    for s in signals.first_k_signals(spark, base).collect():
        target = float(on_ladder(Decimal(str(s.trade_price)) * Decimal("1.004")))
        after = sorted(t for t in later[s.session_date, s.market] if t[:2] > (s.ts, s.seq))
        hit = next((t for t in after if t[2] >= target), None)
        end, price = (hit[0], target) if hit else (after[-1][0], after[-1][2]) if after else (s.ts, s.trade_price)
        expected[s.session_date, s.rank] = (s.market, s.trade_price, target, hit is not None, end, price,
                                            pytest.approx(5_000_000 * (price / s.trade_price - 1)))
    got = {(r.session_date, r["rank"]): tuple(r)[2:] for r in signals.surge_trade_results(spark, base).collect()}
    assert got == expected and len(got) > 0


def test_a_signal_on_the_last_tick_earns_nothing(spark):
    at = dt.datetime(2025, 11, 3, 0, 0, 1)
    ticks = spark.createDataFrame([(at, 1, "KRW-AAA", 125.0), (at, 2, "KRW-BBB", 999.0)],
                                  "ts timestamp, seq long, market string, trade_price double")
    chosen = ticks.where("seq = 1").withColumns({"session_date": F.lit(dt.date(2025, 11, 3)), "rank": F.lit(1)})
    (trade,) = sg.trade_results(ticks, chosen).collect()
    assert (trade.target_price, trade.sold, trade.exit_ts, trade.exit_price, trade.profit) == (126.0, False, at, 125.0, 0.0)


def test_sector_ranks_share_ties(spark):
    day = dt.date(2025, 12, 30)
    values = {"A": 1.0, "B": 2.0, "C": 2.0, "D": 4.0, "E": None, "F": 0.0, "G": -3.0, "H": 9.0}
    factors = spark.createDataFrame([(t, day, f, v) for t, v in values.items() for f in ("PER", "DY")],
                                    "ticker string, as_of_date date, factor string, value double")
    sectors = spark.createDataFrame([(t, day, "G20" if t == "H" else "G10") for t in values],
                                    "ticker string, as_of_date date, sector_code string")
    got = {(r.factor, r.ticker): (r["rank"], r.n_stocks, r.sector_median) for r in
           val.sector_value_ranks(factors, sectors).collect()}
    ranks = {"PER": {"A": 1, "B": 2, "C": 2, "D": 4}, "DY": {"D": 1, "B": 2, "C": 2, "A": 4}}
    assert got == {(f, t): (n, 4, 2.0) for f, own in ranks.items() for t, n in own.items()} | {
        ("PER", "H"): (1, 1, 9.0), ("DY", "H"): (1, 1, 9.0)}


def test_firms_are_compared_with_their_industry(spark):
    rows = [("a", "x", 1.0, 0.2), ("b", "x", 2.0, 0.4), ("c", "x", 4.0, None), ("d", "y", 0.1, 0.9), ("e", None, 0.1, 0.9)]
    features = spark.createDataFrame([(c, 2024, c, i, v, w) for c, i, v, w in rows],
                                     "corp_code string, bsns_year int, corp_name_master string, industry_krx string, "
                                     "roa double, liabilities_to_assets double")
    ratios = ("roa", "liabilities_to_assets")
    groups = defaultdict(list)
    for _, industry, *values in rows:
        for ratio, value in zip(ratios, values):
            groups[industry, ratio] += [value] if industry and value is not None else []
    expected = {}
    for code, industry, *values in rows:
        for ratio, value in zip(ratios, values):
            peers = groups[industry, ratio]
            middle = median(peers) if peers else None
            weaker = bool(peers) and (value is not None) and (value > middle if ratio == "liabilities_to_assets" else value < middle)
            if value is not None:
                expected[code, ratio] = len(peers), middle, weaker
    got = {(r.corp_code, r.ratio): (r.n_peers, r.peer_median, r.weaker) for r in
           cr.industry_peer_ratios(features, ratios).collect()}
    assert got == expected
