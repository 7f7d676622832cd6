"""Valuations without hindsight, against plain loops over the landed responses."""

import csv
import datetime as dt
import json
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from riskbook.operators import factor_history as fh
from riskbook.plans import vendor

CODES = {"netinc": "PER", "equity": "PBR", "ncfo": "PCR", "revenue": "PSR"}


def day_of(text):
    try:
        return dt.date.fromisoformat((text or "")[:10])
    except ValueError:
        return None


def number(text):
    try:
        return float(text)
    except ValueError:
        return math.nan


def latest_bodies(spark, base, feed):
    rows = spark.read.parquet(f"{base}/vendor_feeds.parquet").where(F.col("feed") == feed).collect()
    return {r.ticker: r.body for r in sorted(rows, key=lambda r: (r.fetched_at, r.feed_id))}


def records(body):
    try:
        found = json.loads(body or "")
    except ValueError:
        return {}
    return {day_of(r["date"]): r for r in found if day_of(r["date"])} if isinstance(found, list) else {}


def known_sum(lines, code, day):
    """By looking at every line again for every day."""
    known = {}
    for _, line in sorted(enumerate(lines), key=lambda e: (day_of(e[1]["date"]) or dt.date.min, e[0])):
        published, value = day_of(line["date"]), number(line["value"])
        if published and published < day and line["dataCode"] == code and line["quarter"] in "1234" and math.isfinite(value):
            known[int(line["year"]), int(line["quarter"])] = value
    latest = [known[q] for q in sorted(known)[-4:]]
    return None if len(latest) < 4 else sum(latest) / (4 if code == "equity" else 1)


def test_factors_use_only_what_was_published_before(spark, sf0001, sf001):
    for base in (sf0001, sf001):
        statements, expected = latest_bodies(spark, base, "statements"), {}
        for ticker, body in latest_bodies(spark, base, "fundamentals").items():
            lines = list(csv.DictReader((statements.get(ticker) or "").splitlines()))
            for day, record in records(body).items():
                if day.day % 9 == 0:  # the loops are slow
                    for code, factor in CODES.items():
                        ttm, cap = known_sum(lines, code, day), record.get("marketCap")
                        expected[ticker, day, factor] = (ttm, round(cap / ttm, 4) if cap is not None and ttm else None)
        got = {(r.ticker, r.date, r.factor): (r.ttm, r.value)
               for r in vendor.point_in_time_factors(spark, base).where("day(date) % 9 = 0").collect()}
        assert got.keys() == expected.keys() and any(value for _, value in got.values())
        for key, (ttm, value) in expected.items():
            assert got[key] == (ttm and pytest.approx(ttm), value and pytest.approx(value, abs=1.01e-4)), key


def test_corrections_count_from_the_day_after_they_are_out(spark):
    day = dt.date(2024, 5, 1)
    lines = [("A", i, day, 2023, i, "revenue", 10.0) for i in (1, 2, 3, 4)]
    lines += [("A", 5, day + dt.timedelta(2), 2023, 2, "revenue", 50.0), ("A", 6, day + dt.timedelta(2), 2022, 4, "revenue", 99.0)]
    statements = spark.createDataFrame(lines, "ticker string, line_no int, date date, year int, quarter int, dataCode string, value double")
    caps = spark.createDataFrame([("A", day + dt.timedelta(i), 400.0) for i in range(4)], "ticker string, date date, marketCap double")
    got = fh.point_in_time_factors(caps, statements).where("factor = 'PSR'").orderBy("date").collect()
    assert [(r.ttm, r.value) for r in got] == [(None, None), (40.0, 10.0), (40.0, 10.0), (80.0, 5.0)]


def test_fifths_and_their_returns_equal_a_loop(spark):
    jan, feb = dt.date(2024, 1, 31), dt.date(2024, 2, 28)
    names = "ABCDEFGHIJ"
    factors = [(t, jan, "PER", float(i // 2 + 1)) for i, t in enumerate(names[:7])]
    factors += [("H", jan, "PER", None), ("I", jan, "PER", -1.0), ("J", jan, "PER", 3.0), ("G", dt.date(2024, 1, 2), "PER", 0.5)]
    prices = [(t, jan, 100.0) for t in names] + [(t, feb, 100.0 + i) for i, t in enumerate(names[:9])]
    prices += [("J", feb, 0.0), ("A", dt.date(2024, 2, 27), 7.0)]
    got = fh.value_group_returns(spark.createDataFrame(factors, "ticker string, date date, factor string, value double"),
                                 spark.createDataFrame(prices, "ticker string, date date, adjClose double")).collect()
    groups = defaultdict(list)
    for i in range(7):
        groups[5 * i // 7 + 1].append(i / 100)
    assert {r.group: (r.n_stocks, r.mean_return) for r in got} == {
        g: (len(v), pytest.approx(sum(v) / len(v))) for g, v in groups.items()}
    assert {(r.month, r.factor) for r in got} == {(dt.date(2024, 1, 1), "PER")}
