"""Work lists for the price sources, against plain loops and their own laws."""

import datetime as dt

import pytest

from riskbook.operators import requests as rq
from riskbook.plans import equity


def gaps(bars, tickers):
    days = sorted({day for day, _ in bars})
    found = set()
    for ticker in tickers:
        run = []
        for day in [*days, None]:
            if day is not None and (day, ticker) not in bars:
                run.append(day)
            elif run:
                found.add((ticker, run[0], run[-1], len(run)))
                run = []
    return found


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_missing_bars_are_the_runs_a_scan_finds(spark, data_root, table):
    base = f"{data_root}/{table}"
    bars = {(r.date, r.ticker) for r in equity.bars_of(spark, base).collect()}
    tickers = {r.ticker for r in equity.latest_snapshot(spark, base).collect()}
    got = equity.missing_bar_requests(spark, base).collect()
    assert len(got) > 0
    assert {tuple(r) for r in got} == gaps(bars, tickers) and len(got) == len({tuple(r) for r in got})


def test_no_gap_remains_once_the_gaps_are_loaded(spark):
    thursday, friday, monday, tuesday = (dt.date(2025, 10, day) for day in (23, 24, 27, 28))
    bars = spark.createDataFrame(
        [(thursday, "A"), (friday, "B"), (monday, "B"), (tuesday, "B"), (thursday, "B")], "date date, ticker string")
    tickers = spark.createDataFrame([("A",), ("B",), ("new",)], "ticker string")
    found = rq.missing_bars(bars, tickers)
    assert {tuple(r) for r in found.collect()} == {("A", friday, tuesday, 3), ("new", thursday, tuesday, 4)}
    days = bars.select("date").distinct()
    filled = days.join(found, (days.date >= found.first_day) & (days.date <= found.last_day)).select("date", "ticker")
    assert rq.missing_bars(bars.unionByName(filled), tickers).count() == 0
    assert rq.missing_bars(bars.where("false"), tickers).count() == 0


def test_price_requests_follow_the_vendors_ranges(spark):
    day = dt.date(2024, 2, 29)
    master = spark.createDataFrame([("000010", day), ("000020", dt.date(2023, 1, 2))], "ticker string, as_of_date date")
    bodies = [  # made-up metadata responses
        ("both", 1, '{"startDate": "2023-01-02", "endDate": "2023-06-30"}'), ("open", 1, '{"startDate": null, "endDate": null}'),
        ("invalid", 1, '{"startDate": "2023-13-40", "endDate": "soon"}'), ("newer", 1, '{"startDate": "2020-01-01"}'),
        ("newer", 2, '{"startDate": "2021-01-01"}'), ("newer", 3, '{"detail": "Not found."}'), ("none", 1, '{"detail": "x"}'),
        ("cut", 1, '{"startDate": "2021-01'), ("empty", 1, ""),
    ]
    rows = [(i, ticker, "metadata", dt.datetime(2024, 1, n), body) for i, (ticker, n, body) in enumerate(bodies)]
    feeds = spark.createDataFrame([*rows, (99, "other", "prices", dt.datetime(2024, 1, 1), '{"startDate": null}')],
                                  "feed_id long, ticker string, feed string, fetched_at timestamp, body string")
    snapshot = master.where(master.as_of_date == day)
    got = {(r.source, r.ticker): (r.start_date, r.end_date) for r in
           rq.price_requests(snapshot, rq.vendor_ranges(feeds), master).collect()}
    assert got == {
        ("exchange", "000010"): (dt.date(2019, 2, 28), day), ("vendor", "both"): (dt.date(2023, 1, 2), dt.date(2023, 6, 30)),
        ("vendor", "open"): (None, day), ("vendor", "invalid"): (None, day), ("vendor", "newer"): (dt.date(2021, 1, 1), day)}
    run = dt.date(2025, 5, 5)
    ends = {r.end_date for r in rq.price_requests(snapshot, rq.vendor_ranges(feeds), master, run).collect()}
    assert ends == {run, dt.date(2023, 6, 30)}
