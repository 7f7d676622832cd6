"""Recurring bar updates, moves between risk buckets and whole-distribution tests."""

import datetime as dt
from pathlib import Path

import numpy as np
import pytest

from riskbook.operators import credit as cr
from riskbook.operators import distribution as ds
from riskbook.plans import equity


def test_only_months_with_news_are_written(spark, scratch):
    def bars(*rows):
        return spark.createDataFrame([(dt.date(2025, month, 3), t, c, c, c, c, 1.0) for month, t, c in rows],
                                     "date date, ticker string, open double, high double, low double, close double, volume double")

    def run(batch):
        return {r.month.month: tuple(r)[1:] for r in equity.update_bars(spark, f"{scratch}/bars", batch).collect()}

    assert run(bars((1, "A", 5.0), (2, "A", 6.0), (2, "B", 7.0))) == {1: (1, 0, 0), 2: (2, 0, 0)}
    files = {p: p.stat().st_mtime_ns for p in Path(scratch).rglob("*.parquet")}
    second = bars((1, "A", 5.0), (2, "A", 6.5), (3, "A", 1.0))
    assert run(second) == {1: (0, 0, 1), 2: (0, 1, 0), 3: (1, 0, 0)}
    assert run(second) == {1: (0, 0, 1), 2: (0, 0, 1), 3: (0, 0, 1)}
    assert all(p.stat().st_mtime_ns == at for p, at in files.items())
    new = {p.parent.name for p in Path(scratch).rglob("*.parquet")} - {"part=2025-01"}
    assert new == {"part=2025-02", "part=2025-03"} and len(list(Path(scratch).rglob("part=2025-01"))) == 1


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_all_runs_together_equal_one_load(spark, data_root, scratch, table):
    base = f"{data_root}/{table}"
    report = equity.bar_update_runs(spark, base, scratch).collect()
    whole = equity.daily_bar_load(spark, base)
    stored = equity.read_current(spark, f"{scratch}/bars").select(*whole.columns)
    assert stored.exceptAll(whole).isEmpty() and whole.exceptAll(stored).isEmpty()
    assert sum(r.n_inserted for r in report) == whole.count() > 0


def test_missing_years_are_not_bridged(spark):
    rows = [("a", 2019, "Low"), ("a", 2020, "Low"), ("a", 2022, "High"), ("b", 2020, "Low"), ("b", 2021, "High")]
    got = {(r.from_bucket, r.to_bucket): (r.n_moves, r.share) for r in cr.risk_bucket_transitions(
        spark.createDataFrame(rows, "corp_code string, bsns_year int, risk_bucket string")).collect()}
    assert len(got) == 16 and got["Low", "Low"] == got["Low", "High"] == (1, 0.5)
    assert got["Low", "Watch"] == (0, 0.0) and got["High", "High"] == (0, None)


def test_distances_from_the_uniform_distribution(spark):
    rows = [("p", "m", u) for u in (0.9, 0.1, 0.5)] + [("q", "m", 0.0), ("q", "m", 1.0)]
    got = {r.portfolio_id: r for r in ds.uniformity(spark.createDataFrame(rows, "portfolio_id string, method string, u double")).collect()}
    assert (got["p"].n, got["p"].ks, got["p"].ad) == (3, pytest.approx(0.233333, abs=1e-6), pytest.approx(0.272553, abs=1e-6))
    assert got["q"].ks == 0.5 and np.isfinite(got["q"].ad)


def test_ranks_among_the_window_before_each_date(spark):
    draws, days = np.random.default_rng(3).integers(0, 50, 2600).astype(float), np.datetime64("2010-01-01") + np.arange(2600)
    trailing = spark.createDataFrame([("p", d.item(), i, float(v)) for i, (d, v) in enumerate(zip(days, draws))],
                                     "portfolio_id string, date date, pos int, pnl double")
    chosen = range(3, 2600, 7)
    sample = spark.createDataFrame([("p", days[i].item(), float(i % 50)) for i in chosen], "portfolio_id string, date date, pnl double")
    got = {r.date: r.u for r in ds.empirical_ranks(trailing, sample, 100).collect()}
    assert got == {days[i].item(): pytest.approx((draws[i - 100 : i] <= i % 50).mean()) for i in chosen if i >= 100}
