"""Volatility models: EWMA recursion, GARCH parameter recovery, and filtered
historical simulation that does not depend on how forecast dates are blocked."""

import datetime as dt

import numpy as np
import pytest

from riskbook.operators import volatility as vol
from riskbook.plans import market_risk


def simulate_garch(n, omega, alpha, beta, seed):
    rng = np.random.default_rng(seed)
    s2 = omega / (1 - alpha - beta)
    out = np.empty(n)
    for t in range(n):
        out[t] = rng.standard_normal() * np.sqrt(s2)
        s2 = omega + alpha * out[t] ** 2 + beta * s2
    return out


def returns_frame(spark, series):
    start = dt.date(2010, 1, 1)
    rows = [
        (pid, start + dt.timedelta(days=i), i, float(r))
        for pid, rs in series.items()
        for i, r in enumerate(rs)
    ]
    return spark.createDataFrame(rows, "portfolio_id string, date date, pos int, r double")


def test_ewma_path_matches_loop():
    r = np.random.default_rng(3).standard_normal(80) * 0.01
    got = vol.ewma_path(r, 0.94, 60)
    assert np.isnan(got[:59]).all()
    var = np.var(r[:60], ddof=1)
    expected = [np.sqrt(var)]
    for i in range(60, 80):
        var = 0.94 * var + 0.06 * r[i - 1] ** 2
        expected.append(np.sqrt(var))
    np.testing.assert_allclose(got[59:], expected, rtol=1e-12)


def test_ewma_short_series_has_no_volatility(spark):
    df = returns_frame(spark, {"short": np.full(10, 0.01)})
    assert vol.ewma_volatility(df).where("vol is not null").count() == 0


@pytest.mark.parametrize("n", [1, 2, 64, 65, 66, 5000])
def test_garch_variance_follows_the_recursion_without_a_step_per_day(n, monkeypatch):
    y2 = np.random.default_rng(n).standard_normal(n) ** 2
    expected = [2.0]
    for x in y2[:-1]:
        expected.append(0.05 + 0.1 * x + 0.85 * expected[-1])
    steps, inner = [], vol.accumulate
    monkeypatch.setattr(vol, "accumulate", lambda *args, **kw: (steps.append(1) or s for s in inner(*args, **kw)))
    np.testing.assert_allclose(vol.garch_variance((0.05, 0.1, 0.85), y2, 2.0), expected, rtol=1e-12)
    assert len(steps) <= 1 + n / 50


def test_garch_recovers_parameters(spark):
    y = simulate_garch(4000, 0.05e-4, 0.08, 0.90, seed=11)
    df = returns_frame(spark, {"p": y})
    row = vol.garch_volatility(df).select("omega", "alpha", "beta", "converged").first()
    assert row.converged
    assert abs(row.alpha - 0.08) < 0.04
    assert abs(row.beta - 0.90) < 0.05
    assert row.alpha + row.beta < 1


def test_batched_fit_reaches_the_single_fit_likelihood():
    y = simulate_garch(1500, 0.05, 0.1, 0.85, seed=5)
    windows = np.lib.stride_tricks.sliding_window_view(y, 1000)[::100]
    theta, ll, v0 = vol.fit_garch_windows(windows)
    for j, w in enumerate(windows):
        omega, alpha, beta, single_ll, _, start = vol.fit_garch(w)
        assert start == pytest.approx(v0[j])
        assert ll[j] >= single_ll - 1e-3


def test_fhs_does_not_depend_on_blocking(spark):
    y = simulate_garch(420, 0.05e-4, 0.08, 0.9, seed=2)
    df = returns_frame(spark, {"a": y, "b": y[::-1]})
    args = dict(window=200, paths=300, horizon=5, seed=3)
    one = vol.filtered_historical_var(df, block=1024, **args)
    many = vol.filtered_historical_var(df, block=37, **args)
    a = sorted((r.portfolio_id, r.pos, r.var) for r in one.collect())
    b = sorted((r.portfolio_id, r.pos, r.var) for r in many.collect())
    assert len(a) == 2 * (420 - 200 - 5)
    assert [x[:2] for x in a] == [x[:2] for x in b]
    np.testing.assert_allclose([x[2] for x in a], [x[2] for x in b], rtol=1e-9)
    assert min(x[2] for x in a) > 0


def test_window_fits_reach_the_single_fit_on_calm_and_drifting_series():
    rng = np.random.default_rng(3)
    n = 1000
    noise = rng.standard_normal((12, n))
    scale = np.ones((12, n))
    scale[4:8] = np.linspace(1.6, 0.6, n)  # variance drifts without reacting to shocks
    for row in range(8, 12):  # variance reacts
        s2 = 1.0
        for t in range(n):
            scale[row, t] = s2**0.5
            s2 = 0.05 + 0.1 * s2 * noise[row, t] ** 2 + 0.85 * s2
    windows = noise * scale
    _, ll, _ = vol.fit_garch_windows(windows)
    single = np.array([vol.fit_garch(w)[3] for w in windows])
    assert (ll > single - 0.1).all()


def test_window_fits_need_few_passes_over_the_returns(monkeypatch):
    windows = np.stack([simulate_garch(1000, 0.05, 0.1, 0.85, seed) for seed in range(40)])
    passes, inner = [], vol._window_slopes
    monkeypatch.setattr(vol, "_window_slopes", lambda x, *rest: passes.append(len(x)) or inner(x, *rest))
    _, ll, _ = vol.fit_garch_windows(windows)
    assert sum(passes) < 35 * len(windows)
    single = np.array([vol.fit_garch(w)[3] for w in windows[:8]])
    assert (ll[:8] > single - 1e-3).all()


def test_neighbouring_windows_share_their_search(monkeypatch):
    windows = np.lib.stride_tricks.sliding_window_view(simulate_garch(1255, 0.05, 0.1, 0.85, seed=8), 1000)
    _, alone, _ = vol.fit_garch_windows(windows)
    passes, inner = [], vol._window_slopes
    monkeypatch.setattr(vol, "_window_slopes", lambda x, *rest: passes.append(len(x)) or inner(x, *rest))
    _, ll, _ = vol.fit_garch_windows(windows, runs=np.arange(len(windows)) // vol.WINDOW_RUN)
    assert sum(passes) < 12 * len(windows)
    assert (ll > alone - 0.01).all()


def test_window_slopes_match_the_recursion_without_a_step_per_day():
    y2 = np.random.default_rng(4).standard_normal((3, 100)) ** 2
    v0, x = y2.mean(axis=1), np.array([[0.1, 2.0, 0.1], [-0.5, 0.0, 0.9], [0.0, 9.0, 0.02]])
    ll, gradient, _ = vol._window_slopes(x, y2, v0)
    theta, _ = vol._window_params(x, v0)
    np.testing.assert_allclose(ll, [vol.garch_loglik(t, y, v) for t, y, v in zip(theta, y2, v0)], rtol=1e-10)
    for i in range(3):
        moved = x + 1e-6 * np.eye(3)[i]
        np.testing.assert_allclose((vol._window_slopes(moved, y2, v0)[0] - ll) / 1e-6, gradient[:, i], rtol=1e-3, atol=1e-4)


def test_garch_var_scales_the_fitted_volatility(spark, sf001):
    vols = market_risk.garch_volatility(spark, sf001).toPandas().set_index(["portfolio_id", "date"])["vol"]
    var = market_risk.garch_var(spark, sf001).toPandas().set_index(["portfolio_id", "date"])["var"]
    assert len(var) == len(vols) > 0
    assert np.allclose(var, vols.loc[var.index] * 1_000_000 * 2.3263478740408408 * 5**0.5)
