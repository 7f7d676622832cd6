"""Monte Carlo and fitted models against their closed-form or brute-force
counterparts on the sf0.01 tables."""

import math

import numpy as np

from riskbook.operators import scenarios as sc
from riskbook.operators import volatility as vol
from riskbook.plans import market_risk


def by_pid(df, *cols):
    return {r.portfolio_id: tuple(r[c] for c in cols) for r in df.collect()}


def test_scenario_var_near_parametric_and_repeatable(spark, sf001):
    mc = market_risk.scenario_var(spark, sf001)
    pv = by_pid(market_risk.parametric_var(spark, sf001), "var")
    pes = by_pid(market_risk.parametric_es(spark, sf001), "es")
    rows = mc.collect()
    assert len(rows) == len(pv) > 0
    for r in rows:
        assert r.n_scenarios == 10_000
        assert abs(r.var - pv[r.portfolio_id][0]) <= 0.08 * pv[r.portfolio_id][0]
        assert abs(r.es - pes[r.portfolio_id][0]) <= 0.08 * pes[r.portfolio_id][0]
    assert sorted(map(tuple, rows)) == sorted(map(tuple, market_risk.scenario_var(spark, sf001).collect()))


def test_scenario_convergence_bounds(spark, sf001):
    pv = by_pid(market_risk.parametric_var(spark, sf001), "var")
    rows = market_risk.scenario_convergence(spark, sf001).collect()
    assert sorted({r.n_scenarios for r in rows}) == [500, 3_000, 10_000, 50_000]
    for r in rows:
        p = pv[r.portfolio_id][0]
        assert abs(r.var - p) <= 0.08 * math.sqrt(10_000 / r.n_scenarios) * p


def test_rolling_scenario_var_tracks_rolling_parametric(spark, sf001):
    mc = {(r.portfolio_id, r.date): r.var for r in market_risk.rolling_scenario_var(spark, sf001).collect()}
    pv = {(r.portfolio_id, r.date): r.var for r in market_risk.rolling_parametric_var(spark, sf001).collect()}
    assert mc.keys() == pv.keys() and len(mc) > 0
    worst = max(abs(mc[k] - pv[k]) / pv[k] for k in mc)
    assert worst <= 0.08


def test_risk_summary_methods(spark, sf001):
    rows = {(r.portfolio_id, r.method): (r.var, r.es) for r in market_risk.risk_summary(spark, sf001).collect()}
    hv = by_pid(market_risk.empirical_es(spark, sf001), "var", "es")
    pv = by_pid(market_risk.parametric_var(spark, sf001), "var")
    pes = by_pid(market_risk.parametric_es(spark, sf001), "es")
    for pid, (var, es) in hv.items():
        assert rows[(pid, "historical")] == (var, es)
        assert math.isclose(rows[(pid, "parametric")][0], pv[pid][0], rel_tol=1e-9)
        assert math.isclose(rows[(pid, "parametric")][1], pes[pid][0], rel_tol=1e-9)
        mc_var, mc_es = rows[(pid, "monte_carlo")]
        assert abs(mc_var - pv[pid][0]) <= 0.08 * pv[pid][0]
        assert abs(mc_es - pes[pid][0]) <= 0.08 * pes[pid][0]


def test_garch_fit_is_a_local_maximum(spark, sf001):
    returns = {}
    for r in market_risk.portfolio_returns(spark, sf001).collect():
        returns.setdefault(r.portfolio_id, []).append((r.pos, r.r))
    fits = by_pid(market_risk.garch_volatility(spark, sf001).dropDuplicates(["portfolio_id"]),
                  "omega", "alpha", "beta", "loglik")
    assert fits.keys() == returns.keys()
    for pid, (omega, alpha, beta, loglik) in fits.items():
        y = 100 * np.array([r for _, r in sorted(returns[pid])])
        start = float(np.mean(y * y))
        theta = (omega, alpha, beta)
        assert math.isclose(vol.garch_loglik(theta, y * y, start), loglik, rel_tol=1e-9)
        for i in range(3):
            for f in (0.98, 1.02):
                moved = list(theta)
                moved[i] *= f
                if moved[1] + moved[2] < 1:
                    assert vol.garch_loglik(tuple(moved), y * y, start) <= loglik + 0.01


def test_standardized_residuals_divide_by_fitted_vol(spark, sf001):
    rows = market_risk.standardized_residuals(spark, sf001).collect()
    assert len(rows) > 0
    assert all(math.isclose(r.z_resid, r.r / r.vol, rel_tol=1e-12) for r in rows)


def test_scenarios_of_many_portfolios_spread_over_many_tasks(spark):
    loadings = spark.sql("SELECT CAST(id AS string) AS portfolio_id, 0 AS factor, 0.01D AS loading FROM range(3000)")
    assert sc.scenario_pnl(loadings, sizes=(10_000,)).rdd.getNumPartitions() >= 15


def test_scenarios_add_up_their_factors_in_one_row_per_size(spark):
    loadings = spark.sql("SELECT 'p' AS portfolio_id, CAST(id AS int) AS factor, id + 1D AS loading FROM range(3)")
    pnl = sc.scenario_pnl(loadings, sizes=(500, 20_000), value=1.0, horizon=1)
    draws = {r.n_scenarios: np.array(r.pnl) for r in pnl.collect()}
    assert {n: len(v) for n, v in draws.items()} == {500: 500, 20_000: 20_000}
    assert math.isclose(draws[20_000].std(), math.sqrt(1 + 4 + 9), rel_tol=0.03)
    assert not np.isin(draws[500], draws[20_000]).any()
    found = {r.n_scenarios: (r["var"], r.es) for r in sc.scenario_var(pnl).collect()}
    for n, values in draws.items():
        cut = np.quantile(values, 0.01)
        np.testing.assert_allclose(found[n], (-cut, -values[values <= cut].mean()), rtol=1e-9)
