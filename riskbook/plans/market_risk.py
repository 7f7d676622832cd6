"""Market-risk queries and the whole VaR backtest job.

Each query function takes ``(spark, base_dir)``, reads the ``prices`` and
``positions`` tables under ``base_dir`` and returns a DataFrame with the
documented columns.  They all start from one shared chain:

    prices, positions -> aligned prices -> asset log returns
        -> portfolio returns (pos, r) -> trailing / forward PnL -> forecasts

Defaults: value V = 1,000,000, horizon h = 5 days, confidence c = 0.99,
rolling window w = 1,000 returns.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.operators import backtest as bt
from riskbook.operators import market as mk
from riskbook.operators import rolling as rl
from riskbook.session import cut_lineage, read_table

PID = mk.PID


@dataclass(frozen=True)
class RiskParams:
    value: float = mk.DEFAULT_VALUE
    horizon: int = mk.DEFAULT_HORIZON
    confidence: float = mk.DEFAULT_CONFIDENCE
    window: int = mk.DEFAULT_WINDOW
    ewma_lambda: float = 0.94
    ewma_seed_returns: int = 60
    scenarios: int = 10_000
    seed: int = 7


DEFAULTS = RiskParams()


def load_market(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "prices"), read_table(spark, base_dir, "positions")


def asset_returns_of(spark: SparkSession, base_dir: str) -> DataFrame:
    prices, positions = load_market(spark, base_dir)
    return mk.log_returns(mk.aligned_prices(prices, positions))


def returns_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return mk.portfolio_returns(asset_returns_of(spark, base_dir))


# ---- building blocks -------------------------------------------------------


def aligned_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    prices, positions = load_market(spark, base_dir)
    return mk.aligned_prices(prices, positions).select(PID, "date", "asset_id", "price")


def log_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return asset_returns_of(spark, base_dir).select(PID, "asset_id", "date", "r")


def portfolio_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return returns_of(spark, base_dir)


def covariance_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    return mk.covariance_matrix(asset_returns_of(spark, base_dir))


def trailing_pnl(spark: SparkSession, base_dir: str, p: RiskParams = DEFAULTS) -> DataFrame:
    return mk.trailing_pnl(returns_of(spark, base_dir), p.value, p.horizon).select(PID, "date", "pnl")


def forward_pnl(spark: SparkSession, base_dir: str, p: RiskParams = DEFAULTS) -> DataFrame:
    return mk.forward_pnl(returns_of(spark, base_dir), p.value, p.horizon).select(PID, "date", "pnl")


# ---- full-sample risk ------------------------------------------------------


def historical_var(spark: SparkSession, base_dir: str, p: RiskParams = DEFAULTS) -> DataFrame:
    trailing = mk.trailing_pnl(returns_of(spark, base_dir), p.value, p.horizon)
    return mk.historical_var(trailing, p.confidence)


def empirical_es(spark: SparkSession, base_dir: str, p: RiskParams = DEFAULTS) -> DataFrame:
    trailing = mk.trailing_pnl(cut_lineage(returns_of(spark, base_dir)), p.value, p.horizon)
    return mk.empirical_es(trailing, mk.historical_var(trailing, p.confidence))


def parametric_var(spark: SparkSession, base_dir: str, p: RiskParams = DEFAULTS) -> DataFrame:
    return mk.parametric_var(returns_of(spark, base_dir), p.value, p.horizon, p.confidence)


def position_var(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which holdings drive each portfolio's parametric VaR?"""
    returns = asset_returns_of(spark, base_dir)
    return mk.position_var(returns, mk.parametric_var(mk.portfolio_returns(returns)))


def parametric_es(spark: SparkSession, base_dir: str, p: RiskParams = DEFAULTS) -> DataFrame:
    pv = mk.parametric_var(returns_of(spark, base_dir), p.value, p.horizon, p.confidence)
    return mk.parametric_es(pv, p.value, p.horizon, p.confidence)


def pnl_histogram(spark: SparkSession, base_dir: str, p: RiskParams = DEFAULTS) -> DataFrame:
    trailing = mk.trailing_pnl(cut_lineage(returns_of(spark, base_dir)), p.value, p.horizon)
    return mk.pnl_histogram(trailing, mk.historical_var(trailing, p.confidence))


# ---- rolling forecasts -----------------------------------------------------


def rolling_historical_var(spark: SparkSession, base_dir: str, p: RiskParams = DEFAULTS) -> DataFrame:
    trailing = mk.trailing_pnl(returns_of(spark, base_dir), p.value, p.horizon)
    return rl.rolling_historical_var(trailing, p.window, p.confidence).select(PID, "date", "var")


def rolling_parametric_var(spark: SparkSession, base_dir: str, p: RiskParams = DEFAULTS) -> DataFrame:
    rets = returns_of(spark, base_dir)
    return rl.rolling_parametric_var(rets, p.window, p.value, p.horizon, p.confidence).select(
        PID, "date", "sigma", "var"
    )


def rolling_scenario_var(spark: SparkSession, base_dir: str, p: RiskParams = DEFAULTS) -> DataFrame:
    rets = returns_of(spark, base_dir)
    pv = rl.rolling_parametric_var(rets, p.window, p.value, p.horizon, p.confidence)
    return rl.rolling_scenario_var(pv, p.scenarios, p.value, p.horizon, p.confidence, p.seed).select(
        PID, "date", "var"
    )


# ---- backtests ---------------------------------------------------------------


def base_forecasts(returns: DataFrame, p: RiskParams = DEFAULTS) -> dict[str, DataFrame]:
    """Historical, parametric and EWMA forecasts over one return series."""
    from riskbook.operators import volatility as vol

    trailing = mk.trailing_pnl(returns, p.value, p.horizon)
    return {
        "historical": rl.rolling_historical_var(trailing, p.window, p.confidence),
        "parametric": rl.rolling_parametric_var(returns, p.window, p.value, p.horizon, p.confidence),
        "ewma": vol.ewma_var(
            vol.ewma_volatility(returns, p.ewma_lambda, p.ewma_seed_returns), p.value, p.horizon, p.confidence
        ),
    }


def pairs_of(returns: DataFrame, p: RiskParams = DEFAULTS) -> DataFrame:
    forward = mk.forward_pnl(returns, p.value, p.horizon)
    return bt.align_backtest(forward, base_forecasts(returns, p), common=("historical", "parametric"))


def align_backtest(spark: SparkSession, base_dir: str, p: RiskParams = DEFAULTS) -> DataFrame:
    """Forecast/PnL pairs of the base methods; the return series feeds four
    branches, so it is materialised once first."""
    return pairs_of(cut_lineage(returns_of(spark, base_dir)), p)


def checkpointed_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """The aligned pairs, materialised once in the shared checkpoint folder so
    that the several tests over them do not recompute the forecasts."""
    return cut_lineage(align_backtest(spark, base_dir))


def violation_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return bt.violation_summary(checkpointed_pairs(spark, base_dir))


def kupiec(spark: SparkSession, base_dir: str) -> DataFrame:
    return bt.kupiec(checkpointed_pairs(spark, base_dir))


def traffic_light(spark: SparkSession, base_dir: str) -> DataFrame:
    return bt.traffic_light(checkpointed_pairs(spark, base_dir))


def traffic_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return bt.traffic_summary(bt.traffic_light(checkpointed_pairs(spark, base_dir)))


def non_overlapping(spark: SparkSession, base_dir: str) -> DataFrame:
    return bt.non_overlapping(checkpointed_pairs(spark, base_dir))


def distribution_backtest(spark: SparkSession, base_dir: str, p: RiskParams = DEFAULTS) -> DataFrame:
    """Does each model's whole PnL distribution fit what happened, not just its quantile?"""
    from riskbook.operators import distribution as ds
    from riskbook.operators import volatility as vol

    returns = cut_lineage(returns_of(spark, base_dir))
    sample = cut_lineage(bt.non_overlapping(pairs_of(returns, p), p.horizon))
    sigma = rl.rolling_parametric_var(returns, p.window, p.value, p.horizon, p.confidence).select(
        PID, "date", F.lit("parametric").alias("method"), "sigma")
    ewma = vol.ewma_volatility(returns, p.ewma_lambda, p.ewma_seed_returns).select(
        PID, "date", F.lit("ewma").alias("method"), F.col("vol").alias("sigma"))
    spread_of_pnl = F.col("sigma") * p.value * p.horizon**0.5
    normal = sample.join(sigma.unionByName(ewma), [PID, "date", "method"]).where("sigma > 0").select(
        PID, "method", ds.normal_share(F.col("pnl") / spread_of_pnl).alias("u"))
    ranks = ds.empirical_ranks(mk.trailing_pnl(returns, p.value, p.horizon), sample.where("method = 'historical'"), p.window)
    return ds.uniformity(normal.unionByName(ranks.select(PID, F.lit("historical").alias("method"), "u")))


def christoffersen(spark: SparkSession, base_dir: str) -> DataFrame:
    return bt.christoffersen(bt.non_overlapping(checkpointed_pairs(spark, base_dir)))


def conditional_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return bt.conditional_coverage(bt.non_overlapping(checkpointed_pairs(spark, base_dir))).select(
        PID, "method", "lr_uc", "lr_ind", "lr_cc"
    )


def backtest_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return bt.backtest_report(checkpointed_pairs(spark, base_dir))


def ewma_var_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    return backtest_report(spark, base_dir).where(F.col("method") == "ewma")


def historical_var_backtest(spark: SparkSession, base_dir: str, p: RiskParams = DEFAULTS) -> DataFrame:
    """Minimum whole job: was each portfolio's rolling 99% five-day historical
    VaR breached as often as it should be (Kupiec test)?

    The return series feeds both the forecasts and the forward PnL, so it is
    materialised once in the shared folder instead of being derived twice
    from the price table."""
    returns = cut_lineage(returns_of(spark, base_dir))
    trailing = mk.trailing_pnl(returns, p.value, p.horizon)
    forecast = rl.rolling_historical_var(trailing, p.window, p.confidence)
    forward = mk.forward_pnl(returns, p.value, p.horizon)
    pairs = forecast.join(forward.select(PID, "date", "pnl"), [PID, "date"]).withColumn("method", F.lit("historical"))
    return bt.kupiec(pairs, p.confidence).select(PID, "n", "x", "kupiec_lr")


# ---- Monte Carlo, volatility models and the six-method job -----------------


def _scenarios(spark: SparkSession, base_dir: str, sizes, p: RiskParams = DEFAULTS) -> DataFrame:
    from riskbook.operators import scenarios as sc

    prices, positions = load_market(spark, base_dir)
    asset_returns = mk.log_returns(mk.aligned_prices(prices, positions))
    loadings = sc.factor_loadings(mk.covariance_matrix(asset_returns), mk.holdings(positions))
    pnl = sc.scenario_pnl(loadings, sizes, p.value, p.horizon, p.seed)
    return sc.scenario_var(pnl, p.confidence)


def scenario_var(spark: SparkSession, base_dir: str, p: RiskParams = DEFAULTS) -> DataFrame:
    return _scenarios(spark, base_dir, (p.scenarios,), p).select(PID, "n_scenarios", "var", "es")


def scenario_convergence(spark: SparkSession, base_dir: str, p: RiskParams = DEFAULTS) -> DataFrame:
    from riskbook.operators.scenarios import CONVERGENCE_SIZES

    return _scenarios(spark, base_dir, CONVERGENCE_SIZES, p).select(PID, "n_scenarios", "var")


def risk_summary(spark: SparkSession, base_dir: str, p: RiskParams = DEFAULTS) -> DataFrame:
    """VaR and ES by method: historical, parametric and Monte Carlo."""
    returns = cut_lineage(returns_of(spark, base_dir))
    trailing = mk.trailing_pnl(returns, p.value, p.horizon)
    hist = mk.empirical_es(trailing, mk.historical_var(trailing, p.confidence)).select(
        PID, F.lit("historical").alias("method"), "var", "es"
    )
    pv = mk.parametric_var(returns, p.value, p.horizon, p.confidence)
    param = pv.join(mk.parametric_es(pv, p.value, p.horizon, p.confidence).select(PID, "es"), PID).select(
        PID, F.lit("parametric").alias("method"), "var", "es"
    )
    mc = scenario_var(spark, base_dir, p).select(PID, F.lit("monte_carlo").alias("method"), "var", "es")
    return hist.unionByName(param).unionByName(mc)


def ewma_volatility(spark: SparkSession, base_dir: str, p: RiskParams = DEFAULTS) -> DataFrame:
    from riskbook.operators import volatility as vol

    return vol.ewma_volatility(returns_of(spark, base_dir), p.ewma_lambda, p.ewma_seed_returns).select(
        PID, "date", "vol"
    )


def ewma_var(spark: SparkSession, base_dir: str, p: RiskParams = DEFAULTS) -> DataFrame:
    from riskbook.operators import volatility as vol

    v = vol.ewma_volatility(returns_of(spark, base_dir), p.ewma_lambda, p.ewma_seed_returns)
    return vol.ewma_var(v, p.value, p.horizon, p.confidence).select(PID, "date", "vol", "var")


def garch_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    from riskbook.operators import volatility as vol

    return vol.garch_volatility(returns_of(spark, base_dir)).drop("pos")


def garch_var(spark: SparkSession, base_dir: str, p: RiskParams = DEFAULTS) -> DataFrame:
    from riskbook.operators import volatility as vol

    g = vol.garch_volatility(returns_of(spark, base_dir))
    return vol.garch_var(g, p.value, p.horizon, p.confidence).select(PID, "date", "var")


def standardized_residuals(spark: SparkSession, base_dir: str) -> DataFrame:
    from riskbook.operators import volatility as vol

    returns = cut_lineage(returns_of(spark, base_dir))
    return vol.standardized_residuals(returns, vol.garch_volatility(returns))


def filtered_historical_var(spark: SparkSession, base_dir: str, p: RiskParams = DEFAULTS) -> DataFrame:
    from riskbook.operators import volatility as vol

    return vol.filtered_historical_var(
        returns_of(spark, base_dir), p.window, p.value, p.horizon, p.confidence, seed=p.seed
    ).select(PID, "date", "var", "omega", "alpha", "beta")


def all_forecasts(returns: DataFrame, p: RiskParams = DEFAULTS) -> dict[str, DataFrame]:
    """Forecasts of the six methods over one (persisted) return series."""
    from riskbook.operators import volatility as vol

    forecasts = base_forecasts(returns, p)
    parametric = forecasts["parametric"]
    forecasts["monte_carlo"] = rl.rolling_scenario_var(
        parametric, p.scenarios, p.value, p.horizon, p.confidence, p.seed
    )
    forecasts["garch"] = vol.garch_var(vol.garch_volatility(returns), p.value, p.horizon, p.confidence)
    forecasts["fhs"] = vol.filtered_historical_var(
        returns, p.window, p.value, p.horizon, p.confidence, seed=p.seed
    )
    return forecasts


def garch_var_backtest(spark: SparkSession, base_dir: str, p: RiskParams = DEFAULTS) -> DataFrame:
    from riskbook.operators import volatility as vol

    returns = cut_lineage(returns_of(spark, base_dir))
    forecasts = base_forecasts(returns, p)
    forecasts["garch"] = vol.garch_var(vol.garch_volatility(returns), p.value, p.horizon, p.confidence)
    forward = mk.forward_pnl(returns, p.value, p.horizon)
    pairs = bt.align_backtest(forward, forecasts, common=("historical", "parametric"))
    return bt.backtest_report(cut_lineage(pairs.where(F.col("method") == "garch")), p.horizon, p.confidence)


def var_model_backtest(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                       p: RiskParams = DEFAULTS) -> DataFrame:
    """Whole market-risk job: six VaR methods, aligned with forward PnL on the
    common dates, each backtested for coverage, zones and independence.

    The portfolio return series is materialised once and shared by every
    model; the aligned pairs and the report are written under ``out_dir``.
    """
    from riskbook.session import run_dir

    out = out_dir or run_dir(spark, "var_model_backtest")
    returns = cut_lineage(returns_of(spark, base_dir))
    forward = mk.forward_pnl(returns, p.value, p.horizon)
    pairs = bt.align_backtest(forward, all_forecasts(returns, p), common=("historical", "parametric"))
    pairs.write.parquet(f"{out}/backtest_pairs")
    report = bt.backtest_report(spark.read.parquet(f"{out}/backtest_pairs"), p.horizon, p.confidence)
    report.write.parquet(f"{out}/backtest_report")
    return spark.read.parquet(f"{out}/backtest_report")
