"""Market-risk building blocks: aligned prices, returns, PnL windows and
full-sample Value-at-Risk / Expected Shortfall per portfolio.

Tables are long and keyed by ``portfolio_id``.  A portfolio's series has at
most one row per business day, so every per-portfolio window is bounded by the
calendar, not by the size of the data; the number of portfolios is what grows.
All windows count rows, not calendar time, and a value exists only when its
frame is full.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskbook.functions.numeric import normal_constants
from riskbook.session import partitions_for

DEFAULT_VALUE = 1_000_000.0
DEFAULT_HORIZON = 5
DEFAULT_CONFIDENCE = 0.99
DEFAULT_WINDOW = 1_000

PID = "portfolio_id"
HOLDINGS_PER_TASK = 100
PRICES_PER_TASK = 500_000


def holdings(positions: DataFrame) -> DataFrame:
    """One row per (portfolio_id, asset_id); weights of repeated positions add
    up.  Adds ``n_assets``, the number of distinct assets of the portfolio."""
    h = positions.groupBy(PID, "asset_id").agg(F.sum("weight").alias("weight"))
    return h.withColumn("n_assets", F.count("*").over(Window.partitionBy(PID)))


def asset_prices(prices: DataFrame) -> DataFrame:
    """One positive price per (asset_id, date).

    An asset uses ``adj_close`` if its feed has any non-null adjusted close,
    else ``close``.  Rows whose chosen price is null or not positive are
    dropped; several prices for one key keep the largest (exact repeats count
    once).  Shuffles once, by asset, into partitions sized by the number of rows.
    """
    parts = partitions_for(prices.sparkSession, prices.count(), PRICES_PER_TASK)
    has_adj = F.max(F.col("adj_close").isNotNull().cast("int")).over(Window.partitionBy("asset_id"))
    chosen = (
        prices.select("date", "asset_id", "close", "adj_close")
        .repartition(parts, "asset_id")
        .withColumn("price", F.when(has_adj == 1, F.col("adj_close")).otherwise(F.col("close")))
        .where(F.col("price") > 0)
    )
    return chosen.groupBy("asset_id", "date").agg(F.max("price").alias("price"))


def holder_buckets(h: DataFrame, holders_per_bucket: int) -> DataFrame:
    """Per asset, how many buckets its holders are split into: one per
    ``holders_per_bucket`` portfolios.  One row per asset."""
    return h.groupBy("asset_id").agg(
        F.greatest(F.lit(1), F.ceil(F.count("*") / F.lit(holders_per_bucket))).cast("int").alias("n_buckets")
    )


def aligned_prices(prices: DataFrame, positions: DataFrame, holders_per_bucket: int = 2_000) -> DataFrame:
    """Prices of each portfolio's assets on the dates where every asset of the
    portfolio has a price; nothing is filled.

    An asset held by many portfolios would make one join task produce all of
    their rows.  Holders are therefore split into buckets of about
    ``holders_per_bucket`` portfolios (by a hash of the portfolio id) and the
    asset's price rows are copied once per bucket, so the join runs on
    (asset, bucket) and a widely held asset spreads over many tasks; an asset
    with few holders keeps one bucket and is not copied.

    The result is hash-partitioned by ``portfolio_id`` once; every later window
    and aggregate of the market chain is keyed by ``portfolio_id`` first and
    reuses that partitioning without another shuffle.  A holding has at most one
    row per business day, so the number of holdings sets the number of partitions
    and a task sorts about as many rows however many portfolios there are.
    Columns: portfolio_id, date, asset_id, price, weight.
    """
    h = holdings(positions)
    buckets = holder_buckets(h, holders_per_bucket)
    held = h.join(buckets, "asset_id").withColumn(
        "bucket", F.pmod(F.xxhash64(PID), F.col("n_buckets")).cast("int")
    )
    priced = asset_prices(prices).join(buckets, "asset_id").withColumn(
        "bucket", F.explode(F.sequence(F.lit(0), F.col("n_buckets") - 1))
    )
    joined = priced.drop("n_buckets").join(held.drop("n_buckets"), ["asset_id", "bucket"])
    joined = joined.repartition(partitions_for(positions.sparkSession, positions.count(), HOLDINGS_PER_TASK), PID)
    per_date = Window.partitionBy(PID, "date")
    return (
        joined.withColumn("n_priced", F.count("*").over(per_date))
        .where(F.col("n_priced") == F.col("n_assets"))
        .select(PID, "date", "asset_id", "price", "weight")
    )


def log_returns(aligned: DataFrame) -> DataFrame:
    """ln(price / previous aligned price) per (portfolio_id, asset_id); the first
    aligned date has no row.  Columns: portfolio_id, asset_id, date, r, weight."""
    w = Window.partitionBy(PID, "asset_id").orderBy("date")
    prev = F.lag("price").over(w)
    return (
        aligned.withColumn("r", F.log(F.col("price") / prev))
        .where(F.col("r").isNotNull())
        .select(PID, "asset_id", "date", "r", "weight")
    )


def portfolio_returns(asset_returns: DataFrame) -> DataFrame:
    """Weighted sum of asset log returns per (portfolio_id, date), weights as
    given (not normalised), with ``pos`` the 0-based position of the date in
    the portfolio's series."""
    daily = asset_returns.groupBy(PID, "date").agg(F.sum(F.col("weight") * F.col("r")).alias("r"))
    pos = F.row_number().over(Window.partitionBy(PID).orderBy("date")) - 1
    return daily.withColumn("pos", pos.cast("int")).select(PID, "date", "pos", "r")


def _horizon_sum(returns: DataFrame, value: float, horizon: int, forward: bool) -> DataFrame:
    order = Window.partitionBy(PID).orderBy("pos")
    frame = order.rowsBetween(0, horizon - 1) if forward else order.rowsBetween(-(horizon - 1), 0)
    return (
        returns.withColumn("_n", F.count("r").over(frame))
        .withColumn("pnl", F.lit(float(value)) * F.sum("r").over(frame))
        .where(F.col("_n") == horizon)
        .select(PID, "date", "pos", "pnl")
    )


def trailing_pnl(returns: DataFrame, value: float = DEFAULT_VALUE, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """V x sum of returns at positions i-h+1..i (not exponentiated), for i >= h-1."""
    return _horizon_sum(returns, value, horizon, forward=False)


def forward_pnl(returns: DataFrame, value: float = DEFAULT_VALUE, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """V x sum of returns at positions i..i+h-1, including day i, for i <= N-h."""
    return _horizon_sum(returns, value, horizon, forward=True)


def historical_var(trailing: DataFrame, confidence: float = DEFAULT_CONFIDENCE) -> DataFrame:
    """Minus the (1-c) quantile (linear interpolation) of the trailing PnL.
    Columns: portfolio_id, n, var."""
    return trailing.groupBy(PID).agg(
        F.count("pnl").alias("n"),
        (-F.percentile("pnl", F.lit(1.0 - confidence))).alias("var"),
    )


def empirical_es(trailing: DataFrame, hist_var: DataFrame) -> DataFrame:
    """Minus the mean trailing PnL at or beyond -VaR (inclusive).
    Columns: portfolio_id, var, n_tail, es."""
    tail = F.col("pnl") <= -F.col("var")
    return (
        trailing.join(hist_var.select(PID, "var"), PID)
        .groupBy(PID, "var")
        .agg(F.count_if(tail).alias("n_tail"), (-F.avg(F.when(tail, F.col("pnl")))).alias("es"))
        .select(PID, "var", "n_tail", "es")
    )


def parametric_var(
    returns: DataFrame,
    value: float = DEFAULT_VALUE,
    horizon: int = DEFAULT_HORIZON,
    confidence: float = DEFAULT_CONFIDENCE,
) -> DataFrame:
    """Zero-mean normal VaR: V x sigma x z x sqrt(h), sigma the sample standard
    deviation of portfolio returns (equal to sqrt(w' S w) on aligned data)."""
    z, _ = normal_constants(confidence)
    scale = float(value) * z * math.sqrt(horizon)
    return (
        returns.groupBy(PID)
        .agg(F.count("r").alias("_n"), F.stddev_samp("r").alias("sigma"))
        .where(F.col("_n") >= 2)
        .select(PID, "sigma", (F.col("sigma") * F.lit(scale)).alias("var"))
    )


def parametric_es(
    param_var: DataFrame,
    value: float = DEFAULT_VALUE,
    horizon: int = DEFAULT_HORIZON,
    confidence: float = DEFAULT_CONFIDENCE,
) -> DataFrame:
    """Normal ES: V x sigma x phi(z) / (1-c) x sqrt(h)."""
    _, pdf = normal_constants(confidence)
    scale = float(value) * pdf / (1.0 - confidence) * math.sqrt(horizon)
    return param_var.select(PID, "sigma", (F.col("sigma") * F.lit(scale)).alias("es"))


def position_var(asset_returns: DataFrame, param_var: DataFrame, value: float = DEFAULT_VALUE,
                 horizon: int = DEFAULT_HORIZON, confidence: float = DEFAULT_CONFIDENCE) -> DataFrame:
    """Each holding's part of its portfolio's parametric VaR: V x z x sqrt(h) x
    weight x cov(asset, portfolio) / sigma.  The parts add up to the VaR; one
    that lowers the risk is negative.

    The covariance is an aggregate of the asset's returns beside the portfolio's,
    combined from partial sums, so no matrix of asset pairs is built.
    Columns: portfolio_id, asset_id, weight, component_var, share.
    """
    z, _ = normal_constants(confidence)
    scale = float(value) * z * math.sqrt(horizon)
    portfolio = F.sum(F.col("weight") * F.col("r")).over(Window.partitionBy(PID, "date"))
    parts = asset_returns.withColumn("portfolio_r", portfolio).groupBy(PID, "asset_id").agg(
        F.first("weight").alias("weight"), F.covar_samp("r", "portfolio_r").alias("cov"))
    component = F.lit(scale) * F.col("weight") * F.col("cov") / F.col("sigma")
    return parts.join(param_var.where("sigma > 0"), PID).select(
        PID, "asset_id", "weight", component.alias("component_var"), (component / F.col("var")).alias("share"))


_MOMENTS = "portfolio_id string, asset_i string, asset_j string, n long, sum_i double, sum_j double, sum_ij double"


def covariance_matrix(asset_returns: DataFrame, years_per_block: int = 4) -> DataFrame:
    """Sample covariance (divisor n-1) of asset log returns for every ordered
    asset pair of each portfolio, i = j included; null below two common dates.

    Each block of years gives counts, sums and cross-products per asset pair,
    which add up to the covariance, so a portfolio spreads over many tasks and
    no row per date and pair is built.
    """
    def moments(block: pd.DataFrame) -> pd.DataFrame:
        day, days = pd.factorize(block["day"])
        asset, assets = pd.factorize(block["asset_id"], sort=True)
        r = np.full((len(days), len(assets)), np.nan)
        r[day, asset] = block["r"]
        present = (~np.isnan(r)).astype(np.float64)
        r = np.nan_to_num(r)
        k, sums = len(assets), r.T @ present  # sums[i, j]: of i over the dates that i and j share
        return pd.DataFrame({
            PID: block[PID].iloc[0], "asset_i": np.repeat(assets, k), "asset_j": np.tile(assets, k),
            "n": (present.T @ present).ravel().astype(np.int64), "sum_i": sums.ravel(), "sum_j": sums.T.ravel(),
            "sum_ij": (r.T @ r).ravel()})

    block = F.floor(F.year("date") / years_per_block).alias("block")
    rows = asset_returns.select(PID, "asset_id", F.unix_date("date").alias("day"), "r", block)
    blocks = rows.groupBy(PID, "block").applyInPandas(moments, _MOMENTS)
    total = blocks.groupBy(PID, "asset_i", "asset_j").agg(*[F.sum(c).alias(c) for c in ("n", "sum_i", "sum_j", "sum_ij")])
    cov = (F.col("sum_ij") - F.col("sum_i") * F.col("sum_j") / F.col("n")) / (F.col("n") - 1)
    return total.select(PID, "asset_i", "asset_j", F.when(F.col("n") >= 2, cov).alias("cov"))


def pnl_histogram(trailing: DataFrame, hist_var: DataFrame, bins: int = 100) -> DataFrame:
    """Equal-width histogram of each portfolio's trailing PnL, empty bins
    included, marking the bin that holds -VaR.

    Bins run from min to max (min-0.5 .. min+0.5 when they are equal); a value
    goes to floor((x-lo)/width) and the maximum to the last bin.
    """
    stats = trailing.groupBy(PID).agg(
        F.min("pnl").alias("_min"), F.max("pnl").alias("_max"), F.count("pnl").alias("_n")
    )
    same = F.col("_max") == F.col("_min")
    stats = (
        stats.withColumn("lo", F.when(same, F.col("_min") - 0.5).otherwise(F.col("_min")))
        .withColumn("hi", F.when(same, F.col("_min") + 0.5).otherwise(F.col("_max")))
        .withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    )

    def bin_of(x):
        raw = F.floor((x - F.col("lo")) / F.col("width")).cast("int")
        return F.least(raw, F.lit(bins - 1))

    counts = (
        trailing.join(stats.select(PID, "lo", "width"), PID)
        .withColumn("bin", bin_of(F.col("pnl")))
        .groupBy(PID, "bin")
        .agg(F.count("*").alias("count"))
    )
    grid = stats.join(hist_var.select(PID, "var"), PID, "left").withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    )
    neg_var = -F.col("var")
    in_range = (neg_var >= F.col("lo")) & (neg_var <= F.col("hi"))
    var_bin = F.when(in_range, bin_of(neg_var))
    return (
        grid.join(counts, [PID, "bin"], "left")
        .select(
            PID,
            "bin",
            (F.col("lo") + F.col("bin") * F.col("width")).alias("lower"),
            (F.col("lo") + (F.col("bin") + 1) * F.col("width")).alias("upper"),
            F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
            (F.coalesce(F.col("count"), F.lit(0)) / (F.col("_n") * F.col("width"))).alias("density"),
            F.coalesce(var_bin == F.col("bin"), F.lit(False)).alias("has_var"),
        )
    )
