"""Monte Carlo VaR from simulated normal asset returns, as table work.

Per portfolio, the sample covariance S of asset returns is factored
(S = L L', Cholesky, or an eigen-factor when S is singular) and the weights
are folded into loadings b = L' w, so a scenario's PnL is
V sqrt(h) sum_k b_k z_k with independent standard normals z_k.  A portfolio's
loadings stay together in one row and its factors are added up where they are
drawn, so no row per scenario and factor is built and no scenario is shuffled.  Draws are seeded by (seed, portfolio, size, factor),
so a rerun with the same seed gives the same rows whatever the partitioning.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskbook.operators.market import DEFAULT_CONFIDENCE, DEFAULT_HORIZON, DEFAULT_VALUE, PID
from riskbook.operators.rolling import standard_normals
from riskbook.session import cut_lineage, partitions_for, spread

CONVERGENCE_SIZES = (500, 3_000, 10_000, 50_000)
DRAWS_PER_TASK = 2_000_000

_LOADING_SCHEMA = T.StructType(
    [
        T.StructField(PID, T.StringType()),
        T.StructField("factor", T.IntegerType()),
        T.StructField("loading", T.DoubleType()),
    ]
)


def factor_loadings(cov: DataFrame, holdings: DataFrame) -> DataFrame:
    """Loadings b = L' w per portfolio from its covariance rows and weights.

    The grouped frame is one portfolio's assets x assets matrix (assets per
    portfolio are few), so each group is small.
    """
    w = holdings.select(PID, F.col("asset_id").alias("asset_i"), F.col("weight"))
    rows = cov.join(w, [PID, "asset_i"])

    def factor(pdf: pd.DataFrame) -> pd.DataFrame:
        pid = pdf[PID].iloc[0]
        assets = sorted(set(pdf["asset_i"]))
        idx = {a: i for i, a in enumerate(assets)}
        k = len(assets)
        sigma = np.zeros((k, k))
        weights = np.zeros(k)
        for a, b, c, wt in zip(pdf["asset_i"], pdf["asset_j"], pdf["cov"], pdf["weight"]):
            sigma[idx[a], idx[b]] = 0.0 if c is None or np.isnan(c) else c
            weights[idx[a]] = wt
        try:
            lower = np.linalg.cholesky(sigma)
        except np.linalg.LinAlgError:
            vals, vecs = np.linalg.eigh((sigma + sigma.T) / 2.0)
            lower = vecs * np.sqrt(np.clip(vals, 0.0, None))
        loading = lower.T @ weights
        return pd.DataFrame({PID: pid, "factor": np.arange(k, dtype=np.int32), "loading": loading})

    return spread(rows, PID).groupBy(PID).applyInPandas(factor, _LOADING_SCHEMA)


def scenario_pnl(loadings: DataFrame, sizes=(10_000,), value: float = DEFAULT_VALUE,
                 horizon: int = DEFAULT_HORIZON, seed: int = 7) -> DataFrame:
    """(portfolio_id, n_scenarios, pnl) for each requested size, ``pnl`` an array of
    one value per scenario.

    Loadings are few but each becomes a draw per scenario, so they are kept once,
    counted, and dealt over partitions by the draws that they will become.
    """
    scale = float(value) * math.sqrt(horizon)
    loadings = cut_lineage(loadings)
    parts = partitions_for(loadings.sparkSession, loadings.count() * sum(sizes), DRAWS_PER_TASK)

    @F.pandas_udf(T.ArrayType(T.DoubleType(), containsNull=False))
    def simulate(pids: pd.Series, counts: pd.Series, factors: pd.Series) -> pd.Series:
        out = []
        for pid, n, own in zip(pids, counts, factors):
            pnl = np.zeros(n)
            for k, loading in enumerate(own):
                pnl += loading * standard_normals(seed, n, "scenario", pid, n, k)
            out.append(scale * pnl)
        return pd.Series(out, dtype=object)

    by_portfolio = loadings.repartition(parts, PID).groupBy(PID).agg(
        F.sort_array(F.collect_list(F.struct("factor", "loading")))["loading"].alias("loadings"))
    sized = by_portfolio.withColumn("n_scenarios", F.explode(F.array(*[F.lit(int(n)).cast("bigint") for n in sizes])))
    return sized.select(PID, "n_scenarios", simulate(PID, "n_scenarios", "loadings").alias("pnl"))


def scenario_var(pnl: DataFrame, confidence: float = DEFAULT_CONFIDENCE) -> DataFrame:
    """-Q(1-c) of scenario PnL (linear interpolation) and ES = -mean of the
    PnL at or below -VaR, from one pass over the scenarios.

    A row holds one portfolio's draws at one size, bounded by the requested
    number of scenarios, so they are sorted once and both statistics are read
    from them; the scenarios are never generated twice.
    """
    prob = 1.0 - confidence
    v = F.col("_v")
    n = F.size(v)
    h = (n - 1).cast("double") * F.lit(prob)
    lo = F.floor(h).cast("int")
    low = F.element_at(v, lo + 1)
    high = F.element_at(v, F.least(lo + 2, n))
    q = low + (high - low) * (h - lo)
    sorted_pnl = pnl.select(PID, "n_scenarios", F.sort_array("pnl").alias("_v"))
    with_q = sorted_pnl.withColumn("_q", q)
    tail = F.filter(v, lambda x: x <= F.col("_q"))
    es = -F.aggregate(tail, F.lit(0.0), lambda acc, x: acc + x) / F.size(tail)
    return with_q.select(PID, "n_scenarios", (-F.col("_q")).alias("var"), es.alias("es"))
