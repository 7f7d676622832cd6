"""Rolling (daily) VaR forecasts per portfolio.

A forecast at position i sees data through i-1 only.  Spark recomputes a
bounded sliding frame row by row (cost rows x width), so the wide frames here
are expressed differently:

- volatility from running sums minus lagged running sums (linear cost);
- the rolling quantile over blocks of rows: each block of forecast positions is
  grouped with the w rows before it, so one long series spreads over many
  tasks and a task holds at most ``block + w`` rows;
- Monte Carlo draws inside the tasks that own the forecast rows, so scenario
  rows are never shuffled.
"""

from __future__ import annotations

import hashlib
import math
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskbook.functions.numeric import normal_constants
from riskbook.session import spread
from riskbook.operators.market import (
    DEFAULT_CONFIDENCE,
    DEFAULT_HORIZON,
    DEFAULT_VALUE,
    DEFAULT_WINDOW,
    PID,
)

_VAR_SCHEMA = T.StructType(
    [
        T.StructField(PID, T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("var", T.DoubleType()),
    ]
)


def _interpolated_quantile(sorted_pair_lo: np.ndarray, sorted_pair_hi: np.ndarray, frac: float) -> np.ndarray:
    return sorted_pair_lo + (sorted_pair_hi - sorted_pair_lo) * frac


def rolling_quantile_block(pdf: pd.DataFrame, window: int, prob: float, block: int) -> pd.DataFrame:
    """Forecasts for the block's own positions from the ``window`` PnL values
    before each one (current row excluded), linear-interpolation quantile."""
    pdf = pdf.sort_values("pos")
    pos = pdf["pos"].to_numpy(dtype=np.int64)
    vals = pdf["pnl"].to_numpy(dtype=np.float64)
    b = int(pdf["block"].iloc[0])
    if len(vals) <= window:
        return pd.DataFrame(columns=[f.name for f in _VAR_SCHEMA.fields])
    views = np.lib.stride_tricks.sliding_window_view(vals, window)[:-1]
    k = np.arange(window, len(vals))
    own = (pos[k] >= b * block) & (pos[k] < (b + 1) * block) & (pos[k] - pos[k - window] == window)
    views = views[own]
    k = k[own]
    h = (window - 1) * prob
    lo = int(math.floor(h))
    hi = min(lo + 1, window - 1)
    part = np.partition(views, [lo, hi], axis=1)
    q = _interpolated_quantile(part[:, lo], part[:, hi], h - lo)
    return pd.DataFrame(
        {
            PID: pdf[PID].to_numpy()[k],
            "date": pdf["date"].to_numpy()[k],
            "pos": pos[k].astype(np.int32),
            "var": -q,
        }
    )


def rolling_historical_var(
    trailing: DataFrame,
    window: int = DEFAULT_WINDOW,
    confidence: float = DEFAULT_CONFIDENCE,
    block: int | None = None,
) -> DataFrame:
    """var at position i = -Q(1-c) of the trailing PnL at positions i-w..i-1.

    A row exists only when all w values exist (i >= w + h - 1).  Each PnL row
    is copied to the blocks whose forecasts it feeds (at most
    ``1 + ceil(w / block)`` of them), then every (portfolio, block) group is
    solved with one vectorised partial sort.
    """
    blk = int(block or max(window, 1024))
    prob = 1.0 - confidence
    rows = trailing.select(PID, "date", "pos", "pnl").withColumn(
        "block",
        F.explode(
            F.sequence(
                F.floor(F.col("pos") / blk).cast("int"),
                F.floor((F.col("pos") + window) / blk).cast("int"),
            )
        ),
    )

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        return rolling_quantile_block(pdf, window, prob, blk)

    return spread(rows, PID, "block").groupBy(PID, "block").applyInPandas(solve, _VAR_SCHEMA)


def rolling_parametric_var(
    returns: DataFrame,
    window: int = DEFAULT_WINDOW,
    value: float = DEFAULT_VALUE,
    horizon: int = DEFAULT_HORIZON,
    confidence: float = DEFAULT_CONFIDENCE,
) -> DataFrame:
    """sigma = sample standard deviation of returns at i-w..i-1 and
    var = V x sigma x z x sqrt(h), for w <= i <= N-h-1.

    Window sums come from running sums minus lagged running sums, which costs
    one pass instead of one pass per row of the frame.
    Columns: portfolio_id, date, pos, sigma, var.
    """
    z, _ = normal_constants(confidence)
    scale = float(value) * z * math.sqrt(horizon)
    order = Window.partitionBy(PID).orderBy("pos")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = (
        returns.withColumn("_s1", F.sum("r").over(running))
        .withColumn("_s2", F.sum(F.col("r") * F.col("r")).over(running))
        .withColumn("_n", F.count("*").over(Window.partitionBy(PID)))
    )
    s1 = F.lag("_s1", 1).over(order) - F.coalesce(F.lag("_s1", window + 1).over(order), F.lit(0.0))
    s2 = F.lag("_s2", 1).over(order) - F.coalesce(F.lag("_s2", window + 1).over(order), F.lit(0.0))
    var_n = (s2 - s1 * s1 / F.lit(float(window))) / F.lit(float(window - 1))
    sigma = F.sqrt(F.greatest(var_n, F.lit(0.0)))
    return (
        df.withColumn("sigma", sigma)
        .where((F.col("pos") >= window) & (F.col("pos") <= F.col("_n") - horizon - 1))
        .select(PID, "date", "pos", "sigma", (F.col("sigma") * F.lit(scale)).alias("var"))
    )


def draw_key(seed: int, *parts) -> list[int]:
    """A 128-bit Philox key from a seed and identifying parts, so that draws
    depend only on what they are for, never on partitioning or order."""
    digest = hashlib.blake2b("|".join([str(seed), *map(str, parts)]).encode(), digest_size=16).digest()
    return [int.from_bytes(digest[:8], "little"), int.from_bytes(digest[8:], "little")]


def standard_normals(seed: int, n: int, *parts) -> np.ndarray:
    gen = np.random.Generator(np.random.Philox(key=draw_key(seed, *parts)))
    return gen.standard_normal(n)


def linear_quantile(values: np.ndarray, prob: float, below: float = math.inf) -> float:
    """Quantile by linear interpolation.  Only values up to ``below`` are put in
    order if the quantile lies among them; otherwise all are."""
    n = len(values)
    h = (n - 1) * prob
    lo = int(math.floor(h))
    hi = min(lo + 1, n - 1)
    tail = values[values <= below]
    part = np.partition(tail if len(tail) > hi else values, [lo, hi])
    return float(part[lo] + (part[hi] - part[lo]) * (h - lo))


def rolling_scenario_var(
    param_var: DataFrame,
    scenarios: int = 10_000,
    value: float = DEFAULT_VALUE,
    horizon: int = DEFAULT_HORIZON,
    confidence: float = DEFAULT_CONFIDENCE,
    seed: int = 7,
) -> DataFrame:
    """Monte Carlo VaR at each forecast date of ``rolling_parametric_var``.

    The portfolio return under the normal model of the previous w returns is
    exactly N(0, sigma^2), so each scenario needs one normal draw scaled by
    that date's sigma.  Draws are fresh per (portfolio, date), seeded by a
    hash of the seed, portfolio and date.  Columns: portfolio_id, date, pos, var.
    """
    scale = float(value) * math.sqrt(horizon)
    prob = 1.0 - confidence
    # About twice as many draws as the quantile needs lie below this many sigmas.
    tail = NormalDist().inv_cdf(min(2 * prob, 0.9))

    def simulate(batches):
        for pdf in batches:
            out = np.empty(len(pdf))
            for idx, (pid, day, sigma) in enumerate(zip(pdf[PID], pdf["date"], pdf["sigma"])):
                z = standard_normals(seed, scenarios, pid, day)
                out[idx] = -linear_quantile(scale * sigma * z, prob, scale * sigma * tail)
            yield pd.DataFrame({PID: pdf[PID], "date": pdf["date"], "pos": pdf["pos"], "var": out})

    return spread(param_var.select(PID, "date", "pos", "sigma"), PID, "date").mapInPandas(simulate, _VAR_SCHEMA)
