"""Does the whole forecast distribution fit the realised profits and losses?

A forecast gives each realised pnl a probability u of a value at or below it.
If the model is right, u is uniform on [0, 1]; two distances measure how far it is.
"""

from __future__ import annotations

from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskbook.operators.backtest import CLAMP_HI, CLAMP_LO, GROUP
from riskbook.operators.market import PID
from riskbook.session import spread


def empirical_ranks(trailing: DataFrame, sample: DataFrame, window: int) -> DataFrame:
    """(portfolio_id, date, u): the share of the ``window`` trailing PnL values
    before each date of ``sample`` that are at or below its pnl.

    Blocks of positions are grouped with the window before them, so a long
    series spreads over many tasks."""
    block = max(window, 1024)
    rows = trailing.select(PID, "date", "pos", "pnl").join(
        sample.select(PID, "date", F.col("pnl").alias("realised")), [PID, "date"], "left")
    first, last = F.floor(F.col("pos") / block), F.floor((F.col("pos") + window) / block)
    rows = rows.withColumn("block", F.explode(F.sequence(first.cast("int"), last.cast("int"))))

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos")
        pos, pnl, realised = (pdf[c].to_numpy() for c in ("pos", "pnl", "realised"))
        k = np.flatnonzero(~np.isnan(realised.astype(float)) & (pos // block == pdf["block"].iloc[0]))
        k = k[k >= window]
        if not len(k):
            return pdf.iloc[:0][[PID, "date"]].assign(u=0.0)
        before = np.lib.stride_tricks.sliding_window_view(pnl, window)
        shares = [(before[i - window] <= realised[i]).mean() for i in k]
        return pdf.iloc[k][[PID, "date"]].assign(u=shares)

    return spread(rows, PID, "block").groupBy(PID, "block").applyInPandas(solve, f"{PID} string, date date, u double")


@F.pandas_udf(T.DoubleType())
def normal_share(z: pd.Series) -> pd.Series:
    """The standard normal distribution function."""
    return z.map(NormalDist().cdf)


def uniformity(ranks: DataFrame) -> DataFrame:
    """n and the Kolmogorov-Smirnov (``ks``) and Anderson-Darling (``ad``)
    distances of u from the uniform distribution, per portfolio and method."""
    group = Window.partitionBy(*GROUP)
    u, i, n = F.col("u"), F.col("i"), F.col("n")
    inner = F.least(F.greatest(u, F.lit(CLAMP_LO)), F.lit(CLAMP_HI))
    # The i-th smallest u meets its own logarithm 2i - 1 times and that of the rest 2(n + 1 - i) - 1 times.
    term = (2 * i - 1) * F.log(inner) + (2 * (n - i) + 1) * F.log(1 - inner)
    return (
        ranks.withColumns({"i": F.row_number().over(group.orderBy("u")), "n": F.count("*").over(group)})
        .groupBy(*GROUP).agg(F.count("*").alias("n"), F.max(F.greatest(i / n - u, u - (i - 1) / n)).alias("ks"),
                             F.sum(term).alias("terms"))
        .select(*GROUP, "n", "ks", (-n - F.col("terms") / n).alias("ad"))
    )
