"""Conditional-volatility models per portfolio: EWMA and zero-mean GARCH(1,1).

Both are recursions along one portfolio's return series, so each runs as a
grouped pandas function over ``portfolio_id``.  A group is one portfolio's
daily series (one row per business day), bounded by the calendar; portfolios
are spread over the cluster.  The GARCH fit maximises the Gaussian
likelihood with a Nelder-Mead search in an unconstrained parameterisation
that keeps omega > 0, alpha >= 0, beta >= 0 and alpha + beta < 1.
"""

from __future__ import annotations

import math
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskbook.functions.numeric import normal_constants
from riskbook.operators.market import DEFAULT_CONFIDENCE, DEFAULT_HORIZON, DEFAULT_VALUE, PID
from riskbook.session import spread

LOG_2PI = math.log(2.0 * math.pi)


# ---- EWMA ------------------------------------------------------------------


def ewma_path(r: np.ndarray, lam: float, seed_returns: int) -> np.ndarray:
    """Volatility at every position: null before m-1, the sample variance of
    r_0..r_{m-1} at m-1, then var_i = lam var_{i-1} + (1-lam) r_{i-1}^2."""
    n = len(r)
    out = np.full(n, np.nan)
    m = seed_returns
    if n < m or m < 2:
        return out
    seed = float(np.var(r[:m], ddof=1))
    var = list(accumulate(r[m - 1 : n - 1], lambda v, x: lam * v + (1.0 - lam) * x * x, initial=seed))
    out[m - 1 :] = np.sqrt(np.asarray(var))
    return out


_VOL_SCHEMA = T.StructType(
    [
        T.StructField(PID, T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("vol", T.DoubleType()),
    ]
)


def ewma_volatility(returns: DataFrame, lam: float = 0.94, seed_returns: int = 60) -> DataFrame:
    """EWMA volatility per (portfolio_id, date); null before the seed position."""

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos")
        vol = ewma_path(pdf["r"].to_numpy(dtype=np.float64), lam, seed_returns)
        return pd.DataFrame({PID: pdf[PID], "date": pdf["date"], "pos": pdf["pos"], "vol": vol})

    out = returns.select(PID, "date", "pos", "r").groupBy(PID).applyInPandas(run, _VOL_SCHEMA)
    return out.withColumn("vol", F.when(~F.isnan("vol"), F.col("vol")))


def vol_var(
    vol: DataFrame,
    value: float = DEFAULT_VALUE,
    horizon: int = DEFAULT_HORIZON,
    confidence: float = DEFAULT_CONFIDENCE,
) -> DataFrame:
    """V x z x vol x sqrt(h) for rows with a volatility."""
    z, _ = normal_constants(confidence)
    scale = float(value) * z * math.sqrt(horizon)
    return vol.where(F.col("vol").isNotNull()).withColumn("var", F.col("vol") * F.lit(scale))


ewma_var = vol_var


# ---- GARCH(1,1) --------------------------------------------------------------


STRETCH = 64
_AGE = np.arange(STRETCH) - np.arange(STRETCH)[:, None]


def garch_variance(params, y2: np.ndarray, start_var: float) -> np.ndarray:
    """sigma^2_t = omega + alpha y^2_{t-1} + beta sigma^2_{t-1}, sigma^2_0 = start_var.

    Each stretch of days is one matrix product with the powers of beta; only the
    variance at its end is carried on to the next, so no Python step runs per day.
    """
    omega, alpha, beta = params
    n = len(y2) - 1
    news = np.zeros(-(-n // STRETCH) * STRETCH)
    news[:n] = omega + alpha * y2[:-1]
    powers = float(beta) ** np.arange(STRETCH + 1)
    own = news.reshape(-1, STRETCH) @ np.where(_AGE >= 0, powers[_AGE], 0.0)
    carried = np.array(list(accumulate(own[:-1, -1].tolist(), lambda s, x: x + powers[-1] * s, initial=start_var)))
    return np.concatenate([[start_var], (own + carried[:, None] * powers[1:]).ravel()[:n]])


def garch_loglik(params, y2: np.ndarray, start_var: float) -> float:
    s2 = garch_variance(params, y2, start_var)
    if not np.all(s2 > 0):
        return -np.inf
    return float(-0.5 * np.sum(LOG_2PI + np.log(s2) + y2 / s2))


def _sigmoid(x: float) -> float:
    return 1.0 / (1.0 + math.exp(-min(max(x, -500.0), 500.0)))


def _to_params(u: np.ndarray) -> tuple[float, float, float]:
    omega = math.exp(min(u[0], 50.0))
    persistence = 0.999999 * _sigmoid(u[1])
    share = _sigmoid(u[2])
    alpha = persistence * share
    return omega, alpha, persistence - alpha


def _from_params(omega: float, alpha: float, beta: float) -> np.ndarray:
    p = min(max(alpha + beta, 1e-6), 0.999998) / 0.999999
    s = min(max(alpha / (alpha + beta), 1e-6), 1 - 1e-6)
    return np.array([math.log(omega), math.log(p / (1 - p)), math.log(s / (1 - s))])


def nelder_mead(f, x0: np.ndarray, step: float = 0.5, tol: float = 1e-9, max_iter: int = 600):
    """Minimise f from x0; returns (x, f(x), converged)."""
    n = len(x0)
    pts = [x0] + [x0 + step * np.eye(n)[i] for i in range(n)]
    vals = [f(p) for p in pts]
    for _ in range(max_iter):
        order = np.argsort(vals)
        pts = [pts[i] for i in order]
        vals = [vals[i] for i in order]
        if abs(vals[-1] - vals[0]) <= tol * (1.0 + abs(vals[0])):
            return pts[0], vals[0], True
        centroid = np.mean(pts[:-1], axis=0)
        xr = centroid + (centroid - pts[-1])
        fr = f(xr)
        if fr < vals[0]:
            xe = centroid + 2.0 * (centroid - pts[-1])
            fe = f(xe)
            pts[-1], vals[-1] = (xe, fe) if fe < fr else (xr, fr)
        elif fr < vals[-2]:
            pts[-1], vals[-1] = xr, fr
        else:
            xc = centroid + 0.5 * (pts[-1] - centroid)
            fc = f(xc)
            if fc < vals[-1]:
                pts[-1], vals[-1] = xc, fc
            else:
                pts = [pts[0]] + [pts[0] + 0.5 * (p - pts[0]) for p in pts[1:]]
                vals = [vals[0]] + [f(p) for p in pts[1:]]
    best = int(np.argmin(vals))
    return pts[best], vals[best], False


def fit_garch(y: np.ndarray, starts=((0.05, 0.90), (0.10, 0.85), (0.03, 0.96))):
    """Maximum-likelihood zero-mean normal GARCH(1,1) of the series y.

    Returns (omega, alpha, beta, loglik, converged, start_var).  The start
    variance is the mean of y^2 (the series' unconditional second moment).
    """
    y2 = np.asarray(y, dtype=np.float64) ** 2
    start_var = float(np.mean(y2)) if len(y2) else 1.0
    if start_var <= 0:
        start_var = 1e-12

    def neg(u):
        ll = garch_loglik(_to_params(u), y2, start_var)
        return -ll if np.isfinite(ll) else 1e300

    best = None
    for a0, b0 in starts:
        u0 = _from_params(start_var * (1 - a0 - b0), a0, b0)
        x, fx, ok = nelder_mead(neg, u0)
        x, fx, ok = nelder_mead(neg, x, step=0.1)
        if best is None or fx < best[1]:
            best = (x, fx, ok)
    omega, alpha, beta = _to_params(best[0])
    return omega, alpha, beta, -best[1], bool(best[2]), start_var


_GARCH_SCHEMA = T.StructType(
    [
        T.StructField(PID, T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("vol", T.DoubleType()),
        T.StructField("omega", T.DoubleType()),
        T.StructField("alpha", T.DoubleType()),
        T.StructField("beta", T.DoubleType()),
        T.StructField("loglik", T.DoubleType()),
        T.StructField("converged", T.BooleanType()),
    ]
)


def garch_volatility(returns: DataFrame, scale: float = 100.0, min_returns: int = 100) -> DataFrame:
    """Whole-sample GARCH(1,1) fit of y = scale x r per portfolio; vol = sigma / scale.

    In-sample: the fit sees the whole series.  Portfolios with fewer than
    ``min_returns`` returns get no rows.
    """

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos")
        if len(pdf) < min_returns:
            return pd.DataFrame(columns=[f.name for f in _GARCH_SCHEMA.fields])
        y = scale * pdf["r"].to_numpy(dtype=np.float64)
        omega, alpha, beta, ll, ok, v0 = fit_garch(y)
        s2 = garch_variance((omega, alpha, beta), y * y, v0)
        n = len(pdf)
        return pd.DataFrame(
            {
                PID: pdf[PID],
                "date": pdf["date"],
                "pos": pdf["pos"],
                "vol": np.sqrt(s2) / scale,
                "omega": np.full(n, omega),
                "alpha": np.full(n, alpha),
                "beta": np.full(n, beta),
                "loglik": np.full(n, ll),
                "converged": np.full(n, ok),
            }
        )

    return spread(returns.select(PID, "date", "pos", "r"), PID).groupBy(PID).applyInPandas(run, _GARCH_SCHEMA)


garch_var = vol_var


def standardized_residuals(returns: DataFrame, vol: DataFrame) -> DataFrame:
    """r / vol on the dates both exist; not demeaned; zero or null vol dropped."""
    joined = returns.select(PID, "date", "r").join(vol.select(PID, "date", "vol"), [PID, "date"])
    return (
        joined.where(F.col("r").isNotNull() & F.col("vol").isNotNull() & (F.col("vol") != 0))
        .withColumn("z_resid", F.col("r") / F.col("vol"))
        .select(PID, "date", "r", "vol", "z_resid")
    )


# ---- filtered historical simulation ---------------------------------------------


MAX_PERSISTENCE = 0.999999
WINDOW_STRETCH, WINDOWS_AT_ONCE = 32, 32  # days of one matrix product; windows that fit the processor's cache
WINDOW_RUN = 16  # neighbouring forecast dates whose fits start from those at both ends
# Lowest and highest coordinates of a window's search, and its longest step.
WINDOW_BOUNDS = np.array([(-12.0, -6.0, 0.0), (12.0, 14.0, 1.0)])
LONGEST_STEP = np.array([2.0, 2.0, 0.3])
# Starts of a window that reacts to shocks: log of long-run over start variance, persistence, alpha's share of it.
SHOCK_STARTS = ((0.0, 0.95, 0.07), (0.0, 0.985, 0.05), (0.0, 0.8, 0.2), (-1.0, 0.7, 0.9), (2.0, 0.995, 0.95), (-1.0, 0.99, 0.03))
# Starts of a calm window's search: how fast its variance drifts, and where to.
DRIFT_RATES = (0.5, 0.9, 0.97, 0.99, 0.995, 0.998, 0.9995, 0.99995)
DRIFT_ENDS = (0.05, 0.1, 0.2, 0.35, 0.5, 0.7, 0.8, 0.87, 0.93, 0.97, 1.0, 1.03, 1.08, 1.15, 1.25, 1.5, 2.0, 3.0, 5.0, 10.0)


class _Decay:
    """Sums s_t = x_t + beta s_{t-1} along the rows of x, each with its own beta.

    Each stretch of days is one matrix product with the powers of beta, the sum
    before it counting as one more day; Python steps run per stretch, not per day.
    """

    def __init__(self, beta: np.ndarray, n: int):
        self.n, self.stretches = n, -(-n // WINDOW_STRETCH)
        self.powers = beta[:, None] ** np.arange(WINDOW_STRETCH + 1)
        later = np.concatenate([np.zeros((len(beta), WINDOW_STRETCH - 1)), self.powers], axis=1)
        views = np.lib.stride_tricks.sliding_window_view(later, WINDOW_STRETCH, axis=1)
        self.within = np.ascontiguousarray(views[:, ::-1])

    def of_start(self) -> np.ndarray:
        """What is left of a one on the day before the first: beta, beta^2, ..."""
        stretches = self.powers[:, -1:] ** np.arange(self.stretches)
        return (stretches[:, :, None] * self.powers[:, None, 1:]).reshape(len(self.powers), -1)[:, : self.n]

    def sums(self, x: np.ndarray) -> np.ndarray:
        padded = np.zeros((len(x), self.stretches * WINDOW_STRETCH))
        padded[:, : self.n] = x
        days = np.zeros((len(x), self.stretches, WINDOW_STRETCH + 1))
        days[:, :, 1:] = padded.reshape(len(x), self.stretches, WINDOW_STRETCH)
        ends = (days @ self.within[:, :, -1:])[..., 0].T.copy()
        for before, end in zip(ends, ends[1:]):
            end += self.powers[:, -1] * before
        days[:, 1:, 0] = ends[:-1].T
        return (days @ self.within).reshape(len(x), -1)[:, : self.n]


def _window_variance(theta: np.ndarray, y2: np.ndarray, v0: np.ndarray):
    """The variance of every window (row of ``y2``) after its first day, the
    ``_Decay`` of its beta, and its derivatives by omega and alpha."""
    omega, alpha, beta = theta.T[:, :, None]
    decay = _Decay(theta[:, 2], y2.shape[1] - 1)
    left, by_alpha = decay.of_start(), decay.sums(y2[:, :-1])
    by_omega = (1 - left) / (1 - beta)
    left *= v0[:, None]
    left += omega * by_omega
    left += alpha * by_alpha
    return left, decay, by_omega, by_alpha


def _window_loglik(variance: np.ndarray, y2: np.ndarray, v0: np.ndarray) -> np.ndarray:
    later = np.log(variance).sum(axis=1) + (y2[:, 1:] / variance).sum(axis=1)
    return -0.5 * (y2.shape[1] * LOG_2PI + np.log(v0) + y2[:, 0] / v0 + later)


def _window_params(x: np.ndarray, v0: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(omega, alpha, beta) and their derivatives from coordinates with plain
    bounds: the log of the long-run variance over the start variance, the logit
    of persistence, and alpha's share of persistence."""
    rise = 1 / (1 + np.exp(-x[:, 1]))
    persistence, share, level = MAX_PERSISTENCE * rise, x[:, 2], np.exp(x[:, 0]) * v0
    bend, zero = persistence * (1 - rise), np.zeros(len(x))
    theta = np.stack([(1 - persistence) * level, persistence * share, persistence * (1 - share)], axis=-1)
    slopes = [[theta[:, 0], -bend * level, zero], [zero, bend * share, persistence], [zero, bend * (1 - share), -persistence]]
    return theta, np.array(slopes).transpose(2, 0, 1)


def _window_slopes(x: np.ndarray, y2: np.ndarray, v0: np.ndarray):
    """Log-likelihood, gradient and expected information of every window, a few
    windows at a time so that their days stay in the processor's cache."""
    theta, jacobian = _window_params(x, v0)
    ll, gradient, information = np.empty(len(x)), np.empty((len(x), 3)), np.empty((len(x), 3, 3))
    for first in range(0, len(x), WINDOWS_AT_ONCE):
        part = slice(first, first + WINDOWS_AT_ONCE)
        variance, decay, by_omega, by_alpha = _window_variance(theta[part], y2[part], v0[part])
        by_beta = decay.sums(np.concatenate([v0[part, None], variance[:, :-1]], axis=1))
        ll[part] = _window_loglik(variance, y2[part], v0[part])
        inverse = 1 / variance
        excess = y2[part, 1:] * inverse - 1
        relative = [slope * inverse for slope in (by_omega, by_alpha, by_beta)]
        for i, own in enumerate(relative):
            gradient[part, i] = 0.5 * np.vecdot(own, excess)
            for j in range(i + 1):
                information[part, i, j] = information[part, j, i] = 0.5 * np.vecdot(own, relative[j])
    turned = jacobian.transpose(0, 2, 1)
    return np.where(np.isfinite(ll), ll, -np.inf), (turned @ gradient[..., None])[..., 0], turned @ information @ jacobian


def _drift_start(y2: np.ndarray, v0: np.ndarray) -> np.ndarray:
    """The best start without any reaction to shocks; the variance then follows a
    fixed curve, so a grid of curves costs one matrix product."""
    n = y2.shape[1]
    grid = [(1 + (end - 1) / (1 - rate**n), rate) for rate in DRIFT_RATES for end in DRIFT_ENDS]
    level, rate = np.array([g for g in grid if g[0] > 0]).T
    curves = level[:, None] + (1 - level)[:, None] * rate[:, None] ** np.arange(n)
    best = (np.log(curves).sum(axis=1) + y2 @ (1 / curves).T / v0[:, None]).argmin(axis=1)
    return np.stack([np.log(level), np.log(rate / (1 - rate)), np.zeros(len(level))], axis=-1)[best]


def _start_logliks(starts: np.ndarray, y2: np.ndarray, v0: np.ndarray) -> np.ndarray:
    """Log-likelihood of every window for each of its ``starts`` (starts, windows, 3)."""
    ll = np.empty(starts.shape[:2])
    for row, start in zip(ll, starts):
        theta = _window_params(start, v0)[0]
        for first in range(0, len(v0), WINDOWS_AT_ONCE):
            part = slice(first, first + WINDOWS_AT_ONCE)
            row[part] = _window_loglik(_window_variance(theta[part], y2[part], v0[part])[0], y2[part], v0[part])
    return ll


def _shock_start(y2: np.ndarray, v0: np.ndarray) -> np.ndarray:
    """The likeliest of some usual ways to react to shocks, for each window."""
    starts = np.array([(level, math.log(p / (1 - p)), share) for level, p, share in SHOCK_STARTS])
    return starts[_start_logliks(np.repeat(starts[:, None], len(v0), axis=1), y2, v0).argmax(axis=0)]


def _climb(x: np.ndarray, y2: np.ndarray, v0: np.ndarray, iterations: int, tol: float) -> tuple[np.ndarray, np.ndarray]:
    """Damped scoring steps for every window at once; a window drops out of the
    later passes when its next step promises less than ``tol``."""
    x = np.clip(x, *WINDOW_BOUNDS)
    ll, gradient, information = _window_slopes(x, y2, v0)
    damping, live, own = np.full(len(v0), 0.01), np.arange(len(v0)), np.arange(3)
    for _ in range(iterations):
        g, h = gradient[live], information[live]
        held = ((x[live] <= WINDOW_BOUNDS[0]) & (g < 0)) | ((x[live] >= WINDOW_BOUNDS[1]) & (g > 0))
        g[held] = 0.0
        h[held[:, :, None] | held[:, None, :]] = 0.0
        h[:, own, own] = h[:, own, own] * (1 + damping[live, None]) + 1e-9 + held
        step = np.linalg.solve(h, g[..., None])[..., 0]
        moving = 0.5 * (step * g).sum(axis=1) > tol
        live, step = live[moving], step[moving]
        if not len(live):
            break
        tried = np.clip(x[live] + np.clip(step, -LONGEST_STEP, LONGEST_STEP), *WINDOW_BOUNDS)
        found = _window_slopes(tried, y2[live], v0[live])
        better = found[0] > ll[live]
        won = live[better]
        x[won] = tried[better]
        ll[won], gradient[won], information[won] = (part[better] for part in found)
        damping[won] = np.maximum(0.1 * damping[won], 1e-6)
        damping[live[~better]] *= 10
    return x, ll


def _search_windows(y2: np.ndarray, v0: np.ndarray, iterations: int, tol: float) -> np.ndarray:
    """Windows often have two good fits, one that reacts to shocks and one whose
    variance only drifts, so each is searched from both sides for a few steps and
    the better end is followed to its top."""
    (x, ll), (other, other_ll) = (_climb(start(y2, v0), y2, v0, 8, tol) for start in (_drift_start, _shock_start))
    return _climb(np.where((other_ll > ll)[:, None], other, x), y2, v0, iterations, tol)


def fit_garch_windows(y: np.ndarray, iterations: int = 25, tol: float = 1e-4, runs: np.ndarray | None = None):
    """Fit zero-mean GARCH(1,1) to every row of ``y`` at once.

    The starts depend on the window alone, so its fit does not depend on which
    other windows share the batch.  Where the rows are a window that slides day by
    day, ``runs`` may number stretches of neighbours: the first and last of a run
    are searched so, and those between start from the likelier of these two fits.

    Returns (theta[d, 3], loglik[d], start_var[d]).
    """
    y2 = y * y
    v0 = np.maximum(y2.mean(axis=1), 1e-12)
    if runs is None:
        x, ll = _search_windows(y2, v0, iterations, tol)
        return _window_params(x, v0)[0], ll, v0
    _, first, run, size = np.unique(runs, return_index=True, return_inverse=True, return_counts=True)
    last = first + size - 1
    ends = np.union1d(first, last)
    found, found_ll = _search_windows(y2[ends], v0[ends], iterations, tol)
    x, ll = np.empty((len(y), 3)), np.empty(len(y))
    x[ends], ll[ends] = found, found_ll
    rest = np.setdiff1d(np.arange(len(y)), ends)
    if len(rest):
        starts = np.stack([x[first[run[rest]]], x[last[run[rest]]]])
        likelier = _start_logliks(starts, y2[rest], v0[rest]).argmax(axis=0)
        x[rest], ll[rest] = _climb(starts[likelier, np.arange(len(rest))], y2[rest], v0[rest], iterations, tol)
    return _window_params(x, v0)[0], ll, v0


def filtered_paths(y: np.ndarray, theta: np.ndarray, v0: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """GARCH variance filter of many windows at once (rows of ``y``).

    Returns the standardised residuals (same shape as ``y``) and each window's
    one-step-ahead variance forecast.
    """
    y2t = np.ascontiguousarray((y * y).T)
    om, a, b = theta[:, 0], theta[:, 1], theta[:, 2]
    s2 = np.empty_like(y2t)
    s2[0] = v0
    for t in range(1, y2t.shape[0]):
        s2[t] = om + a * y2t[t - 1] + b * s2[t - 1]
    resid = y / np.sqrt(s2.T)
    return resid, om + a * y2t[-1] + b * s2[-1]


def fhs_window_var(resid: np.ndarray, var_next: float, theta, rng: np.random.Generator, paths: int,
                   horizon: int, value: float, scale: float, prob: float) -> float:
    """Bootstrap ``paths`` h-step paths from one window's standardised residuals."""
    om, a, b = theta
    shocks = resid[rng.integers(0, len(resid), size=(paths, horizon)).T]
    level = np.full(paths, var_next)
    total = np.zeros(paths)
    for shock in shocks:
        shock *= np.sqrt(level)
        total += shock
        level *= b
        level += om + a * (shock * shock)
    pnl = total * (value / scale)
    n = paths
    hq = (n - 1) * prob
    lo = int(math.floor(hq))
    hi = min(lo + 1, n - 1)
    part = np.partition(pnl, [lo, hi])
    return -float(part[lo] + (part[hi] - part[lo]) * (hq - lo))


_FHS_SCHEMA = T.StructType(
    [
        T.StructField(PID, T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("var", T.DoubleType()),
        T.StructField("omega", T.DoubleType()),
        T.StructField("alpha", T.DoubleType()),
        T.StructField("beta", T.DoubleType()),
    ]
)


def filtered_historical_var(
    returns: DataFrame,
    window: int = 1_000,
    value: float = DEFAULT_VALUE,
    horizon: int = DEFAULT_HORIZON,
    confidence: float = DEFAULT_CONFIDENCE,
    paths: int = 2_000,
    scale: float = 100.0,
    seed: int = 7,
    block: int = 1024,
) -> DataFrame:
    """FHS VaR at each forecast date w <= i <= N-h-1: refit GARCH on returns
    i-w..i-1 (scaled by ``scale``), filter them to standardised residuals and
    bootstrap ``paths`` h-step paths from the one-step variance forecast.

    Forecast dates are cut into blocks; each block is grouped with the w
    returns before it, so memory per task is bounded and one long series is
    spread over many tasks.  All fits of a block run as one vectorised batch.
    """
    from riskbook.operators.rolling import draw_key

    prob = 1.0 - confidence
    block = -(-block // WINDOW_RUN) * WINDOW_RUN  # whole runs, so that fits do not depend on the blocks
    rows = (
        returns.select(PID, "date", "pos", "r")
        .withColumn("_n", F.count("*").over(Window.partitionBy(PID)))
        .withColumn(
            "block",
            F.explode(
                F.sequence(F.floor(F.col("pos") / block).cast("int"), F.floor((F.col("pos") + window) / block).cast("int"))
            ),
        )
    )

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos")
        pos = pdf["pos"].to_numpy(dtype=np.int64)
        r = pdf["r"].to_numpy(dtype=np.float64)
        b = int(pdf["block"].iloc[0])
        n_total = int(pdf["_n"].iloc[0])
        empty = pd.DataFrame(columns=[f.name for f in _FHS_SCHEMA.fields])
        if len(r) <= window:
            return empty
        k = np.arange(window, len(r))
        own = (
            (pos[k] >= b * block) & (pos[k] < (b + 1) * block)
            & (pos[k] - pos[k - window] == window) & (pos[k] <= n_total - horizon - 1)
        )
        k = k[own]
        if len(k) == 0:
            return empty
        windows = np.lib.stride_tricks.sliding_window_view(r, window)[k - window] * scale
        theta, _, v0 = fit_garch_windows(windows, runs=pos[k] // WINDOW_RUN)
        resid, var_next = filtered_paths(windows, theta, v0)
        pids = pdf[PID].to_numpy()[k]
        dates = pdf["date"].to_numpy()[k]
        out = np.empty(len(k))
        for j in range(len(k)):
            rng = np.random.Generator(np.random.Philox(key=draw_key(seed, "fhs", pids[j], dates[j])))
            out[j] = fhs_window_var(resid[j], var_next[j], theta[j], rng, paths, horizon, value, scale, prob)
        return pd.DataFrame(
            {
                PID: pids, "date": dates, "pos": pos[k].astype(np.int32), "var": out,
                "omega": theta[:, 0] / scale**2, "alpha": theta[:, 1], "beta": theta[:, 2],
            }
        )

    return spread(rows, PID, "block").groupBy(PID, "block").applyInPandas(solve, _FHS_SCHEMA)
