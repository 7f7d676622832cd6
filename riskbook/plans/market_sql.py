"""Reference SQL (DuckDB dialect) for the market-risk queries, over the
``prices`` and ``positions`` tables registered as views.  Tests run these
against the same Parquet files and compare with the Spark results."""

from riskbook.functions.numeric import normal_constants

_Z, _ = normal_constants(0.99)
_PARAM_SCALE = 1_000_000.0 * _Z * 5 ** 0.5

# Shared steps: aligned prices -> asset returns -> portfolio returns -> PnL.
_CHAIN = """
flag AS (
  SELECT asset_id, bool_or(adj_close IS NOT NULL) AS has_adj FROM prices GROUP BY asset_id
),
chosen AS (
  SELECT p.asset_id, p.date, CASE WHEN f.has_adj THEN p.adj_close ELSE p.close END AS price
  FROM prices p JOIN flag f USING (asset_id)
),
px AS (
  SELECT asset_id, date, max(price) AS price FROM chosen WHERE price > 0 GROUP BY asset_id, date
),
hold AS (
  SELECT portfolio_id, asset_id, sum(weight) AS weight,
         count(*) OVER (PARTITION BY portfolio_id) AS n_assets
  FROM positions GROUP BY portfolio_id, asset_id
),
joined AS (
  SELECT h.portfolio_id, px.date, px.asset_id, px.price, h.weight, h.n_assets,
         count(*) OVER (PARTITION BY h.portfolio_id, px.date) AS n_priced
  FROM px JOIN hold h USING (asset_id)
),
aligned AS (SELECT * FROM joined WHERE n_priced = n_assets),
asset_r AS (
  SELECT portfolio_id, asset_id, date, weight,
         ln(price / lag(price) OVER (PARTITION BY portfolio_id, asset_id ORDER BY date)) AS r
  FROM aligned
),
port AS (
  SELECT portfolio_id, date, sum(weight * r) AS r FROM asset_r WHERE r IS NOT NULL GROUP BY portfolio_id, date
),
rets AS (
  SELECT portfolio_id, date, CAST(row_number() OVER (PARTITION BY portfolio_id ORDER BY date) - 1 AS INTEGER) AS pos, r,
         count(*) OVER (PARTITION BY portfolio_id) AS n_rows
  FROM port
),
trail AS (
  SELECT portfolio_id, date, pos,
         1000000.0 * sum(r) OVER w AS pnl, count(r) OVER w AS n_in
  FROM rets WINDOW w AS (PARTITION BY portfolio_id ORDER BY pos ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)
),
trail_pnl AS (SELECT portfolio_id, date, pos, pnl FROM trail WHERE n_in = 5),
fwd AS (
  SELECT portfolio_id, date, pos,
         1000000.0 * sum(r) OVER w AS pnl, count(r) OVER w AS n_in
  FROM rets WINDOW w AS (PARTITION BY portfolio_id ORDER BY pos ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
),
fwd_pnl AS (SELECT portfolio_id, date, pos, pnl FROM fwd WHERE n_in = 5),
rhist AS (
  SELECT portfolio_id, date, pos,
         -quantile_cont(pnl, 0.01) OVER w AS var, count(pnl) OVER w AS n_in
  FROM trail_pnl WINDOW w AS (PARTITION BY portfolio_id ORDER BY pos ROWS BETWEEN 1000 PRECEDING AND 1 PRECEDING)
),
rolling_hist AS (SELECT portfolio_id, date, var FROM rhist WHERE n_in = 1000)
"""

ALIGNED_PRICES_SQL = f"WITH {_CHAIN} SELECT portfolio_id, date, asset_id, price FROM aligned"

LOG_RETURNS_SQL = f"WITH {_CHAIN} SELECT portfolio_id, asset_id, date, r FROM asset_r WHERE r IS NOT NULL"

PORTFOLIO_RETURNS_SQL = f"WITH {_CHAIN} SELECT portfolio_id, date, pos, r FROM rets"

TRAILING_PNL_SQL = f"WITH {_CHAIN} SELECT portfolio_id, date, pnl FROM trail_pnl"

FORWARD_PNL_SQL = f"WITH {_CHAIN} SELECT portfolio_id, date, pnl FROM fwd_pnl"

HISTORICAL_VAR_SQL = f"""WITH {_CHAIN}
SELECT portfolio_id, count(*) AS n, -quantile_cont(pnl, 0.01) AS var FROM trail_pnl GROUP BY portfolio_id"""

PARAMETRIC_VAR_SQL = f"""WITH {_CHAIN}
SELECT portfolio_id, stddev_samp(r) AS sigma, stddev_samp(r) * {_PARAM_SCALE!r} AS var
FROM rets GROUP BY portfolio_id HAVING count(r) >= 2"""

EMPIRICAL_ES_SQL = f"""WITH {_CHAIN},
hv AS (SELECT portfolio_id, -quantile_cont(pnl, 0.01) AS var FROM trail_pnl GROUP BY portfolio_id)
SELECT t.portfolio_id, hv.var, count(*) FILTER (WHERE t.pnl <= -hv.var) AS n_tail,
       -avg(t.pnl) FILTER (WHERE t.pnl <= -hv.var) AS es
FROM trail_pnl t JOIN hv USING (portfolio_id) GROUP BY t.portfolio_id, hv.var"""

ROLLING_HISTORICAL_VAR_SQL = f"WITH {_CHAIN} SELECT portfolio_id, date, var FROM rolling_hist"

ROLLING_PARAMETRIC_VAR_SQL = f"""WITH {_CHAIN},
rp AS (
  SELECT portfolio_id, date, pos, n_rows, stddev_samp(r) OVER w AS sigma
  FROM rets WINDOW w AS (PARTITION BY portfolio_id ORDER BY pos ROWS BETWEEN 1000 PRECEDING AND 1 PRECEDING)
)
SELECT portfolio_id, date, sigma, sigma * {_PARAM_SCALE!r} AS var
FROM rp WHERE pos >= 1000 AND pos <= n_rows - 6"""

HISTORICAL_VAR_BACKTEST_SQL = f"""WITH {_CHAIN},
pairs AS (
  SELECT h.portfolio_id, h.var, f.pnl FROM rolling_hist h JOIN fwd_pnl f USING (portfolio_id, date)
),
counts AS (
  SELECT portfolio_id, count(*) AS n, count(*) FILTER (WHERE pnl < -var) AS x FROM pairs GROUP BY portfolio_id
),
q AS (
  SELECT portfolio_id, n, x, least(greatest(x / n, 1e-10), 1 - 1e-10) AS q FROM counts
)
SELECT portfolio_id, CAST(n AS BIGINT) AS n, CAST(x AS BIGINT) AS x,
       -2 * ((n - x) * ln(1 - 0.01) + CASE WHEN x = 0 THEN 0 ELSE x * ln(0.01) END
             - (n - x) * ln(1 - q) - CASE WHEN x = 0 THEN 0 ELSE x * ln(q) END) AS kupiec_lr
FROM q"""

COVARIANCE_MATRIX_SQL = f"""WITH {_CHAIN},
r AS (SELECT portfolio_id, asset_id, date, r FROM asset_r WHERE r IS NOT NULL)
SELECT a.portfolio_id, a.asset_id AS asset_i, b.asset_id AS asset_j, covar_samp(a.r, b.r) AS cov
FROM r a JOIN r b ON a.portfolio_id = b.portfolio_id AND a.date = b.date
GROUP BY a.portfolio_id, a.asset_id, b.asset_id"""

_Z99, _PHI99 = normal_constants(0.99)

# EWMA variance by recursion from the seed at pos 59 (sample variance of r_0..r_59).
_EWMA = """
seed AS (
  SELECT portfolio_id, 59 AS pos, var_samp(r) FILTER (WHERE pos < 60) AS v, max(n_rows) AS n_rows
  FROM rets GROUP BY portfolio_id HAVING max(n_rows) >= 60
),
ewma_rec AS (
  SELECT portfolio_id, pos, v, n_rows FROM seed
  UNION ALL
  SELECT e.portfolio_id, e.pos + 1, 0.94 * e.v + 0.06 * r.r * r.r, e.n_rows
  FROM ewma_rec e JOIN rets r ON r.portfolio_id = e.portfolio_id AND r.pos = e.pos
  WHERE e.pos + 1 < e.n_rows
),
ewma AS (
  SELECT r.portfolio_id, r.date, r.pos, sqrt(e.v) AS vol FROM rets r
  LEFT JOIN ewma_rec e ON e.portfolio_id = r.portfolio_id AND e.pos = r.pos
),
rpar AS (
  SELECT portfolio_id, date, pos, n_rows, stddev_samp(r) OVER w AS sigma
  FROM rets WINDOW w AS (PARTITION BY portfolio_id ORDER BY pos ROWS BETWEEN 1000 PRECEDING AND 1 PRECEDING)
),
rolling_par AS (SELECT portfolio_id, date, sigma * {scale} AS var FROM rpar WHERE pos >= 1000 AND pos <= n_rows - 6),
common AS (
  SELECT f.portfolio_id, f.date, f.pnl FROM fwd_pnl f
  JOIN rolling_hist h USING (portfolio_id, date) JOIN rolling_par p USING (portfolio_id, date)
),
pairs AS (
  SELECT c.portfolio_id, 'historical' AS method, c.date, h.var, c.pnl FROM common c JOIN rolling_hist h USING (portfolio_id, date)
  UNION ALL
  SELECT c.portfolio_id, 'parametric', c.date, p.var, c.pnl FROM common c JOIN rolling_par p USING (portfolio_id, date)
  UNION ALL
  SELECT c.portfolio_id, 'ewma', c.date, e.vol * {scale}, c.pnl FROM common c JOIN ewma e USING (portfolio_id, date)
  WHERE e.vol IS NOT NULL
),
viol AS (SELECT *, pnl < -var AS v FROM pairs),
cover AS (
  SELECT portfolio_id, method, count(*) AS n, count(*) FILTER (WHERE v) AS x, avg(var) AS mean_var
  FROM viol GROUP BY portfolio_id, method
),
lights AS (
  SELECT * FROM (
    SELECT portfolio_id, method, date,
           CAST(sum(CAST(v AS INTEGER)) OVER w AS INTEGER) AS n_viol, count(*) OVER w AS n_prev
    FROM viol WINDOW w AS (PARTITION BY portfolio_id, method ORDER BY date ROWS BETWEEN 250 PRECEDING AND 1 PRECEDING))
  WHERE n_prev = 250
),
zones AS (
  SELECT portfolio_id, method, date, n_viol,
         CASE WHEN n_viol <= 4 THEN 'Green' WHEN n_viol <= 9 THEN 'Yellow' ELSE 'Red' END AS zone
  FROM lights
),
thin AS (
  SELECT portfolio_id, method, date, var, pnl, v FROM (
    SELECT *, row_number() OVER (PARTITION BY portfolio_id, method ORDER BY date) - 1 AS i
    FROM viol WHERE var IS NOT NULL AND pnl IS NOT NULL)
  WHERE i % 5 = 0
),
trans AS (
  SELECT portfolio_id, method, lag(CAST(v AS INTEGER)) OVER (PARTITION BY portfolio_id, method ORDER BY date) AS a,
         CAST(v AS INTEGER) AS b
  FROM thin
),
counts AS (
  SELECT portfolio_id, method, count(*) FILTER (WHERE a = 0 AND b = 0) AS n00, count(*) FILTER (WHERE a = 0 AND b = 1) AS n01,
         count(*) FILTER (WHERE a = 1 AND b = 0) AS n10, count(*) FILTER (WHERE a = 1 AND b = 1) AS n11,
         count(*) AS n_no, count(*) FILTER (WHERE b = 1) AS x_no
  FROM trans GROUP BY portfolio_id, method
),
pis AS (
  SELECT *,
    least(greatest(CASE WHEN n00 + n01 > 0 THEN n01 / (n00 + n01) ELSE 0 END, 1e-10), 1 - 1e-10) AS p01,
    least(greatest(CASE WHEN n10 + n11 > 0 THEN n11 / (n10 + n11) ELSE 0 END, 1e-10), 1 - 1e-10) AS p11,
    least(greatest(CASE WHEN n00 + n01 + n10 + n11 > 0 THEN (n01 + n11) / (n00 + n01 + n10 + n11) ELSE 0 END,
                   1e-10), 1 - 1e-10) AS pi
  FROM counts
),
indep AS (
  SELECT portfolio_id, method, n00, n01, n10, n11, n_no, x_no,
    CASE WHEN n_no >= 2 THEN -2 * ((n00 + n10) * ln(1 - pi) + (n01 + n11) * ln(pi) - n00 * ln(1 - p01) - n01 * ln(p01)
                                   - n10 * ln(1 - p11) - n11 * ln(p11)) END AS lr_ind
  FROM pis
)
""".format(scale=repr(_PARAM_SCALE))


def _kupiec(n: str, x: str) -> str:
    q = f"least(greatest({x} / {n}, 1e-10), 1 - 1e-10)"
    return (f"-2 * (({n} - {x}) * ln(1 - 0.01) + {x} * ln(0.01) - ({n} - {x}) * ln(1 - {q}) - {x} * ln({q}))")


EWMA_VOLATILITY_SQL = f"WITH RECURSIVE {_CHAIN}, {_EWMA} SELECT portfolio_id, date, vol FROM ewma"

EWMA_VAR_SQL = f"""WITH RECURSIVE {_CHAIN}, {_EWMA}
SELECT portfolio_id, date, vol, vol * {_PARAM_SCALE!r} AS var FROM ewma WHERE vol IS NOT NULL"""

ALIGN_BACKTEST_SQL = f"WITH RECURSIVE {_CHAIN}, {_EWMA} SELECT portfolio_id, method, date, var, pnl FROM pairs"

VIOLATION_SUMMARY_SQL = f"""WITH RECURSIVE {_CHAIN}, {_EWMA}
SELECT portfolio_id, method, n, x, x / n AS rate, mean_var FROM cover"""

KUPIEC_SQL = f"""WITH RECURSIVE {_CHAIN}, {_EWMA}
SELECT portfolio_id, method, n, x, {_kupiec('n', 'x')} AS kupiec_lr FROM cover"""

TRAFFIC_LIGHT_SQL = f"WITH RECURSIVE {_CHAIN}, {_EWMA} SELECT * FROM zones"

TRAFFIC_SUMMARY_SQL = f"""WITH RECURSIVE {_CHAIN}, {_EWMA},
groups AS (SELECT portfolio_id, method, count(*) AS total, avg(n_viol) AS mean_violations FROM zones GROUP BY 1, 2),
names(zone) AS (VALUES ('Green'), ('Yellow'), ('Red'))
SELECT g.portfolio_id, g.method, n.zone, count(z.date) AS count, count(z.date) / g.total AS share, g.mean_violations
FROM groups g CROSS JOIN names n
LEFT JOIN zones z ON z.portfolio_id = g.portfolio_id AND z.method = g.method AND z.zone = n.zone
GROUP BY g.portfolio_id, g.method, n.zone, g.total, g.mean_violations"""

NON_OVERLAPPING_SQL = f"WITH RECURSIVE {_CHAIN}, {_EWMA} SELECT portfolio_id, method, date, var, pnl FROM thin"

CHRISTOFFERSEN_SQL = f"""WITH RECURSIVE {_CHAIN}, {_EWMA}
SELECT portfolio_id, method, n00, n01, n10, n11, lr_ind FROM indep"""

CONDITIONAL_COVERAGE_SQL = f"""WITH RECURSIVE {_CHAIN}, {_EWMA}
SELECT portfolio_id, method, {_kupiec('n_no', 'x_no')} AS lr_uc, lr_ind, {_kupiec('n_no', 'x_no')} + lr_ind AS lr_cc
FROM indep"""

BACKTEST_REPORT_SQL = f"""WITH RECURSIVE {_CHAIN}, {_EWMA},
zc AS (
  SELECT portfolio_id, method, count(*) FILTER (WHERE zone = 'Green') AS green,
         count(*) FILTER (WHERE zone = 'Yellow') AS yellow, count(*) FILTER (WHERE zone = 'Red') AS red
  FROM zones GROUP BY 1, 2
)
SELECT c.portfolio_id, c.method, c.n, c.x, c.x / c.n AS rate, {_kupiec('c.n', 'c.x')} AS kupiec_lr,
       coalesce(zc.green, 0) AS green, coalesce(zc.yellow, 0) AS yellow, coalesce(zc.red, 0) AS red,
       i.n_no, i.x_no, {_kupiec('i.n_no', 'i.x_no')} AS lr_uc_no, i.lr_ind,
       {_kupiec('i.n_no', 'i.x_no')} + i.lr_ind AS lr_cc
FROM cover c LEFT JOIN zc USING (portfolio_id, method) LEFT JOIN indep i USING (portfolio_id, method)"""

PARAMETRIC_ES_SQL = f"""WITH {_CHAIN}
SELECT portfolio_id, stddev_samp(r) AS sigma,
       1000000.0 * stddev_samp(r) * {_PHI99!r} / 0.01 * sqrt(5) AS es
FROM rets GROUP BY portfolio_id HAVING count(r) >= 2"""

PNL_HISTOGRAM_SQL = f"""WITH {_CHAIN},
hv AS (SELECT portfolio_id, -quantile_cont(pnl, 0.01) AS var FROM trail_pnl GROUP BY portfolio_id),
st AS (
  SELECT portfolio_id, count(pnl) AS n,
         CASE WHEN max(pnl) = min(pnl) THEN min(pnl) - 0.5 ELSE min(pnl) END AS lo,
         CASE WHEN max(pnl) = min(pnl) THEN min(pnl) + 0.5 ELSE max(pnl) END AS hi
  FROM trail_pnl GROUP BY portfolio_id
),
s AS (SELECT *, (hi - lo) / 100.0 AS width FROM st),
counts AS (
  SELECT t.portfolio_id, least(CAST(floor((t.pnl - s.lo) / s.width) AS INTEGER), 99) AS bin, count(*) AS c
  FROM trail_pnl t JOIN s USING (portfolio_id) GROUP BY 1, 2
),
grid AS (SELECT s.*, hv.var, CAST(b AS INTEGER) AS bin FROM s LEFT JOIN hv USING (portfolio_id), range(0, 100) r(b))
SELECT g.portfolio_id, g.bin, g.lo + g.bin * g.width AS lower, g.lo + (g.bin + 1) * g.width AS upper,
       coalesce(c.c, 0) AS count, coalesce(c.c, 0) / (g.n * g.width) AS density,
       coalesce(CASE WHEN -g.var >= g.lo AND -g.var <= g.hi
                     THEN least(CAST(floor((-g.var - g.lo) / g.width) AS INTEGER), 99) = g.bin END, false) AS has_var
FROM grid g LEFT JOIN counts c ON c.portfolio_id = g.portfolio_id AND c.bin = g.bin"""

EWMA_VAR_BACKTEST_SQL = f"SELECT * FROM ({BACKTEST_REPORT_SQL}) WHERE method = 'ewma'"

POSITION_VAR_SQL = f"""WITH {_CHAIN},
sigmas AS (SELECT portfolio_id, stddev_samp(r) AS sigma FROM rets GROUP BY portfolio_id HAVING count(r) >= 2 AND stddev_samp(r) > 0),
covs AS (
  SELECT a.portfolio_id, a.asset_id, any_value(a.weight) AS weight, covar_samp(a.r, p.r) AS cov
  FROM asset_r a JOIN port p USING (portfolio_id, date) WHERE a.r IS NOT NULL GROUP BY ALL
)
SELECT portfolio_id, asset_id, weight, {_PARAM_SCALE} * weight * cov / sigma AS component_var,
       weight * cov / (sigma * sigma) AS share
FROM covs JOIN sigmas USING (portfolio_id)"""
