"""Reference SQL (DuckDB dialect) for the batch tick-signal queries over the
``ticks`` and ``fills`` views, for tests against the Spark results."""

# Distinct valid ticks tagged with Seoul session date and phase.
_PHASES = """
valid AS (
  SELECT DISTINCT ts, seq, market, trade_price FROM ticks WHERE trade_price IS NOT NULL AND trade_price > 0
),
local AS (SELECT *, timezone('Asia/Seoul', ts) AS lt FROM valid),
tagged AS (
  SELECT ts, seq, market, trade_price, CAST(lt AS DATE) AS session_date,
         CASE WHEN strftime(lt, '%H:%M:%S.%f') >= '08:50:00' AND strftime(lt, '%H:%M:%S.%f') < '08:59:50' THEN 'screening'
              WHEN strftime(lt, '%H:%M:%S.%f') >= '08:59:57' AND strftime(lt, '%H:%M:%S.%f') < '09:00:25' THEN 'monitoring'
         END AS phase
  FROM local
),
phased AS (SELECT * FROM tagged WHERE phase IS NOT NULL),
universe AS (
  SELECT * FROM phased WHERE starts_with(market, 'KRW') AND market NOT IN
  ('KRW-SBD', 'KRW-BORA', 'KRW-MED', 'KRW-LSK', 'KRW-GRS', 'KRW-SAFE', 'KRW-CARV', 'KRW-MOC', 'KRW-STRAX', 'KRW-GAME2')
),
base AS (
  SELECT session_date, phase, market, arg_min(trade_price, (ts, seq)) AS base FROM universe GROUP BY ALL
),
changes AS (
  SELECT u.session_date, u.phase, u.market, u.ts, u.seq, u.trade_price, b.base,
         (u.trade_price - b.base) / b.base AS change
  FROM universe u JOIN base b USING (session_date, phase, market)
),
excluded AS (
  SELECT session_date, market, max(change) AS max_change FROM changes WHERE phase = 'screening'
  GROUP BY ALL HAVING max(change) >= 0.017
),
crossings AS (
  SELECT c.* FROM changes c ANTI JOIN excluded e USING (session_date, market)
  WHERE c.phase = 'monitoring' AND c.change >= 0.0106
),
signals AS (
  SELECT session_date, market, ts, seq, trade_price, base, change FROM (
    SELECT *, row_number() OVER (PARTITION BY session_date, market ORDER BY ts, seq) AS rk FROM crossings
  ) WHERE rk = 1
)
"""

SESSION_PHASES_SQL = f"WITH {_PHASES} SELECT ts, seq, market, trade_price, session_date, phase FROM phased"

MARKET_UNIVERSE_SQL = """
SELECT DISTINCT market FROM ticks WHERE starts_with(market, 'KRW') AND market NOT IN
('KRW-SBD', 'KRW-BORA', 'KRW-MED', 'KRW-LSK', 'KRW-GRS', 'KRW-SAFE', 'KRW-CARV', 'KRW-MOC', 'KRW-STRAX', 'KRW-GAME2')"""

BASELINE_CHANGE_SQL = f"WITH {_PHASES} SELECT session_date, phase, market, ts, seq, trade_price, base, change FROM changes"

PRE_SURGE_EXCLUSIONS_SQL = f"WITH {_PHASES} SELECT session_date, market, max_change FROM excluded"

SURGE_SIGNALS_SQL = f"WITH {_PHASES} SELECT * FROM signals"

FIRST_K_SIGNALS_SQL = f"""WITH {_PHASES}
SELECT session_date, CAST(rank AS INTEGER) AS rank, market, ts, seq, trade_price, change FROM (
  SELECT *, row_number() OVER (PARTITION BY session_date ORDER BY ts, seq, market) AS rank FROM signals
) WHERE rank <= 3"""

# Tick sizes by inclusive lower bound, as in riskbook.functions.ticks.
_TICK = """CASE
  WHEN trade_price >= 2000000 THEN 1000.0 WHEN trade_price >= 1000000 THEN 500.0
  WHEN trade_price >= 500000 THEN 100.0 WHEN trade_price >= 100000 THEN 50.0
  WHEN trade_price >= 10000 THEN 10.0 WHEN trade_price >= 1000 THEN 1.0
  WHEN trade_price >= 100 THEN 1.0 WHEN trade_price >= 10 THEN 0.01
  WHEN trade_price >= 1 THEN 0.001 WHEN trade_price >= 0.1 THEN 0.0001
  WHEN trade_price >= 0.01 THEN 0.00001 WHEN trade_price >= 0.001 THEN 0.000001
  WHEN trade_price >= 0.0001 THEN 0.0000001 ELSE 0.00000001 END"""

ROUND_TO_TICK_SQL = f"""
SELECT seq, market, trade_price, tick, roundbankers(trade_price / tick, 0) * tick AS rounded_price
FROM (SELECT *, {_TICK} AS tick FROM ticks WHERE trade_price IS NOT NULL)"""

TAKE_PROFIT_SQL = f"""
WITH t AS (
  SELECT order_id, market, amount, volume,
         CASE WHEN volume IS NOT NULL AND volume <> 0 THEN amount * 1.004 / volume END AS target_price
  FROM fills WHERE side = 'bid'
)
SELECT order_id, market, amount, volume, target_price,
       roundbankers(target_price / {_TICK.replace('trade_price', 'target_price')}, 0)
         * {_TICK.replace('trade_price', 'target_price')} AS rounded_target
FROM t"""

# The stream selects exactly the batch selections.
SURGE_SIGNAL_STREAM_SQL = FIRST_K_SIGNALS_SQL

# The same rules over polled prices, ordered by poll and place in the response.
POLLED_SURGE_STREAM_SQL = f"""WITH readable AS (
  SELECT poll_id, polled_at, from_json(body, '[{{"market": "VARCHAR", "trade_price": "DOUBLE"}}]') AS items
  FROM ticker_snapshots WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'ARRAY' ELSE false END
),
elements AS (SELECT poll_id, polled_at, unnest(items) AS item, generate_subscripts(items, 1) AS position FROM readable),
ticks AS (
  SELECT polled_at AS ts, row(poll_id, position) AS seq, item.market AS market, item.trade_price AS trade_price FROM elements
),
{_PHASES}
SELECT session_date, CAST(rank AS INTEGER) AS rank, market, ts, seq[1] AS poll_id, trade_price, change FROM (
  SELECT *, row_number() OVER (PARTITION BY session_date ORDER BY ts, seq) AS rank FROM signals
) WHERE rank <= 3"""
