"""Reference SQL (DuckDB dialect) for listing queries over the ``listings``,
``indicators``, ``prices``, ``ticks`` and ``filing_payloads`` views."""

STACK_SOURCES_SQL = """
SELECT 'listings' AS source, ticker, name, market, industry, close, market_cap, as_of_date,
       CAST(NULL AS VARCHAR) AS eps, CAST(NULL AS VARCHAR) AS forward_eps, CAST(NULL AS VARCHAR) AS bps,
       CAST(NULL AS DOUBLE) AS dps
FROM listings
UNION ALL
SELECT 'indicators', ticker, name, NULL, NULL, close, NULL, as_of_date, eps, forward_eps, bps, dps FROM indicators
"""

# Plain signed decimals after removing commas and surrounding blanks.
_NUM = "CASE WHEN regexp_full_match(replace(trim({c}), ',', ''), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') " \
       "THEN CAST(replace(trim({c}), ',', '') AS DOUBLE) END"

PARSE_NUMBERS_SQL = f"""
SELECT ticker, as_of_date, {_NUM.format(c='eps')} AS eps, {_NUM.format(c='forward_eps')} AS forward_eps,
       {_NUM.format(c='bps')} AS bps
FROM indicators
"""

DUPLICATE_KEYS_SQL = """
SELECT 'listings' AS table_name, concat_ws('|', coalesce(ticker, 'null'), coalesce(CAST(as_of_date AS VARCHAR), 'null')) AS key_value,
       count(*) AS n_rows, count(*) - 1 AS surplus
FROM listings GROUP BY ticker, as_of_date HAVING count(*) > 1
UNION ALL
SELECT 'prices', concat_ws('|', coalesce(CAST(date AS VARCHAR), 'null'), coalesce(asset_id, 'null')), count(*), count(*) - 1
FROM prices GROUP BY date, asset_id HAVING count(*) > 1
UNION ALL
SELECT 'ticks', coalesce(CAST(seq AS VARCHAR), 'null'), count(*), count(*) - 1 FROM ticks GROUP BY seq HAVING count(*) > 1
UNION ALL
SELECT 'filing_payloads', concat_ws('|', coalesce(corp_code, 'null'), coalesce(CAST(bsns_year AS VARCHAR), 'null')),
       count(*), count(*) - 1
FROM filing_payloads GROUP BY corp_code, bsns_year HAVING count(*) > 1
"""

# Any Unicode white space at either end, as the library strips it.
_WS = r"[\t\n\x{0B}\f\r \p{Z}\x{feff}\x{200b}]"


def _strip(c: str) -> str:
    return "regexp_replace(" + c + ", '^" + _WS + "+|" + _WS + "+$', '', 'g')"


def _notes(c: str) -> str:
    return _strip("regexp_replace(" + _strip(c) + r", '\([^)]*\)', '', 'g')")


_LISTING_NAMES = f"""
names AS (
  SELECT 'listings' AS source, ticker, as_of_date, name, {_strip('name')} AS clean_name FROM listings
  UNION ALL
  SELECT 'indicators', ticker, as_of_date, name, {_notes('name')} FROM indicators
),
per_name AS (
  SELECT as_of_date, clean_name AS name, min(source) AS a, max(source) AS b
  FROM names WHERE clean_name IS NOT NULL GROUP BY as_of_date, clean_name
),
mismatch AS (
  SELECT as_of_date, name, a AS only_in, count(*) OVER (PARTITION BY as_of_date) AS n_mismatch
  FROM per_name WHERE a = b
)"""

_TYPE = """CASE
  WHEN coalesce(contains({n}, '스팩') OR regexp_matches({n}, '제[0-9]+호'), false) THEN '스팩'
  WHEN coalesce(NOT ends_with({t}, '0'), false) THEN '우선주'
  WHEN coalesce(ends_with({n}, '리츠'), false) THEN '리츠'
  WHEN m.name IS NOT NULL THEN '기타'
  ELSE '보통주' END"""

CLEAN_NAMES_SQL = f"WITH {_LISTING_NAMES} SELECT source, ticker, as_of_date, name, clean_name FROM names"

UNIVERSE_MISMATCH_SQL = f"WITH {_LISTING_NAMES} SELECT * FROM mismatch"

CLASSIFY_SECURITY_SQL = f"""WITH {_LISTING_NAMES},
keyed AS (SELECT ticker, as_of_date, min({_strip('name')}) AS name FROM listings GROUP BY ticker, as_of_date)
SELECT k.ticker, k.as_of_date, k.name, {_TYPE.format(n='k.name', t='k.ticker')} AS security_type
FROM keyed k LEFT JOIN mismatch m ON m.as_of_date = k.as_of_date AND m.name = k.name"""

_ONE_PER_KEY = """
l1 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker, as_of_date ORDER BY market_cap DESC NULLS LAST,
      close DESC NULLS LAST, name NULLS LAST, market NULLS LAST, industry NULLS LAST) AS rk FROM listings) WHERE rk = 1
),
i1 AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker, as_of_date ORDER BY close DESC NULLS LAST,
      name NULLS LAST, eps NULLS LAST, forward_eps NULLS LAST, bps NULLS LAST, dps NULLS LAST) AS rk
    FROM indicators) WHERE rk = 1
)"""

MERGE_LISTINGS_SQL = f"""WITH {_ONE_PER_KEY}
SELECT coalesce(l.ticker, i.ticker) AS ticker, coalesce(l.as_of_date, i.as_of_date) AS as_of_date,
       coalesce(l.name, i.name) AS name, coalesce(l.close, i.close) AS close, l.market, l.industry, l.market_cap,
       i.eps, i.forward_eps, i.bps, i.dps, l.ticker IS NOT NULL AS in_listings, i.ticker IS NOT NULL AS in_indicators
FROM l1 l FULL OUTER JOIN i1 i ON l.ticker = i.ticker AND l.as_of_date = i.as_of_date"""

PROMOTE_NUMERIC_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count({c}) AS n_values,
       count(*) FILTER (WHERE {c} IS NOT NULL AND NOT coalesce(regexp_full_match({_strip(c)},
         '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)'), false)) AS n_unparsed,
       count(*) FILTER (WHERE {c} IS NOT NULL AND NOT coalesce(regexp_full_match({_strip(c)},
         '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)'), false)) = 0 AS all_parse
FROM indicators"""
    for c in ("name", "eps", "forward_eps", "bps")
)

SECURITY_MASTER_LOAD_SQL = f"""WITH {_LISTING_NAMES}, {_ONE_PER_KEY},
j AS (
  SELECT coalesce(l.ticker, i.ticker) AS ticker, coalesce(l.as_of_date, i.as_of_date) AS as_of_date,
         coalesce({_strip('l.name')}, {_notes('i.name')}) AS name, l.market,
         coalesce(l.close, i.close) AS close, l.market_cap,
         {_NUM.format(c='i.eps')} AS eps, {_NUM.format(c='i.forward_eps')} AS forward_eps,
         {_NUM.format(c='i.bps')} AS bps, CAST(i.dps AS DOUBLE) AS dps
  FROM l1 l FULL OUTER JOIN i1 i ON l.ticker = i.ticker AND l.as_of_date = i.as_of_date
),
master AS (
  SELECT j.*, {_TYPE.format(n='j.name', t='j.ticker')} AS security_type
  FROM j LEFT JOIN mismatch m ON m.as_of_date = j.as_of_date AND m.name = j.name
)
SELECT * FROM master"""

LATEST_SNAPSHOT_SQL = SECURITY_MASTER_LOAD_SQL.replace(
    "SELECT * FROM master",
    "SELECT ticker, as_of_date, name, close, market_cap, dps FROM master "
    "WHERE as_of_date = (SELECT max(as_of_date) FROM master) AND security_type = '보통주'",
)

DIVIDEND_YIELD_SQL = SECURITY_MASTER_LOAD_SQL.replace(
    "SELECT * FROM master",
    """SELECT ticker, as_of_date, 'DY' AS factor, v AS value FROM (
  SELECT ticker, as_of_date, round_even(CAST(dps AS DOUBLE) / nullif(close, 0), 4) AS v FROM master
  WHERE as_of_date = (SELECT max(as_of_date) FROM master) AND security_type = '보통주')
WHERE v IS NULL OR v <> 0""",
)

_BAR_NUM = ("CASE WHEN regexp_full_match(regexp_replace({f}, '[\\s\"''\\[\\]]', '', 'g'), "
            "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN CAST(regexp_replace({f}, '[\\s\"''\\[\\]]', '', 'g') AS DOUBLE) END")

_BARS = f"""
split_lines AS (
  SELECT payload_id, ticker, fetched_at, string_split(body, chr(10)) AS ls FROM bar_payloads
),
lines AS (
  SELECT payload_id, ticker, fetched_at, unnest(ls) AS line, generate_subscripts(ls, 1) AS ln FROM split_lines
),
fields AS (SELECT payload_id, ticker, fetched_at, string_split(line, ',') AS f FROM lines WHERE ln > 1),
parsed AS (
  SELECT payload_id, ticker, fetched_at,
         CAST(try_strptime(regexp_extract(f[1], '([0-9]+)', 1), '%Y%m%d') AS DATE) AS date,
         {_BAR_NUM.format(f='f[2]')} AS open, {_BAR_NUM.format(f='f[3]')} AS high, {_BAR_NUM.format(f='f[4]')} AS low,
         {_BAR_NUM.format(f='f[5]')} AS close, {_BAR_NUM.format(f='f[6]')} AS volume
  FROM fields WHERE len(f) >= 6
),
good AS (
  SELECT * FROM parsed
  WHERE date IS NOT NULL AND open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
    AND volume IS NOT NULL
),
bars AS (
  SELECT date, ticker, arg_max(open, (fetched_at, payload_id)) AS open, arg_max(high, (fetched_at, payload_id)) AS high,
         arg_max(low, (fetched_at, payload_id)) AS low, arg_max(close, (fetched_at, payload_id)) AS close,
         arg_max(volume, (fetched_at, payload_id)) AS volume
  FROM good GROUP BY date, ticker
)"""

DAILY_BAR_LOAD_SQL = f"WITH {_BARS} SELECT * FROM bars"

BAR_COVERAGE_SQL = f"""WITH {_BARS}
SELECT ticker, count(*) AS n_bars, min(date) AS first_date, max(date) AS last_date,
       count(*) OVER () AS n_tickers
FROM bars GROUP BY ticker"""

_SECTOR_ITEM = '[{"IDX_CD": "VARCHAR", "CMP_CD": "VARCHAR", "CMP_KOR": "VARCHAR", "SEC_NM_KOR": "VARCHAR"}]'

SECTOR_MEMBERSHIP_LOAD_SQL = f"""
WITH docs AS (
  SELECT payload_id, fetched_at, CAST(try_strptime(period, '%Y%m%d') AS DATE) AS as_of_date,
         json_transform(json_extract(body, '$.list'), '{_SECTOR_ITEM}') AS items
  FROM sector_payloads WHERE json_valid(body) AND json_type(body, '$.list') = 'ARRAY'
),
items AS (
  SELECT payload_id, fetched_at, as_of_date, unnest(items) AS it, generate_subscripts(items, 1) AS pos FROM docs
)
SELECT it.CMP_CD AS ticker, as_of_date, arg_max(it.IDX_CD, (fetched_at, payload_id, pos)) AS sector_code,
       arg_max(it.CMP_KOR, (fetched_at, payload_id, pos)) AS name,
       arg_max(it.SEC_NM_KOR, (fetched_at, payload_id, pos)) AS sector_name
FROM items GROUP BY it.CMP_CD, as_of_date"""

LISTING_HISTORY_UPSERT_SQL = """
WITH one AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ticker, as_of_date ORDER BY market_cap DESC NULLS LAST,
      close DESC NULLS LAST, name NULLS LAST, market NULLS LAST, industry NULLS LAST) AS rk FROM listings) WHERE rk = 1
),
last AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY as_of_date DESC) AS rn FROM one
)
SELECT ticker, name, market, industry, close, market_cap, as_of_date AS last_seen FROM last WHERE rn = 1"""

# Failing payloads of every landed table; the free-text reason is left out.
PAYLOAD_FAILURES_SQL = f"""WITH {_BARS},
bar_ok AS (SELECT DISTINCT payload_id FROM good),
sector_bad AS (
  SELECT payload_id, entity, period, fetched_at FROM sector_payloads
  WHERE NOT coalesce(json_valid(body) AND json_type(body, '$.list') = 'ARRAY', false)
),
filing_bad AS (
  SELECT payload_id, corp_code, bsns_year, fetched_at FROM filing_payloads
  WHERE NOT coalesce(json_valid(body) AND json_extract_string(body, '$.status') = '000', false)
),
page_bad AS (
  SELECT payload_id, ticker, fetched_at FROM statement_pages WHERE len(regexp_extract_all(body, '<table')) < 6
)
SELECT 'sector_payloads' AS source_table, b.payload_id, b.entity,
       EXISTS (SELECT 1 FROM sector_payloads s WHERE s.entity = b.entity AND s.period = b.period
               AND (s.fetched_at, s.payload_id) > (b.fetched_at, b.payload_id)) AS superseded
FROM sector_bad b
UNION ALL
SELECT 'filing_payloads', b.payload_id, b.corp_code || '/' || CAST(b.bsns_year AS VARCHAR),
       EXISTS (SELECT 1 FROM filing_payloads s WHERE s.corp_code = b.corp_code AND s.bsns_year = b.bsns_year
               AND (s.fetched_at, s.payload_id) > (b.fetched_at, b.payload_id))
FROM filing_bad b
UNION ALL
SELECT 'bar_payloads', p.payload_id, p.ticker,
       EXISTS (SELECT 1 FROM bar_payloads s WHERE s.ticker = p.ticker
               AND (s.fetched_at, s.payload_id) > (p.fetched_at, p.payload_id))
FROM bar_payloads p WHERE p.payload_id NOT IN (SELECT payload_id FROM bar_ok)
UNION ALL
SELECT 'statement_pages', b.payload_id, b.ticker,
       EXISTS (SELECT 1 FROM statement_pages s WHERE s.ticker = b.ticker
               AND (s.fetched_at, s.payload_id) > (b.fetched_at, b.payload_id))
FROM page_bad b"""
