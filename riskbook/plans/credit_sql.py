"""Reference SQL (DuckDB dialect) for credit queries over ``listings``,
``corp_registry`` and ``filing_payloads`` views, for tests against Spark."""

LARGE_CAP_UNIVERSE_SQL = """
WITH latest AS (SELECT * FROM listings WHERE as_of_date = (SELECT max(as_of_date) FROM listings)),
padded AS (
  SELECT CASE WHEN length(ticker) < 6 THEN lpad(ticker, 6, '0') ELSE ticker END AS ticker, name, industry, market_cap
  FROM latest
),
one AS (
  SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY market_cap DESC NULLS LAST, name ASC NULLS LAST,
                                                      industry ASC NULLS LAST) AS rk
  FROM padded
),
kept AS (
  SELECT ticker, name, industry, market_cap FROM one
  WHERE rk = 1 AND ends_with(ticker, '0')
    AND NOT coalesce(ends_with(name, '리츠'), false)
    AND NOT coalesce(industry IN ('기타금융', '보험', '은행', '증권', '부동산'), false)
),
ranked AS (SELECT *, row_number() OVER (ORDER BY market_cap DESC NULLS LAST, ticker) AS rank FROM kept)
SELECT CAST(rank AS INTEGER) AS rank, ticker, name, industry, market_cap FROM ranked WHERE rank <= 100
"""

COMPANY_REGISTRY_SQL = """
SELECT corp_code, corp_name,
       CASE WHEN length(trim(stock_code)) < 6 THEN lpad(trim(stock_code), 6, '0') ELSE trim(stock_code) END AS stock_code,
       CAST(try_strptime(modify_date, '%Y%m%d') AS DATE) AS modify_date
FROM corp_registry WHERE stock_code IS NOT NULL AND trim(stock_code) <> ''
"""

FILING_ERRORS_SQL = """
WITH latest AS (
  SELECT corp_code, bsns_year, arg_max(payload_id, (fetched_at, payload_id)) AS payload_id
  FROM filing_payloads GROUP BY corp_code, bsns_year
),
doc AS (
  SELECT p.corp_code, p.bsns_year, p.fs_div,
         CASE WHEN json_valid(p.body) THEN json_extract_string(p.body, '$.status') END AS status,
         CASE WHEN json_valid(p.body) THEN json_extract_string(p.body, '$.message') END AS message
  FROM filing_payloads p JOIN latest USING (payload_id)
)
SELECT corp_code, CAST(bsns_year AS INTEGER) AS bsns_year, status, message, fs_div AS fs_div_requested
FROM doc WHERE status IS NULL OR status <> '000'
"""

# Shared steps of the filing chain: universe -> registry match -> latest
# payload per firm-year -> line items and errors -> complete firms -> core
# accounts -> standard accounts -> priority dedupe -> panel -> ratios.
_UNIVERSE = LARGE_CAP_UNIVERSE_SQL.strip()
_LIST_TYPE = ('{"status": "VARCHAR", "message": "VARCHAR", "list": [{"sj_div": "VARCHAR", "account_id": "VARCHAR", '
              '"account_nm": "VARCHAR", "thstrm_amount": "VARCHAR", "frmtrm_amount": "VARCHAR"}]}')
_AMOUNT = ("CASE WHEN regexp_full_match(replace(trim({c}), ',', ''), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
           "THEN TRY_CAST(replace(trim({c}), ',', '') AS DECIMAL(38,4)) END")

_FILING_CHAIN = f"""
universe AS ({_UNIVERSE}),
registry AS ({COMPANY_REGISTRY_SQL.strip()}),
master AS (
  SELECT u.ticker, u.industry, u.market_cap, r.corp_code, r.corp_name,
         count(*) FILTER (WHERE NOT has_match) OVER () AS n_unmatched
  FROM (SELECT u.*, EXISTS (SELECT 1 FROM registry r WHERE r.stock_code = u.ticker) AS has_match FROM universe u) u
  LEFT JOIN registry r ON r.stock_code = u.ticker
),
latest AS (
  SELECT corp_code, bsns_year, arg_max(payload_id, (fetched_at, payload_id)) AS payload_id
  FROM filing_payloads GROUP BY corp_code, bsns_year
),
doc AS (
  SELECT p.corp_code, CAST(p.bsns_year AS INTEGER) AS bsns_year, p.fs_div,
         CASE WHEN json_valid(p.body) THEN json_transform(p.body, '{_LIST_TYPE}') END AS d
  FROM filing_payloads p JOIN latest USING (payload_id)
),
items AS (
  SELECT corp_code, bsns_year, CAST(generate_subscripts(d.list, 1) - 1 AS INTEGER) AS line_no, unnest(d.list) AS it
  FROM doc WHERE d.status = '000'
),
lines AS (
  SELECT corp_code, bsns_year, line_no, it.sj_div AS sj_div, it.account_id AS account_id, it.account_nm AS account_nm,
         {_AMOUNT.format(c='it.thstrm_amount')} AS thstrm_amount, {_AMOUNT.format(c='it.frmtrm_amount')} AS frmtrm_amount
  FROM items
),
errs AS (SELECT DISTINCT corp_code FROM doc WHERE d.status IS NULL OR d.status <> '000'),
firms AS (
  SELECT corp_code, min(ticker) AS stock_code, min(corp_name) AS corp_name_master, min(industry) AS industry_krx
  FROM master WHERE corp_code IS NOT NULL AND corp_code NOT IN (SELECT corp_code FROM errs) GROUP BY corp_code
),
complete AS (
  SELECT l.corp_code, l.bsns_year, l.line_no, f.stock_code, f.corp_name_master, f.industry_krx,
         l.sj_div, l.account_id, l.account_nm, l.thstrm_amount, l.frmtrm_amount
  FROM lines l JOIN firms f USING (corp_code)
),
core AS (
  SELECT corp_code, bsns_year, line_no, sj_div, account_id, account_nm, thstrm_amount FROM complete
  WHERE sj_div IN ('BS', 'IS', 'CIS', 'CF') AND (starts_with(account_id, 'ifrs-full_') OR starts_with(account_id, 'dart_'))
),
mapping(sj_div, account_id, std_account) AS (VALUES
  ('BS', 'ifrs-full_Assets', 'total_assets'), ('BS', 'ifrs-full_Liabilities', 'total_liabilities'),
  ('BS', 'ifrs-full_Equity', 'total_equity'), ('BS', 'ifrs-full_CurrentAssets', 'current_assets'),
  ('BS', 'ifrs-full_CurrentLiabilities', 'current_liabilities'),
  ('BS', 'ifrs-full_CashAndCashEquivalents', 'cash_and_cash_equivalents'), ('BS', 'ifrs-full_Inventories', 'inventory'),
  ('IS', 'ifrs-full_Revenue', 'revenue'), ('IS', 'dart_OperatingIncomeLoss', 'operating_income'),
  ('IS', 'ifrs-full_ProfitLoss', 'net_income'), ('IS', 'ifrs-full_FinanceCosts', 'finance_costs'),
  ('CIS', 'ifrs-full_Revenue', 'revenue'), ('CIS', 'dart_OperatingIncomeLoss', 'operating_income'),
  ('CIS', 'ifrs-full_ProfitLoss', 'net_income'), ('CIS', 'ifrs-full_FinanceCosts', 'finance_costs'),
  ('CF', 'ifrs-full_CashFlowsFromUsedInOperatingActivities', 'cfo')
),
mapped AS (
  SELECT c.corp_code, c.bsns_year, c.line_no, c.sj_div, c.account_id, m.std_account, c.thstrm_amount AS amount
  FROM core c JOIN mapping m USING (sj_div, account_id)
),
dedup AS (
  SELECT corp_code, bsns_year, std_account, sj_div, line_no, amount FROM (
    SELECT *, row_number() OVER (PARTITION BY corp_code, bsns_year, std_account
                                 ORDER BY CASE WHEN sj_div = 'IS' THEN 2 ELSE 1 END, line_no) AS rk
    FROM mapped) WHERE rk = 1
),
panel AS (
  SELECT d.corp_code, d.bsns_year, f.stock_code, f.corp_name_master, f.industry_krx,
         max(amount) FILTER (WHERE std_account = 'total_assets') AS total_assets,
         max(amount) FILTER (WHERE std_account = 'total_liabilities') AS total_liabilities,
         max(amount) FILTER (WHERE std_account = 'total_equity') AS total_equity,
         max(amount) FILTER (WHERE std_account = 'current_assets') AS current_assets,
         max(amount) FILTER (WHERE std_account = 'current_liabilities') AS current_liabilities,
         max(amount) FILTER (WHERE std_account = 'cash_and_cash_equivalents') AS cash_and_cash_equivalents,
         max(amount) FILTER (WHERE std_account = 'inventory') AS inventory,
         max(amount) FILTER (WHERE std_account = 'revenue') AS revenue,
         max(amount) FILTER (WHERE std_account = 'operating_income') AS operating_income,
         max(amount) FILTER (WHERE std_account = 'net_income') AS net_income,
         max(amount) FILTER (WHERE std_account = 'finance_costs') AS finance_costs,
         max(amount) FILTER (WHERE std_account = 'cfo') AS cfo
  FROM dedup d JOIN firms f USING (corp_code)
  GROUP BY d.corp_code, d.bsns_year, f.stock_code, f.corp_name_master, f.industry_krx
),
ratios AS (
  SELECT *,
    CAST(total_liabilities AS DOUBLE) / nullif(CAST(total_assets AS DOUBLE), 0) AS liabilities_to_assets,
    CAST(total_equity AS DOUBLE) / nullif(CAST(total_assets AS DOUBLE), 0) AS equity_ratio,
    CAST(current_assets AS DOUBLE) / nullif(CAST(current_liabilities AS DOUBLE), 0) AS current_ratio,
    (CAST(current_assets AS DOUBLE) - CAST(inventory AS DOUBLE)) / nullif(CAST(current_liabilities AS DOUBLE), 0) AS quick_ratio,
    CAST(cash_and_cash_equivalents AS DOUBLE) / nullif(CAST(current_liabilities AS DOUBLE), 0) AS cash_ratio,
    CAST(net_income AS DOUBLE) / nullif(CAST(total_assets AS DOUBLE), 0) AS roa,
    CAST(net_income AS DOUBLE) / nullif(CAST(total_equity AS DOUBLE), 0) AS roe,
    CAST(operating_income AS DOUBLE) / nullif(CAST(revenue AS DOUBLE), 0) AS operating_margin,
    CASE WHEN finance_costs > 0 THEN CAST(operating_income AS DOUBLE) / CAST(finance_costs AS DOUBLE) END
      AS finance_cost_coverage,
    CAST(cfo AS DOUBLE) / nullif(CAST(total_assets AS DOUBLE), 0) AS cfo_to_assets,
    CAST(cfo AS DOUBLE) / nullif(CAST(total_liabilities AS DOUBLE), 0) AS cfo_to_liabilities,
    CAST(total_assets - (total_liabilities + total_equity) AS DECIMAL(38,4)) AS bs_check
  FROM panel
),
signals AS (
  SELECT corp_code, bsns_year,
    coalesce(current_ratio < 1, false) AS weak_liquidity,
    coalesce(quick_ratio < 0.5, false) AS weak_quick_liquidity,
    coalesce(liabilities_to_assets > 0.75, false) AS high_leverage,
    coalesce(roa < 0, false) AS negative_roa,
    coalesce(operating_margin < 0, false) AS negative_operating_margin,
    coalesce(finance_cost_coverage < 1, false) AS weak_finance_cost_coverage,
    coalesce(cfo < 0, false) AS negative_cfo
  FROM ratios
),
card AS (
  SELECT *,
    CAST(flag_weak_liquidity AS INTEGER) + CAST(flag_high_leverage AS INTEGER) + CAST(flag_weak_profitability AS INTEGER)
      + CAST(flag_weak_coverage AS INTEGER) + CAST(flag_negative_cashflow AS INTEGER) AS distress_flag_count
  FROM (
    SELECT r.corp_code, r.bsns_year, r.stock_code, r.corp_name_master, r.industry_krx,
           s.weak_liquidity OR s.weak_quick_liquidity AS flag_weak_liquidity,
           s.high_leverage AS flag_high_leverage,
           s.negative_roa OR s.negative_operating_margin AS flag_weak_profitability,
           s.weak_finance_cost_coverage AS flag_weak_coverage,
           s.negative_cfo AS flag_negative_cashflow,
           r.current_ratio, r.liabilities_to_assets, r.roa, r.operating_margin, r.finance_cost_coverage, r.cfo_to_assets
    FROM ratios r JOIN signals s USING (corp_code, bsns_year))
),
scorecard AS (
  SELECT *, CASE WHEN distress_flag_count = 0 THEN 'Low' WHEN distress_flag_count = 1 THEN 'Watch'
                 WHEN distress_flag_count = 2 THEN 'Moderate' ELSE 'High' END AS risk_bucket
  FROM card
),
summary AS (
  SELECT corp_code, min(stock_code) AS stock_code, min(corp_name_master) AS corp_name_master,
         min(industry_krx) AS industry_krx, avg(distress_flag_count) AS avg_distress_flag_count,
         max(distress_flag_count) AS max_distress_flag_count,
         count(*) FILTER (WHERE risk_bucket = 'High') AS high_risk_years,
         count(*) FILTER (WHERE risk_bucket IN ('Moderate', 'High')) AS moderate_or_high_years,
         count(*) FILTER (WHERE risk_bucket IN ('Watch', 'Moderate', 'High')) AS watch_or_above_years
  FROM scorecard GROUP BY corp_code
)
"""

FIRM_MASTER_SQL = f"WITH {_FILING_CHAIN} SELECT ticker, industry, market_cap, corp_code, corp_name, n_unmatched FROM master"

INGEST_MANIFEST_SQL = f"""WITH {_FILING_CHAIN}
SELECT m.corp_code, CAST(y AS INTEGER) AS bsns_year, '11011' AS reprt_code, 'CFS' AS fs_div, min(m.ticker) AS stock_code
FROM master m, range(2019, 2026) t(y) WHERE m.corp_code IS NOT NULL GROUP BY m.corp_code, y"""

FILING_LINES_SQL = f"WITH {_FILING_CHAIN} SELECT * FROM lines"

COMPLETE_FIRMS_SQL = f"WITH {_FILING_CHAIN} SELECT * FROM complete"

CORE_ACCOUNTS_SQL = f"WITH {_FILING_CHAIN} SELECT * FROM core"

MAP_ACCOUNTS_SQL = f"WITH {_FILING_CHAIN} SELECT * FROM mapped"

PRIORITY_DEDUPE_SQL = f"WITH {_FILING_CHAIN} SELECT * FROM dedup"

FIRM_YEAR_PANEL_SQL = f"WITH {_FILING_CHAIN} SELECT * FROM panel"

CREDIT_RATIOS_SQL = f"""WITH {_FILING_CHAIN}
SELECT corp_code, bsns_year, liabilities_to_assets, equity_ratio, current_ratio, quick_ratio, cash_ratio, roa, roe,
       operating_margin, finance_cost_coverage, cfo_to_assets, cfo_to_liabilities FROM ratios"""

CREDIT_PANEL_BUILD_SQL = f"WITH {_FILING_CHAIN} SELECT * FROM ratios"

ACCOUNT_COVERAGE_SQL = f"""WITH {_FILING_CHAIN},
d AS (SELECT DISTINCT corp_code, bsns_year, sj_div, account_id, account_nm FROM core)
SELECT sj_div, account_id, account_nm, count(DISTINCT (corp_code, bsns_year)) AS n_firm_years,
       count(DISTINCT corp_code) AS n_firms, count(DISTINCT bsns_year) AS n_years
FROM d GROUP BY sj_div, account_id, account_nm"""

ACCOUNT_SEARCH_SQL = ACCOUNT_COVERAGE_SQL.replace(
    "FROM d GROUP BY sj_div, account_id, account_nm",
    "FROM d WHERE contains(account_nm, '이자') OR contains(account_nm, '금융비용') OR contains(account_nm, '재무비용') "
    "GROUP BY sj_div, account_id, account_nm",
)

WEAK_SIGNALS_SQL = f"WITH {_FILING_CHAIN} SELECT * FROM signals"

RISK_SCORECARD_SQL = f"""WITH {_FILING_CHAIN}
SELECT corp_code, bsns_year, stock_code, corp_name_master, industry_krx, flag_weak_liquidity, flag_high_leverage,
       flag_weak_profitability, flag_weak_coverage, flag_negative_cashflow, distress_flag_count, risk_bucket,
       current_ratio, liabilities_to_assets, roa, operating_margin, finance_cost_coverage, cfo_to_assets
FROM scorecard"""

BUCKET_DISTRIBUTION_SQL = f"""WITH {_FILING_CHAIN}
SELECT bsns_year, risk_bucket, count(*) AS count,
       round_even(100.0 * count(*) / sum(count(*)) OVER (PARTITION BY bsns_year), 2) AS pct
FROM scorecard GROUP BY bsns_year, risk_bucket"""

FIRM_RISK_SUMMARY_SQL = f"WITH {_FILING_CHAIN} SELECT * FROM summary"

VULNERABLE_FIRMS_SQL = f"""WITH {_FILING_CHAIN},
ranked AS (
  SELECT *, row_number() OVER (ORDER BY high_risk_years DESC, moderate_or_high_years DESC,
                                        avg_distress_flag_count DESC, corp_code) AS rank
  FROM summary
)
SELECT CAST(rank AS INTEGER) AS rank, corp_code, corp_name_master, high_risk_years, moderate_or_high_years,
       avg_distress_flag_count
FROM ranked WHERE rank <= 10"""

_SIGNAL_NAMES = ("weak_liquidity", "weak_quick_liquidity", "high_leverage", "negative_roa",
                 "negative_operating_margin", "weak_finance_cost_coverage", "negative_cfo")
_RATIO_NAMES = ("liabilities_to_assets", "equity_ratio", "current_ratio", "quick_ratio", "cash_ratio", "roa", "roe",
                "operating_margin", "finance_cost_coverage", "cfo_to_assets", "cfo_to_liabilities")
_EXTREME_RATIOS = ("current_ratio", "quick_ratio", "roe", "operating_margin", "finance_cost_coverage",
                   "cfo_to_liabilities")

WEAK_SIGNAL_RATES_SQL = f"""WITH {_FILING_CHAIN},
long AS (UNPIVOT signals ON {', '.join(_SIGNAL_NAMES)} INTO NAME signal VALUE flag)
SELECT bsns_year, signal, count(*) AS n_firm_years, avg(CAST(flag AS DOUBLE)) AS rate,
       round_even(100 * avg(CAST(flag AS DOUBLE)), 4) AS pct
FROM long GROUP BY bsns_year, signal"""

WATCHLIST_HISTORY_SQL = f"""WITH {_FILING_CHAIN},
ranked AS (
  SELECT corp_code, row_number() OVER (ORDER BY high_risk_years DESC, moderate_or_high_years DESC,
                                                avg_distress_flag_count DESC, corp_code) AS rank
  FROM summary
)
SELECT corp_code, bsns_year, corp_name_master, industry_krx, flag_weak_liquidity, flag_high_leverage,
       flag_weak_profitability, flag_weak_coverage, flag_negative_cashflow, distress_flag_count, risk_bucket,
       current_ratio, liabilities_to_assets, roa, operating_margin, finance_cost_coverage, cfo_to_assets
FROM scorecard WHERE corp_code IN (SELECT corp_code FROM ranked WHERE rank <= 10)"""

_RATIO_LONG = " UNION ALL ".join(
    f"SELECT corp_code, bsns_year, corp_name_master, industry_krx, '{r}' AS ratio, {r} AS value FROM ratios"
    for r in _RATIO_NAMES
)

RATIO_SUMMARY_SQL = f"""WITH {_FILING_CHAIN},
long AS ({_RATIO_LONG})
SELECT ratio, count(value) AS count, round_even(avg(value), 4) AS mean, round_even(stddev_samp(value), 4) AS std,
       round_even(min(value), 4) AS min, round_even(max(value), 4) AS max,
       round_even(quantile_cont(value, 0.01), 4) AS p01, round_even(quantile_cont(value, 0.05), 4) AS p05,
       round_even(quantile_cont(value, 0.25), 4) AS p25, round_even(quantile_cont(value, 0.50), 4) AS p50,
       round_even(quantile_cont(value, 0.75), 4) AS p75, round_even(quantile_cont(value, 0.95), 4) AS p95,
       round_even(quantile_cont(value, 0.99), 4) AS p99
FROM long GROUP BY ratio"""

YEARLY_MEDIANS_SQL = f"""WITH {_FILING_CHAIN},
long AS ({_RATIO_LONG})
SELECT bsns_year, ratio, count(value) AS n_values, median(value) AS median FROM long GROUP BY bsns_year, ratio"""

_EXTREMES = f"""
long AS ({_RATIO_LONG}),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY ratio ORDER BY value, corp_code, bsns_year) AS lo,
            row_number() OVER (PARTITION BY ratio ORDER BY value DESC, corp_code, bsns_year) AS hi
  FROM long WHERE value IS NOT NULL AND ratio IN ({', '.join(repr(r) for r in _EXTREME_RATIOS)})
),
extremes AS (
  SELECT ratio, 'lowest' AS tail, CAST(lo AS INTEGER) AS rank, corp_code, bsns_year, corp_name_master, industry_krx, value
  FROM ranked WHERE lo <= 5
  UNION ALL
  SELECT ratio, 'highest', CAST(hi AS INTEGER), corp_code, bsns_year, corp_name_master, industry_krx, value
  FROM ranked WHERE hi <= 5
)"""

RATIO_EXTREMES_SQL = f"WITH {_FILING_CHAIN}, {_EXTREMES} SELECT * FROM extremes"

EXTREME_COUNTS_SQL = f"""WITH {_FILING_CHAIN}, {_EXTREMES}
SELECT corp_code, min(corp_name_master) AS corp_name_master, min(industry_krx) AS industry_krx,
       count(*) AS n_extreme, count(*) FILTER (WHERE tail = 'lowest') AS n_lowest
FROM extremes GROUP BY corp_code"""

RECONCILE_STATEMENTS_SQL = f"""WITH {_FILING_CHAIN},
m AS (
  SELECT * FROM mapped
  WHERE std_account IN ('revenue', 'operating_income', 'net_income', 'finance_costs') AND sj_div IN ('IS', 'CIS')
),
r AS (
  SELECT corp_code, bsns_year, std_account,
         arg_min(amount, line_no) FILTER (WHERE sj_div = 'IS' AND amount IS NOT NULL) AS is_amount,
         arg_min(amount, line_no) FILTER (WHERE sj_div = 'CIS' AND amount IS NOT NULL) AS cis_amount
  FROM m GROUP BY corp_code, bsns_year, std_account
)
SELECT corp_code, bsns_year, std_account, is_amount, cis_amount, CAST(cis_amount - is_amount AS DECIMAL(38,4)) AS diff
FROM r"""

BALANCE_AUDIT_SQL = f"""WITH {_FILING_CHAIN}
SELECT count(*) AS n_rows, count(bs_check) AS n_checked, count(*) FILTER (WHERE bs_check <> 0) AS n_mismatch,
       CAST(max(abs(bs_check)) AS DECIMAL(38,4)) AS max_abs_gap,
       count(*) FILTER (WHERE total_equity <= 0) AS n_nonpositive_equity,
       count(*) FILTER (WHERE finance_costs <= 0) AS n_nonpositive_finance_costs
FROM ratios"""

CREDIT_FILING_COLLECT_SQL = COMPLETE_FIRMS_SQL

CREDIT_SCORECARD_REPORT_SQL = f"""WITH {_FILING_CHAIN}
SELECT corp_code, bsns_year, distress_flag_count, risk_bucket FROM scorecard"""

PANEL_AUDIT_SQL = f"""WITH {_FILING_CHAIN}
SELECT count(DISTINCT corp_code) AS n_firms, list(DISTINCT bsns_year ORDER BY bsns_year) AS years,
       count(DISTINCT corp_code) * count(DISTINCT bsns_year) AS expected_rows, count(*) AS actual_rows,
       count(DISTINCT corp_code) * count(DISTINCT bsns_year) - count(*) AS n_gaps,
       CAST([] AS VARCHAR[]) AS missing_columns
FROM ratios"""

_PANEL_COLUMNS = (
    "corp_code", "bsns_year", "stock_code", "corp_name_master", "industry_krx", "total_assets", "total_liabilities",
    "total_equity", "current_assets", "current_liabilities", "cash_and_cash_equivalents", "inventory", "revenue",
    "operating_income", "net_income", "finance_costs", "cfo", *_RATIO_NAMES, "bs_check",
)


def _profile(c: str) -> str:
    if c in _RATIO_NAMES:
        null, inf = f"{c} IS NULL OR isnan({c})", f"count(*) FILTER (WHERE isinf({c}))"
    else:
        null, inf = f"{c} IS NULL", "0"
    return (f"SELECT '{c}' AS column_name, count(*) AS n_rows, count(*) FILTER (WHERE {null}) AS n_null, "
            f"CASE WHEN count(*) > 0 THEN count(*) FILTER (WHERE {null}) / count(*) END AS missing_pct, "
            f"CAST({inf} AS BIGINT) AS n_inf FROM ratios")


MISSING_PROFILE_SQL = f"WITH {_FILING_CHAIN} " + " UNION ALL ".join(_profile(c) for c in _PANEL_COLUMNS)
