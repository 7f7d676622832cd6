"""Queries against reference SQL run by DuckDB on the same tables."""

import pytest

from riskbook.plans import credit, credit_sql, equity, equity_sql, market_risk, market_sql, signals, signals_sql
from tests.oracle import assert_same

CASES = [
    (market_risk.aligned_prices, market_sql.ALIGNED_PRICES_SQL, 1e-12),
    (market_risk.log_returns, market_sql.LOG_RETURNS_SQL, 1e-9),
    (market_risk.portfolio_returns, market_sql.PORTFOLIO_RETURNS_SQL, 1e-9),
    (market_risk.trailing_pnl, market_sql.TRAILING_PNL_SQL, 1e-7),
    (market_risk.forward_pnl, market_sql.FORWARD_PNL_SQL, 1e-7),
    (market_risk.historical_var, market_sql.HISTORICAL_VAR_SQL, 1e-7),
    (market_risk.parametric_var, market_sql.PARAMETRIC_VAR_SQL, 1e-9),
    (market_risk.empirical_es, market_sql.EMPIRICAL_ES_SQL, 1e-7),
    (market_risk.rolling_historical_var, market_sql.ROLLING_HISTORICAL_VAR_SQL, 1e-7),
    (market_risk.rolling_parametric_var, market_sql.ROLLING_PARAMETRIC_VAR_SQL, 1e-7),
    (market_risk.historical_var_backtest, market_sql.HISTORICAL_VAR_BACKTEST_SQL, 1e-9),
    (market_risk.covariance_matrix, market_sql.COVARIANCE_MATRIX_SQL, 1e-7),
    (market_risk.pnl_histogram, market_sql.PNL_HISTOGRAM_SQL, 1e-9),
    (market_risk.ewma_var_backtest, market_sql.EWMA_VAR_BACKTEST_SQL, 1e-9),
    (market_risk.ewma_volatility, market_sql.EWMA_VOLATILITY_SQL, 1e-9),
    (market_risk.ewma_var, market_sql.EWMA_VAR_SQL, 1e-9),
    (market_risk.align_backtest, market_sql.ALIGN_BACKTEST_SQL, 1e-9),
    (market_risk.violation_summary, market_sql.VIOLATION_SUMMARY_SQL, 1e-9),
    (market_risk.kupiec, market_sql.KUPIEC_SQL, 1e-9),
    (market_risk.traffic_light, market_sql.TRAFFIC_LIGHT_SQL, 1e-9),
    (market_risk.traffic_summary, market_sql.TRAFFIC_SUMMARY_SQL, 1e-9),
    (market_risk.non_overlapping, market_sql.NON_OVERLAPPING_SQL, 1e-9),
    (market_risk.christoffersen, market_sql.CHRISTOFFERSEN_SQL, 1e-9),
    (market_risk.conditional_coverage, market_sql.CONDITIONAL_COVERAGE_SQL, 1e-9),
    (market_risk.backtest_report, market_sql.BACKTEST_REPORT_SQL, 1e-9),
    (market_risk.position_var, market_sql.POSITION_VAR_SQL, 1e-7),
    (market_risk.parametric_es, market_sql.PARAMETRIC_ES_SQL, 1e-9),
    (signals.session_phases, signals_sql.SESSION_PHASES_SQL, 1e-12),
    (signals.market_universe, signals_sql.MARKET_UNIVERSE_SQL, 1e-12),
    (signals.baseline_change, signals_sql.BASELINE_CHANGE_SQL, 1e-12),
    (signals.pre_surge_exclusions, signals_sql.PRE_SURGE_EXCLUSIONS_SQL, 1e-12),
    (signals.surge_signals, signals_sql.SURGE_SIGNALS_SQL, 1e-12),
    (signals.first_k_signals, signals_sql.FIRST_K_SIGNALS_SQL, 1e-12),
    (signals.round_to_tick, signals_sql.ROUND_TO_TICK_SQL, 1e-9),
    (signals.take_profit, signals_sql.TAKE_PROFIT_SQL, 1e-9),
    (credit.large_cap_universe, credit_sql.LARGE_CAP_UNIVERSE_SQL, 1e-12),
    (credit.company_registry, credit_sql.COMPANY_REGISTRY_SQL, 1e-12),
    (credit.filing_errors, credit_sql.FILING_ERRORS_SQL, 1e-12),
    (credit.firm_master, credit_sql.FIRM_MASTER_SQL, 1e-9),
    (credit.ingest_manifest, credit_sql.INGEST_MANIFEST_SQL, 1e-9),
    (credit.filing_lines, credit_sql.FILING_LINES_SQL, 1e-9),
    (credit.complete_firms, credit_sql.COMPLETE_FIRMS_SQL, 1e-9),
    (credit.core_accounts, credit_sql.CORE_ACCOUNTS_SQL, 1e-9),
    (credit.map_accounts, credit_sql.MAP_ACCOUNTS_SQL, 1e-9),
    (credit.priority_dedupe, credit_sql.PRIORITY_DEDUPE_SQL, 1e-9),
    (credit.firm_year_panel, credit_sql.FIRM_YEAR_PANEL_SQL, 1e-9),
    (credit.credit_ratios, credit_sql.CREDIT_RATIOS_SQL, 1e-9),
    (credit.credit_panel_build, credit_sql.CREDIT_PANEL_BUILD_SQL, 1e-9),
    (credit.account_coverage, credit_sql.ACCOUNT_COVERAGE_SQL, 1e-9),
    (credit.account_search, credit_sql.ACCOUNT_SEARCH_SQL, 1e-9),
    (credit.weak_signals, credit_sql.WEAK_SIGNALS_SQL, 1e-9),
    (credit.risk_scorecard, credit_sql.RISK_SCORECARD_SQL, 1e-9),
    (credit.bucket_distribution, credit_sql.BUCKET_DISTRIBUTION_SQL, 1e-9),
    (credit.firm_risk_summary, credit_sql.FIRM_RISK_SUMMARY_SQL, 1e-9),
    (credit.vulnerable_firms, credit_sql.VULNERABLE_FIRMS_SQL, 1e-9),
    (credit.weak_signal_rates, credit_sql.WEAK_SIGNAL_RATES_SQL, 1e-9),
    (credit.watchlist_history, credit_sql.WATCHLIST_HISTORY_SQL, 1e-9),
    (credit.ratio_summary, credit_sql.RATIO_SUMMARY_SQL, 1e-9),
    (credit.yearly_medians, credit_sql.YEARLY_MEDIANS_SQL, 1e-9),
    (credit.ratio_extremes, credit_sql.RATIO_EXTREMES_SQL, 1e-9),
    (credit.extreme_counts, credit_sql.EXTREME_COUNTS_SQL, 1e-9),
    (equity.stack_sources, equity_sql.STACK_SOURCES_SQL, 1e-12),
    (equity.parse_numbers, equity_sql.PARSE_NUMBERS_SQL, 1e-12),
    (equity.duplicate_keys, equity_sql.DUPLICATE_KEYS_SQL, 1e-12),
    (equity.clean_names, equity_sql.CLEAN_NAMES_SQL, 1e-12),
    (equity.universe_mismatch, equity_sql.UNIVERSE_MISMATCH_SQL, 1e-12),
    (equity.classify_security, equity_sql.CLASSIFY_SECURITY_SQL, 1e-12),
    (equity.merge_listings, equity_sql.MERGE_LISTINGS_SQL, 1e-12),
    (equity.promote_numeric, equity_sql.PROMOTE_NUMERIC_SQL, 1e-12),
    (equity.security_master_load, equity_sql.SECURITY_MASTER_LOAD_SQL, 1e-12),
    (equity.latest_snapshot, equity_sql.LATEST_SNAPSHOT_SQL, 1e-12),
    (equity.dividend_yield, equity_sql.DIVIDEND_YIELD_SQL, 1e-12),
    (equity.payload_failures, equity_sql.PAYLOAD_FAILURES_SQL, 1e-12),
    (equity.daily_bar_load, equity_sql.DAILY_BAR_LOAD_SQL, 1e-12),
    (equity.bar_coverage, equity_sql.BAR_COVERAGE_SQL, 1e-12),
    (equity.sector_membership_load, equity_sql.SECTOR_MEMBERSHIP_LOAD_SQL, 1e-12),
    (equity.listing_history_upsert, equity_sql.LISTING_HISTORY_UPSERT_SQL, 1e-12),
    (credit.reconcile_statements, credit_sql.RECONCILE_STATEMENTS_SQL, 1e-9),
    (credit.balance_audit, credit_sql.BALANCE_AUDIT_SQL, 1e-9),
    (credit.panel_audit, credit_sql.PANEL_AUDIT_SQL, 1e-9),
    (credit.missing_profile, credit_sql.MISSING_PROFILE_SQL, 1e-9),
    (credit.credit_filing_collect, credit_sql.CREDIT_FILING_COLLECT_SQL, 1e-9),
    (credit.credit_scorecard_report, credit_sql.CREDIT_SCORECARD_REPORT_SQL, 1e-9),
]


@pytest.mark.parametrize("query,sql,rel", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, query, sql, rel):
    assert_same(query(spark, sf001), sf001, sql, rel)


ODD_NAMES = (
    "aligned_prices", "log_returns", "portfolio_returns", "ewma_volatility", "align_backtest", "backtest_report",
    "session_phases", "market_universe", "baseline_change", "pre_surge_exclusions", "surge_signals",
    "first_k_signals", "round_to_tick", "position_var", "take_profit", "filing_lines", "credit_panel_build", "risk_scorecard",
    "clean_names", "security_master_load", "merge_listings", "daily_bar_load", "sector_membership_load",
)
ODD = [c for c in CASES if c[0].__name__ in ODD_NAMES]


@pytest.mark.parametrize("query,sql,rel", ODD, ids=[c[0].__name__ for c in ODD])
def test_matches_reference_sql_on_odd_rows(spark, data_root, query, sql, rel):
    assert_same(query(spark, f"{data_root}/odd"), f"{data_root}/odd", sql, rel)


def test_six_method_report_keeps_the_base_methods_exact(spark, sf001, scratch):
    report = market_risk.var_model_backtest(spark, sf001, out_dir=f"{scratch}/vmb")
    base = report.where("method in ('historical', 'parametric', 'ewma')")
    assert_same(base, sf001, market_sql.BACKTEST_REPORT_SQL, 1e-9)
    sizes = {(r.portfolio_id, r.method): (r.n, r.n_no) for r in report.collect()}
    for (pid, method), size in sizes.items():
        assert size == sizes[(pid, "historical")], (pid, method)
    assert {m for _, m in sizes} == {"historical", "parametric", "monte_carlo", "ewma", "garch", "fhs"}
