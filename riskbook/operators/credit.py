"""Credit screening: universe, firm master, standardised panel, ratios and a
rule-based distress scorecard.

The universe is the top ``k`` listed firms by market cap, so everything after
the universe step is bounded by ``k`` firms x years, whatever the size of the
landed payload tables; the universe's firm codes are therefore safe to
broadcast when filtering the payloads.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskbook.functions.numeric import round_half_even, safe_div
from riskbook.functions.text import pad_code

# Industries excluded from the credit universe: other finance, insurance,
# banks, securities, real estate.
EXCLUDED_INDUSTRIES = ("기타금융", "보험", "은행", "증권", "부동산")
REIT_SUFFIX = "리츠"

# Standard-account mapping: (statement, account id, standard account).
ACCOUNT_MAP = (
    ("BS", "ifrs-full_Assets", "total_assets"),
    ("BS", "ifrs-full_Liabilities", "total_liabilities"),
    ("BS", "ifrs-full_Equity", "total_equity"),
    ("BS", "ifrs-full_CurrentAssets", "current_assets"),
    ("BS", "ifrs-full_CurrentLiabilities", "current_liabilities"),
    ("BS", "ifrs-full_CashAndCashEquivalents", "cash_and_cash_equivalents"),
    ("BS", "ifrs-full_Inventories", "inventory"),
    ("IS", "ifrs-full_Revenue", "revenue"),
    ("IS", "dart_OperatingIncomeLoss", "operating_income"),
    ("IS", "ifrs-full_ProfitLoss", "net_income"),
    ("IS", "ifrs-full_FinanceCosts", "finance_costs"),
    ("CIS", "ifrs-full_Revenue", "revenue"),
    ("CIS", "dart_OperatingIncomeLoss", "operating_income"),
    ("CIS", "ifrs-full_ProfitLoss", "net_income"),
    ("CIS", "ifrs-full_FinanceCosts", "finance_costs"),
    ("CF", "ifrs-full_CashFlowsFromUsedInOperatingActivities", "cfo"),
)
STD_ACCOUNTS = (
    "total_assets",
    "total_liabilities",
    "total_equity",
    "current_assets",
    "current_liabilities",
    "cash_and_cash_equivalents",
    "inventory",
    "revenue",
    "operating_income",
    "net_income",
    "finance_costs",
    "cfo",
)
CORE_STATEMENTS = ("BS", "IS", "CIS", "CF")
CORE_PREFIXES = ("ifrs-full_", "dart_")
# Statement priority when one account appears on several statements.
STATEMENT_PRIORITY = {"BS": 1, "CF": 1, "CIS": 1, "IS": 2}
INCOME_ACCOUNTS = ("revenue", "operating_income", "net_income", "finance_costs")
FINANCE_COST_NAME_PATTERNS = ("이자", "금융비용", "재무비용")

RATIOS = (
    "liabilities_to_assets",
    "equity_ratio",
    "current_ratio",
    "quick_ratio",
    "cash_ratio",
    "roa",
    "roe",
    "operating_margin",
    "finance_cost_coverage",
    "cfo_to_assets",
    "cfo_to_liabilities",
)
SIGNALS = (
    "weak_liquidity",
    "weak_quick_liquidity",
    "high_leverage",
    "negative_roa",
    "negative_operating_margin",
    "weak_finance_cost_coverage",
    "negative_cfo",
)
FLAGS = (
    "flag_weak_liquidity",
    "flag_high_leverage",
    "flag_weak_profitability",
    "flag_weak_coverage",
    "flag_negative_cashflow",
)
SCORECARD_RATIOS = (
    "current_ratio",
    "liabilities_to_assets",
    "roa",
    "operating_margin",
    "finance_cost_coverage",
    "cfo_to_assets",
)
EXTREME_RATIOS = (
    "current_ratio",
    "quick_ratio",
    "roe",
    "operating_margin",
    "finance_cost_coverage",
    "cfo_to_liabilities",
)
IDENTITY = ("stock_code", "corp_name_master", "industry_krx")


# ---- universe and firm master ----------------------------------------------


def large_cap_universe(listings: DataFrame, k: int = 100) -> DataFrame:
    """Top ``k`` common-stock firms by market cap at the table-wide latest
    snapshot, excluding REIT names and financial or property industries
    (rows with a null name or industry are kept).  Ties break by ticker."""
    latest = listings.agg(F.max("as_of_date").alias("_d"))
    snap = listings.join(F.broadcast(latest), F.col("as_of_date") == F.col("_d")).select(
        pad_code(F.col("ticker")).alias("ticker"), "name", "industry", "market_cap"
    )
    one = Window.partitionBy("ticker").orderBy(
        F.desc_nulls_last("market_cap"), F.asc_nulls_last("name"), F.asc_nulls_last("industry")
    )
    dedup = snap.withColumn("_r", F.row_number().over(one)).where(F.col("_r") == 1).drop("_r")
    keep = (
        F.col("ticker").endswith("0")
        & ~F.coalesce(F.col("name").endswith(REIT_SUFFIX), F.lit(False))
        & ~F.coalesce(F.col("industry").isin(*EXCLUDED_INDUSTRIES), F.lit(False))
    )
    top = dedup.where(keep).orderBy(F.desc_nulls_last("market_cap"), F.asc("ticker")).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("market_cap"), F.asc("ticker")))
    return top.select(rank.cast("int").alias("rank"), "ticker", "name", "industry", "market_cap")


def firm_master(universe: DataFrame, registry: DataFrame) -> DataFrame:
    """Universe left-joined to the listed registry on ticker = stock_code, with
    the number of unmatched universe firms on every row.  Both sides are
    bounded (k firms; registry rows per stock code)."""
    reg = registry.select(F.col("stock_code").alias("ticker"), "corp_code", "corp_name")
    joined = universe.join(reg, "ticker", "left")
    unmatched = F.size(F.collect_set(F.when(F.col("corp_code").isNull(), F.col("ticker"))).over(Window.partitionBy()))
    return joined.select(
        "ticker", "industry", "market_cap", "corp_code", "corp_name", unmatched.cast("bigint").alias("n_unmatched")
    )


def ingest_manifest(master: DataFrame, first_year: int = 2019, last_year: int = 2025,
                    reprt_code: str = "11011", fs_div: str = "CFS") -> DataFrame:
    """Filing requests to land: each matched firm x business year."""
    firms = master.where(F.col("corp_code").isNotNull()).groupBy("corp_code").agg(
        F.min("ticker").alias("stock_code")
    )
    return firms.select(
        "corp_code",
        F.explode(F.sequence(F.lit(first_year), F.lit(last_year))).alias("bsns_year"),
        F.lit(reprt_code).alias("reprt_code"),
        F.lit(fs_div).alias("fs_div"),
        "stock_code",
    )


def universe_firms(master: DataFrame) -> DataFrame:
    """One row per matched corp_code with its identity columns."""
    return (
        master.where(F.col("corp_code").isNotNull())
        .groupBy("corp_code")
        .agg(
            F.min("ticker").alias("stock_code"),
            F.min("corp_name").alias("corp_name_master"),
            F.min("industry").alias("industry_krx"),
        )
    )


def complete_firms(lines: DataFrame, errors: DataFrame, master: DataFrame) -> DataFrame:
    """Filing lines of universe firms with no error in any year, tagged with the
    firm's universe attributes.  A firm-year without payload or with an empty
    list does not disqualify the firm."""
    firms = universe_firms(master)
    failed = errors.select("corp_code").distinct()
    ok = firms.join(failed, "corp_code", "left_anti")
    return lines.join(F.broadcast(ok), "corp_code").select(
        "corp_code", "bsns_year", "line_no", *IDENTITY,
        "sj_div", "account_id", "account_nm", "thstrm_amount", "frmtrm_amount",
    )


# ---- standardisation ---------------------------------------------------------


def core_accounts(lines: DataFrame) -> DataFrame:
    """Standard-taxonomy items of the four core statements."""
    prefix = reduce(lambda a, b: a | b, [F.col("account_id").startswith(p) for p in CORE_PREFIXES])
    return lines.where(F.col("sj_div").isin(*CORE_STATEMENTS) & prefix).select(
        "corp_code", "bsns_year", "line_no", *[c for c in IDENTITY if c in lines.columns],
        "sj_div", "account_id", "account_nm", "thstrm_amount",
    )


def account_coverage(core: DataFrame) -> DataFrame:
    """How widely each (statement, account id, name) appears; null keys group."""
    d = core.select("corp_code", "bsns_year", "sj_div", "account_id", "account_nm").distinct()
    return d.groupBy("sj_div", "account_id", "account_nm").agg(
        F.count_distinct("corp_code", "bsns_year").alias("n_firm_years"),
        F.count_distinct("corp_code").alias("n_firms"),
        F.count_distinct("bsns_year").alias("n_years"),
    )


def account_search(coverage: DataFrame, patterns=FINANCE_COST_NAME_PATTERNS) -> DataFrame:
    """Accounts whose name contains any of the patterns (exact substrings)."""
    cond = reduce(lambda a, b: a | b, [F.col("account_nm").contains(p) for p in patterns])
    return coverage.where(F.coalesce(cond, F.lit(False))).orderBy(
        F.desc("n_firm_years"), F.desc("n_firms"), F.desc("n_years")
    )


def account_mapping(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(list(ACCOUNT_MAP), "sj_div string, account_id string, std_account string")


def map_accounts(core: DataFrame, mapping: DataFrame) -> DataFrame:
    """Inner join to the fixed 16-row mapping (broadcast)."""
    return core.join(F.broadcast(mapping), ["sj_div", "account_id"]).select(
        "corp_code", "bsns_year", "line_no", "sj_div", "account_id", "std_account",
        F.col("thstrm_amount").alias("amount"),
    )


def _priority() -> F.Column:
    expr = None
    for stmt, p in STATEMENT_PRIORITY.items():
        expr = F.when(F.col("sj_div") == stmt, p) if expr is None else expr.when(F.col("sj_div") == stmt, p)
    return expr.otherwise(99)


def priority_dedupe(mapped: DataFrame) -> DataFrame:
    """One row per (firm, year, standard account): BS/CF/CIS beat IS, then the
    smallest line_no; the winner is kept even when its amount is null."""
    winner = mapped.groupBy("corp_code", "bsns_year", "std_account").agg(
        F.min(F.struct(_priority().alias("p"), F.col("line_no"), F.col("sj_div"), F.col("amount"))).alias("w")
    )
    return winner.select(
        "corp_code", "bsns_year", "std_account",
        F.col("w.sj_div").alias("sj_div"), F.col("w.line_no").alias("line_no"), F.col("w.amount").alias("amount"),
    )


def firm_year_panel(deduped: DataFrame, firms: DataFrame) -> DataFrame:
    """Wide firm-year panel, one column per standard account."""
    wide = deduped.groupBy("corp_code", "bsns_year").pivot("std_account", list(STD_ACCOUNTS)).agg(F.first("amount"))
    return wide.join(F.broadcast(firms), "corp_code", "left").select(
        "corp_code", "bsns_year", *IDENTITY, *[F.col(a).cast("decimal(38,4)").alias(a) for a in STD_ACCOUNTS]
    )


def ratio_columns() -> dict[str, F.Column]:
    c = {a: F.col(a).cast("double") for a in STD_ACCOUNTS}
    return {
        "liabilities_to_assets": safe_div(c["total_liabilities"], c["total_assets"]),
        "equity_ratio": safe_div(c["total_equity"], c["total_assets"]),
        "current_ratio": safe_div(c["current_assets"], c["current_liabilities"]),
        "quick_ratio": safe_div(c["current_assets"] - c["inventory"], c["current_liabilities"]),
        "cash_ratio": safe_div(c["cash_and_cash_equivalents"], c["current_liabilities"]),
        "roa": safe_div(c["net_income"], c["total_assets"]),
        "roe": safe_div(c["net_income"], c["total_equity"]),
        "operating_margin": safe_div(c["operating_income"], c["revenue"]),
        "finance_cost_coverage": F.when(
            c["finance_costs"] > 0, safe_div(c["operating_income"], c["finance_costs"])
        ),
        "cfo_to_assets": safe_div(c["cfo"], c["total_assets"]),
        "cfo_to_liabilities": safe_div(c["cfo"], c["total_liabilities"]),
    }


def credit_features(panel: DataFrame) -> DataFrame:
    """Panel + the eleven ratios + the exact balance-sheet gap."""
    gap = (F.col("total_assets") - (F.col("total_liabilities") + F.col("total_equity"))).cast("decimal(38,4)")
    return panel.withColumns(ratio_columns()).withColumn("bs_check", gap)


# ---- scorecard -------------------------------------------------------------


def _strict(test: F.Column) -> F.Column:
    return F.coalesce(test, F.lit(False))


def weak_signals(features: DataFrame) -> DataFrame:
    """Seven strict weak-signal tests; a missing ratio is never a signal."""
    r = F.col
    return features.select(
        "corp_code", "bsns_year",
        _strict(r("current_ratio") < 1).alias("weak_liquidity"),
        _strict(r("quick_ratio") < 0.5).alias("weak_quick_liquidity"),
        _strict(r("liabilities_to_assets") > 0.75).alias("high_leverage"),
        _strict(r("roa") < 0).alias("negative_roa"),
        _strict(r("operating_margin") < 0).alias("negative_operating_margin"),
        _strict(r("finance_cost_coverage") < 1).alias("weak_finance_cost_coverage"),
        _strict(r("cfo") < 0).alias("negative_cfo"),
    )


RISK_BUCKETS = ("Low", "Watch", "Moderate", "High")


def risk_bucket(count: F.Column) -> F.Column:
    return F.when(count == 0, "Low").when(count == 1, "Watch").when(count == 2, "Moderate").otherwise("High")


def risk_scorecard(features: DataFrame, signals: DataFrame) -> DataFrame:
    """Five distress dimensions, their count and the risk bucket per firm-year."""
    s = F.col
    flags = {
        "flag_weak_liquidity": s("weak_liquidity") | s("weak_quick_liquidity"),
        "flag_high_leverage": s("high_leverage"),
        "flag_weak_profitability": s("negative_roa") | s("negative_operating_margin"),
        "flag_weak_coverage": s("weak_finance_cost_coverage"),
        "flag_negative_cashflow": s("negative_cfo"),
    }
    count = reduce(lambda a, b: a + b, [f.cast("int") for f in flags.values()])
    base = features.select("corp_code", "bsns_year", *IDENTITY, *SCORECARD_RATIOS)
    return (
        signals.join(base, ["corp_code", "bsns_year"])
        .withColumns(flags)
        .withColumn("distress_flag_count", count.cast("int"))
        .withColumn("risk_bucket", risk_bucket(F.col("distress_flag_count")))
        .select("corp_code", "bsns_year", *IDENTITY, *FLAGS, "distress_flag_count", "risk_bucket", *SCORECARD_RATIOS)
    )


def weak_signal_rates(signals: DataFrame) -> DataFrame:
    long = signals.unpivot(["corp_code", "bsns_year"], list(SIGNALS), "signal", "flag")
    return (
        long.groupBy("bsns_year", "signal")
        .agg(F.count("*").alias("n_firm_years"), F.avg(F.col("flag").cast("double")).alias("rate"))
        .withColumn("pct", round_half_even(F.col("rate") * 100, 4))
    )


def bucket_distribution(scorecard: DataFrame) -> DataFrame:
    counts = scorecard.groupBy("bsns_year", "risk_bucket").agg(F.count("*").alias("count"))
    year_total = F.sum("count").over(Window.partitionBy("bsns_year"))
    return counts.withColumn("pct", round_half_even(F.col("count") / year_total * 100, 2))


def risk_bucket_transitions(scorecard: DataFrame) -> DataFrame:
    """Moves from each risk bucket to each other one within a year, and their
    share of all moves from that bucket (null if there are none).  A year that a
    firm lacks is never bridged."""
    by_firm = Window.partitionBy("corp_code").orderBy("bsns_year")
    moves = (
        scorecard.select(F.col("risk_bucket").alias("from_bucket"), F.lead("risk_bucket").over(by_firm).alias("to_bucket"),
                         (F.lead("bsns_year").over(by_firm) - F.col("bsns_year")).alias("years"))
        .where("years = 1").groupBy("from_bucket", "to_bucket").agg(F.count("*").alias("n_moves"))
    )
    pairs = [(a, b) for a in RISK_BUCKETS for b in RISK_BUCKETS]
    grid = scorecard.sparkSession.createDataFrame(pairs, "from_bucket string, to_bucket string")
    n_moves, started = F.coalesce("n_moves", F.lit(0)), F.sum("n_moves").over(Window.partitionBy("from_bucket"))
    return grid.join(moves, ["from_bucket", "to_bucket"], "left").select(
        "from_bucket", "to_bucket", n_moves.alias("n_moves"), F.when(started > 0, n_moves / started).alias("share"))


def firm_risk_summary(scorecard: DataFrame) -> DataFrame:
    b = F.col("risk_bucket")
    return scorecard.groupBy("corp_code").agg(
        F.min("stock_code").alias("stock_code"),
        F.min("corp_name_master").alias("corp_name_master"),
        F.min("industry_krx").alias("industry_krx"),
        F.avg("distress_flag_count").alias("avg_distress_flag_count"),
        F.max("distress_flag_count").cast("int").alias("max_distress_flag_count"),
        F.count_if(b == "High").alias("high_risk_years"),
        F.count_if(b.isin("Moderate", "High")).alias("moderate_or_high_years"),
        F.count_if(b.isin("Watch", "Moderate", "High")).alias("watch_or_above_years"),
    )


def vulnerable_firms(summary: DataFrame, k: int = 10) -> DataFrame:
    order = [F.desc("high_risk_years"), F.desc("moderate_or_high_years"), F.desc("avg_distress_flag_count"), F.asc("corp_code")]
    top = summary.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
        "corp_code", "corp_name_master", "high_risk_years", "moderate_or_high_years", "avg_distress_flag_count",
    )


def watchlist_history(scorecard: DataFrame, vulnerable: DataFrame) -> DataFrame:
    """Scorecard rows of the vulnerable firms, matched by corp_code (k rows, broadcast)."""
    return scorecard.join(F.broadcast(vulnerable.select("corp_code")), "corp_code", "left_semi").drop("stock_code")


# ---- audits and statistics -------------------------------------------------


def reconcile_statements(mapped: DataFrame) -> DataFrame:
    """First non-null IS and CIS amounts per firm-year and income account."""
    inc = mapped.where(F.col("std_account").isin(*INCOME_ACCOUNTS) & F.col("sj_div").isin("IS", "CIS"))

    def first_amount(stmt: str) -> F.Column:
        cond = (F.col("sj_div") == stmt) & F.col("amount").isNotNull()
        return F.min(F.when(cond, F.struct("line_no", "amount")))["amount"]

    return (
        inc.groupBy("corp_code", "bsns_year", "std_account")
        .agg(first_amount("IS").alias("is_amount"), first_amount("CIS").alias("cis_amount"))
        .withColumn("diff", (F.col("cis_amount") - F.col("is_amount")).cast("decimal(38,4)"))
    )


def balance_audit(features: DataFrame) -> DataFrame:
    return features.agg(
        F.count("*").alias("n_rows"),
        F.count("bs_check").alias("n_checked"),
        F.count_if(F.col("bs_check") != 0).alias("n_mismatch"),
        F.max(F.abs("bs_check")).cast("decimal(38,4)").alias("max_abs_gap"),
        F.count_if(F.col("total_equity") <= 0).alias("n_nonpositive_equity"),
        F.count_if(F.col("finance_costs") <= 0).alias("n_nonpositive_finance_costs"),
    )


def missing_profile(df: DataFrame) -> DataFrame:
    """Null (and NaN) and infinite counts per column, in one pass."""
    aggs = [F.count("*").alias("__n")]
    dtypes = dict(df.dtypes)
    for name, dtype in df.dtypes:
        c = F.col(f"`{name}`")
        is_float = dtype in ("double", "float")
        null = c.isNull() | F.isnan(c) if is_float else c.isNull()
        aggs.append(F.count_if(null).alias(f"n_null::{name}"))
        aggs.append((F.count_if(F.abs(c) == F.lit(float("inf"))) if is_float else F.lit(0)).alias(f"n_inf::{name}"))
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"`n_null::{name}`").alias("n_null"),
            F.col(f"`n_inf::{name}`").cast("bigint").alias("n_inf"),
        )
        for name in dtypes
    ]
    long = wide.select("__n", F.explode(F.array(*rows)).alias("s"))
    return long.select(
        "s.column_name",
        F.col("__n").alias("n_rows"),
        F.col("s.n_null").cast("bigint").alias("n_null"),
        F.when(F.col("__n") > 0, F.col("s.n_null") / F.col("__n")).alias("missing_pct"),
        "s.n_inf",
    )


REQUIRED_PANEL_COLUMNS = ("corp_code", "bsns_year", *IDENTITY, *STD_ACCOUNTS, *RATIOS)


def panel_audit(features: DataFrame) -> DataFrame:
    missing = sorted(set(REQUIRED_PANEL_COLUMNS) - set(features.columns))
    agg = features.agg(
        F.count_distinct("corp_code").alias("n_firms"),
        F.sort_array(F.collect_set(F.col("bsns_year").cast("int"))).alias("years"),
        F.count("*").alias("actual_rows"),
    )
    expected = F.col("n_firms") * F.size("years")
    return agg.select(
        "n_firms",
        "years",
        expected.cast("bigint").alias("expected_rows"),
        "actual_rows",
        (expected - F.col("actual_rows")).cast("bigint").alias("n_gaps"),
        F.array(*[F.lit(m) for m in missing]).cast("array<string>").alias("missing_columns"),
    )


def ratio_long(features: DataFrame, ratios=RATIOS) -> DataFrame:
    return features.unpivot(
        ["corp_code", "bsns_year", "corp_name_master", "industry_krx"], list(ratios), "ratio", "value"
    )


PERCENTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def ratio_summary(features: DataFrame) -> DataFrame:
    long = ratio_long(features)
    pct = F.percentile("value", F.array(*[F.lit(p) for p in PERCENTILES]))
    agg = long.groupBy("ratio").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        pct.alias("_p"),
    )
    names = ["p01", "p05", "p25", "p50", "p75", "p95", "p99"]
    return agg.select(
        "ratio",
        "count",
        *[round_half_even(F.col(c), 4).alias(c) for c in ("mean", "std", "min", "max")],
        *[round_half_even(F.col("_p")[i], 4).alias(n) for i, n in enumerate(names)],
    )


def yearly_medians(features: DataFrame) -> DataFrame:
    return (
        ratio_long(features)
        .groupBy("bsns_year", "ratio")
        .agg(F.count("value").alias("n_values"), F.median("value").alias("median"))
    )


def ratio_extremes(features: DataFrame, k: int = 5) -> DataFrame:
    long = ratio_long(features, EXTREME_RATIOS).where(F.col("value").isNotNull())
    low = Window.partitionBy("ratio").orderBy(F.asc("value"), "corp_code", "bsns_year")
    high = Window.partitionBy("ratio").orderBy(F.desc("value"), "corp_code", "bsns_year")
    cols = ["ratio", "tail", "rank", "corp_code", "bsns_year", "corp_name_master", "industry_krx", "value"]
    lo = long.withColumn("rank", F.row_number().over(low)).where(F.col("rank") <= k).withColumn("tail", F.lit("lowest"))
    hi = long.withColumn("rank", F.row_number().over(high)).where(F.col("rank") <= k).withColumn("tail", F.lit("highest"))
    return lo.select(*cols).unionByName(hi.select(*cols)).withColumn("rank", F.col("rank").cast("int"))


def extreme_counts(extremes: DataFrame) -> DataFrame:
    return extremes.groupBy("corp_code").agg(
        F.min("corp_name_master").alias("corp_name_master"),
        F.min("industry_krx").alias("industry_krx"),
        F.count("*").alias("n_extreme"),
        F.count_if(F.col("tail") == "lowest").alias("n_lowest"),
    )


PEER_RATIOS = ("current_ratio", "liabilities_to_assets", "roa", "operating_margin", "finance_cost_coverage", "cfo_to_assets")
LOWER_IS_BETTER = ("liabilities_to_assets",)


def industry_peer_ratios(features: DataFrame, ratios=PEER_RATIOS) -> DataFrame:
    """Each firm-year's ratios beside the median of its industry in that year
    (the firm included), and whether the firm is the weaker one.  Firms without
    an industry have no peers and are never weaker."""
    rows = ratio_long(features, ratios).where(F.col("value").isNotNull())
    peers = Window.partitionBy("industry_krx", "bsns_year", "ratio")
    known = F.col("industry_krx").isNotNull()
    rows = rows.withColumns({"n_peers": F.when(known, F.count("value").over(peers)).otherwise(0),
                             "peer_median": F.when(known, F.median("value").over(peers))})
    worse = F.when(F.col("ratio").isin(*LOWER_IS_BETTER), F.col("value") > F.col("peer_median")).otherwise(
        F.col("value") < F.col("peer_median"))
    return rows.select("corp_code", "bsns_year", "ratio", "industry_krx", "value", "n_peers", "peer_median",
                       F.coalesce(worse, F.lit(False)).alias("weaker"))
