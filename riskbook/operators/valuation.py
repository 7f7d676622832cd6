"""Statement facts and valuation factors.

Cells parsed from financial-summary pages become long facts keyed by
(account, period_end, ticker, frequency); quarterly facts give trailing
twelve-month (TTM) values, which divide market cap into PER, PBR, PCR and PSR.
Windows are partitioned by page or by (ticker, account): both are bounded by
what one company reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskbook.functions.numeric import parse_number_text, round_half_even, safe_div
from riskbook.functions.text import strip_ws

ANNUAL_TABLES = (0, 2, 4)
YOY_MARK = "전년동기"
EXPAND_CAPTION = "계산에 참여한 계정 펼치기"
STATEMENT_KEY = ["account", "period_end", "ticker", "frequency"]

# Valuation accounts and the factor each one gives:
# net income -> PER, equity -> PBR, operating cash flow -> PCR, revenue -> PSR.
FACTOR_OF_ACCOUNT = {
    "당기순이익": "PER",
    "자본": "PBR",
    "영업활동으로인한현금흐름": "PCR",
    "매출액": "PSR",
}
EQUITY_ACCOUNT = "자본"
MARKET_CAP_UNIT = 100_000_000.0


def fiscal_periods(cells: DataFrame) -> DataFrame:
    """Drop year-on-year columns; annual tables keep fiscal year-end periods only."""
    annual = F.col("table_no").isin(*ANNUAL_TABLES)
    month = F.lpad(F.col("fiscal_month").cast("string"), 2, "0")
    year_end = F.substring(F.col("header"), -2, 2) == month
    keep = ~F.coalesce(F.col("header").contains(YOY_MARK), F.lit(False)) & (~annual | F.coalesce(year_end, F.lit(False)))
    return cells.where(keep)


def statement_facts(periods: DataFrame) -> DataFrame:
    """Facts of each page (payload_id kept), in the page's own terms.

    Per (page, frequency): rows whose values are all null are dropped; the first
    row per raw account label (table_no, row_no) is kept; null values are
    dropped; labels lose the expand caption and end white space; when two kept
    rows now share a label the later position wins for each period.
    """
    df = periods.select(
        "payload_id", "ticker", "table_no", "row_no", "account", "header",
        F.when(F.col("table_no").isin(*ANNUAL_TABLES), "y").otherwise("q").alias("frequency"),
        parse_number_text(F.col("text")).alias("value"),
    )
    row = Window.partitionBy("payload_id", "table_no", "row_no")
    df = df.withColumn("_any", F.max(F.col("value").isNotNull().cast("int")).over(row)).where(F.col("_any") == 1)
    label = Window.partitionBy("payload_id", "frequency", "account")
    first = F.min(F.struct("table_no", "row_no")).over(label)
    df = (
        df.withColumn("_first", first)
        .where((F.struct("table_no", "row_no") == F.col("_first")) & F.col("value").isNotNull())
    )
    df = df.select(
        "payload_id", "ticker", "frequency", "table_no", "row_no", "value",
        strip_ws(F.regexp_replace("account", EXPAND_CAPTION, "")).alias("account"),
        F.last_day(F.try_to_date(F.col("header"), "yyyy/MM")).alias("period_end"),
    ).where(F.col("period_end").isNotNull())
    return df.groupBy("payload_id", *STATEMENT_KEY).agg(
        F.max_by("value", F.struct("table_no", "row_no")).alias("value")
    )


def latest_per_key(facts: DataFrame, pages: DataFrame) -> DataFrame:
    """Across pages, the fact of the latest fetch (fetched_at, then payload_id) per key."""
    stamped = facts.join(pages.select("payload_id", "fetched_at"), "payload_id")
    best = stamped.groupBy(*STATEMENT_KEY).agg(F.max_by("value", F.struct("fetched_at", "payload_id")).alias("value"))
    return best.select(*STATEMENT_KEY, "value")


def valuation_inputs(statements: DataFrame, ticker: str | None = None) -> DataFrame:
    out = statements.where((F.col("frequency") == "q") & F.col("account").isin(*FACTOR_OF_ACCOUNT))
    return out.where(F.col("ticker") == ticker) if ticker is not None else out


def ttm_statements(inputs: DataFrame) -> DataFrame:
    """Sum of the row and the three before it per (ticker, account); null unless
    all four exist with values; equity is averaged (sum / 4)."""
    w = Window.partitionBy("ticker", "account").orderBy("period_end").rowsBetween(-3, 0)
    total = F.sum("value").over(w)
    full = F.count("value").over(w) == 4
    ttm = F.when(full, F.when(F.col("account") == EQUITY_ACCOUNT, total / 4.0).otherwise(total))
    return inputs.select("ticker", "account", "period_end", "value", ttm.alias("ttm"))


def latest_ttm(ttm: DataFrame) -> DataFrame:
    best = ttm.groupBy("ticker", "account").agg(F.max_by(F.struct("period_end", "ttm"), "period_end").alias("b"))
    return best.select("ticker", "account", F.col("b.period_end").alias("period_end"), F.col("b.ttm").alias("ttm"))


def value_factors(latest: DataFrame, snapshot: DataFrame) -> DataFrame:
    """(market cap / 1e8) / TTM to four decimals; null for a null or zero TTM."""
    factor = F.create_map(*[x for kv in FACTOR_OF_ACCOUNT.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    joined = latest.join(snapshot.select("ticker", "as_of_date", "market_cap"), "ticker")
    value = round_half_even(safe_div(F.col("market_cap") / F.lit(MARKET_CAP_UNIT), F.col("ttm")), 4)
    return joined.select(
        "ticker", "as_of_date", F.try_element_at(factor, F.col("account")).alias("factor"), value.alias("value")
    )


def sector_value_ranks(factors: DataFrame, sectors: DataFrame) -> DataFrame:
    """Rank of each stock by each factor within its sector, cheapest first.

    Cheap is a low multiple or a high dividend yield (DY).  Null, zero and
    negative values take no part.  Equal values share a rank and the next value
    skips the shared places; the median of an even number is the mean of the
    middle two.
    """
    rows = factors.where(F.col("value") > 0).join(sectors.select("ticker", "as_of_date", "sector_code"),
                                                  ["ticker", "as_of_date"])
    group = Window.partitionBy("sector_code", "factor")
    dearness = F.when(F.col("factor") == "DY", -F.col("value")).otherwise(F.col("value"))
    return rows.select("ticker", "as_of_date", "factor", "sector_code", "value",
                       F.rank().over(group.orderBy(dearness)).alias("rank"),
                       F.count("value").over(group).alias("n_stocks"), F.median("value").over(group).alias("sector_median"))
