"""Equity data jobs: security master, sectors, daily bars, statements and
valuation factors, each loaded into a keyed table by upsert.

Query functions take ``(spark, base_dir)``; load jobs also write their table
and quarantine output under a fresh folder of the shared folder (or
``out_dir``) and return the loaded table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.operators import requests as rq
from riskbook.operators import securities as sec
from riskbook.operators import valuation as val
from riskbook.session import cut_lineage, read_table, run_dir
from riskbook.sources import exports as ex
from riskbook.sources import pages as pg
from riskbook.sources.filings import filing_failures, latest_payloads
from riskbook.sources.upsert import by_month, read_current, upsert


def _quarantine_path(out: str) -> str:
    """A new quarantine folder per run, so a load can be rerun into the same
    tables without touching earlier runs' records (read ``quarantine/*``)."""
    return f"{out}/quarantine/run={uuid.uuid4().hex[:12]}"


def _listing_sources(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "listings"), read_table(spark, base_dir, "indicators")


# ---- security master -----------------------------------------------------------


def clean_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return sec.clean_names(*_listing_sources(spark, base_dir))


def universe_mismatch(spark: SparkSession, base_dir: str) -> DataFrame:
    return sec.universe_mismatch(*_listing_sources(spark, base_dir))


def classify_security(spark: SparkSession, base_dir: str) -> DataFrame:
    return sec.classify_security(*_listing_sources(spark, base_dir))


def merge_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    return sec.merge_listings(*_listing_sources(spark, base_dir))


def parse_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    return sec.parse_numbers(read_table(spark, base_dir, "indicators"))


def promote_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    return sec.promote_numeric(read_table(spark, base_dir, "indicators"))


def stack_sources(spark: SparkSession, base_dir: str) -> DataFrame:
    return sec.stack_sources(*_listing_sources(spark, base_dir))


def master_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return sec.security_master(*_listing_sources(spark, base_dir))


def security_master_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Upsert the classified master into ``securities`` keyed by (ticker, as_of_date)."""
    out = out_dir or run_dir(spark, "security_master_load")
    return upsert(spark, f"{out}/securities", master_of(spark, base_dir), sec.KEY, partition=by_month("as_of_date"))


def snapshot_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """The business date of each landed CSV export, which carries none itself:
    the one that the market page printed when it was fetched."""
    exports = read_table(spark, base_dir, "delimited_exports", ["export_id", "kind", "fetched_at"])
    return pg.stamp_snapshot(exports, pg.printed_business_date(read_table(spark, base_dir, "market_pages")))


def read_delimited(spark: SparkSession, base_dir: str) -> DataFrame:
    """All records of the landed CSV exports, in EUC-KR or UTF-8, as one typed table."""
    return ex.typed_lines(ex.export_lines(read_table(spark, base_dir, "delimited_exports")))


def export_master_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """The security master from the exchange's CSV exports as served, upserted
    into ``securities`` keyed by (ticker, as_of_date).

    Exports are decoded once into ``lines``.  Those that cannot be decoded, lack
    a column or have no business date go to the quarantine with their reason.
    """
    out = out_dir or run_dir(spark, "export_master_load")
    lines_path = f"{out}/lines/run={uuid.uuid4().hex[:12]}"
    ex.export_lines(read_table(spark, base_dir, "delimited_exports")).write.parquet(lines_path)
    dated = spark.read.parquet(lines_path).join(snapshot_date(spark, base_dir).select(
        "export_id", F.col("snapshot_date").alias("as_of_date")), "export_id")
    failure = F.coalesce("reason", F.when(F.col("as_of_date").isNull(), "no business date"))
    dated.where(failure.isNotNull()).select("export_id", failure.alias("reason")).distinct().write.parquet(
        _quarantine_path(out))
    rows = ex.typed_lines(dated).where("as_of_date is not null")
    return upsert(spark, f"{out}/securities", sec.security_master(*ex.listing_sources(rows)), sec.KEY,
                  partition=by_month("as_of_date"))


def latest_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    return sec.latest_snapshot(master_of(spark, base_dir))


def dividend_yield(spark: SparkSession, base_dir: str) -> DataFrame:
    return sec.dividend_yield(latest_snapshot(spark, base_dir))


def listing_history_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current-state listing table: snapshots applied in date order on ticker.

    All snapshots go in as one batch ordered by snapshot date, which is the
    same as applying them one after another: the last snapshot holding a
    ticker writes all of its columns.  The merged table is written to a new
    version folder, never over the one being read.
    """
    out = out_dir or run_dir(spark, "listing_history_upsert")
    batches = sec.snapshot_batches(read_table(spark, base_dir, "listings"))
    return upsert(spark, f"{out}/listing_history", batches, ["ticker"], order=["last_seen"])


def duplicate_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    tables = {name: read_table(spark, base_dir, name) for name in sec.DUPLICATE_KEYS}
    return sec.duplicate_keys(tables)


# ---- sectors -----------------------------------------------------------------


def sector_membership_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_dir(spark, "sector_membership_load")
    parsed = pg.parse_sector_payloads(read_table(spark, base_dir, "sector_payloads"))
    pg.sector_failures(parsed).write.parquet(_quarantine_path(out))
    return upsert(spark, f"{out}/sectors", pg.sector_membership(parsed), ["ticker", "as_of_date"],
                  partition=by_month("as_of_date"))


# ---- daily bars ------------------------------------------------------------------


def bars_of(spark: SparkSession, base_dir: str) -> DataFrame:
    return pg.latest_bars(pg.parse_bar_payloads(read_table(spark, base_dir, "bar_payloads")))


def daily_bar_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Quarantine failed payloads, upsert bars into ``bars`` keyed by (date, ticker)."""
    out = out_dir or run_dir(spark, "daily_bar_load")
    payloads = read_table(spark, base_dir, "bar_payloads")
    parsed = pg.parse_bar_payloads(payloads)
    pg.bar_failures(payloads, parsed).write.parquet(_quarantine_path(out))
    table = upsert(spark, f"{out}/bars", pg.latest_bars(parsed), ["date", "ticker"], partition=by_month("date"))
    return table.select("date", "ticker", *pg.BAR_FIELDS)


def update_bars(spark: SparkSession, table_dir: str, bars: DataFrame) -> DataFrame:
    """Bring ``bars`` (one per date and ticker) into the table and return, per
    month, how many were inserted, changed and unchanged.  Only months with
    inserted or changed bars are written."""
    months = [row[0] for row in bars.select(by_month("date")).distinct().collect()]  # a partition each
    stored = read_current(spark, table_dir, months)
    stored = bars.limit(0) if stored is None else stored
    held = stored.select("date", "ticker", F.struct(*pg.BAR_FIELDS).alias("held"))
    state = F.when(F.col("held").isNull(), "inserted").when(F.col("held") != F.struct(*pg.BAR_FIELDS), "changed")
    compared = cut_lineage(bars.join(held, ["date", "ticker"], "left").withColumn("state", F.coalesce(state, F.lit("unchanged"))))
    news = compared.where("state != 'unchanged'").select("date", "ticker", *pg.BAR_FIELDS)
    if not news.isEmpty():
        upsert(spark, table_dir, news, ["date", "ticker"], partition=by_month("date"))
    return compared.groupBy(F.trunc("date", "month").alias("month")).agg(
        *[F.count_if(F.col("state") == s).alias(f"n_{s}") for s in ("inserted", "changed", "unchanged")])


def bar_update_runs(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep ``bars`` under ``out_dir`` up to date by one run per day of fetched
    payloads, and report what each run inserted and changed per month."""
    out = out_dir or run_dir(spark, "bar_update_runs")
    payloads = read_table(spark, base_dir, "bar_payloads")
    run_date = F.to_date(F.to_utc_timestamp("fetched_at", F.current_timezone()))
    parsed = cut_lineage(pg.parse_bar_payloads(payloads).withColumn("run_date", run_date))
    pg.bar_failures(payloads, parsed).write.parquet(_quarantine_path(out))
    reports = []
    for (day,) in parsed.select("run_date").distinct().orderBy("run_date").collect():
        bars = pg.latest_bars(parsed.where(F.col("run_date").eqNullSafe(F.lit(day))))
        reports.append(update_bars(spark, f"{out}/bars", bars).select(F.lit(day).cast("date").alias("run_date"), "*"))
    empty = spark.createDataFrame([], "run_date date, month date, n_inserted long, n_changed long, n_unchanged long")
    return reduce(DataFrame.unionByName, reports, empty)


def bar_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    bars = bars_of(spark, base_dir)
    per = bars.groupBy("ticker").agg(
        F.count("*").alias("n_bars"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )
    # The total is one aggregate row, attached to every ticker by a broadcast
    # join on a constant key.
    n_tickers = per.agg(F.count("*").alias("n_tickers")).withColumn("_one", F.lit(1))
    return (
        per.withColumn("_one", F.lit(1))
        .join(F.broadcast(n_tickers), "_one")
        .select("ticker", "n_bars", "first_date", "last_date", "n_tickers")
    )


def missing_bar_requests(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stretches of trading days to request again, per listed common stock."""
    return rq.missing_bars(cut_lineage(bars_of(spark, base_dir).select("date", "ticker")), latest_snapshot(spark, base_dir))


def price_request_list(spark: SparkSession, base_dir: str, run_date: dt.date | None = None) -> DataFrame:
    """The price history to request for every exchange and vendor ticker."""
    master = cut_lineage(master_of(spark, base_dir))
    ranges = rq.vendor_ranges(read_table(spark, base_dir, "vendor_feeds"))
    return rq.price_requests(sec.latest_snapshot(master), ranges, master, run_date)


# ---- statements and valuation ------------------------------------------------------


def _pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "statement_pages")


def statement_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    return pg.statement_cells(pg.parse_statement_pages(_pages(spark, base_dir)))


def fiscal_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    return val.fiscal_periods(statement_cells(spark, base_dir))


def clean_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts of the latest page of each ticker."""
    latest = latest_payloads(_pages(spark, base_dir), ["ticker"])
    cells = pg.statement_cells(pg.parse_statement_pages(latest))
    return val.statement_facts(val.fiscal_periods(cells)).select(*val.STATEMENT_KEY, "value")


def statements_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts over all pages; per key the latest page's fact wins."""
    pages = _pages(spark, base_dir)
    cells = pg.statement_cells(pg.parse_statement_pages(pages))
    return val.latest_per_key(val.statement_facts(val.fiscal_periods(cells)), pages)


def statement_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    out = out_dir or run_dir(spark, "statement_load")
    pages = _pages(spark, base_dir)
    parsed = pg.parse_statement_pages(pages)
    pg.statement_failures(parsed).write.parquet(_quarantine_path(out))
    facts = val.latest_per_key(val.statement_facts(val.fiscal_periods(pg.statement_cells(parsed))), pages)
    return upsert(spark, f"{out}/statements", facts, val.STATEMENT_KEY)


def valuation_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    return val.valuation_inputs(statements_of(spark, base_dir))


def ttm_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    return val.ttm_statements(valuation_inputs(spark, base_dir))


def latest_ttm(spark: SparkSession, base_dir: str) -> DataFrame:
    return val.latest_ttm(ttm_statements(spark, base_dir))


def value_factors(spark: SparkSession, base_dir: str) -> DataFrame:
    return val.value_factors(latest_ttm(spark, base_dir), latest_snapshot(spark, base_dir))


def factors_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valuation factors and dividend yield of the latest snapshot."""
    snapshot = latest_snapshot(spark, base_dir)
    return val.value_factors(latest_ttm(spark, base_dir), snapshot).unionByName(sec.dividend_yield(snapshot))


def value_factor_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Valuation factors and dividend yield upserted together into ``factors``."""
    out = out_dir or run_dir(spark, "value_factor_load")
    return upsert(spark, f"{out}/factors", factors_of(spark, base_dir), ["ticker", "as_of_date", "factor"],
                  partition=by_month("as_of_date"))


def sector_value_ranks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which stocks are cheap within their own sector?"""
    sectors = pg.sector_membership(pg.parse_sector_payloads(read_table(spark, base_dir, "sector_payloads")))
    return val.sector_value_ranks(factors_of(spark, base_dir), sectors)


# ---- failures across payload tables -------------------------------------------


def payload_failures(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every landed payload that fails to parse or reports an error."""
    sectors = read_table(spark, base_dir, "sector_payloads")
    bars = read_table(spark, base_dir, "bar_payloads")
    pages = _pages(spark, base_dir)

    def superseded(failed: DataFrame, all_rows: DataFrame, keys: list[str]) -> DataFrame:
        latest = all_rows.groupBy(*keys).agg(F.max(F.struct("fetched_at", "payload_id")).alias("_latest"))
        return failed.join(latest, keys).withColumn(
            "superseded", F.col("_latest") != F.struct("fetched_at", "payload_id")
        )

    s = superseded(pg.sector_failures(pg.parse_sector_payloads(sectors)), sectors, ["entity", "period"]).select(
        F.lit("sector_payloads").alias("source_table"), "payload_id", "entity", "superseded", "reason"
    )
    b = superseded(pg.bar_failures(bars, pg.parse_bar_payloads(bars)), bars, ["ticker"]).select(
        F.lit("bar_payloads").alias("source_table"), "payload_id", F.col("ticker").alias("entity"), "superseded", "reason"
    )
    page_fail = pg.statement_failures(pg.parse_statement_pages(pages)).join(
        pages.select("payload_id", "fetched_at"), "payload_id"
    )
    p = superseded(page_fail, pages, ["ticker"]).select(
        F.lit("statement_pages").alias("source_table"), "payload_id", F.col("ticker").alias("entity"), "superseded", "reason"
    )
    f = filing_failures(read_table(spark, base_dir, "filing_payloads"))
    return reduce(DataFrame.unionByName, [s, f, b, p])
