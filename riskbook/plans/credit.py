"""Credit queries and whole jobs: filing collection, feature panel, scorecard.

Chain: listings -> universe -> firm master (registry) -> latest filing
payload per firm-year -> lines / errors -> complete firms -> core accounts ->
standard accounts -> priority dedupe -> wide panel -> ratios -> signals ->
scorecard -> summaries.  Each query takes ``(spark, base_dir)``.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskbook.operators import credit as cr
from riskbook.session import cut_lineage, read_table, run_dir
from riskbook.sources import filings as fl
from riskbook.sources import delimited as dl
from riskbook.sources.upsert import write_version


@dataclass
class FilingInputs:
    universe: DataFrame
    registry: DataFrame
    master: DataFrame
    lines: DataFrame
    errors: DataFrame


def filing_inputs(spark: SparkSession, base_dir: str, k: int = 100) -> FilingInputs:
    """Universe, firm master and the parsed filings of universe firms only.

    Payloads are filtered to the universe's firm codes (at most k x registry
    matches, broadcast) before any body is parsed.
    """
    listings = read_table(spark, base_dir, "listings")
    registry = fl.company_registry(read_table(spark, base_dir, "corp_registry"))
    universe = cr.large_cap_universe(listings, k)
    master = cr.firm_master(universe, registry)
    codes = master.where(F.col("corp_code").isNotNull()).select("corp_code").distinct()
    payloads = read_table(spark, base_dir, "filing_payloads").join(F.broadcast(codes), "corp_code", "left_semi")
    # Lines, errors and the firm identities all come from the parsed documents:
    # parse the universe's latest payloads once and keep the result.
    parsed = cut_lineage(fl.parsed_filings(payloads).drop("body"))
    return FilingInputs(universe, registry, master, fl.filing_lines(parsed), fl.filing_errors(parsed))


def complete_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = filing_inputs(spark, base_dir)
    return cr.complete_firms(inp.lines, inp.errors, inp.master)


def _mapped(spark: SparkSession, base_dir: str) -> DataFrame:
    core = cr.core_accounts(complete_lines(spark, base_dir))
    return cr.map_accounts(core, cr.account_mapping(spark))


def features_of(spark: SparkSession, base_dir: str) -> DataFrame:
    """The firm-year feature panel (identity, 12 accounts, 11 ratios, bs_check),
    materialised once: it is small (k firms x years) and feeds many reports."""
    inp = filing_inputs(spark, base_dir)
    complete = cr.complete_firms(inp.lines, inp.errors, inp.master)
    mapped = cr.map_accounts(cr.core_accounts(complete), cr.account_mapping(spark))
    firms = complete.groupBy("corp_code").agg(*[F.min(c).alias(c) for c in cr.IDENTITY])
    panel = cr.firm_year_panel(cr.priority_dedupe(mapped), firms)
    return cut_lineage(cr.credit_features(panel))


def scorecard_of(features: DataFrame) -> DataFrame:
    return cr.risk_scorecard(features, cr.weak_signals(features))


# ---- queries -----------------------------------------------------------------


def large_cap_universe(spark: SparkSession, base_dir: str) -> DataFrame:
    return cr.large_cap_universe(read_table(spark, base_dir, "listings"))


def company_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    return fl.company_registry(read_table(spark, base_dir, "corp_registry"))


def registry_archive_load(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Listed firms by their latest entry in the filing system's zipped registry
    archives, written as the next version of ``registry``.

    Archives are unpacked once into ``entries``; unreadable ones go to the
    quarantine with their reason and the others load.  A firm that is no longer
    listed leaves the table.
    """
    out, run = out_dir or run_dir(spark, "registry_archive_load"), f"run={uuid.uuid4().hex[:12]}"
    archives = read_table(spark, base_dir, "company_registry_zip")
    content = F.expr("try_to_binary(body, 'base64')").alias("content")
    fl.unpack_archives(archives.select("archive_id", content)).write.parquet(f"{out}/entries/{run}")
    entries = spark.read.parquet(f"{out}/entries/{run}")
    entries.where("reason is not null").select("archive_id", "reason").write.parquet(f"{out}/quarantine/{run}")
    latest = fl.latest_entries(entries.where("reason is null").join(archives.select("archive_id", "fetched_at"), "archive_id"))
    return write_version(spark, f"{out}/registry", fl.company_registry(latest))


def firm_master(spark: SparkSession, base_dir: str) -> DataFrame:
    listings = read_table(spark, base_dir, "listings")
    registry = fl.company_registry(read_table(spark, base_dir, "corp_registry"))
    return cr.firm_master(cr.large_cap_universe(listings), registry)


def ingest_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    return cr.ingest_manifest(firm_master(spark, base_dir))


def filing_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return fl.filing_lines(fl.parsed_filings(read_table(spark, base_dir, "filing_payloads")))


def filing_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    return fl.filing_errors(fl.parsed_filings(read_table(spark, base_dir, "filing_payloads")))


def complete_firms(spark: SparkSession, base_dir: str) -> DataFrame:
    return complete_lines(spark, base_dir)


def core_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return cr.core_accounts(complete_lines(spark, base_dir)).select(
        "corp_code", "bsns_year", "line_no", "sj_div", "account_id", "account_nm", "thstrm_amount"
    )


def account_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return cr.account_coverage(cr.core_accounts(complete_lines(spark, base_dir)))


def account_search(spark: SparkSession, base_dir: str) -> DataFrame:
    return cr.account_search(account_coverage(spark, base_dir))


def map_accounts(spark: SparkSession, base_dir: str) -> DataFrame:
    return _mapped(spark, base_dir)


def priority_dedupe(spark: SparkSession, base_dir: str) -> DataFrame:
    return cr.priority_dedupe(_mapped(spark, base_dir))


def reconcile_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    return cr.reconcile_statements(_mapped(spark, base_dir))


def firm_year_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    return features_of(spark, base_dir).select("corp_code", "bsns_year", *cr.IDENTITY, *cr.STD_ACCOUNTS)


def credit_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    return features_of(spark, base_dir).select("corp_code", "bsns_year", *cr.RATIOS)


def balance_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return cr.balance_audit(features_of(spark, base_dir))


def missing_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return cr.missing_profile(features_of(spark, base_dir))


def panel_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return cr.panel_audit(features_of(spark, base_dir))


def weak_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    return cr.weak_signals(features_of(spark, base_dir))


def risk_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    return scorecard_of(features_of(spark, base_dir))


def weak_signal_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return cr.weak_signal_rates(cr.weak_signals(features_of(spark, base_dir)))


def bucket_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    return cr.bucket_distribution(risk_scorecard(spark, base_dir))


def risk_bucket_transitions(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often do firms move between risk buckets from one year to the next?"""
    return cr.risk_bucket_transitions(risk_scorecard(spark, base_dir))


def firm_risk_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return cr.firm_risk_summary(risk_scorecard(spark, base_dir))


def vulnerable_firms(spark: SparkSession, base_dir: str) -> DataFrame:
    return cr.vulnerable_firms(firm_risk_summary(spark, base_dir))


def watchlist_history(spark: SparkSession, base_dir: str) -> DataFrame:
    sc = risk_scorecard(spark, base_dir)
    return cr.watchlist_history(sc, cr.vulnerable_firms(cr.firm_risk_summary(sc)))


def ratio_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return cr.ratio_summary(features_of(spark, base_dir))


def yearly_medians(spark: SparkSession, base_dir: str) -> DataFrame:
    return cr.yearly_medians(features_of(spark, base_dir))


def industry_peer_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which firms are weaker than their industry in the same year?"""
    return cr.industry_peer_ratios(features_of(spark, base_dir))


def ratio_extremes(spark: SparkSession, base_dir: str) -> DataFrame:
    return cr.ratio_extremes(features_of(spark, base_dir))


def extreme_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return cr.extreme_counts(cr.ratio_extremes(features_of(spark, base_dir)))


# ---- whole jobs ----------------------------------------------------------------


def credit_filing_collect(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole filing collection.  Writes the ingest manifest, the filing errors
    and excluded firms, and the cleaned filing table (UTF-8 CSV with header)
    under ``out_dir`` (a fresh folder in the shared folder by default), and
    returns the cleaned filing rows."""
    out = out_dir or run_dir(spark, "credit_filing_collect")
    inp = filing_inputs(spark, base_dir)
    cr.ingest_manifest(inp.master).write.parquet(f"{out}/ingest_manifest")
    errors = cut_lineage(inp.errors)
    errors.write.parquet(f"{out}/filing_errors")
    firms = cr.universe_firms(inp.master)
    firms.join(errors.select("corp_code").distinct(), "corp_code", "left_semi").write.parquet(f"{out}/excluded_firms")
    complete = cr.complete_firms(inp.lines, errors, inp.master)
    dl.write_delimited(complete, f"{out}/filing_lines_csv")
    return spark.read.parquet(_write(complete, f"{out}/filing_lines"))


def _write(df: DataFrame, path: str) -> str:
    df.write.parquet(path)
    return path


def credit_panel_build(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole feature job: checks the panel key is unique, writes the feature
    table as UTF-8 CSV with a header, and returns the panel."""
    out = out_dir or run_dir(spark, "credit_panel_build")
    features = cut_lineage(features_of(spark, base_dir))
    dupes = features.groupBy("corp_code", "bsns_year").count().where(F.col("count") > 1).limit(1).count()
    if dupes:
        raise ValueError("feature panel has a repeated (corp_code, bsns_year)")
    dl.write_delimited(features, f"{out}/credit_features_csv")
    return features


def write_delimited(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export the credit feature panel as UTF-8 CSV with a header and no index
    column, and return the rows read back from the written files with the
    panel's schema, so the export can be compared with the panel itself."""
    out = out_dir or run_dir(spark, "write_delimited")
    features = cut_lineage(features_of(spark, base_dir))
    path = dl.write_delimited(features, f"{out}/credit_features_csv")
    return dl.read_delimited(spark, path, features.schema)


def credit_scorecard_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Whole scoring job: writes yearly weak-signal rates, the bucket
    distribution, the firm risk summary and the watchlist; returns the
    scorecard's key columns."""
    out = out_dir or run_dir(spark, "credit_scorecard_report")
    features = features_of(spark, base_dir)
    signals = cr.weak_signals(features)
    card = cut_lineage(cr.risk_scorecard(features, signals))
    cr.weak_signal_rates(signals).write.parquet(f"{out}/weak_signal_rates")
    cr.bucket_distribution(card).write.parquet(f"{out}/bucket_distribution")
    summary = cr.firm_risk_summary(card)
    summary.write.parquet(f"{out}/firm_risk_summary")
    vulnerable = cr.vulnerable_firms(summary)
    vulnerable.write.parquet(f"{out}/vulnerable_firms")
    cr.watchlist_history(card, vulnerable).write.parquet(f"{out}/watchlist_history")
    return card.select("corp_code", "bsns_year", "distress_flag_count", "risk_bucket")
