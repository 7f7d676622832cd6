"""Security master: cleaning, merging and classifying the two listing sources.

``listings`` (exchange export: market, industry, close, market cap) and
``indicators`` (per-share figures, partly as text) are snapshots keyed by
(ticker, as_of_date).  A snapshot date can hold a large share of all rows, so
per-date totals are computed as aggregates and joined back, never as windows
over a whole date.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskbook.functions.numeric import NUMBER_PATTERN, parse_number_text, round_half_even, safe_div
from riskbook.functions.text import strip_notes, strip_ws

KEY = ["ticker", "as_of_date"]
TEXT_NUMBERS = ("eps", "forward_eps", "bps")

# Security types, in rule order: SPAC, preferred, REIT, other, common.
SPAC, PREFERRED, REIT, OTHER, COMMON = "스팩", "우선주", "리츠", "기타", "보통주"
SPAC_WORD = "스팩"
SPAC_SERIES = "제[0-9]+호"
REIT_SUFFIX = "리츠"


def clean_names(listings: DataFrame, indicators: DataFrame) -> DataFrame:
    """Names of both sources with surrounding white space removed; indicator
    names also lose parenthesised notes."""
    a = listings.select(F.lit("listings").alias("source"), "ticker", "as_of_date", "name",
                        strip_ws(F.col("name")).alias("clean_name"))
    b = indicators.select(F.lit("indicators").alias("source"), "ticker", "as_of_date", "name",
                          strip_notes(F.col("name")).alias("clean_name"))
    return a.unionByName(b)


def universe_mismatch(listings: DataFrame, indicators: DataFrame) -> DataFrame:
    """Cleaned names present in only one source, per snapshot date."""
    names = (
        clean_names(listings, indicators)
        .where(F.col("clean_name").isNotNull())
        .select("as_of_date", F.col("clean_name").alias("name"), "source")
    )
    per_name = names.groupBy("as_of_date", "name").agg(
        F.min("source").alias("_a"), F.max("source").alias("_b")
    )
    only = per_name.where(F.col("_a") == F.col("_b")).select("as_of_date", "name", F.col("_a").alias("only_in"))
    totals = only.groupBy("as_of_date").agg(F.count("*").alias("n_mismatch"))
    return only.join(totals, "as_of_date")


def security_type(name: Column, ticker: Column, mismatched: Column) -> Column:
    """First matching rule: SPAC, preferred, REIT, other (name in the
    mismatch set of its date), common."""
    spac = F.coalesce(name.contains(SPAC_WORD) | name.rlike(SPAC_SERIES), F.lit(False))
    preferred = F.coalesce(~ticker.endswith("0"), F.lit(False))
    reit = F.coalesce(name.endswith(REIT_SUFFIX), F.lit(False))
    return (
        F.when(spac, SPAC)
        .when(preferred, PREFERRED)
        .when(reit, REIT)
        .when(F.coalesce(mismatched, F.lit(False)), OTHER)
        .otherwise(COMMON)
    )


def _with_mismatch(df: DataFrame, mismatch: DataFrame) -> DataFrame:
    """Left join of the (date, name) mismatch set as a ``_mismatch`` flag."""
    flags = mismatch.select(F.col("as_of_date").alias("_md"), F.col("name").alias("_mn"), F.lit(True).alias("_mismatch"))
    cond = (df["as_of_date"] == flags["_md"]) & (df["name"] == flags["_mn"])
    return df.join(flags, cond, "left").drop("_md", "_mn")


def classify_security(listings: DataFrame, indicators: DataFrame) -> DataFrame:
    keyed = (
        listings.select("ticker", "as_of_date", strip_ws(F.col("name")).alias("name"))
        .groupBy(*KEY)
        .agg(F.min("name").alias("name"))
    )
    out = _with_mismatch(keyed, universe_mismatch(listings, indicators))
    return out.select(*KEY, "name", security_type(F.col("name"), F.col("ticker"), F.col("_mismatch")).alias("security_type"))


def one_per_key(df: DataFrame) -> DataFrame:
    """One row per (ticker, as_of_date): largest market cap, then close, nulls last."""
    order = [F.desc_nulls_last(c) for c in ("market_cap", "close") if c in df.columns]
    order += [F.asc_nulls_last(c) for c in df.columns if c not in KEY and c not in ("market_cap", "close")]
    w = Window.partitionBy(*KEY).orderBy(*order)
    return df.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") == 1).drop("_rk")


def merge_listings(listings: DataFrame, indicators: DataFrame) -> DataFrame:
    """Full outer join on (ticker, as_of_date); name and close prefer listings."""
    a = one_per_key(listings).select(
        *KEY, F.col("name").alias("l_name"), F.col("close").alias("l_close"), "market", "industry", "market_cap",
        F.lit(True).alias("in_listings"),
    )
    b = one_per_key(indicators).select(
        *KEY, F.col("name").alias("i_name"), F.col("close").alias("i_close"), "eps", "forward_eps", "bps", "dps",
        F.lit(True).alias("in_indicators"),
    )
    j = a.join(b, KEY, "full")
    return j.select(
        *KEY,
        F.coalesce("l_name", "i_name").alias("name"),
        F.coalesce("l_close", "i_close").alias("close"),
        "market", "industry", "market_cap", "eps", "forward_eps", "bps", "dps",
        F.coalesce("in_listings", F.lit(False)).alias("in_listings"),
        F.coalesce("in_indicators", F.lit(False)).alias("in_indicators"),
    )


def parse_numbers(indicators: DataFrame) -> DataFrame:
    return indicators.select(*KEY, *[parse_number_text(F.col(c)).alias(c) for c in TEXT_NUMBERS])


def promote_numeric(indicators: DataFrame, columns=("name", *TEXT_NUMBERS)) -> DataFrame:
    """Per text column: whether every non-null value is a plain signed decimal
    (after trimming, no commas).  One aggregate pass over the table."""
    aggs = []
    for c in columns:
        v = F.col(c)
        parses = F.coalesce(strip_ws(v).rlike(NUMBER_PATTERN), F.lit(False))
        aggs += [F.count(v).alias(f"{c}__n"), F.count_if(v.isNotNull() & ~parses).alias(f"{c}__bad")]
    wide = indicators.agg(*aggs)
    rows = [
        F.struct(F.lit(c).alias("column_name"), F.col(f"{c}__n").alias("n_values"), F.col(f"{c}__bad").alias("n_unparsed"))
        for c in columns
    ]
    return wide.select(F.explode(F.array(*rows)).alias("s")).select(
        "s.column_name", "s.n_values", "s.n_unparsed", (F.col("s.n_unparsed") == 0).alias("all_parse")
    )


def security_master(listings: DataFrame, indicators: DataFrame) -> DataFrame:
    """Classified master, one row per (ticker, as_of_date) of either source."""
    a = one_per_key(listings).select(
        *KEY, strip_ws(F.col("name")).alias("l_name"), F.col("close").alias("l_close"), "market", "market_cap"
    )
    b = one_per_key(indicators).select(
        *KEY, strip_notes(F.col("name")).alias("i_name"), F.col("close").alias("i_close"),
        *[parse_number_text(F.col(c)).alias(c) for c in TEXT_NUMBERS], "dps",
    )
    j = a.join(b, KEY, "full").select(
        *KEY,
        F.coalesce("l_name", "i_name").alias("name"),
        "market",
        F.coalesce("l_close", "i_close").alias("close"),
        "market_cap", *TEXT_NUMBERS, F.col("dps").cast("double").alias("dps"),
    )
    out = _with_mismatch(j, universe_mismatch(listings, indicators))
    return out.select(
        *KEY, "name", "market", "close", "market_cap", *TEXT_NUMBERS, "dps",
        security_type(F.col("name"), F.col("ticker"), F.col("_mismatch")).alias("security_type"),
    )


def latest_snapshot(master: DataFrame) -> DataFrame:
    """Common stocks at the table-wide latest snapshot date."""
    # One row: the greatest date of the whole master, joined back by value.
    latest = master.agg(F.max("as_of_date").alias("as_of_date"))
    commons = master.where(F.col("security_type") == COMMON)
    return commons.join(F.broadcast(latest), "as_of_date", "left_semi").select(
        "ticker", "as_of_date", "name", "close", "market_cap", "dps"
    )


def dividend_yield(snapshot: DataFrame) -> DataFrame:
    """dps / close to four decimals (half-even); zero yields dropped, nulls kept."""
    value = round_half_even(safe_div(F.col("dps"), F.col("close")), 4)
    return (
        snapshot.select("ticker", "as_of_date", F.lit("DY").alias("factor"), value.alias("value"))
        .where(~F.col("value").eqNullSafe(0.0))
    )


def stack_sources(listings: DataFrame, indicators: DataFrame) -> DataFrame:
    cols = ["source", "ticker", "name", "market", "industry", "close", "market_cap", "as_of_date",
            "eps", "forward_eps", "bps", "dps"]
    a = listings.withColumn("source", F.lit("listings"))
    b = indicators.withColumn("source", F.lit("indicators"))
    return a.unionByName(b, allowMissingColumns=True).select(*cols)


def snapshot_batches(listings: DataFrame) -> DataFrame:
    """Each snapshot reduced to one row per ticker (largest market cap, nulls
    last, then largest close), with ``last_seen`` = its as_of_date."""
    w = Window.partitionBy("ticker", "as_of_date").orderBy(
        F.desc_nulls_last("market_cap"), F.desc_nulls_last("close"), F.asc_nulls_last("name"),
        F.asc_nulls_last("market"), F.asc_nulls_last("industry"),
    )
    return (
        listings.withColumn("_rk", F.row_number().over(w))
        .where(F.col("_rk") == 1)
        .select("ticker", "name", "market", "industry", "close", "market_cap", F.col("as_of_date").alias("last_seen"))
    )


DUPLICATE_KEYS = {
    "listings": ("ticker", "as_of_date"),
    "prices": ("date", "asset_id"),
    "ticks": ("seq",),
    "filing_payloads": ("corp_code", "bsns_year"),
}


def duplicate_keys(tables: dict[str, DataFrame], keys: dict[str, tuple[str, ...]] = DUPLICATE_KEYS) -> DataFrame:
    """Key values occurring in more than one row, per table."""
    parts = []
    for name, key in keys.items():
        text = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("null")) for k in key])
        counts = tables[name].groupBy(*key).agg(F.count("*").alias("n_rows")).where(F.col("n_rows") > 1)
        parts.append(
            counts.select(F.lit(name).alias("table_name"), text.alias("key_value"), "n_rows",
                          (F.col("n_rows") - 1).alias("surplus"))
        )
    return reduce(DataFrame.unionByName, parts)
