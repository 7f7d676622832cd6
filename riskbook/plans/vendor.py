"""Vendor feeds: prices, daily fundamentals and as-reported statements per
ticker, loaded into tables of their own, and valuation factors over time."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskbook.operators import factor_history as fh
from riskbook.session import cut_lineage, read_table, run_dir
from riskbook.sources import vendor as vd
from riskbook.sources.upsert import by_month, upsert

FUNDAMENTALS = T.StructType([T.StructField("date", T.StringType()), T.StructField("marketCap", T.DoubleType()),
                             T.StructField("peRatio", T.DoubleType()), T.StructField("pbRatio", T.DoubleType())])
KEYS = {"prices": ["ticker", "tradeDate"], "fundamentals": ["ticker", "date"],
        "statements": ["ticker", "date", "statementType", "dataCode"]}


def vendor_feed_load(spark: SparkSession, base_dir: str, out_dir: str | None = None,
                     fundamentals: T.StructType = FUNDAMENTALS) -> DataFrame:
    """Load the three feeds of ``vendor_feeds`` into ``prices``, ``fundamentals``
    and ``statements`` under ``out_dir`` and return the load report: feed,
    ticker, n_rows, status (``loaded`` or ``empty``)."""
    out = out_dir or run_dir(spark, "vendor_feed_load")
    landed = read_table(spark, base_dir, "vendor_feeds")
    parsers = {"prices": vd.vendor_prices, "statements": vd.vendor_statements,
               "fundamentals": lambda feeds: vd.vendor_fundamentals(feeds, fundamentals)}
    reports = []
    for feed, parse in parsers.items():
        feeds = landed.where(landed.feed == feed)
        rows = cut_lineage(parse(feeds))
        upsert(spark, f"{out}/{feed}", rows, KEYS[feed], partition=by_month(KEYS[feed][1]))
        reports.append(vd.feed_status(feeds, rows, feed))
    return cut_lineage(reduce(DataFrame.unionByName, reports))


def point_in_time_factors(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Value each stock on each day with the statements published before it, and
    write the history to ``factor_history`` under ``out_dir``."""
    path = f"{out_dir or run_dir(spark, 'point_in_time_factors')}/factor_history"
    feeds = read_table(spark, base_dir, "vendor_feeds")
    caps = vd.last_records(feeds.where(feeds.feed == "fundamentals"), FUNDAMENTALS)
    fh.point_in_time_factors(caps, vd.statement_lines(feeds.where(feeds.feed == "statements"))).write.parquet(path)
    return spark.read.parquet(path)


def value_group_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Did cheap stocks earn more in the following month?"""
    feeds = read_table(spark, base_dir, "vendor_feeds")
    prices = vd.last_records(feeds.where(feeds.feed == "prices"), vd.PRICE_RECORD)
    return fh.value_group_returns(point_in_time_factors(spark, base_dir), prices)
