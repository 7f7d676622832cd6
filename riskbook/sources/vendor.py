"""Vendor data feeds landed per ticker: daily prices, daily fundamentals and
as-reported statements.

Each feed table has one row per (ticker, fetch) with the raw response text in
``body``.  Empty or unreadable feeds are skipped and reported, and the other
tickers still load.  The latest fetch of a ticker wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PRICE_RECORD = T.StructType(
    [
        T.StructField("date", T.StringType()),
        T.StructField("adjClose", T.DoubleType()),
        T.StructField("adjVolume", T.DoubleType()),
    ]
)

# As-reported statement export: one line per reported figure.
STATEMENT_COLUMNS = "date STRING, year INT, quarter INT, statementType STRING, dataCode STRING, value DOUBLE"


def latest_feed(feeds: DataFrame) -> DataFrame:
    """The latest fetch per ticker (fetched_at, then feed_id)."""
    w = Window.partitionBy("ticker").orderBy(F.desc("fetched_at"), F.desc("feed_id"))
    return feeds.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") == 1).drop("_rk")


def _records(feeds: DataFrame, record: T.StructType) -> DataFrame:
    return latest_feed(feeds).withColumn("records", F.from_json("body", T.ArrayType(record)))


def _day(column: str) -> Column:
    """An ISO date, with or without a time; null for anything else, so that one
    malformed record costs only itself."""
    return F.try_to_date(F.substring(column, 1, 10), "yyyy-MM-dd")


def vendor_prices(feeds: DataFrame) -> DataFrame:
    """(ticker, tradeDate, adjClose, adjVolume) from JSON price records."""
    rows = _records(feeds, PRICE_RECORD).where(F.size("records") > 0)
    return rows.select("ticker", F.inline("records")).select(
        "ticker", _day("date").alias("tradeDate"), "adjClose", "adjVolume"
    ).where(F.col("tradeDate").isNotNull())


def vendor_fundamentals(feeds: DataFrame, record: T.StructType) -> DataFrame:
    """Daily fundamentals with the vendor's columns (``record``), ticker added
    and ``date`` parsed; each task's rows are ordered by ticker and date (a
    local sort, no shuffle: a feed's records already sit in one task)."""
    rows = _records(feeds, record).where(F.size("records") > 0)
    out = rows.select("ticker", F.inline("records")).withColumn("date", _day("date"))
    out = out.where(F.col("date").isNotNull())
    return out.sortWithinPartitions("ticker", "date")


def last_records(feeds: DataFrame, record: T.StructType) -> DataFrame:
    """One record per ticker and valid date: the last of the latest response."""
    rows = _records(feeds, record).select("ticker", F.posexplode("records").alias("place", "r"))
    kept = [F.col(f"r.{name}").alias(name) for name in record.names if name != "date"]
    return (
        rows.withColumn("date", _day("r.date")).where(F.col("date").isNotNull())
        .groupBy("ticker", "date").agg(F.max_by("r", "place").alias("r")).select("ticker", "date", *kept)
    )


def statement_lines(feeds: DataFrame) -> DataFrame:
    """Every line of the statement exports (CSV text, header first) with its
    number; ``date`` is null where it is not valid."""
    lines = latest_feed(feeds).select(
        "ticker", F.posexplode(F.split("body", r"\r?\n")).alias("line_no", "line")
    ).where((F.col("line_no") > 0) & (F.length(F.trim("line")) > 0))
    parsed = lines.select("ticker", "line_no", F.from_csv("line", STATEMENT_COLUMNS).alias("s"))
    return parsed.select("ticker", "line_no", "s.*").withColumn("date", _day("date"))


def vendor_statements(feeds: DataFrame, start: str = "2017-01-01") -> DataFrame:
    """As-reported statement lines on or after ``start``."""
    return statement_lines(feeds).drop("line_no").where(F.col("date") >= F.lit(start).cast("date"))


def feed_status(feeds: DataFrame, loaded: DataFrame, feed: str) -> DataFrame:
    """Per ticker of the latest fetches: rows loaded, or ``empty`` when the
    feed gave nothing, so skipped tickers are recorded."""
    counts = loaded.groupBy("ticker").agg(F.count("*").alias("n_rows"))
    latest = latest_feed(feeds).select("ticker")
    return latest.join(counts, "ticker", "left").select(
        F.lit(feed).alias("feed"),
        "ticker",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.when(F.col("n_rows") > 0, "loaded").otherwise("empty").alias("status"),
    )
