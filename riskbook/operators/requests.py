"""What to request next from the price sources: histories of new tickers, and
the stretches of trading days that the bars table lacks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HISTORY_MONTHS = 60


def missing_bars(bars: DataFrame, tickers: DataFrame) -> DataFrame:
    """The longest runs of successive trading days on which a ticker has no bar.

    Trading days are the dates on which any ticker has one; they are numbered,
    so a gap is a jump between neighbouring numbers of a ticker.  A number before
    the first day and one after the last bound the search, which also covers
    tickers without any bar.  The calendar has one row per day and is broadcast.
    Columns: ticker, first_day, last_day, n_days.
    """
    days = bars.select("date").distinct()
    number = F.row_number().over(Window.orderBy("date"))
    calendar = F.broadcast(days.withColumn("day", number).withColumn("all", F.lit(1)))
    bounds = F.broadcast(calendar.groupBy("all").agg(F.array(F.lit(0), F.max("day") + 1).alias("bounds")))
    wanted = tickers.select("ticker").distinct()
    ends = wanted.withColumn("all", F.lit(1)).join(bounds, "all").select("ticker", F.explode("bounds").alias("day"))
    held = bars.select("ticker", "date").join(calendar, "date").join(wanted, "ticker", "left_semi").select("ticker", "day")
    before = F.lag("day").over(Window.partitionBy("ticker").orderBy("day"))
    gaps = held.unionByName(ends).withColumn("before", before).where("day - before > 1")
    first = calendar.select((F.col("day") - 1).alias("before"), F.col("date").alias("first_day"))
    last = calendar.select((F.col("day") + 1).alias("day"), F.col("date").alias("last_day"))
    return gaps.join(F.broadcast(first), "before").join(F.broadcast(last), "day").select(
        "ticker", "first_day", "last_day", (F.col("day") - F.col("before") - 1).cast("long").alias("n_days"))


def vendor_ranges(feeds: DataFrame) -> DataFrame:
    """The date range in the latest usable metadata response of each ticker: a
    JSON object with a startDate, null or not.  Unreadable dates are null.
    Columns: ticker, start_date, end_date."""
    usable = feeds.where((F.col("feed") == "metadata") & F.array_contains(F.json_object_keys("body"), "startDate"))
    latest = usable.groupBy("ticker").agg(F.max_by("body", F.struct("fetched_at", "feed_id")).alias("body"))

    def day(field: str):
        text = F.get_json_object("body", f"$.{field}")
        return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(text, "yyyy-MM-dd"))

    return latest.select("ticker", day("startDate").alias("start_date"), day("endDate").alias("end_date"))


def price_requests(snapshot: DataFrame, ranges: DataFrame, master: DataFrame, run_date: dt.date | None = None) -> DataFrame:
    """The price history to request per ticker: five years for exchange tickers,
    the vendor's own range for vendor tickers.

    Requests end on ``run_date``, by default the latest snapshot date of the
    security master, unless the vendor's range ends earlier or later.
    Columns: source, ticker, start_date, end_date.
    """
    latest = F.lit(run_date).cast("date") if run_date else F.max("as_of_date")
    day = F.broadcast(master.agg(latest.alias("run_date")).withColumn("all", F.lit(1)))  # one row
    exchange = snapshot.select(F.lit("exchange").alias("source"), "ticker", F.lit(None).cast("date").alias("start_date"),
                               F.lit(None).cast("date").alias("end_date"))
    vendor = ranges.select(F.lit("vendor").alias("source"), "ticker", "start_date", "end_date")
    five_years = F.when(F.col("source") == "exchange", F.add_months("run_date", -HISTORY_MONTHS))
    return exchange.unionByName(vendor).withColumn("all", F.lit(1)).join(day, "all").select(
        "source", "ticker", F.coalesce("start_date", five_years).alias("start_date"),
        F.coalesce("end_date", "run_date").alias("end_date"))
