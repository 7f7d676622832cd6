"""Valuation factors as they were known on each day, and what they foretold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskbook.functions.numeric import round_half_even

# The figure below the market value, and its factor.
FACTOR_OF = {"netinc": "PER", "equity": "PBR", "ncfo": "PCR", "revenue": "PSR"}
QUARTERS = 4
GROUPS = 5


def _latest_quarters(filed: Column) -> Column:
    """The latest four quarters of (period, value) entries in order of
    publication; a later entry replaces an earlier one of its period."""
    def add(known: Column, entry: Column) -> Column:
        others = F.filter(known, lambda q: q["period"] != entry["period"])
        return F.slice(F.sort_array(F.concat(others, F.array(entry)), asc=False), 1, QUARTERS)

    return F.aggregate(filed, F.expr("cast(array() as array<struct<period:int,value:double>>)"), add)


def published_sums(statements: DataFrame) -> DataFrame:
    """(ticker, factor, date, ttm): the sum of the latest four quarters (equity:
    their mean) as known once the statements of ``date`` are out; null while
    fewer are known.

    ``statements`` has ticker, line_no, date, year, quarter, dataCode and value.
    One company's filings of one figure form a group.
    """
    number = F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") != float("inf"))
    rows = statements.where(F.col("date").isNotNull() & F.col("year").isNotNull() & F.col("quarter").between(1, 4) & number
                            & F.col("dataCode").isin(*FACTOR_OF))
    entry = F.struct("date", "line_no", (F.col("year") * 4 + F.col("quarter")).alias("period"), "value")
    filed = rows.groupBy("ticker", "dataCode").agg(F.sort_array(F.collect_list(entry)).alias("filed"))
    known = filed.select("ticker", "dataCode", "filed", F.explode(F.array_distinct("filed.date")).alias("date"))
    entries = F.transform(F.filter("filed", lambda e: e["date"] <= F.col("date")),
                          lambda e: F.struct(e["period"].alias("period"), e["value"].alias("value")))
    known = known.withColumn("latest", _latest_quarters(entries))
    total = F.aggregate("latest", F.lit(0.0), lambda a, q: a + q["value"])
    factor = F.create_map(*[F.lit(x) for pair in FACTOR_OF.items() for x in pair])[F.col("dataCode")]
    return known.select(
        "ticker", factor.alias("factor"), "date",
        F.when(F.size("latest") == QUARTERS, total / F.when(F.col("dataCode") == "equity", QUARTERS).otherwise(1)).alias("ttm"))


def point_in_time_factors(caps: DataFrame, statements: DataFrame) -> DataFrame:
    """(ticker, date, factor, ttm, value) for each row (ticker, date, marketCap)
    of ``caps``, from statements published before that date only."""
    days = caps.select("ticker", F.explode(F.array(*[F.lit(f) for f in FACTOR_OF.values()])).alias("factor"), "date",
                       F.lit(None).cast("double").alias("ttm"), F.lit(0).alias("published"), F.col("marketCap").alias("cap"))
    sums = published_sums(statements).withColumns({"published": F.lit(1), "cap": F.lit(None).cast("double")})
    # On the same date, statements come after the day that must not know them.
    past = Window.partitionBy("ticker", "factor").orderBy("date", "published")
    ttm = F.last("ttm", ignorenulls=True).over(past)
    return days.unionByName(sums).withColumn("ttm", ttm).where("published = 0").select(
        "ticker", "date", "factor", "ttm", round_half_even(F.col("cap") / F.when(F.col("ttm") != 0, F.col("ttm")), 4).alias("value"))


def value_group_returns(factors: DataFrame, prices: DataFrame) -> DataFrame:
    """(month, factor, group, n_stocks, mean_return): stocks in fifths by the
    month's last value, the cheapest first, and their mean return in the next
    month.  ``prices`` has one adjClose per ticker and date.  Stocks without a
    positive value or without a price in either month are left out."""
    month = F.trunc("date", "month").alias("month")
    values = factors.groupBy(month, "factor", "ticker").agg(F.max_by("value", "date").alias("value")).where("value > 0")
    closes = prices.where("adjClose > 0").groupBy("ticker", month).agg(F.max_by("adjClose", "date").alias("close"))
    ends = closes.select("ticker", F.add_months("month", -1).alias("month"), F.col("close").alias("end"))
    earned = closes.join(ends, ["ticker", "month"]).select("ticker", "month", (F.col("end") / F.col("close") - 1).alias("earned"))
    peers = Window.partitionBy("month", "factor")
    place = F.row_number().over(peers.orderBy("value", "ticker")) - 1
    group = F.floor(GROUPS * place / F.count("*").over(peers)).cast("int") + 1
    return values.join(earned, ["ticker", "month"]).withColumn("group", group).groupBy("month", "factor", "group").agg(
        F.count("*").alias("n_stocks"), F.avg("earned").alias("mean_return"))
