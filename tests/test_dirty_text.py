"""White space and malformed values that landed texts carry."""

import json

import numpy as np
from pyspark.sql import functions as F

from riskbook.functions.numeric import parse_number_text
from riskbook.functions.text import strip_ws
from riskbook.operators.volatility import _to_params
from riskbook.sources.filings import company_registry
from riskbook.sources.vendor import vendor_prices


def test_only_white_space_is_stripped(spark):
    texts = ["\t a b 　", "\u0085x ", "​x﻿"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(strip_ws(F.col("t")).alias("t")).collect()
    assert [r.t for r in got] == ["a b", "x", "​x﻿"]


def test_numbers_beside_tabs_and_commas(spark):
    texts = ["\t1,234", "-5 ", "1 2", "-", None]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select(parse_number_text(F.col("t")).alias("n")).collect()
    assert [r.n for r in got] == [1234.0, -5.0, None, None, None]


def test_registry_codes_of_white_space_are_unlisted(spark):
    # Made-up registry entries.
    rows = [("1", "A", "\t\t", "20250101"), ("2", "B", "\t5930", "20250101")]
    got = company_registry(spark.createDataFrame(rows, "corp_code string, corp_name string, stock_code string, modify_date string"))
    assert [(r.corp_code, r.stock_code) for r in got.collect()] == [("2", "005930")]


def test_a_malformed_vendor_date_costs_only_its_record(spark):
    # Made-up vendor responses.
    def body(*days):
        return json.dumps([{"date": d, "adjClose": 1.0, "adjVolume": 2} for d in days])

    rows = [("AAA", "prices", body("2025-13-45", "2025-01-02T00:00:00Z")), ("BBB", "prices", body("2025-01-03"))]
    feeds = spark.createDataFrame(rows, "ticker string, feed string, body string").withColumn(
        "fetched_at", F.lit("2025-02-01").cast("timestamp")).withColumn("feed_id", F.monotonically_increasing_id())
    got = sorted((r.ticker, str(r.tradeDate)) for r in vendor_prices(feeds).collect())
    assert got == [("AAA", "2025-01-02"), ("BBB", "2025-01-03")]


def test_garch_parameters_do_not_overflow():
    for u in ([-5.0, 5000.0, -5000.0], [-5.0, -5000.0, 5000.0]):
        assert np.isfinite(_to_params(np.array(u))).all()
