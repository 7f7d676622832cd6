"""Source parsers on small inputs built here, odd rows included."""

import datetime as dt

from pyspark.sql import functions as F

from riskbook.plans import credit
from riskbook.sources import pages as pg
from riskbook.sources import vendor as vd
from riskbook.sources.delimited import read_delimited, write_delimited

NOTE = '<div class="subtop_sise_graph2"><ul class="subtop_chart_note"><li><span class="tah">{}</span></li></ul></div>'


def test_printed_business_date(spark):
    # Made-up market pages: a dotted date, a date with text around it, no note, and junk.
    rows = [
        (1, dt.datetime(2025, 10, 31, 9, 0), "<html>\n" + NOTE.format("2025.10.31") + "</html>"),
        (2, dt.datetime(2025, 11, 3, 9, 0), NOTE.format(" 2025. 11. 03 기준 ")),
        (3, dt.datetime(2025, 11, 4, 9, 0), "<html><body>점검 중</body></html>"),
        (4, dt.datetime(2025, 11, 5, 9, 0), NOTE.format("--")),
        (5, dt.datetime(2025, 11, 6, 9, 0), NOTE.format("2025년 11월 06일").replace('"', "'")),
    ]
    pages = spark.createDataFrame(rows, "page_id long, fetched_at timestamp, html string")
    got = {r.page_id: r.business_date for r in pg.printed_business_date(pages).collect()}
    assert got == {1: dt.date(2025, 10, 31), 2: dt.date(2025, 11, 3), 3: None, 4: None, 5: dt.date(2025, 11, 6)}


def test_stamp_snapshot_takes_the_date_printed_since_the_last_close(spark):
    thursday, friday = dt.date(2025, 10, 30), dt.date(2025, 10, 31)
    dates = spark.createDataFrame(  # UTC; trading closes at 07:00
        [(1, dt.datetime(2025, 10, 31, 6, 50), thursday), (2, dt.datetime(2025, 10, 31, 7, 10), friday),
         (3, dt.datetime(2025, 10, 31, 17, 50), None), (4, dt.datetime(2025, 11, 1, 9), None)],
        "page_id long, fetched_at timestamp, business_date date")
    rows = spark.createDataFrame(
        [("before", dt.datetime(2025, 10, 31, 6, 59)), ("after", dt.datetime(2025, 10, 31, 18, 10)),
         ("night", dt.datetime(2025, 11, 1, 6, 59)), ("unreadable", dt.datetime(2025, 11, 1, 10)), ("never", None)],
        "ticker string, fetched_at timestamp")
    got = {r.ticker: r.snapshot_date for r in pg.stamp_snapshot(rows, dates).collect()}
    assert got == {"before": thursday, "after": friday, "night": friday, "unreadable": None, "never": None}


def test_vendor_feeds_skip_empty_and_keep_latest(spark):
    feeds = spark.createDataFrame(
        [
            (1, "AAA", dt.datetime(2025, 1, 1), '[{"date": "2024-12-30T00:00:00.000Z", "adjClose": 1.5, "adjVolume": 10}]'),
            (2, "AAA", dt.datetime(2025, 1, 2),
             '[{"date": "2024-12-30", "adjClose": 1.6, "adjVolume": 11}, {"date": "2024-12-31", "adjClose": 1.7}]'),
            (3, "BBB", dt.datetime(2025, 1, 2), "[]"),
            (4, "CCC", dt.datetime(2025, 1, 2), "not json"),
        ],
        "feed_id long, ticker string, fetched_at timestamp, body string",
    )
    prices = vd.vendor_prices(feeds)
    got = sorted((r.ticker, r.tradeDate, r.adjClose, r.adjVolume) for r in prices.collect())
    assert got == [("AAA", dt.date(2024, 12, 30), 1.6, 11.0), ("AAA", dt.date(2024, 12, 31), 1.7, None)]
    status = {r.ticker: (r.n_rows, r.status) for r in vd.feed_status(feeds, prices, "prices").collect()}
    assert status == {"AAA": (2, "loaded"), "BBB": (0, "empty"), "CCC": (0, "empty")}


def test_vendor_statements_from_csv_text(spark):
    body = ("date,year,quarter,statementType,dataCode,value\n"
            "2016-12-31,2016,4,balanceSheet,assets,1\n"
            "2017-03-31,2017,1,balanceSheet,assets,2.5\n"
            '2017-03-31,2017,1,incomeStatement,"net, income",\n\n')
    feeds = spark.createDataFrame([(1, "AAA", dt.datetime(2025, 1, 1), body)],
                                  "feed_id long, ticker string, fetched_at timestamp, body string")
    got = sorted((r.dataCode, r.value) for r in vd.vendor_statements(feeds).collect())
    assert got == [("assets", 2.5), ("net, income", None)]


def test_delimited_round_trip_keeps_blanks_and_bom(spark, scratch):
    # Made-up rows with surrounding blanks, Korean text, a comma and a null.
    df = spark.createDataFrame(
        [("000660", " 에스케이 ", 1.5, dt.date(2025, 10, 31)), ("5930", "삼성, 전자", None, None)],
        "ticker string, name string, close double, as_of_date date",
    )
    for enc, bom in (("UTF-8", True), ("EUC-KR", False)):
        path = write_delimited(df, f"{scratch}/{enc}", encoding=enc, byte_order_mark=bom)
        back = read_delimited(spark, path, df.schema, encoding=enc)
        assert back.columns == df.columns
        assert sorted(back.collect()) == sorted(df.collect())


def test_write_delimited_returns_the_panel(spark, sf001):
    back = credit.write_delimited(spark, sf001)
    panel = credit.features_of(spark, sf001)
    assert back.exceptAll(panel).count() == 0
    assert panel.exceptAll(back).count() == 0


def test_conform_columns(spark):
    from riskbook.sources.conform import conform_columns

    df = spark.createDataFrame([("005930", "1,000", "x", 1)], ["종목 코드", "선행 EPS", "rcept_no", "keep"])
    out = conform_columns(df, {"종목코드": None, "선행EPS": "string", "keep": "bigint"}, drop=("rcept_no", "status"))
    assert out.columns == ["종목코드", "선행EPS", "keep"]
    assert out.schema["keep"].dataType.simpleString() == "bigint"
    assert out.collect()[0]["종목코드"] == "005930"


# A made-up registry export: one listed firm, one unlisted firm with a blank code.
REGISTRY_XML = """<?xml version="1.0" encoding="UTF-8"?>
<result>
<list><corp_code>00126380</corp_code><corp_name>가나전자</corp_name><stock_code>5930</stock_code>
<modify_date>20240102</modify_date></list>
<list><corp_code>00434003</corp_code><corp_name>다라상사</corp_name><stock_code> </stock_code>
<modify_date>20170630</modify_date></list>
</result>"""


def test_registry_from_xml_and_zip(spark, scratch):
    import os
    import zipfile

    from riskbook.sources.filings import company_registry, registry_from_xml, registry_from_zip

    os.makedirs(f"{scratch}/xml")
    with open(f"{scratch}/xml/CORPCODE.xml", "w", encoding="utf-8") as fh:
        fh.write(REGISTRY_XML)
    os.makedirs(f"{scratch}/zip")
    with zipfile.ZipFile(f"{scratch}/zip/corpCode.zip", "w") as zf:
        zf.writestr("CORPCODE.xml", REGISTRY_XML)
    for raw in (registry_from_xml(spark, f"{scratch}/xml"), registry_from_zip(spark, f"{scratch}/zip")):
        assert sorted(r.corp_code for r in raw.collect()) == ["00126380", "00434003"]
        listed = company_registry(raw).collect()
        assert [(r.corp_code, r.stock_code, r.modify_date) for r in listed] == [
            ("00126380", "005930", dt.date(2024, 1, 2))
        ]


def test_read_table_pushes_filter_and_prunes(spark, sf001):
    from riskbook.session import read_table

    df = read_table(spark, sf001, "prices", columns=["asset_id", "close"], where="close > 100")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(close), GreaterThan(close,100.0)]" in plan
    assert "ReadSchema: struct<asset_id:string,close:double>" in plan
    assert df.where("close <= 100").count() == 0
