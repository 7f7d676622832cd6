"""Loads of exports and archives as served: broken ones are set aside, the
others load, and a rerun changes nothing."""

import base64
import csv
import datetime as dt
import io
import os
import zipfile
from collections import Counter

import pytest

from riskbook.operators import securities as sec
from riskbook.plans import credit, equity, vendor


def table(spark, path):
    return spark.read.parquet(path).collect()


def land(spark, base, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{base}/{name}.parquet")


def coded(text, charset):
    return base64.b64encode(text.encode(charset)).decode()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_export_master_equals_the_master_of_the_decoded_files(spark, data_root, scratch, folder):
    base, out = f"{data_root}/{folder}", os.path.join(scratch, "out")
    loaded = sorted(tuple(r) for r in equity.export_master_load(spark, base, out).collect())
    assert loaded
    dates = {r.export_id: r.snapshot_date for r in equity.snapshot_date(spark, base).collect()}
    files = {"listing": [], "indicator": []}
    fields = {"listing": ["종목코드", "종목명", "시장구분", "종가", "시가총액"],
              "indicator": ["종목코드", "종목명", "종가", "EPS", "선행EPS", "BPS", "주당배당금"]}
    for r in spark.read.parquet(f"{base}/delimited_exports.parquet").collect():
        text = base64.b64decode(r.body).decode(r.charset).lstrip("﻿")
        reader = csv.DictReader(io.StringIO(text))
        records = [{k.replace(" ", ""): v for k, v in row.items() if k} for row in reader]
        if records and set(fields[r.kind]) <= set(records[0]) and dates[r.export_id]:
            files[r.kind] += [(*(row[f] or None for f in fields[r.kind]), dates[r.export_id]) for row in records]

    def number(text):
        try:
            return float(text.replace(",", ""))
        except (AttributeError, ValueError):
            return None

    listings = [(t, n, m, number(c), number(cap), d) for t, n, m, c, cap, d in files["listing"]]
    indicators = [(t, n, number(c), e, f, b, number(dps), d) for t, n, c, e, f, b, dps, d in files["indicator"]]
    master = sec.security_master(
        spark.createDataFrame(listings, "ticker string, name string, market string, close double, market_cap double, as_of_date date"),
        spark.createDataFrame(indicators, "ticker string, name string, close double, eps string, forward_eps string, "
                                          "bps string, dps double, as_of_date date"))
    assert loaded == sorted(tuple(r) for r in master.collect())
    assert sorted(tuple(r) for r in equity.export_master_load(spark, base, out).collect()) == loaded


def test_unusable_exports_are_set_aside_with_a_reason(spark, scratch):
    header, at = "종목코드,종목명,시장구분,종가,시가 총액\r\n", dt.datetime(2025, 10, 31, 18)
    rows = [  # made-up exports
        (1, "listing", "EUC-KR", at, coded(header + '"000010"," 가나,다 ",KOSPI,"1,000",-\r\n', "euc-kr")),
        (2, "listing", "UTF-8", at, coded("<html>로그인</html>", "utf-8")), (3, "listing", "UTF-8", at, coded(header, "euc-kr")),
        (4, "listing", "EUC-KR", at, "no base64!"), (5, "listing", "EUC-KR", dt.datetime(2025, 11, 9), coded(header + "1,2,3,4,5\r\n", "euc-kr")),
    ]
    land(spark, scratch, "delimited_exports", rows, "export_id long, kind string, charset string, fetched_at timestamp, body string")
    note = '<ul class="subtop_chart_note"><span class="tah">2025.10.31</span></ul>'
    land(spark, scratch, "market_pages", [(1, at, note)], "page_id long, fetched_at timestamp, html string")
    loaded = equity.export_master_load(spark, scratch, f"{scratch}/out").collect()
    assert [(r.ticker, r.as_of_date, r.name, r.close, r.market_cap) for r in loaded] == [
        ("000010", dt.date(2025, 10, 31), "가나,다", 1000.0, None)]
    reasons = {r.export_id: r.reason for r in table(spark, f"{scratch}/out/quarantine/*")}
    assert set(reasons) == {2, 3, 4, 5} and reasons[5] == "no business date" and reasons[2].startswith("missing columns")


def archive(*entries):
    xml = "".join("<list>" + "".join(f"<{k}>{v}</{k}>" for k, v in e.items()) + "</list>" for e in entries)
    packed = io.BytesIO()
    with zipfile.ZipFile(packed, "w") as file:
        file.writestr("CORPCODE.xml", f"<result>{xml}</result>")
    return packed.getvalue()


def firm(code, name, stock, day="20250101"):
    return {"corp_code": code, "corp_name": name, "stock_code": stock, "modify_date": day}


def test_latest_archive_decides_and_broken_ones_are_set_aside(spark, scratch):
    first = archive(firm("1", "Old", "10"), firm("2", "Delisted", "20"), firm("3", "A &amp; B", "30"), firm("4", "x", "40"))
    second = archive(firm("1", "New", "11"), firm("2", "Delisted", " "), firm("4", "first", "41"), firm("4", "last", "42"),
                     {"corp_code": "5", "corp_name": "No code"})
    bodies = [second, first, b"<result><status>020</status></result>", first[:200], b""]  # made-up replies
    rows = [(i, dt.datetime(2025, 12, 2 - (i == 1)), base64.b64encode(body).decode()) for i, body in enumerate(bodies)]
    land(spark, scratch, "company_registry_zip", [*rows, (9, dt.datetime(2025, 12, 3), "no base64!")],
         "archive_id long, fetched_at timestamp, body string")
    for _ in range(2):
        loaded = credit.registry_archive_load(spark, scratch, f"{scratch}/out").collect()
        assert {(r.corp_code, r.corp_name, r.stock_code) for r in loaded} == {
            ("1", "New", "000011"), ("3", "A & B", "000030"), ("4", "last", "000042")} and len(loaded) == 3
    assert Counter(r.archive_id for r in table(spark, f"{scratch}/out/quarantine/*")) == {2: 2, 3: 2, 4: 2, 9: 2}


def test_given_archives_load(spark, sf001):
    loaded = credit.registry_archive_load(spark, sf001).toPandas()
    assert len(loaded) > 0 and loaded["corp_code"].is_unique and loaded["stock_code"].str.len().eq(6).all()


def test_vendor_report_counts_what_the_tables_hold(spark, sf001, scratch):
    report = vendor.vendor_feed_load(spark, sf001, scratch).collect()
    for feed in ("prices", "fundamentals", "statements"):
        held = Counter(r.ticker for r in table(spark, f"{scratch}/{feed}/v=00001"))
        listed = {r.ticker: r.n_rows for r in report if r.feed == feed}
        assert held and {t for t, n in listed.items() if n} == set(held)
        assert all(n >= held[t] for t, n in listed.items())  # repeated dates are stored once
