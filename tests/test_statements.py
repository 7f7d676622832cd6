"""Statement page parsing checked against a regular-expression reading of the
same pages, and the period rules checked on the parsed cells."""

import re

import pandas as pd
import pytest

from riskbook.plans import equity
from riskbook.sources import pages as pg

WS = "\t\n\r\x0b\x0c  　﻿"


def _text(fragment):
    text = re.sub(r"<[^>]+>", "", fragment)
    text = text.replace("&amp;", "&").replace("&lt;", "<").replace("&gt;", ">").strip(WS)
    return text or None


def cells_by_regex(body):
    tables = re.findall(r"<table.*?</table>", body, re.S)
    if len(tables) < 6:
        return []
    heads = re.findall(r"<h2>(.*?)</h2>", body, re.S)
    month = int(re.search(r"\d+", heads[1]).group()) if len(heads) > 1 else None
    out = []
    for table_no, table in enumerate(tables):
        thead = re.search(r"<thead>(.*?)</thead>", table, re.S).group(1)
        headers = [_text(h) for h in re.findall(r"<th[^>]*>(.*?)</th>", thead, re.S)]
        tbody = re.search(r"<tbody>(.*?)</tbody>", table, re.S).group(1)
        for row_no, row in enumerate(re.findall(r"<tr[^>]*>(.*?)</tr>", tbody, re.S)):
            # The first cell (th or td) is the account; every later cell is data.
            cells = re.findall(r"<t[hd][^>]*>(.*?)</t[hd]>", row, re.S)
            account = _text(cells[0]) if cells else None
            for col, cell in enumerate(cells[1:], start=1):
                out.append((table_no, row_no, account, headers[col], _text(cell), month))
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_statement_cells_match_regex_reading(spark, data_root, folder):
    sf001 = f"{data_root}/{folder}"
    pages = pd.read_parquet(f"{sf001}/statement_pages.parquet")
    expected = sorted(
        (int(p.payload_id), p.ticker, *cell) for p in pages.itertuples() for cell in cells_by_regex(p.body)
    )
    got = sorted(
        tuple(r) for r in equity.statement_cells(spark, sf001)
        .select("payload_id", "ticker", "table_no", "row_no", "account", "header", "text", "fiscal_month").collect()
    )
    assert len(expected) > 0
    assert got == expected


def test_fiscal_periods_rules(spark, sf001):
    cells = equity.statement_cells(spark, sf001).toPandas()
    kept = cells[~cells.header.str.contains("전년동기", na=False)]
    annual = kept.table_no.isin([0, 2, 4])
    month_ok = kept.header.str[-2:] == kept.fiscal_month.map(lambda m: f"{m:02d}")
    expected = kept[~annual | month_ok]
    got = equity.fiscal_periods(spark, sf001).toPandas()
    key = ["payload_id", "table_no", "row_no", "header"]
    assert sorted(map(tuple, got[key].values.tolist())) == sorted(map(tuple, expected[key].values.tolist()))


CAPTION = "계산에 참여한 계정 펼치기"
VALUATION_ACCOUNTS = {"당기순이익": "PER", "자본": "PBR", "영업활동으로인한현금흐름": "PCR", "매출액": "PSR"}


def _number(text):
    if text is None:
        return None
    s = text.replace(",", "").strip(WS)
    return float(s) if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)", s) else None


def facts_of_page(body, ticker):
    """Statement facts of one page by the documented rules, in plain Python."""
    cells = cells_by_regex(body)
    rows = {}
    for table_no, row_no, account, header, text, month in cells:
        if header is None or "전년동기" in header:
            continue
        annual = table_no in (0, 2, 4)
        if annual and header[-2:] != f"{month:02d}":
            continue
        freq = "y" if annual else "q"
        rows.setdefault((freq, table_no, row_no, account), []).append((header, _number(text)))
    out = {}
    for freq in ("y", "q"):
        seen = set()
        kept = []
        for (f, table_no, row_no, account), values in sorted(rows.items(), key=lambda kv: (kv[0][1], kv[0][2])):
            if f != freq or all(v is None for _, v in values) or account in seen:
                continue
            seen.add(account)
            kept.append((account, values))
        for account, values in kept:
            label = None if account is None else account.replace(CAPTION, "").strip(WS)
            for header, value in values:
                if value is None:
                    continue
                end = (pd.Period(header.replace("/", "-"), "M").end_time.date())
                out[(label, end, ticker, freq)] = value
    return out


def expected_statements(folder):
    pages = pd.read_parquet(f"{folder}/statement_pages.parquet").sort_values(["fetched_at", "payload_id"])
    facts = {}
    for p in pages.itertuples():
        facts.update(facts_of_page(p.body, p.ticker))
    return facts


def test_statement_load_matches_python_rules(spark, sf001):
    expected = expected_statements(sf001)
    got = {(r.account, r.period_end, r.ticker, r.frequency): r.value for r in equity.statement_load(spark, sf001).collect()}
    assert got == expected


def test_value_factors_match_python_rules(spark, sf001):
    facts = expected_statements(sf001)
    series = {}
    for (account, end, ticker, freq), value in facts.items():
        if freq == "q" and account in VALUATION_ACCOUNTS:
            series.setdefault((ticker, account), []).append((end, value))
    latest = {}
    for (ticker, account), points in series.items():
        points.sort()
        values = [v for _, v in points]
        ttm = sum(values[-4:]) if len(values) >= 4 else None
        if ttm is not None and account == "자본":
            ttm /= 4
        latest[(ticker, account)] = ttm
    snapshot = {r.ticker: (r.as_of_date, r.market_cap) for r in equity.latest_snapshot(spark, sf001).collect()}
    expected = {}
    for (ticker, account), ttm in latest.items():
        if ticker not in snapshot:
            continue
        as_of, cap = snapshot[ticker]
        value = None
        if ttm and cap is not None:
            value = round(cap / 1e8 / ttm, 4)
        expected[(ticker, as_of, VALUATION_ACCOUNTS[account])] = value
    got = {(r.ticker, r.as_of_date, r.factor): r.value for r in equity.value_factors(spark, sf001).collect()}
    assert got.keys() == expected.keys() and len(got) > 0
    for k, v in expected.items():
        assert (got[k] is None and v is None) or abs(got[k] - v) <= 1e-4, k


def test_cells_leave_the_task_a_few_pages_at_a_time():
    pages = pd.DataFrame({"payload_id": range(1_000), "ticker": "000000", "body": "<p>no tables</p>"})
    frames = list(pg.cell_frames([pages, pages[:0]]))
    assert max(frame["payload_id"].nunique() for frame in frames) <= 200
    assert sorted(pd.concat(frames)["payload_id"]) == list(range(1_000))
