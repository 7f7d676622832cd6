"""Landed page payloads: financial-summary HTML, daily-bar text and sector JSON.

Each parser turns a table of landed responses (one row per fetch) into long
rows inside the scanning tasks and reports the payloads it cannot use, so
failing entities are skipped and recorded while the rest still load.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskbook.functions.numeric import NUMBER_PATTERN

# ---- financial summary pages (HTML) -----------------------------------------

CELL_SCHEMA = T.StructType(
    [
        T.StructField("payload_id", T.LongType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("table_no", T.IntegerType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("account", T.StringType()),
        T.StructField("header", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("fiscal_month", T.IntegerType()),
        T.StructField("error", T.StringType()),
    ]
)
PAGE_TABLES = 6
PAGES_PER_FRAME = 200


class _SummaryPage(HTMLParser):
    """Collects the company-block headings and every table's header and body
    cells, hidden rows included."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.company_headings: list[str] = []
        self.tables: list[dict] = []
        self._div_depth = 0
        self._in_company = False
        self._company_depth = None
        self._h2: list[str] | None = None
        self._section = None
        self._row: list[str] | None = None
        self._cell: list[str] | None = None

    def handle_starttag(self, tag, attrs):
        if tag == "div":
            self._div_depth += 1
            classes = (dict(attrs).get("class") or "").split()
            if "corp_group1" in classes and self._company_depth is None:
                self._company_depth = self._div_depth
        elif tag == "h2" and self._company_depth is not None:
            self._h2 = []
        elif tag == "table":
            self.tables.append({"header": [], "rows": []})
            self._section = None
        elif tag in ("thead", "tbody") and self.tables:
            self._section = tag
        elif tag == "tr" and self.tables:
            self._row = []
        elif tag in ("th", "td") and self._row is not None:
            self._cell = []

    def handle_endtag(self, tag):
        if tag == "div":
            if self._company_depth == self._div_depth:
                self._company_depth = -1
            self._div_depth -= 1
        elif tag == "h2" and self._h2 is not None:
            self.company_headings.append("".join(self._h2).strip())
            self._h2 = None
        elif tag in ("th", "td") and self._cell is not None and self._row is not None:
            self._row.append("".join(self._cell))
            self._cell = None
        elif tag == "tr" and self._row is not None and self.tables:
            table = self.tables[-1]
            if self._section == "thead" and not table["header"]:
                table["header"] = self._row
            elif self._section != "thead":
                table["rows"].append(self._row)
            self._row = None

    def handle_data(self, data):
        if self._cell is not None:
            self._cell.append(data)
        if self._h2 is not None:
            self._h2.append(data)


def _clean(text: str | None) -> str | None:
    if text is None:
        return None
    t = text.strip()
    return t or None


def page_cells(payload_id: int, ticker: str, body: str | None) -> list[tuple]:
    """Long cell rows of one page, or a single error row."""
    parser = _SummaryPage()
    try:
        parser.feed(body or "")
        parser.close()
    except Exception as exc:  # malformed markup is a page failure, not a job failure
        return [(payload_id, ticker, None, None, None, None, None, None, f"unparsable page: {exc}")]
    if len(parser.tables) < PAGE_TABLES:
        return [(payload_id, ticker, None, None, None, None, None, None,
                 f"{len(parser.tables)} tables, expected {PAGE_TABLES}")]
    month = None
    if len(parser.company_headings) >= 2:
        m = re.search(r"\d+", parser.company_headings[1])
        month = int(m.group()) if m else None
    out = []
    for t_no, table in enumerate(parser.tables):
        header = table["header"]
        for r_no, row in enumerate(table["rows"]):
            if not row:
                continue
            account = _clean(row[0])
            for j in range(1, len(row)):
                head = _clean(header[j]) if j < len(header) else None
                out.append((payload_id, ticker, t_no, r_no, account, head, _clean(row[j]), month, None))
    return out


def cell_frames(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cells of ``PAGES_PER_FRAME`` pages at a time: a page becomes hundreds of
    rows, so those of a whole batch would not fit a worker's memory."""
    for pdf in batches:
        for start in range(0, len(pdf), PAGES_PER_FRAME):
            part, rows = pdf.iloc[start : start + PAGES_PER_FRAME], []
            for pid, ticker, body in zip(part["payload_id"], part["ticker"], part["body"]):
                rows.extend(page_cells(int(pid), ticker, body))
            yield pd.DataFrame(rows, columns=[f.name for f in CELL_SCHEMA.fields]).astype(
                {"table_no": "Int32", "row_no": "Int32", "fiscal_month": "Int32"}
            )


def parse_statement_pages(pages: DataFrame) -> DataFrame:
    """Parse pages into cell rows plus error rows (``error`` not null)."""
    return pages.select("payload_id", "ticker", "body").mapInPandas(cell_frames, CELL_SCHEMA)


def statement_cells(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("error").isNull()).drop("error")


def statement_failures(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("error").isNotNull()).select("payload_id", "ticker", F.col("error").alias("reason"))


# ---- daily bars (text lines) -------------------------------------------------

BAR_FIELDS = ("open", "high", "low", "close", "volume")


def _bar_number(field: F.Column) -> F.Column:
    s = F.regexp_replace(field, r"[\s\"'\[\]]", "")
    return F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))


def parse_bar_payloads(payloads: DataFrame) -> DataFrame:
    """One row per usable bar line of each payload (header line skipped):
    payload_id, ticker, fetched_at, line_no, date, open, high, low, close, volume."""
    lines = payloads.select(
        "payload_id", "ticker", "fetched_at", F.posexplode(F.split("body", "\n")).alias("line_no", "line")
    ).where(F.col("line_no") > 0)
    fields = F.split("line", ",")
    bars = lines.where(F.size(fields) >= 6).select(
        "payload_id",
        "ticker",
        "fetched_at",
        "line_no",
        F.try_to_date(F.regexp_extract(fields[0], r"(\d+)", 1), "yyyyMMdd").alias("date"),
        *[_bar_number(fields[i + 1]).alias(name) for i, name in enumerate(BAR_FIELDS)],
    )
    return bars.dropna(subset=["date", *BAR_FIELDS])


def latest_bars(parsed: DataFrame) -> DataFrame:
    """One bar per (date, ticker): the latest fetch wins (fetched_at, then
    payload_id), and within it the later line."""
    best = parsed.groupBy("date", "ticker").agg(
        F.max(F.struct("fetched_at", "payload_id", "line_no", *BAR_FIELDS)).alias("b")
    )
    return best.select("date", "ticker", *[F.col(f"b.{c}").alias(c) for c in BAR_FIELDS])


def bar_failures(payloads: DataFrame, parsed: DataFrame) -> DataFrame:
    ok = parsed.select("payload_id").distinct()
    return payloads.join(ok, "payload_id", "left_anti").select(
        "payload_id", "ticker", "fetched_at", F.lit("no parsable bar line").alias("reason")
    )


# ---- sector index responses (JSON) -----------------------------------------

SECTOR_SCHEMA = T.StructType(
    [
        T.StructField(
            "list",
            T.ArrayType(
                T.StructType([T.StructField(f, T.StringType()) for f in ("IDX_CD", "CMP_CD", "CMP_KOR", "SEC_NM_KOR")])
            ),
        )
    ]
)


def parse_sector_payloads(payloads: DataFrame) -> DataFrame:
    return payloads.withColumn("doc", F.from_json("body", SECTOR_SCHEMA))


def sector_failures(parsed: DataFrame) -> DataFrame:
    bad = F.col("doc").isNull() | F.col("doc.list").isNull()
    return parsed.where(bad).select(
        "payload_id", "entity", "period", "fetched_at",
        F.when(F.coalesce(F.length(F.trim("body")), F.lit(0)) == 0, "empty body")
        .when(F.col("doc").isNull(), "invalid JSON")
        .otherwise("no list array")
        .alias("reason"),
    )


def sector_membership(parsed: DataFrame) -> DataFrame:
    """Ticker-to-sector rows; per (ticker, as_of_date) the latest fetch wins."""
    items = parsed.where(F.col("doc.list").isNotNull()).select(
        "payload_id", "fetched_at", F.try_to_date(F.col("period"), "yyyyMMdd").alias("as_of_date"),
        F.posexplode("doc.list").alias("pos", "item"),
    )
    best = items.groupBy(F.col("item.CMP_CD").alias("ticker"), "as_of_date").agg(
        F.max(F.struct("fetched_at", "payload_id", "pos", "item")).alias("b")
    )
    return best.select(
        "ticker", "as_of_date",
        F.col("b.item.IDX_CD").alias("sector_code"),
        F.col("b.item.CMP_KOR").alias("name"),
        F.col("b.item.SEC_NM_KOR").alias("sector_name"),
    )


# ---- business date printed on a market page ---------------------------------------

# The market summary page prints its business date in the first ``span.tah`` of
# the ``subtop_chart_note`` list, e.g. "2025.10.31"; either kind of quotes occurs.
BUSINESS_DATE_PATTERN = r"""(?s)class=["']subtop_chart_note["'].*?<span class=["']tah["']>([^<]*)</span>"""
# A trading day is printed from the close of trading until the next one's.
PRINTED_FROM_HOUR = 16


def printed_business_date(pages: DataFrame) -> DataFrame:
    """Business date printed on each landed market page.

    The note's text is reduced to its digit runs, joined into ``yyyyMMdd``;
    pages without a readable date get a null ``business_date``.
    """
    text = F.regexp_extract("html", BUSINESS_DATE_PATTERN, 1)
    digits = F.array_join(F.regexp_extract_all(text, F.lit(r"(\d+)"), 1), "")
    return pages.select("page_id", "fetched_at", F.try_to_date(digits, "yyyyMMdd").alias("business_date"))


def stamp_snapshot(rows: DataFrame, dates: DataFrame, tz: str = "Asia/Seoul") -> DataFrame:
    """Add ``snapshot_date`` to each row: the business date that the market page
    printed when the row was fetched.

    Pages print one date from the close of trading to the next close, so any
    readable page of that span will do; a span without one gives a null date.
    The page side is reduced to one row per span before the join, so it stays
    calendar-sized.
    """
    local = F.from_utc_timestamp(F.col("fetched_at").cast("timestamp"), tz)
    span = F.to_date(local - F.expr(f"INTERVAL {PRINTED_FROM_HOUR} hours"))
    per_span = dates.where(F.col("business_date").isNotNull()).groupBy(span.alias("span")).agg(
        F.max_by("business_date", F.struct("fetched_at", "page_id")).alias("snapshot_date"))
    return rows.withColumn("span", span).join(per_span, "span", "left").drop("span")
