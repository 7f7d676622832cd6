"""CSV exports of the exchange as they were served: one landed row per file, its
bytes in base64, its charset named beside it."""

from __future__ import annotations

import base64
import csv
import io
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskbook.functions.numeric import parse_number_text

# Header names without spaces, and the columns they become.
LISTING_COLUMNS = {"종목코드": "ticker", "종목명": "name", "시장구분": "market", "종가": "close", "시가총액": "market_cap"}
INDICATOR_COLUMNS = {"종목코드": "ticker", "종목명": "name", "종가": "close", "EPS": "eps", "선행EPS": "forward_eps",
                     "BPS": "bps", "주당배당금": "dps"}
COLUMNS = {"listing": LISTING_COLUMNS, "indicator": INDICATOR_COLUMNS}
FIELDS = ("ticker", "name", "market", "close", "market_cap", "eps", "forward_eps", "bps", "dps")
LINE_SCHEMA = ", ".join(["export_id long", "kind string", "line_no int", "reason string", *(f"{c} string" for c in FIELDS)])


def export_records(kind: str, charset: str, body: str) -> list[dict[str, str | None]]:
    """The file's records under their new names; empty fields are null.  Raises
    ValueError if it cannot be decoded or lacks a column."""
    if kind not in COLUMNS:
        raise ValueError(f"unknown kind {kind}")
    try:
        text = base64.b64decode(body, validate=True).decode("utf-8-sig" if charset.lower() == "utf-8" else charset)
    except (ValueError, LookupError) as error:
        raise ValueError(f"cannot be decoded: {error}") from None
    rows = csv.reader(io.StringIO(text, newline=""))
    header = ["".join(name.split()) for name in next(rows, [])]
    if missing := [name for name in COLUMNS[kind] if name not in header]:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    places = {column: header.index(name) for name, column in COLUMNS[kind].items()}
    return [{c: (row[i] or None) if i < len(row) else None for c, i in places.items()} for row in rows if row]


def export_lines(exports: DataFrame) -> DataFrame:
    """One row per record of every export, with all fields as text; an export
    that cannot be used gives one row with the ``reason`` instead.  A file is
    read by one task, since it cannot be cut before it is decoded."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for export in batch.itertuples():
                try:
                    rows, reason = export_records(export.kind, export.charset, export.body), None
                except ValueError as error:
                    rows, reason = [{}], str(error)
                out = pd.DataFrame(rows, columns=FIELDS, dtype=object)
                yield out.assign(export_id=export.export_id, kind=export.kind, line_no=range(len(out)), reason=reason)

    return exports.select("export_id", "kind", "charset", "body").mapInPandas(read, LINE_SCHEMA)


def typed_lines(lines: DataFrame) -> DataFrame:
    """Usable records with prices, market caps and dividends as numbers."""
    numbers = {c: parse_number_text(F.col(c)) for c in ("close", "market_cap", "dps")}
    return lines.where("reason is null").withColumns(numbers).drop("reason")


def listing_sources(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed records with an ``as_of_date`` as the two listing tables that the
    security master is made of."""
    def table(kind: str) -> DataFrame:
        return rows.where(F.col("kind") == kind).select(*COLUMNS[kind].values(), "as_of_date")

    return table("listing"), table("indicator")
