"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables."""

import datetime as dt
import decimal
import math

import duckdb

TABLES = (
    "prices", "positions", "listings", "indicators", "corp_registry", "filing_payloads",
    "ticks", "fills", "sector_payloads", "bar_payloads", "statement_pages",
    "ticker_snapshots", "market_pages", "delimited_exports", "company_registry_zip", "vendor_feeds",
)


def duck_rows(base_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float) and v == 0.0:
        return 0.0
    return v


def close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is None and b is None
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=rel, abs_tol=rel)
    return a == b


def sort_key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def assert_same(df, base_dir, sql, rel=1e-9):
    cols, expected = duck_rows(base_dir, sql)
    got = [tuple(norm(r[c]) for c in cols) for r in df.select(*cols).collect()]
    expected = [tuple(norm(v) for v in r) for r in expected]
    assert len(got) == len(expected), f"{len(got)} rows, expected {len(expected)}"
    got.sort(key=sort_key)
    expected.sort(key=sort_key)
    for g, e in zip(got, expected):
        assert all(close(a, b, rel) for a, b in zip(g, e)), f"{g} != {e}"
