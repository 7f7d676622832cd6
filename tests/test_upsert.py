"""Keyed upsert into a versioned Parquet table."""

import datetime as dt
import os

from riskbook.plans import equity


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_listing_history_keeps_last_snapshot_per_ticker(spark, sf001, scratch):
    import pandas as pd

    got = {r.ticker: r.last_seen for r in equity.listing_history_upsert(spark, sf001, out_dir=scratch).collect()}
    listings = pd.read_parquet(f"{sf001}/listings.parquet")
    expected = listings.groupby("ticker").as_of_date.max().to_dict()
    assert got == expected


def test_loads_rerun_unchanged_and_quarantine(spark, data_root, scratch):
    base = f"{data_root}/odd"
    for job, quarantine_cols in (
        (equity.daily_bar_load, {"payload_id", "ticker", "reason"}),
        (equity.sector_membership_load, {"payload_id", "reason"}),
        (equity.statement_load, {"ticker", "reason"}),
    ):
        out = os.path.join(scratch, job.__name__)
        first = rows(job(spark, base, out_dir=out))
        # A rerun into the same tables adds a version equal to the first.
        again = rows(job(spark, base, out_dir=out))
        assert first == again and len(first) > 0
        quarantine = spark.read.parquet(os.path.join(out, "quarantine"))
        assert quarantine_cols <= set(quarantine.columns)
        runs = [d for d in os.listdir(os.path.join(out, "quarantine")) if d.startswith("run=")]
        assert len(runs) == 2
