"""The streaming surge jobs agree with the batch rules for any order of files,
and after restarts from their checkpoints, also in the middle of a session."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from riskbook.operators.signals import session_phases
from riskbook.plans import signals, signals_sql
from riskbook.streaming.surge import snapshot_ticks
from tests.oracle import assert_same, duck_rows

STREAMS = {
    "ticks": (signals.surge_signal_stream, signals_sql.SURGE_SIGNAL_STREAM_SQL, "ts"),
    "ticker_snapshots": (signals.polled_surge_stream, signals_sql.POLLED_SURGE_STREAM_SQL, "polled_at"),
}


def land(rows, base, table, file_of, order):
    """Append one file for each value of ``file_of``, in the given order."""
    rows = rows.withColumn("file", file_of).cache()
    for number in order:
        rows.where(F.col("file") == number).drop("file").coalesce(1).write.mode("append").parquet(f"{base}/{table}.parquet")


@pytest.mark.parametrize("table", STREAMS)
def test_stream_equals_batch_and_a_restart_adds_nothing(spark, sf001, scratch, table):
    stream, sql, _ = STREAMS[table]
    out = os.path.join(scratch, "surge")
    for _ in range(2):
        selections = stream(spark, sf001, out_dir=out, complete=True)
        assert selections.count() > 0
        assert_same(selections, sf001, sql)


@pytest.mark.parametrize("table", STREAMS)
def test_files_may_come_in_any_order(spark, sf0001, scratch, table):
    stream, sql, time_col = STREAMS[table]
    base = os.path.join(scratch, "landed")
    rows = spark.read.parquet(f"{sf0001}/{table}.parquet")
    land(rows, base, table, F.pmod(F.xxhash64(F.col(time_col)), F.lit(3)), [2, 0, 1])
    got = stream(spark, base, max_files_per_trigger=1)
    assert got.count() > 0
    assert_same(got, sf0001, sql)


@pytest.mark.parametrize("table", STREAMS)
def test_a_run_in_mid_session_loses_no_signal(spark, sf001, scratch, table):
    stream, sql, time_col = STREAMS[table]
    base, out = os.path.join(scratch, "landed"), os.path.join(scratch, "surge")
    expected = duck_rows(sf001, sql)[1]
    day = max(row[0] for row in expected)  # stop in this session's monitoring phase, before its first signal
    stop = min(row[3] for row in expected if row[0] == day) - dt.timedelta(milliseconds=1)
    rows = spark.read.parquet(f"{sf001}/{table}.parquet")
    part = F.when(F.col(time_col) < F.lit(stop), 0).otherwise(1)
    land(rows, base, table, part, [0])
    before = stream(spark, base, out_dir=out)
    assert {r.session_date for r in before.collect()} == {row[0] for row in expected if row[0] < day}
    land(rows, base, table, part, [1])
    assert_same(stream(spark, base, out_dir=out, complete=True), sf001, sql)
    assert spark.read.parquet(f"{out}/late_ticks").agg(F.sum("late_ticks")).first()[0] == 0


def test_unreadable_polls_are_counted_once(spark, sf001, scratch):
    out = os.path.join(scratch, "surge")
    for _ in range(2):
        signals.polled_surge_stream(spark, sf001, out_dir=out, complete=True)
    counted = spark.read.parquet(f"{out}/unreadable").agg(F.sum("unreadable")).first()[0]
    sql = "SELECT count(*) FROM ticker_snapshots WHERE NOT json_valid(body) OR json_type(body) <> 'ARRAY'"
    assert counted == duck_rows(sf001, sql.replace("json_type(body)", "json_type(CASE WHEN json_valid(body) THEN body END)"))[1][0][0]


def test_snapshot_ticks_keep_poll_and_response_order(spark):
    # Made-up polls: two good snapshots, one truncated body and one error object.
    rows = [
        (1, dt.datetime(2025, 11, 3, 0, 0, 1), '[{"market": "KRW-AAA", "trade_price": 10.0}, {"market": "KRW-BBB", "trade_price": 5}]'),
        (2, dt.datetime(2025, 11, 3, 0, 0, 2), '[{"market": "KRW-BBB", "trade_price": 5.5}]'),
        (3, dt.datetime(2025, 11, 3, 0, 0, 3), '[{"market": "KRW-AAA", "trade_price": 1.0}, {"market": "KRW-A'),
        (4, dt.datetime(2025, 11, 3, 0, 0, 4), '{"error": "too many requests"}'),
    ]
    polls = spark.createDataFrame(rows, "poll_id long, polled_at timestamp, body string")
    got = [(r.seq, r.market, r.trade_price) for r in snapshot_ticks(polls).orderBy("ts", "seq", "position").collect()]
    assert got == [(1, "KRW-AAA", 10.0), (1, "KRW-BBB", 5.0), (2, "KRW-BBB", 5.5), (3, None, None), (4, None, None)]


def test_phase_bounds_are_half_open(spark):
    # Made-up ticks around the phase bounds, in UTC (Seoul is UTC+9).
    def utc(h, m, s, us=0):
        return dt.datetime(2025, 11, 2, h, m, s, us) - dt.timedelta(hours=9)

    rows = [
        (utc(8, 49, 59, 999999), 1), (utc(8, 50, 0), 2), (utc(8, 59, 49, 999999), 3), (utc(8, 59, 50), 4),
        (utc(8, 59, 57), 5), (utc(9, 0, 24, 999999), 6), (utc(9, 0, 25), 7),
    ]
    ticks = spark.createDataFrame([(ts, seq, "KRW-AAA", 1.0) for ts, seq in rows],
                                  "ts timestamp, seq long, market string, trade_price double")
    got = {r.seq: (r.phase, r.session_date) for r in session_phases(ticks).collect()}
    day = dt.date(2025, 11, 2)
    assert got == {2: ("screening", day), 3: ("screening", day), 5: ("monitoring", day), 6: ("monitoring", day)}
