"""Event-time surge-signal stream over trades or polled price snapshots.

Ticks are read as a stream with an event-time watermark.  They are ordered by
(ts, seq, position): trades by their sequence number, polled prices by poll and
place in the response.  Per (session_date, market) the state keeps what the
signal rules need:

- screening: the first tick and the highest price seen, which decide the
  exclusion whatever the arrival order (the change from a fixed base rises with
  the price);
- monitoring: the phase's ticks (at most 28 seconds per market), because the
  first crossing depends on the first tick, which a late-arriving earlier tick
  can still change.

Repeats of a tick change neither, so they are not removed first.  Each state has
an event-time timeout at the session's close; when the watermark passes it, the
market's signal (if any) is emitted once and the state is removed.  The watermark
only passes it when ticks of a later session arrive or the caller says that the
input is complete, so a run that ends in mid-session loses nothing.  All markets
of a session close together, so one micro-batch holds all signals of a session
and selects its first k.  What a batch selects is written per batch id (a
replayed batch overwrites its own folder), which keeps the signals table
exactly-once across restarts from the checkpoint; polls that could not be read
are counted the same way.  Ticks dropped for arriving behind the watermark are
counted from the query progress.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from threading import Event

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.listener import StreamingQueryListener
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from riskbook.operators import signals as sg

TICK_SCHEMA = T.StructType(
    [
        T.StructField("ts", T.TimestampType()),
        T.StructField("seq", T.LongType()),
        T.StructField("market", T.StringType()),
        T.StructField("trade_price", T.DoubleType()),
    ]
)

POLL_SCHEMA = T.StructType(
    [
        T.StructField("poll_id", T.LongType()),
        T.StructField("polled_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

_STATE_SCHEMA = T.StructType(
    [
        T.StructField("s_ts", T.LongType()),
        T.StructField("s_seq", T.LongType()),
        T.StructField("s_position", T.LongType()),
        T.StructField("s_price", T.DoubleType()),
        T.StructField("s_max", T.DoubleType()),
        T.StructField("m_ts", T.ArrayType(T.LongType())),
        T.StructField("m_seq", T.ArrayType(T.LongType())),
        T.StructField("m_position", T.ArrayType(T.LongType())),
        T.StructField("m_price", T.ArrayType(T.DoubleType())),
    ]
)

SIGNAL_SCHEMA = T.StructType(
    [
        T.StructField("session_date", T.DateType()),
        T.StructField("market", T.StringType()),
        T.StructField("ts_us", T.LongType()),
        T.StructField("seq", T.LongType()),
        T.StructField("position", T.LongType()),
        T.StructField("trade_price", T.DoubleType()),
        T.StructField("base", T.DoubleType()),
        T.StructField("change", T.DoubleType()),
        T.StructField("unreadable", T.LongType()),
    ]
)


SNAPSHOT_ITEM = T.ArrayType(
    T.StructType([T.StructField("market", T.StringType()), T.StructField("trade_price", T.DoubleType())])
)


def trade_ticks(trades: DataFrame) -> DataFrame:
    """Trades (batch or stream) in the form that the stream reads."""
    return trades.select("ts", "seq", F.lit(0).cast("long").alias("position"), "market", "trade_price")


def snapshot_ticks(polls: DataFrame) -> DataFrame:
    """Ticks from polled snapshots (batch or stream).

    Each row is one poll: ``poll_id``, ``polled_at`` and ``body``, the JSON array
    of ``{market, trade_price}`` in response order.  Every element becomes a tick
    stamped with the poll time.  A body that is no such array gives one row
    without a market, so that the stream can count it.
    """
    items = F.when(F.ltrim("body").startswith("["), F.from_json("body", SNAPSHOT_ITEM))
    read = polls.select(F.col("polled_at").alias("ts"), F.col("poll_id").alias("seq"), items.alias("items"))
    return read.select("ts", "seq", F.posexplode_outer("items").alias("position", "item"), "items").select(
        "ts", "seq", F.coalesce("position", F.lit(0)).cast("long").alias("position"),
        F.when(F.col("items").isNotNull(), F.coalesce("item.market", F.lit(""))).alias("market"),
        "item.trade_price")


def end_of_input_marker(ticks: DataFrame, watermark: str) -> DataFrame:
    """A control tick that moves the watermark just past the last session of
    ``ticks``, and not to the next day's.  It is a valid-looking won-market tick
    (filters that do not reference the event time may run before the watermark,
    so it must pass them) that no phase contains: it comes ten minutes and the
    watermark's delay after the last tick.  No ticks, no marker."""
    return ticks.agg(F.max("ts").alias("last")).where("last is not null").select(
        (F.col("last") + F.expr(f"INTERVAL {watermark}") + F.expr("INTERVAL 10 minutes")).alias("ts"),
        F.lit(-1).cast("long").alias("seq"), F.lit("KRW-END-OF-INPUT").alias("market"), F.lit(1.0).alias("trade_price"))


def time_span(ticks: DataFrame) -> str:
    """A watermark delay that no order of ``ticks`` exceeds."""
    first, last = ticks.agg(F.min("ts"), F.max("ts")).first()
    return f"{int((last - first).total_seconds()) + 3600 if first else 3600} seconds"


def market_signal(state: tuple, p: sg.SurgeParams) -> tuple | None:
    """The market's signal for a closed session, or None."""
    *_, s_price, s_max, m_ts, m_seq, m_position, m_price = state
    if s_price is not None and s_max is not None and (s_max - s_price) / s_price >= p.exclusion_rise:
        return None
    if not m_ts:
        return None
    ticks = sorted(zip(m_ts, m_seq, m_position, m_price))
    base = ticks[0][-1]
    for *place, price in ticks:
        change = (price - base) / base
        if change >= p.signal_rise:
            return *place, price, base, change
    return None


def _update(p: sg.SurgeParams):
    place = ["ts_us", "seq", "position"]

    def update(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        session_date, market = key
        if market is None:
            yield pd.DataFrame([{"session_date": session_date, "unreadable": sum(map(len, batches))}],
                               columns=SIGNAL_SCHEMA.names)
            return
        if state.hasTimedOut:
            current = state.get
            state.remove()
            hit = market_signal(current, p)
            if hit is not None:
                yield pd.DataFrame([(session_date, market, *hit, None)], columns=SIGNAL_SCHEMA.names)
            return
        first, top, ticks = (None,) * 4, None, [[], [], [], []]
        if state.exists:
            *first, top, t0, t1, t2, t3 = state.get
            first, ticks = tuple(first), [list(t) for t in (t0, t1, t2, t3)]
        close_ms = None
        for pdf in batches:
            if len(pdf):
                close_ms = int(pdf["close_ms"].iloc[0])
            screening = pdf[pdf["phase"] == "screening"]
            if len(screening):
                row = screening.sort_values(place).iloc[0]
                found = (*(int(row[c]) for c in place), float(row["trade_price"]))
                first = found if first[0] is None else min(first, found)
                highest = float(screening["trade_price"].max())
                top = highest if top is None else max(top, highest)
            monitoring = pdf[pdf["phase"] == "monitoring"]
            for held, column in zip(ticks, [*place, "trade_price"]):
                held += monitoring[column].tolist()
        state.update((*first, top, *ticks))
        if close_ms is not None:
            state.setTimeoutTimestamp(close_ms)

    return update


def tagged_stream(ticks: DataFrame, p: sg.SurgeParams, watermark: str) -> DataFrame:
    """Valid phase ticks of tradable markets, with the session's close in epoch
    milliseconds for the state timeout, and all rows without a market."""
    session_zone = ticks.sparkSession.conf.get("spark.sql.session.timeZone")
    unreadable = F.col("market").isNull()
    local = sg.local_micros(F.col("ts"), p.zone)
    tagged = ticks.withWatermark("ts", watermark).where(unreadable | (F.col("trade_price") > 0)).select(
        "*", sg.local_date(local).alias("session_date"), sg.phase_of(sg.second_of_day(local), p).alias("phase"),
    ).where(unreadable | (
        F.col("phase").isNotNull() & F.col("market").startswith(sg.QUOTE_PREFIX) & ~F.col("market").isin(*sg.DENY_LIST)))
    close_local = F.to_timestamp_ntz(F.concat_ws(" ", F.col("session_date").cast("string"), F.lit(p.monitoring_end)))
    close = F.convert_timezone(F.lit(p.zone), F.lit(session_zone), close_local).cast("timestamp")
    return tagged.select("ts", "session_date", "market", "seq", "position", "trade_price", "phase",
                         F.unix_micros("ts").alias("ts_us"), F.unix_millis(close).alias("close_ms"))


def market_signals(ticks: DataFrame, p: sg.SurgeParams = sg.DEFAULTS, watermark: str = "1 hour") -> DataFrame:
    """Streaming DataFrame of per-market signals, emitted when sessions close."""
    tagged = tagged_stream(ticks, p, watermark)
    return tagged.groupBy("session_date", "market").applyInPandasWithState(
        _update(p), SIGNAL_SCHEMA, _STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout
    )


def select_first_k(signals: DataFrame, k: int) -> DataFrame:
    with_ts = signals.where("market is not null").withColumn("ts", F.timestamp_micros("ts_us"))
    return sg.first_k_signals(with_ts, k, ("ts", "seq", "position", "market"))


def start_surge_stream(
    ticks: DataFrame,
    out_dir: str,
    p: sg.SurgeParams = sg.DEFAULTS,
    watermark: str = "1 hour",
    available_now: bool = True,
):
    """Start the stream: selections are appended to ``out_dir/signals`` and
    the numbers of unreadable polls to ``out_dir/unreadable``; the checkpoint is
    kept in ``out_dir/checkpoint``."""

    def write_batch(batch: DataFrame, epoch: int) -> None:
        batch.persist()
        folder = f"batch={epoch:08d}"
        select_first_k(batch, p.selections).write.mode("overwrite").parquet(f"{out_dir}/signals/{folder}")
        batch.where("unreadable > 0").select("session_date", "unreadable").write.mode("overwrite").parquet(
            f"{out_dir}/unreadable/{folder}")
        batch.unpersist()

    writer = (
        market_signals(ticks, p, watermark)
        .writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", f"{out_dir}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


class LateTicks(StreamingQueryListener):
    """Counts, per query, the rows that arrived behind the watermark."""

    def __init__(self) -> None:
        self.totals: Counter[str] = Counter()
        self.ended: defaultdict[str, Event] = defaultdict(Event)  # by run

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self.totals[str(event.progress.id)] += sum(op.numRowsDroppedByWatermark for op in event.progress.stateOperators)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self.ended[str(event.runId)].set()


def read_selections(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(f"{out_dir}/signals").drop("batch")
