"""Tick-signal queries over the ``ticks`` and ``fills`` tables (batch form)."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskbook.operators import signals as sg
from riskbook.session import read_table, run_dir
from riskbook.sources.upsert import is_folder
from riskbook.streaming import surge


def _ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ticks")


def session_phases(spark: SparkSession, base_dir: str) -> DataFrame:
    return sg.session_phases(_ticks(spark, base_dir))


def market_universe(spark: SparkSession, base_dir: str) -> DataFrame:
    return sg.market_universe(_ticks(spark, base_dir))


def baseline_change(spark: SparkSession, base_dir: str) -> DataFrame:
    return sg.baseline_change(_ticks(spark, base_dir))


def pre_surge_exclusions(spark: SparkSession, base_dir: str) -> DataFrame:
    return sg.pre_surge_exclusions(sg.baseline_change(_ticks(spark, base_dir), distinct=False))


def surge_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    changes = sg.baseline_change(_ticks(spark, base_dir), distinct=False)
    return sg.surge_signals(changes, sg.pre_surge_exclusions(changes))


def first_k_signals(spark: SparkSession, base_dir: str) -> DataFrame:
    return sg.first_k_signals(surge_signals(spark, base_dir))


def round_to_tick(spark: SparkSession, base_dir: str) -> DataFrame:
    return sg.round_to_tick(_ticks(spark, base_dir))


def take_profit(spark: SparkSession, base_dir: str) -> DataFrame:
    return sg.take_profit(read_table(spark, base_dir, "fills"))


def surge_trade_results(spark: SparkSession, base_dir: str) -> DataFrame:
    """The surge strategy replayed on past ticks, one row per trade."""
    return sg.trade_results(_ticks(spark, base_dir), first_k_signals(spark, base_dir))


class StreamSource(NamedTuple):
    table: str
    schema: T.StructType
    time_col: str
    to_ticks: Callable[[DataFrame], DataFrame]


TRADES = StreamSource("ticks", surge.TICK_SCHEMA, "ts", surge.trade_ticks)
POLLS = StreamSource("ticker_snapshots", surge.POLL_SCHEMA, "polled_at", surge.snapshot_ticks)


def _stream_selections(spark: SparkSession, base_dir: str, source: StreamSource, out_dir: str | None,
                       complete: bool | None, max_files_per_trigger: int | None, watermark: str | None) -> DataFrame:
    table, schema, time_col, to_ticks = source
    complete = out_dir is None if complete is None else complete
    out = out_dir or run_dir(spark, f"{table}_surges")
    path = f"{base_dir.rstrip('/')}/{table}.parquet"
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Spark streams folders: a single file is picked from its folder by name.
    landed = reader.parquet(path) if is_folder(spark, path) else reader.option(
        "pathGlobFilter", f"{table}.parquet").parquet(base_dir)
    times = spark.read.parquet(path).select(F.col(time_col).alias("ts"))
    watermark = watermark or (surge.time_span(times) if complete else "1 hour")
    marker, control_dir = surge.end_of_input_marker(times, watermark), f"{out}/control"
    marker.limit(0).write.mode("append").parquet(control_dir)
    control = spark.readStream.schema(surge.TICK_SCHEMA).parquet(control_dir)
    ticks = to_ticks(landed).unionByName(surge.trade_ticks(control))
    late = surge.LateTicks()
    spark.streams.addListener(late)
    try:
        # The marker must not overtake files that wait for a later batch.
        for closing in ([False, True] if complete and max_files_per_trigger else [complete]):
            if closing:
                marker.write.mode("append").parquet(control_dir)
            query = surge.start_surge_stream(ticks, out, watermark=watermark)
            query.awaitTermination()
            late.ended[str(query.runId)].wait(30)
    finally:
        spark.streams.removeListener(late)
    spark.createDataFrame([(late.totals[str(query.id)],)], "late_ticks long").write.mode("append").parquet(f"{out}/late_ticks")
    return surge.read_selections(spark, out)


def surge_signal_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None, complete: bool | None = None,
                        max_files_per_trigger: int | None = None, watermark: str | None = None) -> DataFrame:
    """Run the streaming surge job over the ``ticks`` table read as a stream
    and return the selections in its signals table.

    Without ``out_dir``, all sessions count as complete: they are closed at the
    end, and files may come in any order.  With ``out_dir``, a run continues with
    the ticks landed since the last one, and the latest session stays open until
    ticks of a later one arrive or ``complete=True`` closes it; ``watermark``
    ("1 hour") must then cover the disorder of the files.  Each run adds a row
    with its number of late ticks to ``out_dir/late_ticks``.
    """
    return _stream_selections(spark, base_dir, TRADES, out_dir, complete, max_files_per_trigger, watermark)


def polled_surge_stream(spark: SparkSession, base_dir: str, out_dir: str | None = None, complete: bool | None = None,
                        max_files_per_trigger: int | None = None, watermark: str | None = None) -> DataFrame:
    """The same job over polled price snapshots, in the form in which an exchange
    serves them.  Polls that cannot be read are skipped and counted per session
    in ``out_dir/unreadable``."""
    return _stream_selections(spark, base_dir, POLLS, out_dir, complete, max_files_per_trigger,
                              watermark).withColumnRenamed("seq", "poll_id")
