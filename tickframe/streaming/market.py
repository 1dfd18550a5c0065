"""Event-time market streams: bars, running VWAP, risk fan-out, latency alerts."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.functions.timeutil import interval_micros
from tickframe.operators import bars, risk
from tickframe.operators.latency import p99_of
from tickframe.sinks import topics
from tickframe.sinks.hot_table import merge_batch
from tickframe.streaming.runner import batch_folder, run_available, run_batches, start_available

WATERMARK_DELAY = "5 seconds"


def with_event_time(stream: DataFrame, time_col: str = "time_exchange", delay: str = WATERMARK_DELAY) -> DataFrame:
    """Rows with an event time, watermarked ``delay`` behind the largest time seen.

    Rows for a window the watermark has already closed are dropped; late
    rows for an open window still count.
    """
    return stream.filter(F.col(time_col).isNotNull()).withWatermark(time_col, delay)


def stream_bars(stream: DataFrame, interval: str = "1 minute") -> DataFrame:
    """Tumbling bars, each emitted once (append mode) when the watermark passes its end."""
    return bars.ohlcv_bars(with_event_time(stream), interval)


def stream_vwap(stream: DataFrame) -> DataFrame:
    """Running daily VWAP per symbol (update mode: changed keys after every batch)."""
    return bars.vwap_daily(with_event_time(stream))


def write_updates(updates: DataFrame, root: str) -> None:
    """Run an update-mode stream, keeping every batch's changed rows with its batch id."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite").parquet(batch_folder(root, batch_id))

    run_batches(updates, os.path.dirname(root), os.path.basename(root), handle, mode="update")


def latest_updates(spark: SparkSession, root: str, keys) -> DataFrame:
    """Last value per key over all written batches."""
    from pyspark.sql import Window

    u = spark.read.parquet(root)
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return u.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r", "batch_id", "batch")


def upsert_latest_vwap(spark: SparkSession, stream: DataFrame, folder: str) -> str:
    """Keep the hot table of each symbol's current daily VWAP, merged per batch by symbol_id."""
    table = os.path.join(folder, "latest_vwap")

    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, table, batch, batch_id, "symbol_id", "window_start")

    run_batches(stream_vwap(stream), folder, "latest_vwap", handle, mode="update")
    return table


RISK_SCHEMA = "symbol_id string, window_end timestamp, volatility double, liquidity double, rsi double, cvar_95 double"
BAR_SCHEMA = "symbol_id string, window_end timestamp, open double, high double, low double, close double, volume double"


def stream_risk_fanout(spark: SparkSession, stream: DataFrame, folder: str, interval: str = "1 minute") -> dict[str, str]:
    """One windowed trade stream feeding three sinks: risk topic, bar topic and bar archive.

    The watermark hands over each closed window once, as a bar with its
    ordered ticks, and the same rows feed every sink. Sinks write per-batch
    folders, so a replayed batch overwrites its own output.
    """
    sinks = {
        "metrics_topic": os.path.join(folder, "metrics_topic"),
        "bars_topic": os.path.join(folder, "bars_topic"),
        "bar_archive": os.path.join(folder, "bar_archive"),
    }

    def publish(closed: DataFrame, batch_id: int) -> None:
        closed = closed.persist()
        scored = risk.risk_from_history(closed)
        bar_rows = closed.drop("price_history", "vol_history")
        topics.to_messages(scored, "symbol_id").write.mode("overwrite").json(batch_folder(sinks["metrics_topic"], batch_id))
        topics.to_messages(bar_rows, "symbol_id").write.mode("overwrite").json(batch_folder(sinks["bars_topic"], batch_id))
        topics.archive_json(bar_rows, batch_folder(sinks["bar_archive"], batch_id), mode="overwrite")
        closed.unpersist()

    run_batches(bars.ohlcv_history(with_event_time(stream), interval), folder, "risk", publish)
    return sinks


def publish_bars(stream: DataFrame, folder: str, interval: str = "1 minute") -> str:
    """Publish each bar, when the watermark closes it, as a message keyed by symbol; returns the topic's folder."""
    closed = stream_bars(stream, interval)
    end = F.timestamp_micros(F.unix_micros("window_start") + interval_micros(interval)).alias("window_end")
    messages = topics.to_messages(closed.select("symbol_id", end, *bars.BAR_VALUES), "symbol_id")
    return run_available(messages, folder, "bars", fmt="json")


def read_topic(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Messages written by the topic sinks, parsed back into rows."""
    m = spark.read.schema("key string, value string").json(path)
    return m.select(F.from_json("value", schema, {"timestampFormat": topics.ISO_MICROS}).alias("r")).select("r.*")


def stream_latency_p99(
    spark: SparkSession, stream: DataFrame, folder: str, interval: str = "5 minutes", delay: str = WATERMARK_DELAY
) -> str:
    """Windowed exact p99 of positive ingestion latency on ingest time, each window emitted once.

    The state counts equal latencies of the open windows; the watermark hands
    over a window's counts when it closes, and they are ranked then. Returns
    the output folder.
    """
    out = os.path.join(folder, "p99")
    # Rows without a positive latency still move the watermark on, so they are counted as null.
    positive = F.col("time_ingest") > F.col("time_exchange")
    seconds = (F.unix_micros("time_ingest") - F.unix_micros("time_exchange")) / F.lit(1_000_000.0)
    counts = (
        with_event_time(stream, "time_ingest", delay)
        .groupBy(F.window("time_ingest", interval).alias("w"), F.when(positive, seconds).alias("latency"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.col("w.start").alias("window_start"), "latency", "rows")
    )

    def rank(closed: DataFrame, batch_id: int) -> None:
        p99_of(closed, weight=F.col("rows")).write.mode("overwrite").parquet(batch_folder(out, batch_id))

    run_batches(counts, folder, "p99", rank)
    return out


def clean_market_data(stream: DataFrame, folder: str, wash_tags=("wash",)) -> dict[str, str]:
    """The cleaned market-data job: drop wash trades, then 1-second and 1-minute bars,
    daily VWAP and a snappy archive of the clean rows, each its own checkpointed query."""
    rows = with_event_time(stream)
    tags = F.array(*[F.lit(t) for t in wash_tags]).cast("array<string>")
    wash = F.coalesce(F.arrays_overlap("tags", tags), F.lit(False))
    # A filter on the event time stays above the watermark, which wash trades then move on too.
    clean = rows.filter(F.when(F.col("time_exchange") >= F.timestamp_micros(F.lit(-(10**16))), ~wash))
    started = {
        "bars_1s": start_available(bars.ohlcv_bars(clean, "1 second"), folder, "bars_1s"),
        "bars_1m": start_available(bars.ohlcv_bars(clean, "1 minute"), folder, "bars_1m"),
        "vwap_daily": start_available(bars.vwap_daily(clean), folder, "vwap_daily"),
        "archive": start_available(
            clean.select(*topics.TRADE_ARCHIVE_CLEAN), folder, "archive", options={"compression": "snappy"}
        ),
    }
    for query, _ in started.values():
        query.awaitTermination()
    return {name: path for name, (_, path) in started.items()}
