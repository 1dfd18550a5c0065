"""Streaming jobs over the landed tables, each run until it has caught up and read back."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import defi
from tickframe.operators.usage import EXEMPT_USER, resolve_entitlements
from tickframe.plans.defaults import AS_OF
from tickframe.session import run_dir
from tickframe.sinks import topics
from tickframe.sinks.hot_table import read_latest
from tickframe.sources import loaders
from tickframe.sources.topics import read_bars, read_trades
from tickframe.streaming import market as sm
from tickframe.streaming import alerts, limits, stateful
from tickframe.streaming.runner import batch_folder, run_available, run_batches
from tickframe.tables import read_table, stream_table


def _tick_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return stream_table(spark, base_dir, "trade_ticks")


def stream_ohlcv_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = run_dir(spark, "stream-bars")
    return spark.read.parquet(run_available(sm.stream_bars(_tick_stream(spark, base_dir)), folder, "bars"))


def stream_vwap(spark: SparkSession, base_dir: str) -> DataFrame:
    root = os.path.join(run_dir(spark, "stream-vwap"), "updates")
    sm.write_updates(sm.stream_vwap(_tick_stream(spark, base_dir)), root)
    return sm.latest_updates(spark, root, ["symbol_id", "window_start"])


def upsert_latest_vwap(spark: SparkSession, base_dir: str) -> DataFrame:
    table = sm.upsert_latest_vwap(spark, _tick_stream(spark, base_dir), run_dir(spark, "hot-vwap"))
    return read_latest(spark, table).select("symbol_id", "window_start", "vwap", "accumulated_volume")


def stream_risk_fanout(spark: SparkSession, base_dir: str) -> DataFrame:
    sinks = sm.stream_risk_fanout(spark, _tick_stream(spark, base_dir), run_dir(spark, "risk-fanout"))
    return sm.read_topic(spark, sinks["metrics_topic"], sm.RISK_SCHEMA)


def stream_latency_p99(spark: SparkSession, base_dir: str) -> DataFrame:
    out = sm.stream_latency_p99(spark, _tick_stream(spark, base_dir), run_dir(spark, "latency-p99"))
    return spark.read.parquet(out).select("window_start", "n", "p99_s")


def clean_market_data_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    out = sm.clean_market_data(_tick_stream(spark, base_dir), run_dir(spark, "clean-market"))
    return spark.read.parquet(out["bars_1m"])


def replay_trades_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the trades as messages, then read their topic as a stream of typed rows into a table."""
    folder = run_dir(spark, "topic-trades")
    topic = os.path.join(folder, "topic")
    topics.write_messages(topics.to_messages(read_table(spark, base_dir, "trade_ticks"), "symbol_id"), topic)
    return spark.read.parquet(run_available(read_trades(spark, topic, stream=True), folder, "trades"))


def _bar_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    return loaders.bar_messages(stream_table(spark, base_dir, "feed_messages"), AS_OF)


def stream_il_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    bars = _bar_stream(spark, base_dir).filter(F.col("parsed")).withWatermark("timestamp", sm.WATERMARK_DELAY)
    folder = run_dir(spark, "il-hourly")
    return spark.read.parquet(run_available(defi.impermanent_loss_hourly(bars, "1 hour"), folder, "il"))


def published_bars_il_hourly(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Hourly impermanent loss, to nine decimals, of the bars that the trade stream publishes to their topic.

    Both streams go on in ``folder`` where an earlier run of the job stopped.
    """
    folder = folder or run_dir(spark, "published-il")
    published = sm.publish_bars(_tick_stream(spark, base_dir), folder)
    bars = read_bars(spark, published).select(F.col("symbol_id").alias("symbol"), F.col("window_end").alias("timestamp"), "close")
    scored = defi.impermanent_loss_hourly(bars, "1 hour").withColumn("il_score", F.round("il_score", 9))
    return spark.read.parquet(run_available(scored, folder, "il"))


def stream_price_alerts(spark: SparkSession, base_dir: str, threshold: float = 0.02, folder: str | None = None) -> DataFrame:
    """Alerts on prices that jump from one minute to the next, from the raw trade topic.

    The stream goes on in ``folder`` where an earlier run of the job stopped.
    """
    trades = loaders.trade_messages(stream_table(spark, base_dir, "feed_messages"), AS_OF)
    topic = alerts.stream_price_alerts(spark, trades, folder or run_dir(spark, "price-alerts"), threshold)
    return sm.read_topic(spark, topic, alerts.ALERT_SCHEMA)


def topic_il_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly impermanent loss of the bars that the risk fan-out publishes, read back from their topic."""
    folder = run_dir(spark, "topic-il")
    sinks = sm.stream_risk_fanout(spark, _tick_stream(spark, base_dir), folder)
    bars = read_bars(spark, sinks["bars_topic"]).select(F.col("symbol_id").alias("symbol"), F.col("window_end").alias("timestamp"), "close")
    return spark.read.parquet(run_available(defi.impermanent_loss_hourly(bars, "1 hour"), folder, "il"))


def stream_il_rolling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rolling impermanent loss with per-symbol state; stopped and resumed once from its checkpoint."""
    folder = run_dir(spark, "il-rolling")
    path = None
    for _ in range(2):
        path = run_available(stateful.stream_il_rolling(_bar_stream(spark, base_dir)), folder, "defi_risk")
    return spark.read.parquet(path)


def _resolved_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    requests = stream_table(spark, base_dir, "api_requests")
    # File order: files in the order the source lists them, rows by position.
    order = F.struct(
        F.col("_metadata.file_modification_time").alias("modified"),
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.row_index").alias("row"),
    )
    requests = requests.withColumn("_file_order", order)
    return resolve_entitlements(
        requests,
        read_table(spark, base_dir, "api_keys"),
        read_table(spark, base_dir, "user_subscriptions"),
        read_table(spark, base_dir, "subscription_tiers"),
        keep=("_file_order",),
    )


def stream_rate_limits(spark: SparkSession, base_dir: str) -> DataFrame:
    folder = run_dir(spark, "rate-limits")
    out = limits.stream_rate_limits(_resolved_stream(spark, base_dir), exempt=EXEMPT_USER)
    return spark.read.parquet(run_available(out, folder, "statuses"))


def bridge_topics_to_tables(spark: SparkSession, base_dir: str) -> DataFrame:
    """The loader service: trade, bar and metric topics into trades, ohlcv_1m, market_risk and defi_risk.

    One stream of landed messages feeds the three stateless loaders through
    ``foreachBatch`` (per-batch folders, so replays are idempotent), and a
    second, stateful query keeps the rolling impermanent loss for defi_risk.
    Returns the row count of every table.
    """
    folder = run_dir(spark, "bridge")
    tables = {name: os.path.join(folder, name) for name in ("trades", "ohlcv_1m", "market_risk")}

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        outputs = {
            "trades": (loaders.load_trade_messages(batch, AS_OF), "timestamp"),
            "ohlcv_1m": (loaders.load_bar_messages(batch, AS_OF), "timestamp"),
            "market_risk": (loaders.load_risk_messages(batch, AS_OF), "timestamp"),
        }
        for name, (rows, time_col) in outputs.items():
            rows.withColumn("date", F.to_date(time_col)).write.mode("overwrite").partitionBy("date").parquet(
                batch_folder(tables[name], batch_id)
            )
        batch.unpersist()

    run_batches(stream_table(spark, base_dir, "feed_messages"), folder, "loaders", handle)
    tables["defi_risk"] = run_available(
        stateful.stream_il_rolling(_bar_stream(spark, base_dir)), folder, "defi_risk", options={}
    )
    counts = [spark.read.parquet(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
              for name, path in tables.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def stream_subscribed_trades(spark: SparkSession, base_dir: str, trades_first: bool = False) -> DataFrame:
    """Streaming trades routed to the websocket connections subscribed at each trade's time."""
    from tickframe.streaming import routing

    folder = run_dir(spark, "subscribed-trades")
    requests, trades = stream_table(spark, base_dir, "api_requests"), _tick_stream(spark, base_dir)
    return routing.stream_subscribed_trades(spark, requests, trades, folder, trades_first)
