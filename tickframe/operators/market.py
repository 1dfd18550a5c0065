"""Market summaries, filters and projections over the trade table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.timeutil import interval_micros, ts_lit, window_start


def project_trades(trades: DataFrame) -> DataFrame:
    """Pass-through of symbol, price, quantity and exchange time."""
    return trades.select("symbol_id", "price", "quantity", "time_exchange")


def filter_wash_trades(trades: DataFrame, wash_tags: Sequence[str] = ("wash",)) -> DataFrame:
    """Drop trades whose tags share an element with ``wash_tags``; null or empty tags are clean."""
    tags = F.array(*[F.lit(t) for t in wash_tags]) if wash_tags else F.array().cast("array<string>")
    return trades.filter(~F.coalesce(F.arrays_overlap(F.col("tags"), tags), F.lit(False)))


def trailing(
    df: DataFrame, as_of, interval: str = "1 hour", time_col: str = "time_exchange", date_col: str | None = None
) -> DataFrame:
    """Rows with ``time > as_of - interval``: strict, with no upper bound.

    On a day-partitioned table pass ``date_col``: a time predicate alone
    prunes no partition, so the matching date predicate is added too.
    """
    cutoff = F.timestamp_micros(F.unix_micros(ts_lit(as_of)) - F.lit(interval_micros(interval)))
    out = df.filter(F.col(time_col) > cutoff)
    if date_col is not None:
        out = out.filter(F.col(date_col) >= F.to_date(cutoff))
    return out


def symbol_stats(trades: DataFrame) -> DataFrame:
    """Trade count, lowest and highest price per symbol, over every row."""
    return trades.groupBy("symbol_id").agg(
        F.count(F.lit(1)).alias("trade_count"), F.min("price").alias("low"), F.max("price").alias("high")
    )


def trade_counts(trades: DataFrame, as_of, lookback: str = "1 hour", interval: str = "1 minute") -> DataFrame:
    """Trades per epoch-aligned window over the trailing lookback, all symbols together."""
    recent = trailing(trades, as_of, lookback)
    return recent.groupBy(window_start("time_exchange", interval).alias("window_start")).agg(
        F.count(F.lit(1)).alias("trades")
    )


def market_health(trades: DataFrame, as_of) -> DataFrame:
    """One-row health summary.

    A single global aggregate: the exact distinct count of recent symbols is
    the only part that needs more than partial counters, and Spark plans it
    as a two-phase distinct aggregate.
    """
    now = ts_lit(as_of)
    cutoff = F.timestamp_micros(F.unix_micros(now) - F.lit(interval_micros("1 hour")))
    recent = F.col("time_exchange") > cutoff
    g = trades.agg(
        F.count_if(recent).alias("volume_1h"),
        F.count_distinct(F.when(recent, F.col("symbol_id"))).alias("active_symbols"),
        F.count(F.lit(1)).alias("total_trades"),
        F.max("time_exchange").alias("_last"),
    )
    latency = F.coalesce((F.unix_micros(now) - F.unix_micros("_last")) / F.lit(1000.0), F.lit(0.0))
    return g.select(
        F.coalesce("volume_1h", F.lit(0)).cast("bigint").alias("volume_1h"),
        latency.cast("double").alias("latency_ms"),
        F.col("active_symbols").cast("bigint").alias("active_symbols"),
        F.col("total_trades").cast("bigint").alias("total_trades"),
    )


def active_symbols_approx(trades: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Exact trades and approximate distinct symbols per epoch-aligned hour (HyperLogLog++)."""
    t = trades.filter(F.col("time_exchange").isNotNull())
    return t.groupBy(window_start("time_exchange", "1 hour").alias("window_start")).agg(
        F.count(F.lit(1)).alias("trades"), F.approx_count_distinct("symbol_id", rsd).alias("active_symbols")
    )


def union_trade_feeds(ticks: DataFrame, loaded: DataFrame, as_of) -> DataFrame:
    """Stored ticks and trades loaded from the raw topic as one frame; duplicates kept."""
    a = ticks.select(
        F.col("symbol_id").alias("symbol"),
        "price",
        "quantity",
        F.coalesce(F.col("time_exchange"), ts_lit(as_of)).alias("timestamp"),
        "sequence",
        F.lit("ticks").alias("feed"),
    )
    b = loaded.select("symbol", "price", "quantity", "timestamp", "sequence", F.lit("raw_topic").alias("feed"))
    return a.unionByName(b)
