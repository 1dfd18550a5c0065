"""OHLCV bars and VWAP.

All bars group by ``(symbol, tumbling window)``. Open and close are the
first and last price in the total order ``(time_exchange, sequence)``,
computed with ``min_by``/``max_by`` on a packed key so the aggregate stays a
hash aggregate with map-side partial aggregation: one shuffle on the group
key, and a hot symbol is spread over its windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.ordering import event_order
from tickframe.functions.timeutil import TIMEFRAMES, interval_micros


def timed(trades: DataFrame, time_col: str = "time_exchange") -> DataFrame:
    """Rows that carry an event time."""
    return trades.filter(F.col(time_col).isNotNull())


BAR_VALUES = ["open", "high", "low", "close", "volume"]


def _bar_aggs(order):
    return [
        F.min_by("price", order).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        F.max_by("price", order).alias("close"),
        F.sum("quantity").alias("volume"),
    ]


def ohlcv_bars(trades: DataFrame, interval: str = "1 minute") -> DataFrame:
    """Bars per symbol and epoch-aligned window, labelled by window start.

    Empty windows give no row; repeated rows count each time.
    """
    t = timed(trades).withColumn("_ord", event_order("time_exchange", "sequence"))
    return (
        t.groupBy("symbol_id", F.window("time_exchange", interval).alias("w"))
        .agg(*_bar_aggs(F.col("_ord")))
        .select("symbol_id", F.col("w.start").alias("window_start"), "open", "high", "low", "close", "volume")
    )


def bars_with_late_trades(trades: DataFrame, interval: str = "1 minute", delay: str = "5 seconds") -> DataFrame:
    """Every bar twice: as published when its window closed, and with the trades that came later.

    A trade is late when it arrives more than ``delay`` after the end of its
    window. ``late_trades`` counts them; the ``published_`` values leave them
    out and are null when all trades of the window were late.
    """
    window = F.window("time_exchange", interval)
    t = timed(trades).select("symbol_id", "price", "quantity", window.alias("w"), event_order("time_exchange", "sequence").alias("_ord"), "time_ingest")
    late = F.unix_micros("time_ingest") > F.unix_micros("w.end") + interval_micros(delay)
    t = t.withColumn("_late", F.coalesce(late, F.lit(False)))
    on_time = t.select("*", *[F.when(~F.col("_late"), F.col(c)).alias(f"_on_time{c}") for c in ("price", "quantity", "_ord")])
    published = [
        F.min_by("_on_timeprice", "_on_time_ord").alias("published_open"),
        F.max("_on_timeprice").alias("published_high"),
        F.min("_on_timeprice").alias("published_low"),
        F.max_by("_on_timeprice", "_on_time_ord").alias("published_close"),
        F.sum("_on_timequantity").alias("published_volume"),
    ]
    bars = on_time.groupBy("symbol_id", "w").agg(F.count_if("_late").alias("late_trades"), *published, *_bar_aggs(F.col("_ord")))
    columns = ["late_trades", *[f"published_{name}" for name in BAR_VALUES], *BAR_VALUES]
    return bars.select("symbol_id", F.col("w.start").alias("window_start"), *columns)


def ohlcv_history(trades: DataFrame, interval: str = "1 minute") -> DataFrame:
    """Bars labelled by window end, with the window's ordered price and size series.

    One sorted ``collect_list`` of (order, price, quantity) yields both
    arrays aligned element by element. The arrays hold one window of one
    symbol, so the interval bounds their length.
    """
    t = timed(trades).withColumn("_ord", event_order("time_exchange", "sequence"))
    g = t.groupBy("symbol_id", F.window("time_exchange", interval).alias("w")).agg(
        *_bar_aggs(F.col("_ord")),
        F.sort_array(F.collect_list(F.struct("_ord", "price", "quantity"))).alias("_ticks"),
    )
    return g.select(
        "symbol_id",
        F.col("w.end").alias("window_end"),
        "open",
        "high",
        "low",
        "close",
        "volume",
        F.col("_ticks.price").alias("price_history"),
        F.col("_ticks.quantity").alias("vol_history"),
    )


def ohlcv_minmax(trades: DataFrame, interval: str = "1 minute") -> DataFrame:
    """The min/max bar variant: open = low = min, close = high = max, labelled by last trade time."""
    g = timed(trades).groupBy("symbol_id", F.window("time_exchange", interval).alias("w")).agg(
        F.min("price").alias("_lo"),
        F.max("price").alias("_hi"),
        F.sum("quantity").alias("volume"),
        F.max("time_exchange").alias("window_end"),
    )
    return g.select(
        "symbol_id",
        F.col("w.start").alias("window_start"),
        "window_end",
        F.col("_lo").alias("open"),
        F.col("_hi").alias("high"),
        F.col("_lo").alias("low"),
        F.col("_hi").alias("close"),
        "volume",
    )


def vwap_daily(trades: DataFrame) -> DataFrame:
    """VWAP and accumulated volume per symbol and UTC day, zero sizes included."""
    g = timed(trades).groupBy("symbol_id", F.window("time_exchange", "1 day").alias("w")).agg(
        F.sum(F.col("price") * F.col("quantity")).alias("_pv"),
        F.sum("quantity").alias("accumulated_volume"),
    )
    return g.select(
        "symbol_id",
        F.col("w.start").alias("window_start"),
        F.try_divide("_pv", F.nullif(F.col("accumulated_volume"), F.lit(0.0))).alias("vwap"),
        "accumulated_volume",
    )


def vwap_minute(trades: DataFrame, interval: str = "1 minute") -> DataFrame:
    """VWAP over trades with positive size only; a window of zero-size trades gives no row."""
    g = (
        timed(trades)
        .filter(F.col("quantity") > 0)
        .groupBy("symbol_id", F.window("time_exchange", interval).alias("w"))
        .agg(F.sum(F.col("price") * F.col("quantity")).alias("_pv"), F.sum("quantity").alias("volume"))
    )
    return g.select(
        "symbol_id",
        F.col("w.start").alias("window_start"),
        (F.col("_pv") / F.col("volume")).alias("vwap"),
        "volume",
    )


def resample_bars(bars: DataFrame, timeframe: str = "1m", limit: int = 100) -> DataFrame:
    """Regroup one-minute bars (labelled by their end) into a coarser timeframe.

    A bar covers the minute ending at ``timestamp``, so it is placed by the
    minute's start. Returns each symbol's ``limit`` newest resampled bars.
    """
    from tickframe.operators.topk import top_n_per_group

    interval = TIMEFRAMES[timeframe]
    if "msg_id" in bars.columns:
        # A bar sent more than once: keep the copy from the earliest message.
        first = F.min_by(F.struct("open", "high", "low", "close", "volume"), F.col("msg_id"))
        bars = bars.groupBy("symbol", "timestamp").agg(first.alias("_b")).select("symbol", "timestamp", "_b.*")
    b = bars.withColumn("_start", F.col("timestamp") - F.expr("INTERVAL 1 MINUTE"))
    g = b.groupBy("symbol", F.window("_start", interval).alias("w")).agg(
        F.min_by("open", F.col("timestamp")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", F.col("timestamp")).alias("close"),
        F.sum("volume").alias("volume"),
    )
    g = g.select("symbol", F.col("w.start").alias("window_start"), "open", "high", "low", "close", "volume")
    return top_n_per_group(g, ["symbol"], [F.col("window_start").desc()], limit).drop("rank")
