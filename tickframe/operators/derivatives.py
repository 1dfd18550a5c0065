"""Derivatives analytics: squeeze signals, the squeeze report and the daily market summary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.timeutil import interval_micros, window_start
from tickframe.operators import bars, risk, topk
from tickframe.operators.prices import last_prices
from tickframe.operators.totals import running_total

LIQUIDATION_TIES = ["exchange", "side", "price", "quantity"]


def _signal(long_n, short_n, ratio: float):
    return (
        F.when(short_n > F.lit(ratio) * long_n, F.lit("short_squeeze"))
        .when(long_n > F.lit(ratio) * short_n, F.lit("long_squeeze"))
        .otherwise(F.lit("neutral"))
    )


def notional_sums():
    notional = F.col("price") * F.col("quantity")
    is_long = F.col("side") == F.lit("Long")
    return (
        F.coalesce(F.sum(F.when(is_long, notional)), F.lit(0.0)).alias("long_notional"),
        F.coalesce(F.sum(F.when(~is_long, notional)), F.lit(0.0)).alias("short_notional"),
    )


def squeeze_signal(liquidations: DataFrame, n: int = 100, ratio: float = 2.0) -> DataFrame:
    """Per symbol, long versus short liquidation notional over its n newest liquidations."""
    order = [F.col("timestamp").desc()] + [F.col(c).desc_nulls_last() for c in LIQUIDATION_TIES]
    newest = topk.top_n_per_group(liquidations, ["symbol"], order, n)
    g = newest.groupBy("symbol").agg(F.count(F.lit(1)).alias("liquidations"), *notional_sums())
    return g.withColumn("signal", _signal(F.col("long_notional"), F.col("short_notional"), ratio))


def squeeze_report(
    liquidations: DataFrame, open_interest: DataFrame, trades: DataFrame, symbol: str = "BTC-USD", ratio: float = 2.0
) -> DataFrame:
    """The squeeze answer for one symbol: signal, newest liquidations, open interest and prices."""
    liq = topk.recent_liquidations(liquidations, symbol, 100)
    # A global aggregate always yields one row, so a symbol without
    # liquidations still gets a neutral signal with zero notionals.
    sig = liq.agg(*notional_sums()).select(
        F.lit("signal").alias("section"),
        F.lit(1).alias("rank"),
        "long_notional",
        "short_notional",
        _signal(F.col("long_notional"), F.col("short_notional"), ratio).alias("signal"),
    )
    liq_rows = liq.select(
        F.lit("liquidation").alias("section"), "rank", "timestamp", "side", "price", "quantity", "notional"
    )
    oi_rows = topk.recent_open_interest(open_interest, symbol, 50).select(
        F.lit("open_interest").alias("section"), "rank", "timestamp", "oi_value", F.col("notional_value").alias("notional")
    )
    px_rows = topk.historical_trades(trades, symbol, 50).select(
        F.lit("price").alias("section"), "rank", F.col("time_exchange").alias("timestamp"), "price", "quantity"
    )
    out = sig
    for part in (liq_rows, oi_rows, px_rows):
        out = out.unionByName(part, allowMissingColumns=True)
    cols = [
        "section", "rank", "timestamp", "side", "price", "quantity", "notional",
        "oi_value", "long_notional", "short_notional", "signal",
    ]
    return out.select(*cols)


SUMMARY_COLUMNS = [
    "open", "high", "low", "close", "volume", "vwap", "volatility",
    "long_notional", "short_notional", "mean_funding_rate", "last_oi", "mean_sentiment",
]


def daily_market_summary(
    trades: DataFrame, liquidations: DataFrame, funding: DataFrame, open_interest: DataFrame, sentiment: DataFrame
) -> DataFrame:
    """One row per symbol and UTC day present in any input, joining every feed's daily figures.

    Each feed is aggregated to ``(symbol, day)`` on its own; the partial rows
    are then stacked and folded with one more aggregation instead of a chain
    of outer joins, so the combination costs a single shuffle of small rows.
    """
    day_bars = bars.ohlcv_bars(trades, "1 day").select(
        F.col("symbol_id").alias("symbol"), F.to_date("window_start").alias("day"), "open", "high", "low", "close", "volume"
    )
    vwap = bars.vwap_daily(trades).select(
        F.col("symbol_id").alias("symbol"), F.to_date("window_start").alias("day"), "vwap"
    )
    vol = risk.realized_volatility(trades, "1 day").select(
        F.col("symbol_id").alias("symbol"),
        F.date_sub(F.to_date("window_end"), 1).alias("day"),
        "volatility",
    )
    liq = liquidations.groupBy("symbol", F.to_date("timestamp").alias("day")).agg(*notional_sums())
    fund = funding.groupBy("symbol", F.to_date("timestamp").alias("day")).agg(
        F.avg("funding_rate").alias("mean_funding_rate")
    )
    oi_key = F.struct("timestamp", F.col("oi_value").isNotNull(), "oi_value")
    oi = open_interest.groupBy("symbol", F.to_date("timestamp").alias("day")).agg(
        F.max_by("oi_value", oi_key).alias("last_oi")
    )
    sent = sentiment.groupBy("symbol", F.to_date("timestamp").alias("day")).agg(
        F.avg("sentiment_score").alias("mean_sentiment")
    )
    # Liquidation sums are zero-filled only on days that have liquidations.
    parts = [day_bars, vwap, vol, liq, fund, oi, sent]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    return stacked.groupBy("symbol", "day").agg(*[F.max(c).alias(c) for c in SUMMARY_COLUMNS])


def open_interest_trend(open_interest: DataFrame, trades: DataFrame) -> DataFrame:
    """Per symbol, exchange and hour, open interest and price with their change since the last hour that had both.

    The hour's open interest is its latest reading, its price that of the
    symbol's last trade on any exchange. ``strong_trend`` tells that both rose.
    """
    keys = ["symbol", "exchange"]
    reading = F.max_by("oi_value", F.struct("timestamp", "oi_value")).alias("oi_value")
    hour = window_start("timestamp", "1 hour").alias("hour")
    held = open_interest.where("oi_value is not null").groupBy(*keys, hour).agg(reading)
    prices = last_prices(trades, "1 hour").toDF("symbol", "hour", "price")
    # one row an hour is left, so that even a busy symbol's hours are few
    before = Window.partitionBy(*keys).orderBy("hour")
    rows = held.join(prices, ["symbol", "hour"]).select(
        *keys, "hour", "oi_value", "price", F.lag("oi_value").over(before).alias("old_oi"), F.lag("price").over(before).alias("old_price")
    )
    return rows.select(
        *keys, "hour", "oi_value", "price",
        (F.try_divide("oi_value", "old_oi") - 1).alias("oi_change"),
        (F.col("price") / F.col("old_price") - 1).alias("price_change"),
        ((F.col("oi_value") > F.col("old_oi")) & (F.col("price") > F.col("old_price"))).alias("strong_trend"),
    )


FUNDING_PERIOD = "8 hours"  # paid at 00:00, 08:00 and 16:00 UTC


def funding_yield(funding: DataFrame, span: str = "30 days") -> DataFrame:
    """What a long position of one unit received at each funding payment, and in total up to it.

    A payment takes the latest reading since the one before it, its own moment
    included. Negative amounts are paid. Totals are summed within spans of
    time and carried on from span to span.
    """
    keys = ["symbol", "exchange"]
    period = interval_micros(FUNDING_PERIOD)
    paid_at = F.timestamp_micros(-F.floor(-F.unix_micros("timestamp") / F.lit(period)) * period)
    values = F.struct("timestamp", "funding_rate", "mark_price")
    latest = funding.where("funding_rate is not null").groupBy(*keys, paid_at.alias("paid_at")).agg(F.max(values).alias("r"))
    payments = latest.select(*keys, "paid_at", "r.funding_rate", "r.mark_price", (-F.col("r.funding_rate") * F.col("r.mark_price")).alias("payment"))
    totals = running_total(payments, keys, "paid_at", "payment", span)
    return totals.withColumnRenamed("total", "total_payment")
