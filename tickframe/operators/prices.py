"""Last trade prices: per time window, and before or at given moments.

Trades are ordered by (time_exchange, sequence, exchange). Only trades with a
time and a price above 0 count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.ordering import event_order
from tickframe.functions.timeutil import window_start


def priced(trades: DataFrame) -> DataFrame:
    return trades.where(F.col("time_exchange").isNotNull() & (F.col("price") > 0))


def finitely_priced(trades: DataFrame) -> DataFrame:
    """Priced trades without infinite prices and those that aren't numbers."""
    return priced(trades).where(F.col("price") < float("inf"))


def open_and_close(trades: DataFrame, interval: str) -> DataFrame:
    """``symbol_id, window_start, open, close`` of each symbol and epoch-aligned window with a finite price."""
    order = event_order("time_exchange", "sequence")
    keys = ["symbol_id", window_start("time_exchange", interval).alias("window_start")]
    by_exchange = finitely_priced(trades).groupBy(*keys, "exchange").agg(
        F.min_by("price", order).alias("open"), F.min(order).alias("opened"), F.max_by("price", order).alias("close"), F.max(order).alias("closed")
    )
    first = F.min_by("open", F.struct("opened", "exchange")).alias("open")
    return by_exchange.groupBy("symbol_id", "window_start").agg(first, F.max_by("close", F.struct("closed", "exchange")).alias("close"))


def last_prices(trades: DataFrame, interval: str) -> DataFrame:
    """``symbol_id, window_start, price``: the last price of each symbol and epoch-aligned window.

    The last trade of each exchange is found first: its order is one number,
    so that trades are aggregated by hash before they are shuffled.
    """
    order = event_order("time_exchange", "sequence")
    keys = ["symbol_id", window_start("time_exchange", interval).alias("window_start")]
    by_exchange = priced(trades).groupBy(*keys, "exchange").agg(F.max_by("price", order).alias("price"), F.max(order).alias("at"))
    last = F.max_by("price", F.struct("at", "exchange")).alias("price")
    return by_exchange.groupBy("symbol_id", "window_start").agg(last)


def price_at(moments: DataFrame, trades: DataFrame, bucket: str = "1 minute") -> DataFrame:
    """``moments`` with the symbol's last ``price`` up to each; null if there is none.

    ``moments`` holds ``symbol_id``, ``at`` and ``strict``: whether a trade at
    that very moment is too late to count. A symbol may have any number of
    moments, also equal ones.

    A moment takes the last trade of its own time bucket that counts, or else
    the last of an earlier bucket. So only trades that share a bucket with a
    moment are put in order, and one row per bucket is carried forward.
    """
    where = moments.withColumn("bucket", window_start("at", bucket))
    buckets = where.select("symbol_id", "bucket").distinct()
    ends = last_prices(trades, bucket).select("symbol_id", F.col("window_start").alias("bucket"), F.col("price").alias("end_price"))
    asked = buckets.withColumn("end_price", F.lit(None).cast("double"))
    # an asked bucket comes before its own last trade, which may lie after the moment
    lines = ends.withColumn("asks", F.lit(1)).unionByName(asked.withColumn("asks", F.lit(0)))
    running = Window.partitionBy("symbol_id").orderBy("bucket", "asks").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    carried = lines.withColumn("carried", F.last("end_price", ignorenulls=True).over(running)).where("asks = 0")

    near = priced(trades).withColumn("bucket", window_start("time_exchange", bucket)).join(buckets, ["symbol_id", "bucket"], "left_semi")
    none = F.lit(None)
    rows = near.select("symbol_id", "bucket", F.col("time_exchange").alias("at"), F.lit(1).alias("turn"), "sequence", "exchange", "price", none.alias("moment"))
    asking = where.select(
        "symbol_id", "bucket", "at", F.when(F.col("strict"), 0).otherwise(2).alias("turn"),
        none.cast("long").alias("sequence"), none.cast("string").alias("exchange"), none.cast("double").alias("price"),
        F.struct(*moments.columns).alias("moment"),
    )
    in_order = Window.partitionBy("symbol_id", "bucket").orderBy("at", "turn", "sequence", "exchange")
    seen = F.last("price", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = rows.unionByName(asking).withColumn("seen", seen).where("turn != 1")
    found = found.join(carried.select("symbol_id", "bucket", "carried"), ["symbol_id", "bucket"])
    return found.select("moment.*", F.coalesce("seen", "carried").alias("price"))
