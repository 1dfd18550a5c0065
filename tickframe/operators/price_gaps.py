"""Spans of time in which exchanges disagree about a symbol's price."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.timeutil import interval_micros
from tickframe.operators.carry import carried_forward
from tickframe.operators.prices import finitely_priced


def exchange_price_gaps(trades: DataFrame, max_age: str = "1 minute", min_gap: float = 0.002, span: str = "1 minute") -> DataFrame:
    """One row per unbroken run of a symbol's trade times at which its prices lie more than ``min_gap`` apart.

    An exchange's price is that of its last trade, if that is at most
    ``max_age`` old. ``gap`` is the run's greatest, and the exchanges and prices
    to buy and sell at are those of the first time with it.

    The exchanges are looked up first, like the values of a pivot: each is a
    column of the prices, so that one row per symbol and time holds them all.
    """
    traded = finitely_priced(trades)
    exchanges = sorted((row.exchange for row in traded.select("exchange").distinct().collect()), key=str.encode)
    if not exchanges:
        exchanges = [""]
    quotes = [f"quote_{i}" for i in range(len(exchanges))]
    last = [F.max_by("price", F.when(F.col("exchange") == name, F.col("sequence"))).alias(quote) for name, quote in zip(exchanges, quotes)]
    times = traded.groupBy("symbol_id", "time_exchange").agg(*last)
    quoted = {q: F.when(F.col(q).isNotNull(), F.struct(F.col("time_exchange").alias("at"), F.col(q).alias("price"))) for q in quotes}
    times = carried_forward(times.withColumns(quoted), ["symbol_id"], "time_exchange", quotes, span)

    # among equal prices the first exchange is taken on both sides
    def offer(i: int, rank: int):
        fresh = F.unix_micros("time_exchange") - F.unix_micros(f"{quotes[i]}.at") <= interval_micros(max_age)
        return F.when(fresh, F.struct(F.col(f"{quotes[i]}.price").alias("price"), F.lit(rank).alias("rank"), F.lit(exchanges[i]).alias("exchange")))

    low = F.array_min(F.array(*[offer(i, i) for i in range(len(exchanges))]))
    high = F.array_max(F.array(*[offer(i, -i) for i in range(len(exchanges))]))
    times = times.select("symbol_id", "time_exchange", low.alias("low"), high.alias("high"))
    times = times.withColumn("gap", F.col("high.price") / F.col("low.price") - 1).withColumn("wide", F.col("gap") > min_gap)

    # a run is named by the last time before it without a gap
    times = times.withColumn("closed_at", F.when(~F.col("wide"), F.col("time_exchange")))
    runs = carried_forward(times, ["symbol_id"], "time_exchange", ["closed_at"], span).where("wide")
    widest = F.max_by(F.struct("low", "high"), F.struct("gap", -F.unix_micros("time_exchange"))).alias("widest")
    ends = [F.min("time_exchange").alias("started_at"), F.max("time_exchange").alias("ended_at"), F.max("gap").alias("gap")]
    found = runs.groupBy("symbol_id", "closed_at").agg(*ends, widest)
    return found.select(
        "symbol_id", "started_at", "ended_at", "gap",
        F.col("widest.low.exchange").alias("buy_exchange"), F.col("widest.low.price").alias("buy_price"),
        F.col("widest.high.exchange").alias("sell_exchange"), F.col("widest.high.price").alias("sell_price"),
    )
