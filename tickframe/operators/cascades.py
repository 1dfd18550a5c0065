"""Runs of forced liquidations that follow each other closely."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.timeutil import interval_micros
from tickframe.operators.chunks import gap_chunks
from tickframe.operators.derivatives import notional_sums
from tickframe.operators.prices import price_at


def liquidation_cascades(liquidations: DataFrame, trades: DataFrame, gap: str = "1 minute", horizon: str = "10 minutes") -> DataFrame:
    """One row per run of two or more liquidations of a symbol, each at most ``gap`` after the one before it.

    Rows that are equal in all columns count once. ``price_before`` is the
    last trade's price strictly before the run, ``price_end`` the one at its
    end and ``price_after`` the one ``horizon`` later.
    """
    rows = gap_chunks(liquidations.distinct(), ["symbol"], "timestamp", [], interval_micros(gap) + 1)
    runs = rows.groupBy("symbol", F.timestamp_micros("_chunk").alias("started_at")).agg(
        F.max("timestamp").alias("ended_at"), F.count("*").alias("liquidations"), *notional_sums()
    )
    runs = runs.where("liquidations > 1")
    later = F.timestamp_micros(F.unix_micros("ended_at") + interval_micros(horizon))
    asked = {"price_before": ("started_at", True), "price_end": ("ended_at", False), "price_after": (later, False)}
    moments = [
        F.struct(F.lit(name).alias("name"), (F.col(at) if isinstance(at, str) else at).alias("at"), F.lit(strict).alias("strict"))
        for name, (at, strict) in asked.items()
    ]
    moments = runs.select(F.col("symbol").alias("symbol_id"), F.struct("*").alias("run"), F.inline(F.array(*moments)))
    prices = [F.max(F.when(F.col("name") == name, F.col("price"))).alias(name) for name in asked]
    return price_at(moments, trades).groupBy("run").agg(*prices).select("run.*", *asked)
