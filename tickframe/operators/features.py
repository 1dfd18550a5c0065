"""What was known about every symbol at regular moments, for regressions and backtests."""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.ordering import event_order
from tickframe.functions.timeutil import interval_micros
from tickframe.operators.prices import finitely_priced

LAST_TRADE = "struct<at:decimal(38,0),exchange:string,price:double>"
READING = "struct<at:timestamp,value:double>"
CELL = {"quantity": "double", "trade": LAST_TRADE, "funding": READING, "interest": READING, "score": READING, "liquidated": "double"}


def _up_to(micros: Column, step: int) -> Column:
    """The first multiple of ``step`` at or after a time."""
    return micros + F.pmod(-micros, F.lit(step))


def market_features(
    trades: DataFrame,
    funding_rates: DataFrame,
    open_interest: DataFrame,
    sentiment: DataFrame,
    liquidations: DataFrame,
    step: str = "5 minutes",
    horizon: str = "1 hour",
) -> DataFrame:
    """A row per symbol and ``step`` in which a trade became known, with all that was known at its end.

    A trade is known once it has both happened and arrived. ``next_return`` is
    the change of the known price over the ``horizon`` that follows, the only
    column that looks ahead; it is null where no later trade ends the horizon.

    Every feed is first reduced to one row per symbol and cell of time, of a
    length that divides both intervals. Only these rows are put in order.
    """
    step_us, horizon_us = interval_micros(step), interval_micros(horizon)
    cell_us = gcd(step_us, horizon_us)

    def cells(rows: DataFrame, symbol: str, **values: Column) -> DataFrame:
        filled = [values.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in CELL.items()]
        return rows.select(F.col(symbol).alias("symbol_id"), "cell", *filled)

    def readings(feed: DataFrame, value: str, name: str) -> DataFrame:
        rows = feed.where(F.col(value).isNotNull() & F.col("timestamp").isNotNull())
        rows = rows.groupBy("symbol", "timestamp").agg(F.max(value).alias("value"))
        last = rows.groupBy("symbol", _up_to(F.unix_micros("timestamp"), cell_us).alias("cell")).agg(
            F.max("timestamp").alias("at"), F.max_by("value", "timestamp").alias("value")
        )
        return cells(last, "symbol", **{name: F.struct("at", "value")})

    traded = finitely_priced(trades).select("symbol_id", "exchange", "sequence", "time_exchange", "time_ingest", "price", "quantity").distinct()
    known = _up_to(F.unix_micros(F.greatest("time_exchange", "time_ingest")), cell_us)
    order = event_order("time_exchange", "sequence")
    last = traded.groupBy("symbol_id", known.alias("cell"), "exchange").agg(
        F.sum("quantity").alias("quantity"), F.max(order).alias("at"), F.max_by("price", order).alias("price")
    )
    forced = liquidations.distinct().groupBy("symbol", _up_to(F.unix_micros("timestamp"), cell_us).alias("cell"))
    lines = (
        cells(last, "symbol_id", quantity=F.col("quantity"), trade=F.struct("at", "exchange", "price"))
        # the end of the step gets a row of its own, also if its last cell is empty
        .union(cells(last.select("symbol_id", _up_to(F.col("cell"), step_us).alias("cell")).distinct(), "symbol_id", quantity=F.lit(0.0)))
        .union(readings(funding_rates, "funding_rate", "funding"))
        .union(readings(open_interest, "oi_value", "interest"))
        .union(readings(sentiment, "sentiment_score", "score"))
        .union(cells(forced.agg(F.sum(F.col("price") * F.col("quantity")).alias("sum")), "symbol", liquidated=F.col("sum")))
    )
    sums = [F.sum(name).alias(name) for name in ("quantity", "liquidated")]
    grid = lines.groupBy("symbol_id", "cell").agg(*sums, *[F.max(name).alias(name) for name in ("trade", "funding", "interest", "score")])

    in_order = Window.partitionBy("symbol_id").orderBy("cell")
    so_far = in_order.rangeBetween(Window.unboundedPreceding, 0)
    ahead = in_order.rangeBetween(Window.unboundedPreceding, horizon_us)
    last_known = F.max(F.when(F.col("trade").isNotNull(), F.col("cell"))).over(Window.partitionBy("symbol_id"))
    rows = grid.select(
        "symbol_id",
        "cell",
        F.max("trade").over(so_far)["price"].alias("price"),
        F.sum("quantity").over(in_order.rangeBetween(1 - step_us, 0)).alias("quantity"),
        F.count("quantity").over(in_order.rangeBetween(1 - step_us, 0)).alias("trades"),
        F.max("funding").over(so_far)["value"].alias("funding_rate"),
        F.max("interest").over(so_far)["value"].alias("oi_value"),
        F.max("score").over(so_far)["value"].alias("sentiment_score"),
        F.coalesce(F.sum("liquidated").over(in_order.rangeBetween(1 - horizon_us, 0)), F.lit(0.0)).alias("liquidated"),
        F.when(last_known > F.col("cell") + horizon_us, F.max("trade").over(ahead)["price"]).alias("next_price"),
    )
    rows = rows.where((F.col("cell") % step_us == 0) & (F.col("trades") > 0))
    return rows.select(
        "symbol_id", F.timestamp_micros("cell").alias("as_of"), "price", "quantity", "funding_rate", "oi_value", "sentiment_score",
        "liquidated", (F.col("next_price") / F.col("price") - 1).alias("next_return"),
    )
