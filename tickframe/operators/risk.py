"""Table-level risk indicators per symbol and tumbling window.

These compute the same values as the array forms in
:mod:`tickframe.functions.indicators`, but without building per-window
arrays, and without putting a long window of a hot symbol into one task:

* previous prices and tick positions come from ``lag``/``row_number``
  inside ``(symbol, window, sub-bucket)`` plus a carry from per-sub-bucket
  summaries (:func:`_sequenced`);
* volatility, liquidity and RSI are then plain aggregates with map-side
  partial aggregation;
* the CVaR tail of a long window comes from counts of equal returns
  (:func:`tickframe.operators.order_stats.tail_means`).

RSI uses the closed form of Wilder's smoothing: with m changes, change i
(1-based) weighs (13/14)^(m - max(i, 14)) / 14 in the final averages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.ordering import event_order
from tickframe.functions.timeutil import interval_micros, window_start
from tickframe.operators.order_stats import tail_means

RSI_PERIOD = 14


def _windowed(trades: DataFrame, interval: str) -> DataFrame:
    t = trades.filter(F.col("time_exchange").isNotNull()).select(
        "symbol_id", "time_exchange", "sequence", "price", "quantity"
    )
    return t.withColumn("window_start", window_start("time_exchange", interval))


def _by_window():
    return Window.partitionBy("symbol_id", "window_start")


def _sequenced(trades: DataFrame, interval: str, sub_bucket: str) -> DataFrame:
    """Ticks with the previous price of their window (``_prev``), their 1-based
    position in it (``_i``) and the window's tick count (``_n``).

    Two levels keep a hot symbol's long window from landing in one task:
    ``lag`` and ``row_number`` run inside ``(symbol, window, sub-bucket)``;
    the first tick of a sub-bucket takes the last price of the nearest
    earlier sub-bucket, and positions are offset by the counts before it,
    both from a per-sub-bucket summary (one row per symbol and sub-bucket).
    """
    t = _windowed(trades, interval)
    step, sub = interval_micros(interval), interval_micros(sub_bucket)
    if sub >= step:
        ordered = _by_window().orderBy("time_exchange", "sequence")
        t = t.withColumn("_prev", F.lag("price").over(ordered)).withColumn("_i", F.row_number().over(ordered))
        return t.withColumn("_n", F.count(F.lit(1)).over(_by_window()))
    t = t.withColumn("_sb", F.floor(F.unix_micros("time_exchange") / F.lit(sub)).cast("long"))
    local = Window.partitionBy("symbol_id", "window_start", "_sb").orderBy("time_exchange", "sequence")
    t = t.withColumn("_lprev", F.lag("price").over(local)).withColumn("_j", F.row_number().over(local))
    order = event_order("time_exchange", "sequence")
    summary = t.groupBy("symbol_id", "window_start", "_sb").agg(
        F.count(F.lit(1)).alias("_cnt"), F.max_by("price", order).alias("_last")
    )
    across = Window.partitionBy("symbol_id", "window_start").orderBy("_sb")
    before = across.rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select(
        "symbol_id",
        "window_start",
        "_sb",
        F.lag("_last").over(across).alias("_carry"),
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"),
        F.sum("_cnt").over(Window.partitionBy("symbol_id", "window_start")).alias("_n"),
    )
    t = t.join(carry, ["symbol_id", "window_start", "_sb"], "inner")
    return t.select(
        "symbol_id",
        "time_exchange",
        "sequence",
        "price",
        "quantity",
        "window_start",
        F.coalesce("_lprev", "_carry").alias("_prev"),
        (F.col("_off") + F.col("_j")).cast("int").alias("_i"),
        "_n",
    )


def tick_returns(trades: DataFrame, interval: str = "1 hour", sub_bucket: str = "1 minute") -> DataFrame:
    """Change, simple return and log return of each tick against the previous tick of its symbol and window."""
    t = _sequenced(trades, interval, sub_bucket).withColumnRenamed("_prev", "prev_price")
    return t.select(
        "symbol_id",
        "window_start",
        "time_exchange",
        "sequence",
        "price",
        "prev_price",
        (F.col("price") - F.col("prev_price")).alias("change"),
        F.when(F.col("prev_price") != 0, F.col("price") / F.col("prev_price") - 1).alias("simple_return"),
        F.when((F.col("price") > 0) & (F.col("prev_price") > 0), F.ln(F.col("price") / F.col("prev_price"))).alias(
            "log_return"
        ),
    )


def _scored_ticks(trades: DataFrame, interval: str, sub_bucket: str) -> DataFrame:
    """Per tick: change, log and simple return, and its weight in the final RSI averages."""
    t = _sequenced(trades, interval, sub_bucket)
    t = (
        t.withColumn("_d", F.col("price") - F.col("_prev"))
        .withColumn(
            "_lr", F.when((F.col("price") > 0) & (F.col("_prev") > 0), F.ln(F.col("price") / F.col("_prev")))
        )
        .withColumn("_sr", F.when(F.col("_prev") != 0, F.col("price") / F.col("_prev") - 1))
    )
    # Weight of change number i = _i - 1 among m = _n - 1 changes.
    decay = float(RSI_PERIOD - 1) / RSI_PERIOD
    exponent = (F.col("_n") - 1) - F.greatest(F.col("_i") - 1, F.lit(RSI_PERIOD))
    return t.withColumn("_w", F.when(F.col("_i") >= 2, F.pow(F.lit(decay), exponent) / F.lit(float(RSI_PERIOD))))


def _window_aggs() -> list:
    gain = F.greatest(F.col("_d"), F.lit(0.0))
    loss = F.greatest(-F.col("_d"), F.lit(0.0))
    n = F.count(F.lit(1))
    avg_gain = F.sum(F.col("_w") * gain)
    avg_loss = F.sum(F.col("_w") * loss)
    rsi = F.when(n >= RSI_PERIOD + 1, F.when(avg_loss == 0, F.lit(100.0)).otherwise(
        F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + avg_gain / avg_loss)
    ))
    volatility = F.when((n >= 3) & (F.min("price") > 0), F.stddev_samp("_lr"))
    total = F.sum("quantity")
    liquidity = F.when(n >= 2, F.when(F.min("price") == F.max("price"), total * F.lit(100.0)).otherwise(
        total / F.stddev_samp("price")
    ))
    return [
        volatility.alias("volatility"),
        liquidity.alias("liquidity"),
        rsi.alias("rsi"),
        F.count("_sr").alias("returns"),
    ]


def window_risk(
    trades: DataFrame,
    interval: str = "1 minute",
    confidence: float = 0.95,
    sub_bucket: str = "1 minute",
    with_cvar: bool = True,
) -> DataFrame:
    """All indicators per symbol and window, labelled by window end.

    Columns: symbol_id, window_end, volatility, liquidity, rsi, returns, cvar
    (null where undefined), cvar_95 (cvar with 0.0 where undefined).

    Windows no longer than ``sub_bucket`` are scored inside one
    ``(symbol, window)`` partitioning: the CVaR tail is a rank within that
    partitioning, so the job has a single shuffle. Longer windows use the
    two-level scan and :func:`tail_means`, so a hot symbol's long window is
    never sorted in one task.
    """
    scored = _scored_ticks(trades, interval, sub_bucket)
    keys = ["symbol_id", "window_start"]
    valid = 0.0 < confidence < 1.0
    short = interval_micros(sub_bucket) >= interval_micros(interval)
    aggs = _window_aggs()
    if with_cvar and valid and short:
        by_return = _by_window().orderBy(F.col("_sr").asc_nulls_last())
        k = F.ceil(F.lit(1.0 - confidence) * F.count("_sr").over(_by_window()).cast("double"))
        scored = scored.withColumn("_tail", F.when(F.col("_sr").isNotNull() & (F.row_number().over(by_return) <= k), F.col("_sr")))
        k_final = F.ceil(F.lit(1.0 - confidence) * F.count("_sr").cast("double"))
        aggs = aggs + [F.when(F.count("_sr") > 0, F.sum("_tail") / k_final).alias("cvar")]
        g = scored.groupBy(*keys).agg(*aggs)
    else:
        g = scored.groupBy(*keys).agg(*aggs)
        if with_cvar and valid:
            tails = tail_means(scored, keys, "_sr", confidence).select(*keys, F.col("tail_mean").alias("cvar"))
            g = g.join(tails, keys, "left")
        else:
            g = g.withColumn("cvar", F.lit(None).cast("double"))
    end = F.timestamp_micros(F.unix_micros("window_start") + F.lit(interval_micros(interval)))
    return g.select(
        "symbol_id",
        end.alias("window_end"),
        "volatility",
        "liquidity",
        "rsi",
        "returns",
        "cvar",
        F.coalesce("cvar", F.lit(0.0)).alias("cvar_95"),
    )


def rsi_by_window(trades: DataFrame, interval: str = "1 minute") -> DataFrame:
    return window_risk(trades, interval, with_cvar=False).select("symbol_id", "window_end", "rsi")


def realized_volatility(trades: DataFrame, interval: str = "1 minute") -> DataFrame:
    return window_risk(trades, interval, with_cvar=False).select("symbol_id", "window_end", "volatility")


def liquidity_score(trades: DataFrame, interval: str = "1 minute") -> DataFrame:
    return window_risk(trades, interval, with_cvar=False).select("symbol_id", "window_end", "liquidity")


def cvar_returns(trades: DataFrame, interval: str = "1 day", confidence: float = 0.95) -> DataFrame:
    """Number of simple returns per symbol and window, and the mean of the lowest (1 - confidence) of them."""
    valid = 0.0 < confidence < 1.0
    tails = tail_means(tick_returns(trades, interval), ["symbol_id", "window_start"], "simple_return", confidence if valid else 0.5)
    end = F.timestamp_micros(F.unix_micros("window_start") + F.lit(interval_micros(interval)))
    cvar = F.col("tail_mean") if valid else F.lit(None).cast("double")
    return tails.select("symbol_id", end.alias("window_end"), F.col("n").alias("returns"), cvar.alias("cvar"))


def cvar_prices(trades: DataFrame, interval: str = "1 minute") -> DataFrame:
    return window_risk(trades, interval, 0.95).select("symbol_id", "window_end", "cvar_95")


def risk_metrics(trades: DataFrame, interval: str = "1 minute") -> DataFrame:
    """Flagship risk table: volatility, liquidity, RSI-14 and CVaR-95 per symbol and window end."""
    return window_risk(trades, interval, 0.95).select(
        "symbol_id", "window_end", "volatility", "liquidity", "rsi", "cvar_95"
    )


def risk_from_history(history: DataFrame) -> DataFrame:
    """Score bars carrying price_history and vol_history arrays with the array indicators."""
    from tickframe.functions import indicators as ind

    return history.select(
        "symbol_id",
        "window_end",
        ind.realized_volatility("price_history").alias("volatility"),
        ind.liquidity_score("vol_history", "price_history").alias("liquidity"),
        ind.rsi("price_history").alias("rsi"),
        ind.cvar_prices("price_history").alias("cvar_95"),
    )
