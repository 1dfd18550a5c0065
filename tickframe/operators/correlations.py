"""Correlations between symbols' returns, and of sentiment with the volatility that follows.

Returns of all symbols form a matrix of symbols by windows with gaps. Pairs
come from products of blocks of symbols, one span of windows at a time: five
sums per pair, which add up over the spans.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.timeutil import interval_micros, window_start
from tickframe.operators.prices import last_prices
from tickframe.operators.risk import realized_volatility
from tickframe.session import ship_package

# Symbols of a block and windows of a span: a task holds two such matrices.
BLOCK_SYMBOLS, SPAN_WINDOWS = 256, 4096
SUMS = ["windows", "sum_a", "sum_b", "squares_a", "squares_b", "products"]
BOUNDS = ["low_a", "high_a", "low_b", "high_b"]


def pearson(n: str, x: str, y: str, xx: str, yy: str, xy: str) -> Column:
    """Correlation from a count, sums, sums of squares and the sum of products."""
    spread = F.sqrt(F.col(n) * F.col(xx) - F.col(x) * F.col(x)) * F.sqrt(F.col(n) * F.col(yy) - F.col(y) * F.col(y))
    found = F.try_divide(F.col(n) * F.col(xy) - F.col(x) * F.col(y), spread)
    return F.greatest(F.least(F.when(~F.isnan(found), found), F.lit(1.0)), F.lit(-1.0))


def window_returns(trades: DataFrame, interval: str = "1 hour") -> DataFrame:
    """Log return of each symbol and window against the window just before; none if that is empty."""
    before = Window.partitionBy("symbol_id").orderBy("window_start")
    prices = last_prices(trades, interval).select(
        "symbol_id", (F.unix_micros("window_start") / interval_micros(interval)).cast("long").alias("window"), "price", "window_start"
    )
    prices = prices.select("symbol_id", "window", "price", F.lag("window").over(before).alias("last"), F.lag("price").over(before).alias("old"))
    returns = prices.where("window = last + 1").select("symbol_id", "window", F.log(F.col("price") / F.col("old")).alias("value"))
    return returns.where(F.abs("value") < float("inf"))  # infinite prices have no return


def _matrix(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Values by symbol and window of a span, 0 where there is none, and where there are values."""
    values, held = np.zeros((len(rows), SPAN_WINDOWS)), np.zeros((len(rows), SPAN_WINDOWS))
    for row, (windows, found) in enumerate(zip(rows.windows, rows["values"])):
        values[row, windows], held[row, windows] = found, 1
    return values, held


def _pair_sums(left: pd.DataFrame, right: pd.DataFrame, same: bool) -> pd.DataFrame:
    """Sums over the common windows of every pair of a left and a right symbol.

    The bounds tell whether a side has one value only in those windows. They
    are looked up where sums of squares can't rule that out, and infinite elsewhere.
    """
    (a, in_a), (b, in_b) = _matrix(left), _matrix(right)
    n = in_a @ in_b.T
    sums = [n, a @ in_b.T, in_a @ b.T, a**2 @ in_b.T, in_a @ (b**2).T, a @ b.T]
    wanted = n > 0
    if same:
        wanted &= np.triu(np.ones_like(wanted), 1).astype(bool)
    i, j = np.nonzero(wanted)
    found = {"a": left.symbol_id.to_numpy()[i], "b": right.symbol_id.to_numpy()[j]}
    found |= {name: total[i, j] for name, total in zip(SUMS, sums)}
    for side, values, rows in (("a", a, i), ("b", b, j)):
        low, high = np.full(len(i), -np.inf), np.full(len(i), np.inf)
        total, squares = found[f"sum_{side}"], found[f"squares_{side}"]
        for pair in np.nonzero(found["windows"] * squares - total**2 <= 1e-9 * found["windows"] * squares)[0]:
            common = values[rows[pair], (in_a[i[pair]] * in_b[j[pair]]).astype(bool)]
            low[pair], high[pair] = common.min(), common.max()
        found |= {f"low_{side}": low, f"high_{side}": high}
    return pd.DataFrame(found)


def return_correlations(trades: DataFrame, interval: str = "1 hour", min_windows: int = 3) -> DataFrame:
    """Pearson correlation of the returns of every two symbols with at least ``min_windows`` common windows.

    It is null where either side has one value only in them.
    """
    ship_package(trades.sparkSession)
    returns = window_returns(trades, interval)
    span = F.floor(F.col("window") / SPAN_WINDOWS)
    cell = F.struct(F.pmod("window", F.lit(SPAN_WINDOWS)).cast("int").alias("at"), "value")
    # a symbol's values of a span are one row; no list is longer than the span
    lines = returns.groupBy("symbol_id", span.alias("span")).agg(F.collect_list(cell).alias("cells"))
    blocks = ceil(returns.select("symbol_id").distinct().count() / BLOCK_SYMBOLS) or 1
    block = F.pmod(F.xxhash64("symbol_id"), F.lit(blocks)).cast("int")
    lines = lines.select("symbol_id", "span", block.alias("block"), F.col("cells.at").alias("windows"), F.col("cells.value").alias("values"))
    # each block meets every other one once, as the lower or the higher of the two
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    met = lines.withColumn("other", other).withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))

    def multiply(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("symbol_id")
        low, high = part.low.iat[0], part.high.iat[0]
        return _pair_sums(part[part.block == low], part[part.block == high], low == high)

    schema = ", ".join(["a string", "b string", *[f"{name} double" for name in [*SUMS, *BOUNDS]]])
    pairs = met.groupBy("span", "low", "high").applyInPandas(multiply, schema)
    bounds = [F.min("low_a"), F.max("high_a"), F.min("low_b"), F.max("high_b")]
    totals = pairs.groupBy("a", "b").agg(*[F.sum(name).alias(name) for name in SUMS], *[x.alias(name) for x, name in zip(bounds, BOUNDS)])
    varied = (F.col("low_a") < F.col("high_a")) & (F.col("low_b") < F.col("high_b"))
    return totals.where(F.col("windows") >= min_windows).select(
        F.least("a", "b").alias("symbol_a"), F.greatest("a", "b").alias("symbol_b"), F.col("windows").cast("long").alias("windows"),
        F.when(varied, pearson("windows", "sum_a", "sum_b", "squares_a", "squares_b", "products")).alias("correlation"),
    )


def _correlation(x: str, y: str) -> Column:
    varied = (F.count("*") >= 3) & (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(varied, F.greatest(F.least(F.corr(x, y), F.lit(1.0)), F.lit(-1.0)))


def sentiment_risk_correlation(trades: DataFrame, sentiment: DataFrame, max_lag: int = 6) -> DataFrame:
    """How a symbol's hourly sentiment and its impact go with the volatility 0 to ``max_lag`` hours later.

    An hour's sentiment is the mean of its readings. Hours count that have a
    score, an impact and, after the lag, a volatility; below three of them,
    or where one side never changes, there is no correlation.
    """
    hour = window_start("timestamp", "1 hour").alias("hour")
    moods = sentiment.groupBy("symbol", hour).agg(F.avg("sentiment_score").alias("score"), F.avg("impact_score").alias("impact"))
    moods = moods.where("score is not null and impact is not null").withColumn("lag", F.explode(F.sequence(F.lit(0), F.lit(max_lag))))
    moods = moods.withColumn("hour", F.timestamp_micros(F.unix_micros("hour") + F.col("lag") * interval_micros("1 hour")))
    risk = realized_volatility(trades.where("price > 0"), "1 hour").where("volatility is not null").select(
        F.col("symbol_id").alias("symbol"), F.expr("window_end - interval 1 hour").alias("hour"), "volatility"
    )
    return moods.join(risk, ["symbol", "hour"]).groupBy("symbol", "lag").agg(
        F.count("*").alias("hours"),
        _correlation("volatility", "score").alias("score_correlation"),
        _correlation("volatility", "impact").alias("impact_correlation"),
    )
