"""Feed latency statistics: receive time minus exchange time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.functions.timeutil import window_start
from tickframe.operators.order_stats import Target, order_statistics


def latency_ms(df: DataFrame) -> DataFrame:
    t = df.filter(F.col("time_exchange").isNotNull() & F.col("time_ingest").isNotNull())
    lat = (F.unix_micros("time_ingest") - F.unix_micros("time_exchange")) / F.lit(1000.0)
    return t.select("exchange", lat.alias("latency"))


def _exclusive_rank(p: float):
    """Lower rank of the exclusive method: j = floor(p (n + 1)) clamped to [1, n - 1]."""

    def rank(n):
        return F.least(F.greatest(F.floor(F.lit(p) * (n + 1).cast("double")), F.lit(1)), n - 1)

    return rank


def _exclusive_targets(p: float, name: str) -> list[Target]:
    lo = _exclusive_rank(p)
    return [Target(f"{name}_lo", lo), Target(f"{name}_hi", lambda n: lo(n) + 1)]


def _interpolate(p: float, name: str):
    n = F.col("n")
    h = F.lit(p) * (n + 1).cast("double")
    j = F.least(F.greatest(F.floor(h), F.lit(1)), n - 1)
    lo, hi = F.col(f"{name}_lo"), F.col(f"{name}_hi")
    return lo + (h - j) * (hi - lo)


def latency_stats(trades: DataFrame) -> DataFrame:
    """Per exchange: n, min, max, mean, median, p95, p99 (exclusive method) and sample deviation, in ms.

    Moments are partial aggregates; the order statistics come from
    :func:`order_statistics`, which counts equal latencies, so one busy
    exchange is not sorted in one task.
    """
    lat = latency_ms(trades)
    moments = lat.groupBy("exchange").agg(
        F.min("latency").alias("min_ms"),
        F.max("latency").alias("max_ms"),
        F.avg("latency").alias("mean_ms"),
        F.stddev_samp("latency").alias("stddev_ms"),
    )
    targets = [
        Target("mid_lo", lambda n: F.floor((n + 1) / 2)),
        Target("mid_hi", lambda n: F.ceil((n + 1) / 2)),
        *_exclusive_targets(0.95, "p95"),
        *_exclusive_targets(0.99, "p99"),
    ]
    ranks = order_statistics(lat, ["exchange"], "latency", targets)
    g = ranks.join(moments, "exchange")
    small = F.col("n") < 2
    return g.select(
        "exchange",
        "n",
        "min_ms",
        "max_ms",
        "mean_ms",
        F.when(~small, (F.col("mid_lo") + F.col("mid_hi")) / 2).alias("median_ms"),
        F.when(~small, _interpolate(0.95, "p95")).alias("p95_ms"),
        F.when(~small, _interpolate(0.99, "p99")).alias("p99_ms"),
        F.when(~small, F.col("stddev_ms")).alias("stddev_ms"),
    )


def positive_latency_s(trades: DataFrame) -> DataFrame:
    t = trades.filter(
        F.col("time_exchange").isNotNull() & F.col("time_ingest").isNotNull() & (F.col("time_ingest") > F.col("time_exchange"))
    )
    lat = (F.unix_micros("time_ingest") - F.unix_micros("time_exchange")) / F.lit(1_000_000.0)
    return t.select("exchange", "time_ingest", lat.alias("latency"))


def latency_p99(trades: DataFrame, interval: str = "5 minutes", p: float = 0.99) -> DataFrame:
    """Exact p99 of positive latencies in seconds per epoch-aligned window of ingest time.

    Linear interpolation between the sorted values around 0-based position
    p (n - 1); the two order statistics come from :func:`order_statistics`.
    """
    lat = positive_latency_s(trades).withColumn("window_start", window_start("time_ingest", interval))
    return p99_of(lat, p)


def p99_of(lat: DataFrame, p: float = 0.99, weight: Column | None = None) -> DataFrame:
    """Exact p-quantile (linear interpolation at position p (n - 1)) of ``latency`` per ``window_start``; a row counts ``weight`` times."""
    targets = [
        Target("lo", lambda n: F.floor(F.lit(p) * (n - 1).cast("double")) + 1),
        Target("hi", lambda n: F.ceil(F.lit(p) * (n - 1).cast("double")) + 1),
    ]
    ranks = order_statistics(lat, ["window_start"], "latency", targets, weight)
    pos = F.lit(p) * (F.col("n") - 1).cast("double")
    frac = pos - F.floor(pos)
    return ranks.select("window_start", "n", (F.col("lo") + frac * (F.col("hi") - F.col("lo"))).alias("p99_s"))


def latency_quantiles_approx(trades: DataFrame, interval: str = "5 minutes", accuracy: int = 1000) -> DataFrame:
    """Approximate p50, p95, p99 (rank error below n / accuracy) per exchange and window; exact n.

    ``percentile_approx`` keeps a mergeable sketch, so it aggregates
    partially on each task like a sum and needs no sort.
    """
    lat = positive_latency_s(trades)
    g = lat.groupBy("exchange", window_start("time_ingest", interval).alias("window_start")).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("latency", [0.5, 0.95, 0.99], accuracy).alias("_q"),
    )
    return g.select(
        "exchange", "window_start", "n", F.col("_q")[0].alias("p50_s"), F.col("_q")[1].alias("p95_s"), F.col("_q")[2].alias("p99_s")
    )
