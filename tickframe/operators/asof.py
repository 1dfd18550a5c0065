"""As-of join of trades to the latest sentiment reading of their symbol.

Spark has no as-of join, and a window over a whole symbol would put a hot
symbol into one task. Instead both sides are split into ``(symbol, time
bucket)`` groups:

1. inside a bucket, trades and readings are merged in time order and each
   trade takes the last reading seen (``last(..., ignorenulls)`` over a
   running frame);
2. a trade with no earlier reading in its bucket takes the last reading of
   the nearest earlier bucket, found on a per-bucket summary (one row per
   symbol and bucket) with the same running-frame trick.

Both steps are exact; the only per-symbol ordering runs over bucket
summaries, whose size grows with the time span, not with the row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.timeutil import interval_micros, window_start

READING = ["sentiment_time", "source", "sentiment_score", "impact_score"]


def align_sentiment(trades: DataFrame, sentiment: DataFrame, tolerance: str | None = None, bucket: str = "1 minute") -> DataFrame:
    t = trades.filter(F.col("time_exchange").isNotNull()).select(
        F.col("symbol_id").alias("symbol"),
        "sequence",
        F.col("time_exchange").alias("ts"),
        "price",
        F.lit(1).alias("_kind"),
        F.lit(None).cast("struct<sentiment_time:timestamp,source:string,sentiment_score:double,impact_score:double>").alias("_r"),
    )
    s = sentiment.select(
        "symbol",
        F.lit(None).cast("bigint").alias("sequence"),
        F.col("timestamp").alias("ts"),
        F.lit(None).cast("double").alias("price"),
        F.lit(0).alias("_kind"),
        F.struct(
            F.col("timestamp").alias("sentiment_time"), "source", "sentiment_score", "impact_score"
        ).alias("_r"),
    )
    rows = t.unionByName(s).withColumn("_b", window_start("ts", bucket))
    # At one instant readings come before trades, and among equal-time
    # readings the greatest (nulls lowest) comes last.
    order = [
        F.col("ts"),
        F.col("_kind"),
        F.col("_r.source").asc_nulls_first(),
        F.col("_r.sentiment_score").asc_nulls_first(),
        F.col("_r.impact_score").asc_nulls_first(),
    ]
    running = Window.partitionBy("symbol", "_b").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("_in_bucket", F.last("_r", ignorenulls=True).over(running))

    # Last reading of every bucket that holds rows, then carried forward.
    key = F.struct("_r.sentiment_time", F.col("_r.source").isNotNull(), "_r.source",
                   F.col("_r.sentiment_score").isNotNull(), "_r.sentiment_score",
                   F.col("_r.impact_score").isNotNull(), "_r.impact_score")
    summary = rows.groupBy("symbol", "_b").agg(F.max_by("_r", F.when(F.col("_kind") == 0, key)).alias("_last"))
    earlier = Window.partitionBy("symbol").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    carry = summary.select("symbol", "_b", F.last("_last", ignorenulls=True).over(earlier).alias("_carry"))

    trades_only = rows.filter(F.col("_kind") == 1)
    j = trades_only.join(carry, ["symbol", "_b"], "left")
    reading = F.coalesce(F.col("_in_bucket"), F.col("_carry"))
    if tolerance is not None:
        oldest = F.timestamp_micros(F.unix_micros("ts") - F.lit(interval_micros(tolerance)))
        reading = F.when(reading["sentiment_time"] >= oldest, reading)
    j = j.withColumn("_m", reading)
    return j.select(
        F.col("symbol").alias("symbol_id"),
        "sequence",
        F.col("ts").alias("time_exchange"),
        "price",
        *[F.col(f"_m.{c}").alias(c) for c in READING],
    )
