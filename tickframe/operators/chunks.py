"""Split each key's time line into chunks at gaps of at least ``gap``.

A sliding-window rule over ``(t - gap, t]`` carries no state across such a
gap, so the chunks can be folded independently and in parallel, also for
a key that holds a large share of all rows.

The gap test needs each row's predecessor, which a window over the whole
key would compute in one task. Here rows are first grouped by ``(key,
bucket)``: the predecessor inside a bucket comes from ``lag`` in that
bucket, and the predecessor of a bucket's first row is the last time of
the nearest earlier bucket, taken from a per-bucket summary. The same two
levels carry each chunk's start forward. Per-key orderings only ever run
over bucket summaries, whose size is bounded by the time span.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def gap_chunks(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    order_cols: Sequence[str],
    gap_micros: int,
    bucket_micros: int = 60_000_000,
) -> DataFrame:
    """Add ``_chunk``: epoch micros of the first row of the row's chunk."""
    keys = list(keys)
    us = F.unix_micros(time_col)
    d = df.withColumn("_us", us).withColumn("_bk", F.floor(F.col("_us") / F.lit(bucket_micros)).cast("long"))
    in_bucket = Window.partitionBy(*keys, "_bk").orderBy("_us", *order_cols)
    d = d.withColumn("_prev_in", F.lag("_us").over(in_bucket))

    last = d.groupBy(*keys, "_bk").agg(F.max("_us").alias("_last_us"))
    by_bucket = Window.partitionBy(*keys).orderBy("_bk")
    last = last.select(*keys, "_bk", F.lag("_last_us").over(by_bucket).alias("_prev_bucket"))
    d = d.join(last, [*keys, "_bk"], "left")

    prev = F.coalesce(F.col("_prev_in"), F.col("_prev_bucket"))
    d = d.withColumn("_start", prev.isNull() | ((F.col("_us") - prev) >= F.lit(gap_micros)))
    running = in_bucket.rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_chunk_in", F.last(F.when(F.col("_start"), F.col("_us")), ignorenulls=True).over(running))

    starts = d.groupBy(*keys, "_bk").agg(F.max(F.when(F.col("_start"), F.col("_us"))).alias("_last_start"))
    earlier = by_bucket.rowsBetween(Window.unboundedPreceding, -1)
    starts = starts.select(*keys, "_bk", F.last("_last_start", ignorenulls=True).over(earlier).alias("_carry"))
    d = d.join(starts, [*keys, "_bk"], "left")
    d = d.withColumn("_chunk", F.coalesce("_chunk_in", "_carry"))
    return d.drop("_bk", "_prev_in", "_prev_bucket", "_start", "_chunk_in", "_carry")
