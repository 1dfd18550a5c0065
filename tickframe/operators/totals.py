"""Running totals over time, without one task for a whole key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.timeutil import window_start


def running_total(df: DataFrame, keys: Sequence[str], time_col: str, value: str, span: str) -> DataFrame:
    """``df`` with the ``total`` of ``value`` over the key's rows up to each row's time.

    Rows are summed up within a ``span`` of time; only one sum per span is
    carried on to later ones.
    """
    rows = df.withColumn("_span", window_start(time_col, span))
    within = Window.partitionBy(*keys, "_span").orderBy(time_col)
    before = Window.partitionBy(*keys).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    spans = rows.groupBy(*keys, "_span").agg(F.sum(value).alias("_sum"))
    spans = spans.select(*keys, "_span", F.coalesce(F.sum("_sum").over(before), F.lit(0.0)).alias("_before"))
    rows = rows.withColumn("_within", F.sum(value).over(within)).join(spans, [*keys, "_span"])
    return rows.select(*df.columns, (F.col("_before") + F.col("_within")).alias("total"))
