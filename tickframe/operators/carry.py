"""Values carried forward in time, without one task for a whole key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.timeutil import window_start


def carried_forward(df: DataFrame, keys: Sequence[str], time_col: str, columns: Sequence[str], span: str) -> DataFrame:
    """``df`` with the nulls of ``columns`` filled by the key's last earlier value.

    A key has one row per time. Rows are put in order within a ``span`` of
    time; only the last values of each span are carried on to later ones.
    """
    rows = df.withColumn("_span", window_start(time_col, span))
    within = Window.partitionBy(*keys, "_span").orderBy(time_col).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({name: F.last(name, ignorenulls=True).over(within) for name in columns})
    before = Window.partitionBy(*keys).orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    ends = rows.groupBy(*keys, "_span").agg(*[F.max_by(name, time_col).alias(name) for name in columns])
    ends = ends.select(*keys, "_span", *[F.last(name, ignorenulls=True).over(before).alias(f"_before_{name}") for name in columns])
    filled = {name: F.coalesce(name, f"_before_{name}") for name in columns}
    return rows.join(ends, [*keys, "_span"]).withColumns(filled).select(*df.columns)
