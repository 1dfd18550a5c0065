"""Exact order statistics and tail means per group, from counts of equal values.

Equal values are counted first, with partial aggregation, and fall into
buckets by their order of magnitude. A group has at most some thousand
buckets, so running totals over them name the bucket that holds a rank. Only
the distinct values of that bucket are put in order: no task sorts a group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Buckets for every factor e between two values, and the size from which values are told apart by it.
RESOLUTION, SMALLEST = 64, 1e-6


@dataclass(frozen=True)
class Target:
    """A requested rank: ``rank(n)`` gives the 1-based rank, in ascending order, from the group size."""

    name: str
    rank: Callable[[Column], Column]


def _value_counts(values: DataFrame, keys: Sequence[str], value: str, weight: Column, resolution: int) -> DataFrame:
    """How often (``_c``) each value (``_x``) occurs in its group, with its bucket (``_b``); nulls count 0."""
    x = F.col(value)
    bucket = F.floor(F.signum(x) * F.log1p(F.abs(x) / SMALLEST) * resolution)
    bucket = F.when(F.isnan(x), F.lit(2**63 - 1)).otherwise(bucket)
    rows = values.select(*keys, x.alias("_x"), bucket.alias("_b"), F.when(x.isNotNull(), weight).otherwise(0).alias("_w"))
    return rows.groupBy(*keys, "_b", "_x").agg(F.sum("_w").alias("_c"))


def _running_buckets(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Buckets with their count ``_t``, their sum ``_s``, the count ``_before`` them and the group's size ``_n``."""
    total = F.sum(F.when(F.col("_c") > 0, F.col("_c") * F.col("_x")))
    buckets = counts.groupBy(*keys, "_b").agg(F.sum("_c").alias("_t"), total.alias("_s"))
    group = Window.partitionBy(*keys)
    upto = F.sum("_t").over(group.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0))
    return buckets.withColumn("_before", upto - F.col("_t")).withColumn("_n", F.sum("_t").over(group))


def _holds(rank: Column) -> Column:
    return (F.col("_before") < rank) & (rank <= F.col("_before") + F.col("_t"))


def _inside(counts: DataFrame, spots: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The values of the buckets in ``spots``, with the count ``_upto`` each value per ``_name``."""
    at = spots.select(*[F.col(k).alias(f"_at_{k}") for k in keys], F.col("_b").alias("_at_b"), "_n", "_name", "_need")
    same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_at_{k}")) for k in keys], F.col("_b") == F.col("_at_b"))
    ascending = Window.partitionBy(*keys, "_b", "_name").orderBy("_x").rowsBetween(Window.unboundedPreceding, 0)
    return counts.join(at, same).withColumn("_upto", F.sum("_c").over(ascending))


def order_statistics(
    values: DataFrame,
    keys: Sequence[str],
    value: str,
    targets: Sequence[Target],
    weight: Column | None = None,
    resolution: int = RESOLUTION,
) -> DataFrame:
    """Keys, ``n`` and one column per target holding the value at its rank (null when out of range).

    ``weight`` is the number of times that a row counts, once by default.
    Nulls are left out, and so are groups that hold nothing else.
    """
    counts = _value_counts(values, keys, value, F.lit(1) if weight is None else weight, resolution)
    buckets = _running_buckets(counts, keys)
    ranks = [(t.name, t.rank(F.col("_n")).cast("long")) for t in targets]
    found = F.array(*[
        F.when(_holds(rank), F.struct(F.lit(name).alias("name"), (rank - F.col("_before")).alias("need")))
        for name, rank in ranks
    ])
    spots = buckets.select(*keys, "_b", "_n", F.inline(F.array_compact(found)).alias("_name", "_need"))
    picked = _inside(counts, spots, keys).where("_upto - _c < _need and _need <= _upto")
    groups = buckets.select(*keys, "_n", F.lit(None).cast("string").alias("_name"), F.lit(None).cast("double").alias("_x"))
    columns = [F.max(F.when(F.col("_name") == t.name, F.col("_x"))).alias(t.name) for t in targets]
    rows = picked.select(*keys, "_n", "_name", "_x").unionByName(groups).where("_n > 0")
    return rows.groupBy(*keys, F.col("_n").alias("n")).agg(*columns)


def tail_means(
    values: DataFrame, keys: Sequence[str], value: str, confidence: float, resolution: int = RESOLUTION
) -> DataFrame:
    """Keys, ``n`` and ``tail_mean``, the mean of the k = ceil((1 - confidence) * n) lowest values (k in doubles).

    Nulls are left out; a group that holds nothing else has n = 0 and no mean.
    """
    counts = _value_counts(values, keys, value, F.lit(1), resolution)
    buckets = _running_buckets(counts, keys)
    k = F.ceil(F.lit(1.0 - confidence) * F.col("_n").cast("double"))
    spots = buckets.where(_holds(k)).select(*keys, "_b", "_n", F.lit("tail").alias("_name"), (k - F.col("_before")).alias("_need"))
    taken = F.least(F.col("_c"), F.col("_need") - F.col("_upto") + F.col("_c"))
    last = _inside(counts, spots, keys).select(*keys, "_n", F.when(taken > 0, taken * F.col("_x")).alias("_s"))
    whole = buckets.select(*keys, "_n", F.when(F.col("_before") + F.col("_t") < k, F.col("_s")).alias("_s"))
    sums = whole.unionByName(last).groupBy(*keys, "_n").agg(F.sum("_s").alias("_s"))
    return sums.select(*keys, F.col("_n").alias("n"), F.when(F.col("_n") > 0, F.col("_s") / k).alias("tail_mean"))
