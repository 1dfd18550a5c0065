"""Mixing the sources of a corpus to target weights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickframe.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
# Documents are ordered by a hash of 60 bits, which is narrowed down 12 bits at a time.
HASH_BITS, STEP_BITS = 60, 12


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    total: float = 1.5,
    most: float = 2,
    text: str = "text",
    doc_id: str = "doc_id",
    source: str = "source",
) -> DataFrame:
    """How often the mix takes each document.

    A document's size is its number of words. The sources, in order of code
    points with null last, take turns at the ``weights`` and share ``total``
    times all sizes by them. No source gets more than ``most`` times its own
    size; what it can't use goes to the others by weight. Within a source
    every document is taken equally often, and those whose hash is under the
    source's threshold once more, so that reruns and larger targets take the
    same documents first. Whole documents are taken: a source comes as near
    to its target as half the document at its threshold.

    Returns a row per row of ``docs``: ``document``, a struct of its columns,
    ``size``, ``source_size``, ``target`` and ``times``. Rows with the same
    ``doc_id`` and text share a hash and are taken together. Documents
    without words have size 0 and count for nothing.
    """
    size = F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")
    order = F.shiftrightunsigned(F.xxhash64(F.col(doc_id), F.col(text)), 64 - HASH_BITS)
    rows = docs.select(F.struct("*").alias("document"), size.alias("size"), order.alias("order"), F.col(source).alias("source"))
    sizes = stored(rows.select("source", "size", "order"), "sizes")
    cuts = thresholds(sizes, source_targets(sizes, weights, total, most)).withColumnRenamed("source", "of")
    joined = rows.join(cuts, F.col("source").eqNullSafe(F.col("of")))
    times = F.col("rounds") + (F.col("order") < F.col("cut")).cast("long")
    return joined.select("document", "size", "source_size", "target", F.when(F.col("size") > 0, times).otherwise(F.least(times, F.lit(1))).alias("times"))


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total: float, most: float) -> DataFrame:
    """``source``, ``source_size`` and ``target`` of each source of ``sizes``."""
    ordered = sizes.groupBy("source").agg(F.sum("size").alias("source_size")).orderBy(F.col("source").asc_nulls_last())
    cycle = [float(w) for w in weights]
    ranked = ordered.rdd.zipWithIndex().map(lambda x: (x[0].source, x[0].source_size, cycle[x[1] % len(cycle)]))
    ranked = stored(ranked.toDF("source string, source_size long, weight double"), "sources")
    limit, share = F.col("source_size") * float(most), F.lit(0.0)
    budget, level = (ranked.agg(F.sum("source_size")).first()[0] or 0) * total, 0.0
    while True:  # raise the level until the sources below their limits use up the budget
        share = F.col("weight") * level
        full = ranked.agg(F.sum(F.when(share >= limit, limit)), F.sum(F.when(share < limit, F.col("weight")))).first()
        if level and not full[1]:
            break
        raised = (budget - (full[0] or 0)) / (full[1] or sum(cycle)) if budget else 0.0
        if raised <= level * (1 + 1e-12):
            break
        level = raised
    return ranked.select("source", "source_size", F.least(F.col("weight") * level, limit).alias("target"))


def thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``rounds``, how often to take all of a source, and ``cut``, the hash under which to take once more.

    Sizes are summed by source and hash bucket. Only the bucket in which the
    sum passes the target is looked at more finely.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0)).cast("long")
    cuts = targets.withColumn("rounds", whole)
    cuts = cuts.withColumn("cut", F.lit(0).cast("long")).withColumn("left", F.col("target") - F.col("rounds") * F.col("source_size"))
    inside = sizes.where("size > 0")
    for shift in range(HASH_BITS - STEP_BITS, -1, -STEP_BITS):
        buckets = inside.groupBy("source", F.shiftright("order", shift).alias("bucket"))
        buckets = buckets.agg(F.sum("size").alias("held"), F.count_distinct("order").alias("docs"))
        before = F.sum("held").over(Window.partitionBy("source").orderBy("bucket")) - F.col("held")
        buckets = buckets.withColumn("before", before).withColumnRenamed("source", "of")
        passes = F.col("source").eqNullSafe(F.col("of")) & (F.col("before") <= F.col("left")) & (F.col("left") < F.col("before") + F.col("held"))
        found = cuts.join(buckets, passes, "left")
        # A bucket with a single document is taken if that comes nearer to the target.
        nearer = (F.col("docs") == 1) & (2 * (F.col("left") - F.col("before")) > F.col("held"))
        cut = F.shiftleft(F.col("bucket") + nearer.cast("long"), shift)
        found = found.select(*targets.columns, "rounds", F.coalesce(cut, "cut").alias("cut"), (F.col("left") - F.col("before")).alias("left"), "docs", "bucket")
        found = stored(found, "thresholds")
        cuts = found.select(*targets.columns, "rounds", "cut", F.when(F.col("docs") > 1, F.col("left")).alias("left"))
        open_buckets = found.where("docs > 1").select(F.col("source").alias("of"), "bucket")
        if open_buckets.isEmpty():
            break
        inside = inside.join(open_buckets, F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("order", shift) == F.col("bucket")), "left_semi")
    return cuts.drop("left")
