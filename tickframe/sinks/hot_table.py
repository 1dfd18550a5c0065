"""A small "latest value per key" table kept current by a stream.

Each micro-batch's updates are merged by key into a new snapshot folder
named after the batch id; a replayed batch finds its snapshot already
committed and does nothing, so the merge is idempotent per batch id. The
table is the newest committed snapshot. The one before it stays for readers,
older ones are removed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.sinks.files import child_names, file_system, folder_exists


# Snapshots that this process wrote; only these are removed again.
_WRITTEN: set[str] = set()


def _committed(spark: SparkSession, root: str) -> list[int]:
    found = [name for name in child_names(spark, root) if name.startswith("batch=") and folder_exists(spark, f"{root}/{name}/_SUCCESS")]
    return sorted(int(name.partition("=")[2]) for name in found)


def read_latest(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """The table after the last batch, or as it was ``before`` a batch; None if it has no snapshot then."""
    done = [number for number in _committed(spark, root) if before is None or number < before]
    if not done:
        return None
    return spark.read.parquet(os.path.join(root, f"batch={done[-1]}"))


def merge_batch(spark: SparkSession, root: str, updates: DataFrame, batch_id: int, key: str, version_col: str) -> None:
    """Merge one batch of updates by ``key``; the row with the greatest ``version_col`` wins, updates on ties."""
    done = _committed(spark, root)
    if batch_id in done:
        return
    current = read_latest(spark, root)
    fresh = updates.withColumn("_new", F.lit(1))
    rows = fresh if current is None else current.withColumn("_new", F.lit(0)).unionByName(fresh)
    w = Window.partitionBy(key).orderBy(F.col(version_col).desc(), F.col("_new").desc())
    merged = rows.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r", "_new")
    snapshot = os.path.join(root, f"batch={batch_id}")
    merged.write.mode("overwrite").parquet(snapshot)
    _WRITTEN.add(snapshot)
    for older in [os.path.join(root, f"batch={number}") for number in done[:-1]]:  # readers may still be at the last one
        if older in _WRITTEN:
            files, folder = file_system(spark, older)
            files.delete(folder, True)
            _WRITTEN.remove(older)
