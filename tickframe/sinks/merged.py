"""Day-partitioned tables whose rows are added and replaced by key.

A merge writes every day that it changes anew, in a folder of its own, and
then records the folder and its days. Readers take each day from the latest
record that names it, so a merge that stops halfway changes nothing that
they see, and days that a merge does not touch are never copied. A table has
one writer at a time. Files of replaced days stay until the storage expires
them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.session import run_dir
from tickframe.sinks.files import folder_exists
from tickframe.sinks.timeseries import with_date

NO_DAY = "__HIVE_DEFAULT_PARTITION__"  # the folder that Spark gives rows without a date
RECORD = "number long, folder string, days array<string>"


def _records(spark: SparkSession, path: str) -> list:
    """Finished merges, oldest first: one small row each."""
    if not folder_exists(spark, f"{path}/merges"):
        return []
    return spark.read.schema(RECORD).json(f"{path}/merges").orderBy("number").collect()


def read_merged(spark: SparkSession, path: str) -> DataFrame | None:
    """The table as the last finished merge left it, with its ``date``; None before the first one."""
    latest = {day: record.folder for record in _records(spark, path) for day in record.days}
    if not latest:
        return None
    folders = [f"{path}/{folder}/date={day}" for day, folder in latest.items()]
    found = [folder for folder in folders if folder_exists(spark, folder)]  # a day may have lost all its rows
    rows = spark.read.option("basePath", path).parquet(*found)
    return rows.withColumn("date", F.col("date").cast("date")).drop("merge")


def _write(rows: DataFrame, path: str, number: int, days: list[str] | None = None) -> None:
    spark = rows.sparkSession
    folder = f"merge={uuid.uuid4().hex}"
    # adaptive execution splits large days over several files and puts small ones together
    rows.hint("rebalance", "date").write.partitionBy("date").parquet(f"{path}/{folder}")
    if days is None:
        written = spark.read.option("basePath", f"{path}/{folder}").parquet(f"{path}/{folder}").select("date").distinct()
        days = [_folder_name(row.date) for row in written.collect()]
    record = spark.createDataFrame([(number, folder, days)], RECORD)
    record.coalesce(1).write.mode("append").json(f"{path}/merges")


def _folder_name(day) -> str:
    return NO_DAY if day is None else str(day)


def merge_rows(rows: DataFrame, path: str, keys: Sequence[str], time_col: str) -> int:
    """Bring the table at ``path`` to hold ``rows``, and return how many rows that added or changed.

    ``rows`` has one row per key; nulls are equal as keys. Stored rows with
    other keys stay as they are. Rows that the table already holds are not
    written again, so repeating a merge writes nothing. If ``time_col`` is one
    of the keys, only days that ``rows`` holds are looked through.
    """
    spark = rows.sparkSession
    rows = with_date(rows, time_col)
    stored = read_merged(spark, path)
    if stored is None:
        _write(rows, path, 0)
        return read_merged(spark, path).count()

    at = [*keys, "date"] if time_col in keys else list(keys)
    old = stored.select(*[F.col(k).alias(f"_{k}") for k in at], F.struct(*rows.columns).alias("old"))
    same_key = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in at])
    pairs = rows.select(*at, F.struct(*rows.columns).alias("new")).join(old, same_key, "left")
    staged = run_dir(spark, "changes")
    pairs.where(~F.col("new").eqNullSafe(F.col("old"))).select("new", "old").write.parquet(staged)
    changes = spark.read.parquet(staged)

    touched = F.array_compact(F.array(F.struct("new.date"), F.when(F.col("old").isNotNull(), F.struct("old.date"))))
    days = [row.date for row in changes.select(F.inline(touched)).distinct().collect()]
    if not days:
        return 0
    in_days = F.col("date").isin([d for d in days if d is not None])
    if None in days:
        in_days = F.coalesce(in_days, F.lit(True))
    changed = changes.select(*[F.col(f"new.{k}").alias(f"_{k}") for k in at])
    kept = stored.where(in_days).join(changed, same_key, "left_anti")
    number = _records(spark, path)[-1].number + 1
    _write(kept.unionByName(changes.select("new.*")), path, number, [_folder_name(day) for day in days])
    return changes.count()
