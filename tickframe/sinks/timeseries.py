"""Day-partitioned Parquet time-series tables, batch or streaming.

A table is a folder of Parquet files partitioned by ``date`` (the UTC date
of its time column). Streaming appends go through Spark's file sink, whose
commit log under the checkpoint makes every micro-batch land exactly once,
also when a stopped query is restarted from the same checkpoint.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.sinks.files import child_names

@dataclass(frozen=True)
class TimeseriesTable:
    """A table written by this process; only such tables may have partitions deleted."""

    name: str
    path: str
    time_col: str


_WRITTEN: dict[str, TimeseriesTable] = {}


def with_date(df: DataFrame, time_col: str) -> DataFrame:
    return df.withColumn("date", F.to_date(F.col(time_col)))


def write_timeseries(df: DataFrame, path: str, time_col: str, name: str | None = None, mode: str = "append") -> TimeseriesTable:
    """Append (or overwrite) a batch DataFrame into a date-partitioned table."""
    with_date(df, time_col).write.mode(mode).partitionBy("date").parquet(path)
    table = TimeseriesTable(name or os.path.basename(path.rstrip("/")), path, time_col)
    _WRITTEN[path] = table
    return table


def stream_timeseries(
    stream: DataFrame, path: str, checkpoint: str, time_col: str, name: str | None = None, available_now: bool = True
):
    """Start an exactly-once streaming append into a date-partitioned table.

    Returns the running query; with ``available_now`` it processes what is
    there and stops.
    """
    writer = (
        with_date(stream, time_col)
        .writeStream.format("parquet")
        .partitionBy("date")
        .option("checkpointLocation", checkpoint)
        .option("path", path)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    _WRITTEN[path] = TimeseriesTable(name or os.path.basename(path.rstrip("/")), path, time_col)
    return writer.start()


# Folder of a table whose file names are dates; days before the latest of them have expired.
EXPIRED = "_expired_before"


def expired_before(spark: SparkSession, path: str) -> date | None:
    marks = child_names(spark, f"{path}/{EXPIRED}")
    return date.fromisoformat(marks[-1]) if marks else None


def read_timeseries(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """The table's rows, but for days that have expired."""
    reader = spark.read
    if schema:
        reader = reader.schema(schema)
    rows, cutoff = reader.parquet(path), expired_before(spark, path)
    return rows if cutoff is None else rows.where(F.col("date").isNull() | (F.col("date") >= F.lit(cutoff)))


def written_tables() -> list[TimeseriesTable]:
    return list(_WRITTEN.values())


def is_written_here(path: str) -> bool:
    return path in _WRITTEN
