"""Retention: expire whole day partitions older than a cutoff.

A partition for date d expires when the whole day ends at or before
``as_of - days``; the day holding the cutoff stays. The days come from the names
of the partition folders, so no data file is opened. Tables that this process
wrote lose the files of expired days at once. Any other table gets a mark,
with which :func:`read_timeseries` leaves the expired days out; their files are
then the storage's to clean up.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tickframe.functions.timeutil import as_timestamp
from tickframe.sinks.files import child_names, file_system
from tickframe.sinks.timeseries import EXPIRED, TimeseriesTable, expired_before, is_written_here

PLAN = "table_name string, date date, action string"


def table_days(spark: SparkSession, path: str) -> list[date | None]:
    """The days of a table that have not expired; None stands for rows without a time."""
    names = [name.partition("=")[2] for name in child_names(spark, path) if name.startswith("date=")]
    cutoff = expired_before(spark, path)
    days = [date.fromisoformat(name) if name[:1].isdigit() else None for name in names]
    return [day for day in days if not (day and cutoff and day < cutoff)]


def apply_retention(spark: SparkSession, tables: list[TimeseriesTable], as_of, days: int = 1, dry_run: bool = False) -> DataFrame:
    """Expire old days, unless ``dry_run``; returns one row per table and day with action ``drop`` or ``keep``.

    Rows without a time are kept.
    """
    first_kept = (as_timestamp(as_of) - timedelta(days=days)).date()
    plan = []
    for table in tables:
        found = table_days(spark, table.path)
        old = [day for day in found if day and day < first_kept]
        plan += [(table.name, day, "drop" if day in old else "keep") for day in found]
        if old and not dry_run:
            _expire(spark, table.path, old, first_kept)
    return spark.createDataFrame(plan, PLAN)


def _expire(spark: SparkSession, path: str, old: list[date], first_kept: date) -> None:
    if is_written_here(path):
        for day in old:
            files, folder = file_system(spark, f"{path}/date={day}")
            files.delete(folder, True)
    else:
        files, mark = file_system(spark, f"{path}/{EXPIRED}/{first_kept}")
        files.create(mark, True).close()
