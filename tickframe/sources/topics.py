"""Typed readers of JSON topic messages, batch or streaming.

Messages are ``(key, value)`` pairs whose value is a JSON object, as the
topic writers in :mod:`tickframe.sinks.topics` produce. Fields not in the
schema are ignored. With a broker connector installed, ``fmt="kafka"``
and its options (``subscribe``, ``startingOffsets``) read the same
messages from a topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.sinks.topics import ISO_MICROS
from tickframe.tables import SCHEMAS

TRADE_EVENT_SCHEMA = SCHEMAS["trade_ticks"]
BAR_MESSAGE_SCHEMA = (
    "symbol_id STRING, window_end TIMESTAMP, open DOUBLE, high DOUBLE, low DOUBLE, close DOUBLE, volume DOUBLE"
)


def _messages(spark: SparkSession, path: str | None, fmt: str, options: dict | None, stream: bool) -> DataFrame:
    reader = spark.readStream if stream else spark.read
    reader = reader.format(fmt).options(**(options or {}))
    if fmt == "kafka":
        raw = reader.load()
        return raw.select(F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"))
    return reader.schema("key string, value string").load(path)


def read_topic(
    spark: SparkSession, schema: str, path: str | None = None, fmt: str = "json", options: dict | None = None, stream: bool = False
) -> DataFrame:
    """Messages parsed into typed rows with ``schema``; times are ISO-8601 text."""
    m = _messages(spark, path, fmt, options, stream)
    parsed = F.from_json("value", schema, {"timestampFormat": ISO_MICROS})
    return m.select(parsed.alias("r")).select("r.*")


def read_trades(spark: SparkSession, path: str | None = None, fmt: str = "json", options: dict | None = None, stream: bool = False) -> DataFrame:
    """Trade event messages as typed rows."""
    return read_topic(spark, TRADE_EVENT_SCHEMA, path, fmt, options, stream)


def read_bars(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "json",
    options: dict | None = None,
    stream: bool = True,
    delay: str = "5 seconds",
) -> DataFrame:
    """Bar messages as a stream whose event time is ``window_end``, watermarked ``delay`` behind."""
    bars = read_topic(spark, BAR_MESSAGE_SCHEMA, path, fmt, options, stream).filter(F.col("window_end").isNotNull())
    return bars.withWatermark("window_end", delay) if stream else bars
