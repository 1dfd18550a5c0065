"""Table schemas and readers.

Every table is one Parquet dataset named after the table under a base
folder. Schemas are explicit so batch and streaming reads agree and no
inference pass runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tickframe.session import configure

SCHEMAS = {
    "trade_ticks": (
        "symbol_id STRING, exchange STRING, event_type STRING, price DOUBLE, quantity DOUBLE, "
        "tags ARRAY<STRING>, time_exchange TIMESTAMP, time_ingest TIMESTAMP, is_snapshot BOOLEAN, "
        "sequence BIGINT"
    ),
    "feed_messages": "msg_id BIGINT, topic STRING, msg_key STRING, received_at TIMESTAMP, payload STRING",
    "liquidations": (
        "timestamp TIMESTAMP, symbol STRING, exchange STRING, side STRING, price DOUBLE, quantity DOUBLE"
    ),
    "open_interest": (
        "timestamp TIMESTAMP, symbol STRING, exchange STRING, oi_value DOUBLE, notional_value DOUBLE"
    ),
    "funding_rates": (
        "timestamp TIMESTAMP, symbol STRING, exchange STRING, funding_rate DOUBLE, mark_price DOUBLE"
    ),
    "sentiment": (
        "timestamp TIMESTAMP, symbol STRING, source STRING, sentiment_score DOUBLE, impact_score DOUBLE"
    ),
    "exchanges": "id STRING, name STRING, is_active BOOLEAN",
    "symbols": (
        "id STRING, exchange_id STRING, base_asset_id STRING, quote_asset_id STRING, symbol STRING, "
        "normalized_symbol STRING, price_precision DOUBLE, size_precision DOUBLE, "
        "min_order_size DOUBLE, is_active BOOLEAN"
    ),
    "subscription_tiers": "id INT, name STRING, rate_limit_per_second INT, ds_mode_enabled BOOLEAN",
    "api_keys": (
        "id STRING, user_id STRING, key_hash STRING, scopes ARRAY<STRING>, is_active BOOLEAN, "
        "expires_at TIMESTAMP"
    ),
    "user_subscriptions": "user_id STRING, tier_id INT, credits_remaining INT",
    "api_requests": (
        "sequence BIGINT, timestamp TIMESTAMP, api_key STRING, endpoint STRING, connection_id STRING, "
        "action STRING, symbols ARRAY<STRING>"
    ),
}

# Dimension tables have a fixed, small size whatever the volume of events;
# only these are ever broadcast.
DIMENSIONS = ("exchanges", "symbols", "subscription_tiers")


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema.

    Days, windows and naive time text are UTC throughout, so the session
    time zone is pinned to UTC.
    """
    configure(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a stream of Parquet files, in file order.

    A table may be a single file or a folder of files; the file source
    watches a folder, so a single file is picked out of its folder by name.
    """
    configure(spark)
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    file = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(file).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
