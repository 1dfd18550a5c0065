"""One trade history from stored ticks and landed exchange messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# What makes two rows the same trade.
IDENTITY = ["exchange", "symbol_id", "sequence"]
VALUES = ["event_type", "price", "quantity", "tags", "time_exchange", "time_ingest", "is_snapshot"]


def backfill_trades(ticks: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per trade of either input, with its ``source`` and its number of ``copies`` in both.

    ``ticks`` are stored trades, ``messages`` normalised exchange messages with
    their ``msg_id``. A trade's values come from its tick, or else from its
    first message by arrival, then by id. An identity with nulls is one too.
    """
    stored = ticks.select(*IDENTITY, F.lit("ticks").alias("source"), *VALUES, F.lit(None).cast("long").alias("msg_id"))
    landed = messages.withColumn("tags", F.lit(None).cast("array<string>")).withColumn("source", F.lit("messages"))
    rows = stored.unionByName(landed.select(stored.columns))
    arrival = F.when(F.col("source") == "messages", F.col("time_ingest"))  # nulls, as ticks have, come first
    first = F.min_by(F.struct("source", *VALUES), F.struct(arrival.alias("arrival"), "msg_id"))
    trades = rows.groupBy(*IDENTITY).agg(first.alias("trade"), F.count("*").alias("copies"))
    values = [F.col(f"trade.{name}") for name in VALUES]
    columns = ["symbol_id", "exchange", *VALUES, "sequence", "source", "copies"]
    return trades.select(*IDENTITY, *values, "trade.source", "copies").select(columns)
