"""Feed quality: per topic, messages kept, dropped or mapped to unknown symbols."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.sources import feeds, loaders


def kept_messages(messages: DataFrame, symbols: DataFrame, as_of) -> DataFrame:
    """``(msg_id, unknown)`` for every message that yields at least one row in its topic's job."""

    def ids(df: DataFrame, unknown) -> DataFrame:
        return df.select("msg_id", unknown.alias("unknown"))

    no = F.lit(False)
    parts = [
        ids(feeds.exchange_trades(messages, symbols), F.col("symbol_id").startswith("UNKNOWN")),
        ids(feeds.liquidations_with_ids(messages, symbols), no),
        ids(feeds.funding_with_ids(messages, symbols), no),
        ids(feeds.open_interest_with_ids(messages, symbols), no),
        feeds.open_interest_pairs(messages).select(F.col("mark_msg_id").alias("msg_id"), no.alias("unknown")),
        ids(loaders.trade_messages(messages, as_of), F.col("symbol").startswith("UNKNOWN")),
        ids(loaders.bar_messages(messages, as_of), F.col("symbol").startswith("UNKNOWN")),
        ids(loaders.risk_messages(messages, as_of), F.col("symbol").startswith("UNKNOWN")),
        ids(
            loaders.sentiment_lines(messages.filter(F.col("topic") == loaders.SENTIMENT_TOPIC)), no
        ),
    ]
    kept = parts[0]
    for p in parts[1:]:
        kept = kept.unionByName(p)
    return kept.groupBy("msg_id").agg(F.max(F.coalesce("unknown", F.lit(False))).alias("unknown"))


def classify_messages(messages: DataFrame, symbols: DataFrame, as_of) -> DataFrame:
    """Every message with flags ``kept`` and ``unknown``."""
    kept = kept_messages(messages, symbols, as_of).withColumn("kept", F.lit(True))
    j = messages.select("msg_id", "topic", "payload").join(kept, "msg_id", "left")
    return j.select(
        "msg_id",
        "topic",
        F.col("payload").isNull().alias("empty"),
        F.coalesce("kept", F.lit(False)).alias("kept"),
        F.coalesce("unknown", F.lit(False)).alias("unknown"),
    )


def feed_quality_report(classified: DataFrame) -> DataFrame:
    g = classified.groupBy("topic").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if("empty").alias("empty"),
        F.count_if("kept").alias("kept"),
        F.count_if(F.col("kept") & F.col("unknown")).alias("unknown"),
    )
    return g.select(
        "topic", "messages", "empty", "kept", (F.col("messages") - F.col("kept")).alias("dropped"), "unknown"
    )


def dropped_messages(classified: DataFrame) -> DataFrame:
    """Messages no job kept, for quarantine."""
    return classified.filter(~F.col("kept")).select("topic", "msg_id")
