"""Live alerts on jumps of a symbol's price between minute bars."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.sinks import topics
from tickframe.sinks.hot_table import merge_batch, read_latest
from tickframe.streaming.market import WATERMARK_DELAY
from tickframe.streaming.runner import batch_folder, run_batches

ALERT_SCHEMA = "symbol string, window_end timestamp, previous_close double, close double, change double"


def minute_closes(trades: DataFrame) -> DataFrame:
    """The last price of every symbol and minute, once the watermark has closed it.

    ``trades`` is a stream of loaded trade messages. Those without a readable
    time or a finite price above 0 are left out and don't move the watermark.
    """
    used = trades.where(F.col("parsed") & (F.col("price") > 0) & (F.col("price") < float("inf")))
    minutes = used.withWatermark("timestamp", WATERMARK_DELAY).groupBy("symbol", F.window("timestamp", "1 minute").alias("w"))
    closes = minutes.agg(F.max_by("price", F.struct("timestamp", "sequence", "msg_id")).alias("close"))
    return closes.select("symbol", F.col("w.end").alias("window_end"), "close")


def stream_price_alerts(spark: SparkSession, trades: DataFrame, folder: str, threshold: float = 0.02) -> str:
    """Publish an alert for each minute whose close moved by more than ``threshold``; returns the topic's folder.

    A minute is compared with the symbol's last one before it, however long
    ago. A small table keeps each symbol's last close, so that a stream started
    again in ``folder`` goes on from there. A batch that is run twice finds the
    closes from before it and writes the same alerts again.
    """
    topic, table = os.path.join(folder, "alerts"), os.path.join(folder, "last_closes")

    def publish(closed: DataFrame, batch_id: int) -> None:
        closed = closed.persist()
        earlier = read_latest(spark, table, before=batch_id)
        in_order = Window.partitionBy("symbol").orderBy("window_end")
        rows = closed if earlier is None else closed.unionByName(earlier.join(closed.select("symbol").distinct(), "symbol", "left_semi"))
        rows = rows.withColumn("previous_close", F.lag("close").over(in_order))
        rows = rows.withColumn("change", F.col("close") / F.col("previous_close") - 1).where(F.abs("change") > threshold)
        # the symbol's earlier close is the first of its rows, so that it has no change itself
        alerts = topics.to_messages(rows.select("symbol", "window_end", "previous_close", "close", "change"), "symbol")
        alerts.write.mode("overwrite").json(batch_folder(topic, batch_id))
        merge_batch(spark, table, closed, batch_id, "symbol", "window_end")
        closed.unpersist()

    run_batches(minute_closes(trades), folder, "alerts", publish)
    return topic
