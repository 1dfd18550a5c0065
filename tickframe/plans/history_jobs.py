"""Jobs that keep stored history right: holes filled from landed messages, bars restated after late trades."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import backfill, bars
from tickframe.session import run_dir
from tickframe.sinks.merged import merge_rows, read_merged
from tickframe.sources import feeds
from tickframe.tables import read_table

BAR_KEYS = ["symbol_id", "window_start"]


def backfill_trades(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Merge stored ticks and the landed exchange messages into one history table, each trade once.

    ``table`` is the history's folder, by default a new one. A later run adds
    only the trades that it lacks.
    """
    table = table or run_dir(spark, "trade-history")
    messages = feeds.exchange_trades(read_table(spark, base_dir, "feed_messages"), read_table(spark, base_dir, "symbols"))
    merged = backfill.backfill_trades(read_table(spark, base_dir, "trade_ticks"), messages)
    merge_rows(merged, table, backfill.IDENTITY, "time_exchange")
    return read_merged(spark, table).select(merged.columns)


def late_bar_corrections(
    spark: SparkSession, base_dir: str, interval: str = "1 minute", delay: str = "5 seconds", table: str | None = None
) -> DataFrame:
    """The bars that trades changed after publication, as they were and as they are now.

    ``table`` is the folder of the stored bars, by default a new one. It first
    gets the bars as published, unless it holds bars already. Then the
    restated ones replace theirs, and all others stay.
    """
    found = run_dir(spark, "bars-twice")
    bars.bars_with_late_trades(read_table(spark, base_dir, "trade_ticks"), interval, delay).write.parquet(found)
    both = spark.read.parquet(found)
    table = table or run_dir(spark, "bars")
    if read_merged(spark, table) is None:
        published = [F.col(f"published_{name}").alias(name) for name in bars.BAR_VALUES]
        merge_rows(both.where("published_open is not null").select(*BAR_KEYS, *published), table, BAR_KEYS, "window_start")
    corrections = both.where("late_trades > 0")
    merge_rows(corrections.select(*BAR_KEYS, *bars.BAR_VALUES), table, BAR_KEYS, "window_start")
    return corrections


LATE_BAR_CORRECTIONS_SQL = """
WITH t AS (
  SELECT *, time_bucket(INTERVAL 1 MINUTE, time_exchange) AS window_start FROM trade_ticks WHERE time_exchange IS NOT NULL
), r AS (SELECT *, time_ingest > window_start + INTERVAL 65 SECOND AS late FROM t)
SELECT symbol_id, window_start, count(*) FILTER (late) AS late_trades,
       arg_min(price, (time_exchange, sequence)) FILTER (NOT late) AS published_open,
       max(price) FILTER (NOT late) AS published_high, min(price) FILTER (NOT late) AS published_low,
       arg_max(price, (time_exchange, sequence)) FILTER (NOT late) AS published_close,
       sum(quantity) FILTER (NOT late) AS published_volume,
       arg_min(price, (time_exchange, sequence)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (time_exchange, sequence)) AS close, sum(quantity) AS volume
FROM r GROUP BY symbol_id, window_start HAVING count(*) FILTER (late) > 0
"""
