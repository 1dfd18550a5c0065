"""Tables in folders addressed by URI, newest rows that are filtered out, and values that no decimal holds."""

import math
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from tickframe.streaming import market
from tickframe.streaming.limits import stream_rate_limits
from tickframe.streaming.runner import run_available
from tickframe.tables import SCHEMAS, stream_table

START = datetime(2026, 3, 2, tzinfo=timezone.utc)


def trade(second, number, tags=None, delay=0.01, price=1.0):
    at = START + timedelta(seconds=second)
    return ("BTC-USD", "x", "trade", price, 1.0, tags, at, at + timedelta(seconds=delay), False, number)


def write(spark, tmp_path, rows):
    trades = spark.createDataFrame(rows, SCHEMAS["trade_ticks"])
    trades.repartition(3).write.parquet(f"file://{tmp_path}/trade_ticks.parquet")
    return trades, stream_table(spark, f"file://{tmp_path}", "trade_ticks")


def test_a_folder_table_streams_its_rows(spark, tmp_path):
    trades, stream = write(spark, tmp_path, [trade(i, i) for i in range(50)])
    stream.writeStream.format("memory").queryName("folder_rows").trigger(availableNow=True).start().awaitTermination()
    assert sorted(spark.table("folder_rows").collect()) == sorted(trades.collect())


def test_the_newest_wash_trade_closes_windows(spark, tmp_path):
    _, stream = write(spark, tmp_path, [trade(1, 1), trade(2, 2, ["wash"]), trade(300, 3, ["wash"])])
    paths = market.clean_market_data(stream, f"{tmp_path}/out")
    assert [r.volume for r in spark.read.parquet(paths["bars_1m"]).collect()] == [1.0]


def test_the_newest_row_without_latency_closes_windows(spark, tmp_path):
    _, stream = write(spark, tmp_path, [trade(1, 1), trade(2, 2), trade(900, 3, delay=-1)])
    path = market.stream_latency_p99(spark, stream, f"{tmp_path}/out")
    assert [r.n for r in spark.read.parquet(path).collect()] == [2]


@pytest.mark.parametrize("files_at_once", [1, 100])
def test_rate_limits_do_not_depend_on_the_batches(spark, tmp_path, files_at_once):
    """Made-up requests with a limit of two a second; some arrive a day late, and the stream stops halfway."""
    schema = "sequence long, user_id string, timestamp timestamp, status int, rate_limit int"
    day = 86_400
    seconds = [day, day + 0.5, 0.1, day + 0.9, 0.2, 0.3, day + 1.2, 1.15, day + 1.3]
    (tmp_path / "in").mkdir()
    stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_at_once).parquet(f"{tmp_path}/in")
    order = F.struct(F.timestamp_micros(F.col("sequence")).alias("modified"), F.lit("").alias("path"), F.lit(0).alias("row"))
    for part in (range(0, 5), range(5, 9)):
        for i in part:
            row = (i, "u", START + timedelta(seconds=seconds[i]), 200, 2)
            spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        path = run_available(stream_rate_limits(stream.withColumn("_file_order", order)), f"{tmp_path}/out", "statuses")
    got = [r.status for r in spark.read.parquet(path).orderBy("sequence").collect()]
    assert got == [200, 200, 200, 429, 200, 429, 200, 200, 429]


def test_rate_limits_keep_each_status_with_its_request(spark, tmp_path):
    """Made-up requests that lie in the reverse of their file order; every other one is refused."""
    rows = [(i, "u", START + timedelta(seconds=i), 200 + 203 * (i % 2), 9) for i in range(9, -1, -1)]
    schema = "sequence long, user_id string, timestamp timestamp, status int, rate_limit int"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{tmp_path}/in")
    order = F.struct(F.lit(START).alias("modified"), F.lit("").alias("path"), F.col("sequence").alias("row"))
    stream = spark.readStream.schema(schema).parquet(f"{tmp_path}/in").withColumn("_file_order", order)
    path = run_available(stream_rate_limits(stream), f"{tmp_path}/out", "statuses")
    got = {r.sequence: r.status for r in spark.read.parquet(path).collect()}
    assert got == {r[0]: r[3] for r in rows}


def test_a_cluster_needs_a_shared_folder(monkeypatch):
    from tickframe import session

    class Context:
        master = "spark://host:7077"

        def getConf(self):
            return {}

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.checkpoint_root(Session())
