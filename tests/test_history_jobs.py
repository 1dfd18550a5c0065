"""Merged tables, backfilled trades, restated bars, whole-history export, retention and the hot table."""

import os
from datetime import datetime, timedelta, timezone

import pytest

from tests.helpers import assert_same_rows, duck
from tickframe.operators.backfill import backfill_trades
from tickframe.operators.bars import ohlcv_bars
from tickframe.plans import history_jobs
from tickframe.sinks import hot_table, merged, retention, timeseries
from tickframe.tables import SCHEMAS, read_table

START = datetime(2026, 3, 2, tzinfo=timezone.utc)
DAY = timedelta(days=1)
ROW = "name string, at timestamp, value double"


def rows_at(spark, path):
    return sorted((r.name, r.value) for r in merged.read_merged(spark, path).collect())


def test_merge_adds_replaces_and_moves_rows(spark, tmp_path):
    path = f"{tmp_path}/table"
    first = [("a", START, 1.0), ("b", START, 2.0), ("c", START + DAY, 3.0), (None, None, 4.0)]
    assert merged.merge_rows(spark.createDataFrame(first, ROW), path, ["name"], "at") == 4
    # b changes, c leaves its day empty, d is new, and the row without a name stays
    second = [("b", START, 5.0), ("c", START, 3.0), ("d", START + 2 * DAY, 6.0), (None, None, 4.0)]
    assert merged.merge_rows(spark.createDataFrame(second, ROW), path, ["name"], "at") == 3
    found = {(r.name, r.value, str(r.date)) for r in merged.read_merged(spark, path).collect()}
    days = ["2026-03-02", "2026-03-03", "2026-03-04"]
    assert found == {("a", 1.0, days[0]), ("b", 5.0, days[0]), ("c", 3.0, days[0]), ("d", 6.0, days[2]), (None, 4.0, "None")}
    assert merged.merge_rows(spark.createDataFrame(second, ROW), path, ["name"], "at") == 0


def test_a_stopped_merge_leaves_the_old_table(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/table"
    merged.merge_rows(spark.createDataFrame([("a", START, 1.0)], ROW), path, ["name"], "at")

    def stop(*args, **kwargs):
        raise RuntimeError("stopped")

    change = spark.createDataFrame([("a", START, 2.0)], ROW)
    with monkeypatch.context() as patch:
        patch.setattr(merged, "_folder_name", stop)
        with pytest.raises(RuntimeError):
            merged.merge_rows(change, path, ["name"], "at")
    assert [r.value for r in merged.read_merged(spark, path).collect()] == [1.0]
    merged.merge_rows(change, path, ["name"], "at")
    assert [r.value for r in merged.read_merged(spark, path).collect()] == [2.0]


def test_a_repeated_message_only_adds_a_copy(spark):
    schema = "msg_id long, symbol_id string, exchange string, event_type string, price double, quantity double, " \
             "time_exchange timestamp, time_ingest timestamp, is_snapshot boolean, sequence long"
    message = ["BTC-USD", "binance", "trade", 5.0, 1.0, START, START + DAY, False, 7]
    later = [*message[:3], 6.0, *message[4:6], START + 2 * DAY, *message[7:]]
    ticks = spark.createDataFrame([], SCHEMAS["trade_ticks"])
    [once] = backfill_trades(ticks, spark.createDataFrame([(1, *message)], schema)).collect()
    [twice] = backfill_trades(ticks, spark.createDataFrame([(0, *later), (2, *message), (1, *message)], schema)).collect()
    assert twice.copies == 3 and once.asDict() | {"copies": 3} == twice.asDict()


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_late_trades_restate_only_their_bars(spark, data_root, tmp_path, dataset):
    base, path = os.path.join(data_root, dataset), f"{tmp_path}/bars"
    corrections = history_jobs.late_bar_corrections(spark, base, table=path)
    assert_same_rows(corrections, duck(base, history_jobs.LATE_BAR_CORRECTIONS_SQL))
    stored = merged.read_merged(spark, path).drop("date")
    assert_same_rows(stored, ohlcv_bars(read_table(spark, base, "trade_ticks")).toPandas())


def test_another_process_expires_days_by_a_mark(spark, tmp_path, monkeypatch):
    path = f"{tmp_path}/table"
    rows = [("x", START, 1.0), ("y", START + DAY, 2.0), ("z", None, 3.0)]
    table = timeseries.write_timeseries(spark.createDataFrame(rows, ROW), path, "at")
    monkeypatch.setattr(timeseries, "_WRITTEN", {})
    plan = {str(r.date): r.action for r in retention.apply_retention(spark, [table], START + 2 * DAY, 1).collect()}
    assert plan == {"2026-03-02": "drop", "2026-03-03": "keep", "None": "keep"}
    assert sorted(r.name for r in timeseries.read_timeseries(spark, path).collect()) == ["y", "z"]
    assert os.path.isdir(f"{path}/date=2026-03-02")
    assert [r.action for r in retention.apply_retention(spark, [table], START + 2 * DAY, 1).collect()] == ["keep", "keep"]


def test_the_hot_table_keeps_two_snapshots(spark, tmp_path):
    for batch in range(5):
        hot_table.merge_batch(spark, f"{tmp_path}/hot", spark.createDataFrame([("a", START, float(batch))], ROW), batch, "name", "at")
    assert sorted(os.listdir(tmp_path / "hot")) == ["batch=3", "batch=4"]
    assert [r.value for r in hot_table.read_latest(spark, f"{tmp_path}/hot").collect()] == [4.0]
