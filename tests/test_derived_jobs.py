"""Jobs over loaded bars, summaries and round trips, against plain-Python or DuckDB readings."""

import json
import math
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tickframe.operators import derivatives, latency, market
from tickframe.plans import analytics_jobs as aj
from tickframe.plans import market_jobs
from tickframe.plans.defaults import AS_OF
from tickframe.sources import loaders
from tickframe.tables import read_table
from tests.helpers import assert_same_rows, duck, rows_of


def _bars_with_ids(spark, base):
    return loaders.bar_messages(read_table(spark, base, "feed_messages"), AS_OF).toPandas()


def _il(current, entry):
    r = current / entry
    return 2 * math.sqrt(r) / (1 + r) - 1


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_impermanent_loss_hourly(spark, data_root, dataset):
    base = os.path.join(data_root, dataset)
    b = _bars_with_ids(spark, base)
    b = b[b.parsed]
    rows = []
    b["hour"] = b.timestamp.dt.floor("h")
    for (sym, _), g in b.groupby(["symbol", "hour"]):
        entry = g.close.mean()
        last = g.sort_values(["timestamp", "msg_id"], ascending=[False, True]).iloc[0]
        r = last.close / entry if entry else None
        il = _il(last.close, entry) if entry > 0 and r >= 0 else None
        rows.append((sym, g.timestamp.max(), il, entry, last.close))
    expected = pd.DataFrame(rows, columns=["symbol_id", "window_end", "il_score", "entry_price", "current_price"])
    assert_same_rows(aj.impermanent_loss_hourly(spark, base), expected)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_resample_bars(spark, data_root, dataset):
    base = os.path.join(data_root, dataset)
    b = _bars_with_ids(spark, base)
    b = b[b.parsed].sort_values("msg_id").drop_duplicates(["symbol", "timestamp"])
    b["ws"] = (b.timestamp - pd.Timedelta(minutes=1)).dt.floor("min")
    rows = []
    for (sym, ws), g in b.groupby(["symbol", "ws"]):
        g = g.sort_values("timestamp")
        rows.append((sym, ws, g.open.iloc[0], g.high.max(), g.low.min(), g.close.iloc[-1], g.volume.sum()))
    df = pd.DataFrame(rows, columns=["symbol", "window_start", "open", "high", "low", "close", "volume"])
    df = df.sort_values("window_start", ascending=False).groupby("symbol").head(100)
    assert_same_rows(aj.resample_bars(spark, base), df)


def test_infer_instruments(spark, sf_dir):
    b = _bars_with_ids(spark, sf_dir).sort_values(["timestamp", "msg_id"])

    def places(x):
        text = f"{float(repr(x)):.10f}".rstrip("0")
        return len(text.split(".")[1])

    rows = []
    for sym, g in b.groupby("symbol"):
        g = g.head(100)
        pp, sp = max(places(v) for v in g.close), max(places(v) for v in g.volume)
        base_c, _, quote = sym.partition("-")
        rows.append((sym, base_c, quote if "-" in sym else "USD", pp, sp, 10.0 ** -pp, 10.0 ** -sp))
    cols = ["symbol", "base_currency", "quote_currency", "price_precision", "size_precision", "price_increment", "size_increment"]
    assert_same_rows(aj.infer_instruments(spark, sf_dir), pd.DataFrame(rows, columns=cols))


def test_union_keeps_every_row(spark, sf_dir):
    got = aj.union_trade_feeds(spark, sf_dir)
    ticks = read_table(spark, sf_dir, "trade_ticks").count()
    loaded = loaders.load_trade_messages(read_table(spark, sf_dir, "feed_messages"), AS_OF).count()
    counts = {r.feed: r["count"] for r in got.groupBy("feed").count().collect()}
    assert counts == {"ticks": ticks, "raw_topic": loaded}


def test_retention_dry_run_deletes_nothing(spark, sf_dir):
    from tickframe.sinks.retention import apply_retention
    from tickframe.sinks.timeseries import write_timeseries
    from tickframe.session import run_dir

    path = os.path.join(run_dir(spark, "retention-test"), "liquidations")
    table = write_timeseries(read_table(spark, sf_dir, "liquidations"), path, "timestamp", "liquidations")
    before = spark.read.parquet(path).count()
    apply_retention(spark, [table], AS_OF, 1, dry_run=True)
    assert spark.read.parquet(path).count() == before
    apply_retention(spark, [table], AS_OF, 1)
    left = spark.read.parquet(path).select(F.min("date")).first()[0]
    assert str(left) == "2026-03-04"


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_daily_market_summary(spark, data_root, dataset):
    base = os.path.join(data_root, dataset)
    assert_same_rows(aj.daily_market_summary(spark, base), duck(base, aj.DAILY_MARKET_SUMMARY_SQL), rel=1e-7, abs_tol=1e-12)


def test_squeeze_report_sections(spark, sf_dir):
    rep = aj.squeeze_report(spark, sf_dir).toPandas()
    counts = rep.groupby("section").size().to_dict()
    assert counts["signal"] == 1 and counts["liquidation"] <= 100 and counts["open_interest"] <= 50 and counts["price"] <= 50
    sig = aj.squeeze_signal(spark, sf_dir).filter("symbol = 'BTC-USD'").toPandas()
    row = rep[rep.section == "signal"].iloc[0]
    assert row.signal == sig.signal.iloc[0] and math.isclose(row.long_notional, sig.long_notional.iloc[0])


def test_squeeze_signal_ratio_edges(spark):
    # Made-up liquidations: exactly twice the other side is neutral.
    from datetime import datetime, timezone

    t = datetime(2026, 3, 2, tzinfo=timezone.utc)
    liq = spark.createDataFrame(
        [(t, "A", "x", "Long", 2.0, 1.0), (t, "A", "x", "Short", 1.0, 1.0), (t, "B", "x", "long", 1.0, 1.0)],
        "timestamp timestamp, symbol string, exchange string, side string, price double, quantity double",
    )
    got = {r.symbol: r.signal for r in derivatives.squeeze_signal(liq).collect()}
    assert got == {"A": "neutral", "B": "short_squeeze"}


def test_feed_quality_report_adds_up(spark, sf_dir):
    rep = aj.feed_quality_report(spark, sf_dir).toPandas().set_index("topic")
    m = pd.read_parquet(os.path.join(sf_dir, "feed_messages.parquet"))
    assert rep.messages.to_dict() == m.groupby("topic").size().to_dict()
    assert (rep.kept + rep.dropped == rep.messages).all()
    from tests.test_feeds import brute_exchange_trades, brute_liquidations

    assert rep.loc["binance.trade", "kept"] == len(brute_exchange_trades(sf_dir))
    assert rep.loc["binance.trade", "unknown"] == brute_exchange_trades(sf_dir).symbol_id.str.startswith("UNKNOWN").sum()
    assert rep.loc["binance.forceOrder", "kept"] == len(brute_liquidations(sf_dir))


def test_active_symbols_approx_within_bound(spark, sf_dir):
    from tickframe.plans import market_jobs

    approx = market_jobs.active_symbols_approx(spark, sf_dir).toPandas().set_index("window_start")
    exact = duck(sf_dir, """SELECT to_timestamp(0) + to_microseconds(CAST(floor(epoch_us(time_exchange) / 3600000000) AS BIGINT) * 3600000000) AS w,
                                   count(*) AS exact_trades, count(DISTINCT symbol_id) AS n FROM trade_ticks WHERE time_exchange IS NOT NULL GROUP BY 1""")
    exact["w"] = exact.w.dt.tz_convert("UTC").dt.tz_localize(None)
    exact = exact.set_index("w")
    assert len(approx) == len(exact)
    joined = approx.join(exact)
    assert (joined.trades == joined.exact_trades).all()
    assert ((joined.active_symbols - joined.n).abs() <= 0.05 * joined.n).all()


def test_latency_quantiles_rank_bound(spark, sf_dir):
    got = aj.latency_quantiles_approx(spark, sf_dir).toPandas()
    lat = latency.positive_latency_s(read_table(spark, sf_dir, "trade_ticks")).toPandas()
    lat["w"] = lat.time_ingest.dt.floor("5min")
    groups = {k: np.sort(g.latency.to_numpy()) for k, g in lat.groupby(["exchange", "w"])}
    for r in got.itertuples():
        xs = groups[(r.exchange, r.window_start)]
        assert r.n == len(xs)
        for p, v in ((0.5, r.p50_s), (0.95, r.p95_s), (0.99, r.p99_s)):
            lo = np.searchsorted(xs, v, "left") + 1
            hi = np.searchsorted(xs, v, "right")
            assert lo - 0.01 * len(xs) - 1 <= p * len(xs) <= hi + 0.01 * len(xs) + 1


def test_project_packets(spark, sf_dir):
    m = pd.read_parquet(os.path.join(sf_dir, "feed_messages.parquet"))
    rows = []
    for r in m[m.topic == "market_data_raw"].itertuples():
        try:
            o = json.loads(r.payload)
        except (TypeError, ValueError):
            continue
        if not isinstance(o, dict):
            continue

        def num(k):
            v = o.get(k)
            return float(v) if isinstance(v, (int, float)) and not isinstance(v, bool) else 0.0

        def us(k):
            v = o.get(k)
            try:
                ts = pd.Timestamp(v)
            except (TypeError, ValueError):
                return 0
            if not isinstance(v, str) or pd.isna(ts):
                return 0
            ts = ts.tz_convert("UTC") if ts.tzinfo else ts.tz_localize("UTC")
            return int(ts.value // 1000)

        sym = o.get("symbol_id") if isinstance(o.get("symbol_id"), str) else "UNKNOWN"
        e = o.get("E") if isinstance(o.get("E"), int) and not isinstance(o.get("E"), bool) else 0
        rows.append((r.msg_id, sym, num("price"), num("quantity"), e, False, 0, us("time_exchange"), us("time_ingest")))
    cols = ["msg_id", "symbol", "price", "quantity", "timestamp", "is_snapshot", "sequence_id", "time_exchange", "time_ingest"]
    from tickframe.plans import feed_jobs

    assert_same_rows(feed_jobs.project_packets(spark, sf_dir), pd.DataFrame(rows, columns=cols))


def test_trailing_prunes_day_partitions(spark, sf_dir, tmp_path):
    from tickframe.sinks.timeseries import write_timeseries

    path = str(tmp_path / "ticks")
    write_timeseries(read_table(spark, sf_dir, "trade_ticks"), path, "time_exchange")
    t = spark.read.parquet(path)
    got = market.trailing(t, AS_OF, "1 hour", date_col="date")
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(date" in plan
    assert got.count() == market.trailing(t, AS_OF, "1 hour").count()
