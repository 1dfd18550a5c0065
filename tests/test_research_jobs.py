"""Feature tables, backtests, price gaps, tier comparisons, price alerts and the whole way from feed to risk."""

import json
import os
from collections import deque
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest

from tests.helpers import assert_same_rows, duck
from tickframe.operators.features import market_features
from tickframe.operators.price_gaps import exchange_price_gaps
from tickframe.operators.usage import EXEMPT_USER
from tickframe.plans import research_jobs, stream_jobs, usage_jobs
from tickframe.plans.defaults import AS_OF
from tickframe.sources import loaders
from tickframe.tables import SCHEMAS, read_table

START = datetime(2026, 3, 2, tzinfo=timezone.utc)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", ["exchange_price_gaps", "market_features"])
def test_matches_sql(spark, data_root, name, dataset):
    base = os.path.join(data_root, dataset)
    expected = duck(base, getattr(research_jobs, f"{name.upper()}_SQL"))
    assert len(expected)
    assert_same_rows(getattr(research_jobs, name)(spark, base), expected)


def ticks(spark, rows):
    """Trades (seconds, exchange, price), with seconds until they arrive as a fourth value."""
    made = []
    for number, (seconds, exchange, price, *delay) in enumerate(rows):
        at = START + timedelta(seconds=seconds)
        made.append(("A", exchange, "trade", price, 1.0, None, at, at + timedelta(seconds=sum(delay)), False, number))
    return spark.createDataFrame(made, SCHEMAS["trade_ticks"])


def test_a_gap_ends_when_a_price_grows_old(spark):
    """Equal prices name the first exchange; a price counts until it is just ``max_age`` old."""
    rows = [(0, "x", 100.0), (1, "y", 110.0), (2, "z", 110.0), (60, "y", 120.0), (61, "y", 120.0), (63, "y", 120.0), (64, "x", 119.9), (65, "x", 60.0)]
    found = exchange_price_gaps(ticks(spark, rows)).orderBy("started_at").collect()
    got = [((r.started_at.replace(tzinfo=timezone.utc) - START).seconds % 3600, (r.ended_at - r.started_at).seconds, r.buy_exchange, r.buy_price, r.sell_exchange, r.sell_price) for r in found]
    assert got == [(1, 60, "x", 100.0, "y", 120.0), (65, 0, "x", 60.0, "y", 120.0)]
    assert exchange_price_gaps(ticks(spark, rows).limit(0)).count() == 0


def test_features_know_nothing_of_trades_on_their_way(spark):
    """A trade that arrives ten minutes late changes later rows only; the horizon needn't be whole steps."""
    trades = ticks(spark, [(10, "x", 1.0), (20, "x", 2.0, 600), (500, "x", 4.0), (800, "x", 8.0)])
    others = [spark.createDataFrame([], SCHEMAS[name]) for name in ("funding_rates", "open_interest", "sentiment", "liquidations")]
    rows = market_features(trades, *others, step="5 minutes", horizon="7 minutes").orderBy("as_of").collect()
    assert [(r.price, r.quantity, r.next_return) for r in rows] == [(1.0, 1.0, 3.0), (4.0, 1.0, None), (8.0, 2.0, None)]


def replayed_positions(bars: pd.DataFrame):
    for symbol, rows in bars.sort_values("window_start").groupby("symbol_id"):
        opens, closes, starts = rows.open.tolist(), rows.close.tolist(), rows.window_start.tolist()
        bought = None
        for i in range(14, len(closes) - 1):
            changes = [b - a for a, b in zip(closes[: i + 1], closes[1 : i + 1])]
            gain, loss = (sum(max(sign * d, 0) for d in changes[:14]) / 14 for sign in (1, -1))
            for d in changes[14:]:
                gain, loss = (gain * 13 + max(d, 0)) / 14, (loss * 13 + max(-d, 0)) / 14
            rsi = round(100 - 100 / (1 + gain / loss), 6) if loss else 100
            if bought is None and rsi < 30:
                bought = i + 1
            elif bought is not None and rsi > 70:
                yield symbol, starts[bought], opens[bought], starts[i + 1], opens[i + 1], opens[i + 1] / opens[bought] - 1
                bought = None
        if bought is not None:
            yield symbol, starts[bought], opens[bought], None, None, None


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_backtest_matches_a_replay(spark, data_root, dataset):
    base = os.path.join(data_root, dataset)
    order = "(time_exchange, sequence, exchange)"
    bars = duck(base, f"""SELECT symbol_id, time_bucket(INTERVAL 5 MINUTE, time_exchange) AS window_start, arg_min(price, {order}) AS open,
        arg_max(price, {order}) AS close FROM trade_ticks WHERE time_exchange IS NOT NULL AND price > 0 AND isfinite(price) GROUP BY ALL""")
    found = research_jobs.rsi_backtest(spark, base)
    expected = pd.DataFrame(list(replayed_positions(bars)), columns=found.columns)
    assert expected.sold_at.notna().any() and expected.sold_at.isna().any()
    assert_same_rows(found, expected)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_tiers_match_a_replay(spark, data_root, dataset):
    base = os.path.join(data_root, dataset)
    log = duck(base, usage_jobs.RESOLVE_ENTITLEMENTS_SQL)
    log = log[(log.status != 401) & (log.user_id != EXEMPT_USER)].sort_values(["timestamp", "sequence"])
    tiers = duck(base, "SELECT id, coalesce(rate_limit_per_second, 10)::INT AS rate_limit FROM subscription_tiers")
    second = pd.Timedelta(seconds=1)
    expected = []
    for user, requests in log.groupby("user_id"):
        times = requests.timestamp.tolist()
        peak = max(sum(t - second < other <= t for other in times[max(i - 99, 0) : i + 1]) for i, t in enumerate(times))
        for tier, limit in tiers.itertuples(index=False):
            admitted, throttled = deque(), 0
            for t in times:
                if sum(other > t - second for other in admitted) < limit:
                    admitted.append(t)
                else:
                    throttled += 1
                while admitted and admitted[0] <= t - second:
                    admitted.popleft()
            expected.append((user, tier, limit, tier == requests.tier_id.iloc[0], len(times), throttled, peak))
            assert (throttled == 0) == (limit >= peak)
    found = usage_jobs.tier_what_if(spark, base)
    assert_same_rows(found, pd.DataFrame(expected, columns=found.columns))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_alerts_match_a_replay(spark, data_root, dataset):
    base = os.path.join(data_root, dataset)
    rows = loaders.trade_messages(read_table(spark, base, "feed_messages"), AS_OF).where("parsed and price > 0 and price < double('inf')").toPandas()
    rows = rows.assign(sequence=rows.sequence.fillna(-(2**63)), window_end=rows.timestamp.dt.floor("min") + pd.Timedelta(minutes=1))
    closes = rows.sort_values(["timestamp", "sequence", "msg_id"]).groupby(["symbol", "window_end"], as_index=False).price.last()
    closes = closes.rename(columns={"price": "close"})
    closes["previous_close"] = closes.groupby("symbol").close.shift()
    closes["change"] = closes.close / closes.previous_close - 1
    closed = closes.window_end <= rows.timestamp.max() - pd.Timedelta(seconds=5)
    expected = closes[closed & (closes.change.abs() > 0.02)]
    assert len(expected)
    assert_same_rows(stream_jobs.stream_price_alerts(spark, base), expected)


def test_last_closes_outlive_a_restart(spark, tmp_path):
    """Messages made up for this test, in two files; the stream is started once for each."""

    def land(first, *prices):
        rows = []
        for number, (minute, price) in enumerate(prices, first):
            trade = {"symbol_id": "A", "price": price, "quantity": 1, "time_exchange": (START + timedelta(minutes=minute)).isoformat()}
            rows.append((number, loaders.RAW_TRADES_TOPIC, None, START, json.dumps(trade)))
        spark.createDataFrame(rows, SCHEMAS["feed_messages"]).coalesce(1).write.mode("append").parquet(f"{tmp_path}/feed_messages.parquet")
        alerts = stream_jobs.stream_price_alerts(spark, str(tmp_path), folder=f"{tmp_path}/run").orderBy("window_end").collect()
        return [(r.previous_close, r.close) for r in alerts]

    assert land(0, (0, 100.0), (1, 110.0), (2, 110.0), (4, 110.0)) == [(100.0, 110.0)]
    assert land(9, (50, 200.0), (51, 201.0), (52, 1.0)) == [(100.0, 110.0), (110.0, 200.0)]
