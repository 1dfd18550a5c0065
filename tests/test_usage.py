"""Usage replays against a plain sequential replay of the same rules."""

import hashlib
import os
from collections import deque
from datetime import datetime, timedelta, timezone

import pandas as pd
import pytest

from tickframe.operators import usage
from tickframe.plans import usage_jobs as uj
from tests.helpers import assert_same_rows, duck

EXEMPT = usage.EXEMPT_USER
WINDOW_US = 1_000_000


def _us(ts):
    return int(pd.Timestamp(ts).value // 1000)


def brute_resolved(base):
    return duck(base, uj.RESOLVE_ENTITLEMENTS_SQL)


def _ordered(resolved):
    r = resolved[resolved.status != 401].copy()
    r["us"] = r.timestamp.map(_us)
    return r.sort_values(["user_id", "us", "sequence"], kind="stable")


def brute_rate_limit(resolved):
    out = []
    for user, g in _ordered(resolved).groupby("user_id", sort=False):
        slots = deque()
        for row in g.itertuples():
            if user == EXEMPT:
                out.append((row.sequence, user, row.timestamp, row.status, None))
                continue
            while slots and slots[0] <= row.us - WINDOW_US:
                slots.popleft()
            if len(slots) < row.rate_limit:
                out.append((row.sequence, user, row.timestamp, row.status, row.rate_limit - len(slots) - 1))
                slots.append(row.us)
            else:
                out.append((row.sequence, user, row.timestamp, 429, None))
    return pd.DataFrame(out, columns=["sequence", "user_id", "timestamp", "status", "remaining"])


def brute_ledger(resolved):
    out = []
    for user, g in _ordered(resolved).groupby("user_id", sort=False):
        slots = deque()
        balance = None
        for row in g.itertuples():
            if balance is None:
                balance = 0 if pd.isna(row.credits_remaining) else int(row.credits_remaining)
            if user == EXEMPT:
                out.append((row.sequence, user, row.timestamp, row.endpoint, row.status, 0, balance))
                continue
            while slots and slots[0] <= row.us - WINDOW_US:
                slots.popleft()
            if len(slots) >= row.rate_limit:
                out.append((row.sequence, user, row.timestamp, row.endpoint, 429, 0, balance))
                continue
            if balance < 1:
                out.append((row.sequence, user, row.timestamp, row.endpoint, 402, 0, balance))
                continue
            balance -= 1
            slots.append(row.us)
            charged, status = 1, row.status
            if row.endpoint in usage.EXPENSIVE_ENDPOINTS:
                if balance < 10:
                    status = 402
                else:
                    balance -= 10
                    charged = 11
            out.append((row.sequence, user, row.timestamp, row.endpoint, status, charged, balance))
    cols = ["sequence", "user_id", "timestamp", "endpoint", "status", "charged", "balance_after"]
    return pd.DataFrame(out, columns=cols)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_resolve_matches_sql(spark, data_root, dataset):
    base = os.path.join(data_root, dataset)
    assert_same_rows(uj.resolve_entitlements(spark, base), brute_resolved(base))


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_rate_limit_matches_sequential_replay(spark, data_root, dataset):
    base = os.path.join(data_root, dataset)
    expected = brute_rate_limit(brute_resolved(base))
    assert (expected.status == 429).sum() > 0
    assert_same_rows(uj.rate_limit_replay(spark, base), expected)


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_credit_ledger_matches_sequential_replay(spark, data_root, dataset):
    base = os.path.join(data_root, dataset)
    expected = brute_ledger(brute_resolved(base))
    assert (expected.status == 402).sum() > 0
    assert_same_rows(uj.credit_ledger(spark, base), expected)


def _requests(spark, rows):
    schema = "sequence bigint, timestamp timestamp, api_key string, endpoint string, connection_id string, action string, symbols array<string>"
    return spark.createDataFrame(rows, schema)


def _dims(spark, credits, limit=10):
    # Made-up keys and balances for the test.
    h = hashlib.sha256(b"k1").hexdigest()
    keys = spark.createDataFrame([("a", "u1", h, ["read"], True, None)],
                                 "id string, user_id string, key_hash string, scopes array<string>, is_active boolean, expires_at timestamp")
    subs = spark.createDataFrame([("u1", 3, credits)], "user_id string, tier_id int, credits_remaining int")
    tiers = spark.createDataFrame([(3, "pro", limit, True)], "id int, name string, rate_limit_per_second int, ds_mode_enabled boolean")
    return keys, subs, tiers


def test_burst_of_fifteen_admits_ten(spark):
    t0 = datetime(2026, 3, 2, tzinfo=timezone.utc)
    reqs = _requests(spark, [(i, t0 + timedelta(milliseconds=10 * i), "k1", "/v1/market/health", None, None, None) for i in range(15)])
    resolved = usage.resolve_entitlements(reqs, *_dims(spark, 100))
    ledger = usage.credit_ledger(resolved).orderBy("sequence").collect()
    assert [r.status for r in ledger] == [200] * 10 + [429] * 5
    assert ledger[-1].balance_after == 90


def test_empty_balance_is_unpaid_and_takes_no_slot(spark):
    t0 = datetime(2026, 3, 2, tzinfo=timezone.utc)
    rows = [(i, t0 + timedelta(milliseconds=100 * i), "k1", "/v1/mcp", None, None, None) for i in range(6)]
    resolved = usage.resolve_entitlements(_requests(spark, rows), *_dims(spark, 13, limit=4))
    got = [(r.status, r.charged, r.balance_after) for r in usage.credit_ledger(resolved).orderBy("sequence").collect()]
    # 13 credits: one full charge (11), two unpaid calls costing 1 each, then nothing left; with a
    # limit of 4 the empty-balance calls are 402, not 429, because refused charges take no slot.
    assert got == [(200, 11, 2), (402, 1, 1), (402, 1, 0), (402, 0, 0), (402, 0, 0), (402, 0, 0)]


def brute_routes(base):
    req = pd.read_parquet(os.path.join(base, "api_requests.parquet"))
    req = req[req.connection_id.notna() & req.action.isin(["Subscribe", "Unsubscribe"])].copy()
    req["us"] = req.timestamp.map(_us)
    req = req.sort_values(["us", "sequence"], kind="stable")
    trades = pd.read_parquet(os.path.join(base, "trade_ticks.parquet"))
    trades = trades[trades.time_exchange.notna()].copy()
    trades["us"] = trades.time_exchange.map(_us)
    counts = {}
    for conn, g in req.groupby("connection_id"):
        acts = list(g[["us", "action", "symbols"]].itertuples(index=False))
        # State per symbol: the last action naming it with time <= t.
        events = {}
        for us, action, syms in acts:
            if syms is None:
                continue
            for s in syms:
                events.setdefault(s, []).append((us, action == "Subscribe"))
        for sym_id, tg in trades.groupby("symbol_id"):
            keys = {sym_id, sym_id.replace("-", "")}
            hist = sorted((e for k in keys for e in [(us, on, k) for us, on in events.get(k, [])]), key=lambda x: x[0])
            if not hist:
                continue
            n = 0
            for t in tg.us.to_numpy():
                state = {}
                for us, on, k in hist:
                    if us > t:
                        break
                    state[k] = on
                if any(state.values()):
                    n += 1
            if n:
                counts[(conn, sym_id)] = n
    return pd.DataFrame([(c, s, n) for (c, s), n in counts.items()], columns=["connection_id", "symbol_id", "trades"])


def test_route_subscriptions_matches_replay(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    expected = brute_routes(base)
    assert len(expected) > 0
    assert_same_rows(uj.route_subscriptions(spark, base), expected)


def _final_statuses(base):
    resolved = brute_resolved(base)
    ledger = brute_ledger(resolved)
    unauth = resolved[resolved.status == 401][["timestamp", "status"]]
    return pd.concat([unauth, ledger[["timestamp", "status"]]], ignore_index=True), ledger


def test_request_rates_match_replay(spark, sf_dir):
    statuses, _ = _final_statuses(sf_dir)
    ts = statuses.timestamp.dt.tz_convert("UTC").dt.tz_localize(None)
    statuses = statuses.assign(window_start=ts.dt.floor("min"))
    g = statuses.groupby(["window_start", "status"]).size().rename("requests").reset_index()
    g["per_second"] = g.requests / 60.0
    assert_same_rows(uj.request_rates(spark, sf_dir), g)


def test_billing_matches_replay(spark, sf_dir):
    _, ledger = _final_statuses(sf_dir)
    ledger = ledger.assign(us=ledger.timestamp.map(_us))
    ledger["day"] = pd.to_datetime(ledger.us, unit="us").dt.floor("D")
    rows = []
    for (user, day), g in ledger.groupby(["user_id", "day"]):
        last = g.sort_values(["us", "sequence", "balance_after"], ascending=[True, True, False]).iloc[-1]
        s = g.status
        rows.append((user, day, len(g), (s == 200).sum(), (s == 429).sum(), (s == 402).sum(), (s == 403).sum(),
                     g.charged.sum(), last.balance_after))
    cols = ["user_id", "day", "requests", "ok", "throttled", "unpaid", "refused", "credits_spent", "closing_balance"]
    assert_same_rows(uj.usage_billing_daily(spark, sf_dir), pd.DataFrame(rows, columns=cols))
