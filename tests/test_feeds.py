"""Feed normalisers against plain-Python readings of the same messages."""

import json
import math
import os
import re
from datetime import datetime, timezone

import pandas as pd
import pytest
from tickframe.plans.defaults import AS_OF

STRICT = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$|^[+-]?(inf|infinity|nan)$", re.I)


def _messages(base):
    return pd.read_parquet(os.path.join(base, "feed_messages.parquet"))


def _symbol_map(base, exchange):
    s = pd.read_parquet(os.path.join(base, "symbols.parquet"))
    s = s[s.exchange_id == exchange].sort_values(["is_active", "id"], ascending=[False, True])
    return dict(s.drop_duplicates("symbol")[["symbol", "normalized_symbol"]].values)


def _obj(text):
    try:
        o = json.loads(text)
    except (TypeError, ValueError):
        return None
    return o if isinstance(o, dict) else None


def _loader_float(x, missing=0.0):
    """(ok, value) the way a Python loader calls float() on a field."""
    if x is _MISSING:
        return missing is not None, missing
    if x is None or isinstance(x, (dict, list)):
        return False, None
    try:
        return True, float(x)
    except ValueError:
        return False, None


_MISSING = object()
AS_OF_TS = pd.Timestamp(AS_OF).tz_convert("UTC").tz_localize(None)


def brute_exchange_trades(base):
    m = _messages(base)
    smap = _symbol_map(base, "binance")
    rows = []
    for r in m[m.topic == "binance.trade"].itertuples():
        o = _obj(r.payload)
        if o is None or not all(k in o for k in "eEstpqT") or o["e"] != "trade":
            continue

        def num(x):
            t = x if isinstance(x, str) else (json.dumps(x) if x is not None else None)
            return float(t) if t is not None and STRICT.match(t) else 0.0

        t_ms = o["T"] if isinstance(o["T"], int) else None
        rows.append(
            (
                smap.get(o["s"], f"UNKNOWN-{o['s']}"),
                "binance",
                "trade",
                num(o["p"]),
                num(o["q"]),
                pd.Timestamp(t_ms, unit="ms") if t_ms is not None else None,
                r.received_at.tz_convert("UTC").tz_localize(None),
                False,
                o["t"] if isinstance(o["t"], int) else None,
            )
        )
    cols = "symbol_id exchange event_type price quantity time_exchange time_ingest is_snapshot sequence".split()
    return pd.DataFrame(rows, columns=cols)


def brute_liquidations(base):
    m = _messages(base)
    smap = _symbol_map(base, "binance_futures")
    rows = []
    for r in m[m.topic == "binance.forceOrder"].itertuples():
        o = _obj(r.payload)
        if o is None:
            continue
        order = o["o"] if isinstance(o.get("o"), dict) else o
        sym = smap.get(order.get("s", "") if isinstance(order.get("s", ""), str) else "")
        if not sym:
            continue
        okp, p = _loader_float(order.get("p", _MISSING))
        okq, q = _loader_float(order.get("q", _MISSING))
        t = order.get("T", 0)
        if not (okp and okq) or not isinstance(t, int):
            continue
        side = "Long" if order.get("S", "") == "SELL" else "Short"
        rows.append((pd.Timestamp(t, unit="ms"), sym, "binance_futures", side, p, q))
    return pd.DataFrame(rows, columns="timestamp symbol exchange side price quantity".split())


def brute_bars(base):
    m = _messages(base)
    rows = []
    for r in m[m.topic == "ohlcv_1m"].itertuples():
        o = _obj(r.payload)
        if o is None:
            continue
        vals = [_loader_float(o.get(k, _MISSING)) for k in ("open", "high", "low", "close", "volume")]
        if not all(ok for ok, _ in vals):
            continue
        we = o.get("window_end")
        ts = AS_OF_TS
        if isinstance(we, str) and (
            re.match(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$", we)
            or re.match(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$", we)
        ):
            ts = pd.Timestamp(we)
            ts = ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts
        sym = o["symbol_id"] if "symbol_id" in o else "UNKNOWN"
        rows.append((sym, *[v for _, v in vals], ts))
    return pd.DataFrame(rows, columns="symbol open high low close volume timestamp".split())


def brute_sentiment(base):
    m = _messages(base)
    rows = []
    for r in m[(m.topic == "sentiment_ilp") & m.payload.notna()].itertuples():
        parts = r.payload.split(" ")
        if len(parts) != 3 or not re.match(r"^[+-]?\d+$", parts[2]):
            continue
        head = parts[0].split(",")
        if head[0] != "sentiment":
            continue
        fields = [f.split("=", 1) for f in parts[1].split(",")]
        if not all(len(f) == 2 and STRICT.match(f[1]) for f in fields):
            continue
        tags = {}
        for t in head[1:]:
            k, _, v = t.partition("=")
            tags.setdefault(k, v)
        fd = {}
        for k, v in fields:
            fd.setdefault(k, float(v))
        ns = int(parts[2])
        rows.append((pd.Timestamp(int(ns / 1000) if ns < 0 else ns // 1000, unit="us"), tags.get("symbol"),
                     tags.get("source"), fd.get("sentiment_score"), fd.get("impact_score")))
    return pd.DataFrame(rows, columns="timestamp symbol source sentiment_score impact_score".split())


def brute_funding(base):
    m = _messages(base)
    smap = _symbol_map(base, "binance_futures")
    rows = []
    for r in m[m.topic == "binance.premiumIndex"].itertuples():
        try:
            items = json.loads(r.payload)
        except (TypeError, ValueError):
            continue
        if not isinstance(items, list):
            continue
        for it in items:
            if not isinstance(it, dict) or not isinstance(it.get("symbol"), str) or it["symbol"] not in smap:
                continue
            okr, rate = _loader_float(it.get("lastFundingRate", _MISSING), None)
            okm, mark = _loader_float(it.get("markPrice", _MISSING), None)
            if okr and okm:
                rows.append((r.received_at.tz_convert("UTC").tz_localize(None), smap[it["symbol"]], "binance_futures", rate, mark))
    return pd.DataFrame(rows, columns="timestamp symbol exchange funding_rate mark_price".split())


def brute_open_interest(base):
    m = _messages(base)
    smap = _symbol_map(base, "binance_futures")

    def half(topic, key):
        out = []
        for r in m[m.topic == topic].itertuples():
            o = _obj(r.payload)
            if o is None or not isinstance(o.get("symbol"), str):
                continue
            ok, v = _loader_float(o.get(key, _MISSING))
            out.append((o["symbol"], r.received_at, v if ok else 0.0))
        return pd.DataFrame(out, columns=["ticker", "received_at", key])

    pairs = half("binance.openInterest", "openInterest").merge(half("binance.markPrice", "markPrice"), on=["ticker", "received_at"])
    pairs = pairs[pairs.ticker.isin(smap)]
    return pd.DataFrame({
        "timestamp": pairs.received_at.dt.tz_convert("UTC").dt.tz_localize(None),
        "symbol": pairs.ticker.map(smap),
        "exchange": "binance_futures",
        "oi_value": pairs.openInterest,
        "notional_value": pairs.openInterest * pairs.markPrice,
    })


def brute_loaded_trades(base):
    m = _messages(base)
    rows = []
    for r in m[m.topic == "market_data_raw"].itertuples():
        o = _obj(r.payload)
        if o is None:
            continue
        okp, p = _loader_float(o.get("price", _MISSING))
        okq, q = _loader_float(o.get("quantity", _MISSING))
        if not (okp and okq):
            continue
        te = o.get("time_exchange")
        ts = AS_OF_TS
        if isinstance(te, str) and re.match(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?)?(Z|[+-]\d{2}(:?\d{2})?)?$", te):
            t = pd.Timestamp(te)
            ts = t.tz_convert("UTC").tz_localize(None) if t.tzinfo else t
        seq = o.get("sequence")
        seq = seq if isinstance(seq, int) and not isinstance(seq, bool) else None
        rows.append((o["symbol_id"] if "symbol_id" in o else "UNKNOWN", p, q, ts, seq))
    return pd.DataFrame(rows, columns="symbol price quantity timestamp sequence".split())


def brute_map_symbols(base):
    m = _messages(base)
    spot, fut = _symbol_map(base, "binance"), _symbol_map(base, "binance_futures")
    rows = []
    for r in m[m.msg_key.notna()].itertuples():
        if r.topic == "binance.trade":
            rows.append((r.msg_id, "binance", r.msg_key, spot.get(r.msg_key, f"UNKNOWN-{r.msg_key}")))
        elif r.topic in ("binance.forceOrder", "binance.openInterest", "binance.markPrice") and r.msg_key in fut:
            rows.append((r.msg_id, "binance_futures", r.msg_key, fut[r.msg_key]))
    return pd.DataFrame(rows, columns="msg_id exchange ticker symbol".split())


def test_loader_number_and_time_rules(spark):
    from tickframe.sources.loaders import load_bar_messages, load_trade_messages

    # Made-up topic messages covering the loader's defaults and skips.
    payloads = [
        (1, "market_data_raw", '{"symbol_id":"A-USD","price":"1.5","quantity":2,"time_exchange":"2026-03-02T01:00:00Z","sequence":7}'),
        (2, "market_data_raw", '{"price":1,"time_exchange":"2026-03-02T01:00:00+02:00"}'),
        (3, "market_data_raw", '{"symbol_id":"B-USD","price":null,"quantity":1}'),
        (4, "market_data_raw", '{"symbol_id":"B-USD","price":"1,234.50","quantity":1}'),
        (5, "market_data_raw", '{"symbol_id":"C-USD","price":" 2.5 ","quantity":"1e-3","time_exchange":"not-a-time","sequence":1.5}'),
        (6, "market_data_raw", '[1,2]'),
        (7, "ohlcv_1m", '{"symbol_id":"A-USD","open":1,"high":2,"low":0.5,"close":1.5,"volume":3,"window_end":"2026-03-02 01:01:00"}'),
        (8, "ohlcv_1m", '{"symbol_id":"A-USD","close":"n/a","window_end":"2026-03-02T01:02:00Z"}'),
        (9, "ohlcv_1m", '{"symbol_id":"A-USD","window_end":"2026-03-02T01:03:00"}'),
    ]
    m = spark.createDataFrame(
        [(i, t, None, datetime(2026, 3, 2, tzinfo=timezone.utc), p) for i, t, p in payloads],
        "msg_id bigint, topic string, msg_key string, received_at timestamp, payload string",
    )
    as_of = "2026-03-05T00:00:00Z"
    trades = {r.symbol: r for r in load_trade_messages(m, as_of).collect()}
    assert set(trades) == {"A-USD", "UNKNOWN", "C-USD"}
    assert (trades["A-USD"].price, trades["A-USD"].quantity, trades["A-USD"].sequence) == (1.5, 2.0, 7)
    assert trades["UNKNOWN"].quantity == 0.0 and trades["UNKNOWN"].timestamp == datetime(2026, 3, 1, 23, 0)
    assert trades["C-USD"].price == 2.5 and trades["C-USD"].sequence is None
    assert trades["C-USD"].timestamp == datetime(2026, 3, 5, 0, 0)
    bars = sorted(load_bar_messages(m, as_of).collect(), key=lambda r: r.timestamp)
    # The bar with "n/a" is skipped; a naive ISO time without zone falls back to as_of.
    assert [(r.close, r.timestamp) for r in bars] == [(1.5, datetime(2026, 3, 2, 1, 1)), (0.0, datetime(2026, 3, 5, 0, 0))]
