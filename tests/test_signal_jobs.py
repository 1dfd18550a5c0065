"""Signals across feeds against SQL, and the cases that the tables may lack."""

import math
import os
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from tests.helpers import assert_same_rows, duck
from tickframe.operators import correlations
from tickframe.operators.cascades import liquidation_cascades
from tickframe.operators.derivatives import funding_yield, open_interest_trend
from tickframe.plans import signal_jobs, usage_jobs
from tickframe.tables import SCHEMAS

START = datetime(2026, 3, 2, tzinfo=timezone.utc)
JOBS = ["liquidation_cascades", "return_correlations", "sentiment_risk_correlation", "open_interest_trend", "funding_yield"]


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", [(signal_jobs, name) for name in JOBS] + [(usage_jobs, "api_key_audit")])
def test_matches_sql(spark, data_root, module, name, dataset):
    base = os.path.join(data_root, dataset)
    assert_same_rows(getattr(module, name)(spark, base), duck(base, getattr(module, f"{name.upper()}_SQL")), rel=1e-7, abs_tol=1e-7)


def trade(seconds, price, number=0, symbol="A", exchange="x"):
    at = START + timedelta(seconds=seconds)
    return (symbol, exchange, "trade", price, 1.0, None, at, at, False, number)


def test_cascade_prices_at_the_very_moments(spark):
    """A trade at the start of a run is not before it; one at its end and one at the horizon count."""
    trades = [trade(-90_000, 1.0), trade(0, 2.0), trade(60, 3.0, 1), trade(60, 4.0, 2), trade(60, 5.0, 2, exchange="y"), trade(660, 6.0), trade(661, 7.0)]
    runs = [(START + timedelta(seconds=s), "A", "x", side, 2.0, 3.0) for s, side in [(0, "Long"), (60, "long"), (60, "long"), (121, "Long")]]
    tables = spark.createDataFrame(runs, SCHEMAS["liquidations"]), spark.createDataFrame(trades, SCHEMAS["trade_ticks"])
    [row] = liquidation_cascades(*tables).collect()
    assert (row.liquidations, row.long_notional, row.short_notional) == (2, 6.0, 6.0)
    assert (row.price_before, row.price_end, row.price_after) == (1.0, 5.0, 6.0)


def test_correlations_over_several_blocks_and_spans(spark, monkeypatch):
    """Three symbols a block and five hours a span, against every pair on its own."""
    monkeypatch.setattr(correlations, "BLOCK_SYMBOLS", 3)
    monkeypatch.setattr(correlations, "SPAN_WINDOWS", 5)
    rng = np.random.default_rng(1)
    prices = {f"S{i}": {h: float(np.exp(rng.normal())) for h in range(24) if rng.random() < 0.8} for i in range(8)}
    prices["flat"] = dict.fromkeys(range(24), 5.0)
    prices["last"] = {h: float(2 + (h == 23)) for h in range(24)}  # its return changes in the last hour only
    trades = [trade(3600 * h, p, symbol=s) for s, hours in prices.items() for h, p in hours.items()]
    returns = {s: {h: math.log(p / hours[h - 1]) for h, p in hours.items() if h - 1 in hours} for s, hours in prices.items()}
    expected = {}
    for a in returns:
        for b in returns:
            common = sorted(returns[a].keys() & returns[b].keys())
            if a < b and len(common) >= 3:
                x, y = [returns[a][h] for h in common], [returns[b][h] for h in common]
                varied = len(set(x)) > 1 and len(set(y)) > 1
                expected[a, b] = (len(common), float(np.corrcoef(x, y)[0, 1]) if varied else None)
    found = correlations.return_correlations(spark.createDataFrame(trades, SCHEMAS["trade_ticks"])).collect()
    assert {(r.symbol_a, r.symbol_b): r.windows for r in found} == {pair: n for pair, (n, _) in expected.items()}
    for r in found:
        assert r.correlation == pytest.approx(expected[r.symbol_a, r.symbol_b][1], abs=1e-9)


def test_open_interest_compares_across_a_gap_of_hours(spark):
    held = [(START + timedelta(hours=h), "A", "x", value, 0.0) for h, value in [(0, 0.0), (1, 5.0), (2, None), (5, 6.0)]]
    trades = [trade(3600 * h, p) for h, p in [(0, 1.0), (2, 9.0), (5, 2.0)]]
    tables = spark.createDataFrame(held, SCHEMAS["open_interest"]), spark.createDataFrame(trades, SCHEMAS["trade_ticks"])
    rows = open_interest_trend(*tables).orderBy("hour").collect()
    assert [(r.hour.hour, r.oi_change, r.price_change, r.strong_trend) for r in rows] == [(0, None, None, None), (5, None, 1.0, True)]


def test_funding_is_paid_at_the_end_of_its_period(spark):
    """Readings at a payment's very time belong to it; totals run over the spans of their sums."""
    hours = [(0, 0.1), (0.001, 0.2), (8, 0.3), (8, 0.3), (9, None), (900, -0.5)]
    rows = [(START + timedelta(hours=h), "A", "x", rate, 10.0) for h, rate in hours]
    found = funding_yield(spark.createDataFrame(rows, SCHEMAS["funding_rates"])).orderBy("paid_at").collect()
    assert [(r.paid_at.hour, r.funding_rate, r.payment) for r in found] == [(0, 0.1, -1.0), (8, 0.3, -3.0), (16, -0.5, 5.0)]
    assert [r.total_payment for r in found] == pytest.approx([-1.0, -4.0, 1.0])
