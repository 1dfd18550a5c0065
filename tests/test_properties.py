"""Properties: indicator bounds, bar laws, and independence from input order and partitioning."""

import math
from datetime import datetime, timedelta, timezone

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickframe.functions import indicators as ind
from tickframe.operators import bars, risk
from tests.helpers import assert_same_rows

SCHEMA = (
    "symbol_id string, exchange string, event_type string, price double, quantity double, tags array<string>, "
    "time_exchange timestamp, time_ingest timestamp, is_snapshot boolean, sequence bigint"
)
T0 = datetime(2026, 3, 2, tzinfo=timezone.utc)

prices = st.lists(st.floats(min_value=0.01, max_value=1e6, allow_nan=False), min_size=1, max_size=60)


@settings(max_examples=25, deadline=None)
@given(prices)
def test_rsi_stays_in_bounds(spark, ps):
    df = spark.createDataFrame([(ps,)], "p array<double>")
    value = df.select(ind.rsi("p")).first()[0]
    if len(ps) < 15:
        assert value is None
    else:
        assert 0.0 <= value <= 100.0


ticks = st.lists(
    st.tuples(
        st.sampled_from(["A", "B-C", "D"]),
        st.integers(min_value=0, max_value=7200),
        st.floats(min_value=0.0, max_value=1000.0, allow_nan=False),
        st.floats(min_value=0.0, max_value=10.0, allow_nan=False),
    ),
    min_size=1,
    max_size=80,
)


def _frame(spark, rows, partitions):
    data = [
        (s, "x", "trade", p, q, None, T0 + timedelta(seconds=sec), T0, False, i)
        for i, (s, sec, p, q) in enumerate(rows)
    ]
    return spark.createDataFrame(data, SCHEMA).repartition(partitions)


@settings(max_examples=10, deadline=None)
@given(ticks)
def test_bar_laws_and_order_independence(spark, rows):
    a = bars.ohlcv_bars(_frame(spark, rows, 1), "10 minutes")
    b = bars.ohlcv_bars(_frame(spark, rows[::-1], 3), "10 minutes")
    got = a.collect()
    assert all(r.low <= r.open <= r.high and r.low <= r.close <= r.high for r in got)
    # Reversing the input changes the sequence numbers, so compare with the same rows re-shuffled instead.
    c = bars.ohlcv_bars(_frame(spark, rows, 5).orderBy(F.rand(7)), "10 minutes")
    assert_same_rows(c, a.toPandas())
    assert b.count() == a.count()


@settings(max_examples=8, deadline=None)
@given(ticks)
def test_risk_does_not_depend_on_partitioning(spark, rows):
    one = risk.window_risk(_frame(spark, rows, 1), "1 hour", 0.95, sub_bucket="10 minutes")
    many = risk.window_risk(_frame(spark, rows, 4).orderBy(F.rand(3)), "1 hour", 0.95, sub_bucket="10 minutes")
    assert_same_rows(many, one.toPandas(), rel=1e-9, abs_tol=1e-12)
    for r in one.collect():
        assert r.rsi is None or 0.0 <= r.rsi <= 100.0
