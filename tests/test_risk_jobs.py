import os

import pytest

from tickframe.operators import risk
from tickframe.operators.order_stats import tail_means
from tickframe.plans import risk_jobs as rj
from tickframe.tables import read_table
from tests.helpers import assert_same_rows, duck


@pytest.mark.parametrize("interval,step", [("1 hour", 3_600_000_000), ("1 day", 86_400_000_000)])
def test_long_windows_match_sql(spark, sf_dir, interval, step):
    """Longer windows hold enough ticks for RSI and CVaR tails of several rows."""
    got = risk.window_risk(read_table(spark, sf_dir, "trade_ticks"), interval, 0.95)
    cols = "symbol_id, window_end, volatility, liquidity, rsi, returns, cvar, cvar_95"
    expected = duck(sf_dir, rj.window_risk_sql(step, 0.95, cols))
    assert expected["rsi"].notna().sum() > 10
    assert_same_rows(got, expected, rel=1e-7, abs_tol=1e-9)


@pytest.mark.parametrize("resolution", [0, 1, 64, 100_000])
def test_tail_selection_is_exact(spark, resolution):
    """One bucket for all values, a few or very many: the tail mean is exact."""
    import math

    import numpy as np

    rng = np.random.default_rng(7)
    rows = []
    # One hot group, several medium ones, tiny ones, and heavy ties.
    sizes = {"hot": 20_000, "a": 500, "b": 37, "c": 1, "ties": 400}
    for g, n in sizes.items():
        vals = rng.normal(0, 1, n) if g != "ties" else np.round(rng.normal(0, 1, n), 1)
        rows += [(g, float(v)) for v in vals]
    df = spark.createDataFrame(rows, "g string, x double")
    got = {r.g: (r.n, r.tail_mean) for r in tail_means(df, ["g"], "x", 0.95, resolution).collect()}
    for g in sizes:
        xs = np.sort(np.array([x for k, x in rows if k == g]))
        k = math.ceil((1 - 0.95) * len(xs))
        assert got[g][0] == len(xs)
        assert math.isclose(got[g][1], xs[:k].mean(), rel_tol=1e-9, abs_tol=1e-12)


def test_two_level_sequencing_matches_one_level(spark, sf_dir):
    ticks = read_table(spark, sf_dir, "trade_ticks")
    two = risk.tick_returns(ticks, "1 day", sub_bucket="1 minute")
    one = risk.tick_returns(ticks, "1 day", sub_bucket="1 day")
    assert_same_rows(two, one.toPandas())
