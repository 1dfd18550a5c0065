import os

import pytest

from tickframe.plans import analytics_jobs as aj
from tickframe.plans import feed_jobs
from tests.helpers import assert_same_rows, duck

CASES = [
    ("active_symbols", aj.active_symbols, aj.ACTIVE_SYMBOLS_SQL),
    ("active_exchanges", aj.active_exchanges, aj.ACTIVE_EXCHANGES_SQL),
    ("validate_symbols", aj.validate_symbols, aj.VALIDATE_SYMBOLS_SQL),
    ("join_instrument_spec", aj.join_instrument_spec, aj.JOIN_INSTRUMENT_SPEC_SQL),
    ("check_precision", aj.check_precision, aj.CHECK_PRECISION_SQL),
    ("squeeze_signal", aj.squeeze_signal, aj.SQUEEZE_SIGNAL_SQL),
    ("latency_stats", aj.latency_stats, aj.LATENCY_STATS_SQL),
    ("latency_p99", aj.latency_p99, aj.LATENCY_P99_SQL),
    ("align_sentiment", aj.align_sentiment, aj.ALIGN_SENTIMENT_SQL),
    ("squeeze_report", aj.squeeze_report, aj.SQUEEZE_REPORT_SQL),
    ("map_symbols", feed_jobs.map_symbols, feed_jobs.MAP_SYMBOLS_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, job, sql, dataset):
    base = os.path.join(data_root, dataset)
    assert_same_rows(job(spark, base), duck(base, sql), rel=1e-9, abs_tol=1e-9)


@pytest.mark.parametrize("resolution", [0, 1, 64, 100_000])
def test_order_statistics_are_exact(spark, resolution):
    import numpy as np
    from pyspark.sql import functions as F

    from tickframe.operators.order_stats import Target, order_statistics

    rng = np.random.default_rng(3)
    sizes = {"hot": 30_000, "mid": 700, "one": 1, "ties": 500}
    rows = []
    for g, n in sizes.items():
        vals = rng.exponential(1.0, n) if g != "ties" else np.round(rng.normal(0, 1, n), 1)
        rows += [(g, float(v)) for v in vals]
    df = spark.createDataFrame(rows, "g string, x double")
    targets = [
        Target("first", lambda n: F.lit(1)),
        Target("median", lambda n: F.ceil(n / 2)),
        Target("p99", lambda n: F.ceil(n * 0.99)),
        Target("last", lambda n: n),
    ]
    got = {r.g: r for r in order_statistics(df, ["g"], "x", targets, resolution=resolution).collect()}
    for g in sizes:
        xs = np.sort([x for k, x in rows if k == g])
        n = len(xs)
        assert got[g].n == n
        for name, rank in (("first", 1), ("median", -(-n // 2)), ("p99", int(np.ceil(n * 0.99))), ("last", n)):
            assert got[g][name] == xs[rank - 1]


def test_order_statistics_count_weights_and_order_infinities(spark):
    import math

    from pyspark.sql import functions as F

    from tickframe.operators.order_stats import Target, order_statistics

    rows = [(None, 1.0, 2), (None, -math.inf, 1), (None, math.inf, 1), (None, math.nan, 1), (None, None, 9), ("nulls", None, 3)]
    df = spark.createDataFrame(rows, "g string, x double, times int")
    targets = [Target(f"r{i}", lambda n, i=i: F.lit(i)) for i in range(1, 7)]
    [row] = order_statistics(df, ["g"], "x", targets, F.col("times")).collect()
    assert row[:6] == (None, 5, -math.inf, 1.0, 1.0, math.inf)
    assert math.isnan(row.r5) and row.r6 is None
