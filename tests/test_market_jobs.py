import pytest

from tickframe.plans import market_jobs as mj
from tests.helpers import assert_same_rows, duck

CASES = [
    ("ohlcv_bars", mj.ohlcv_bars, mj.OHLCV_BARS_SQL),
    ("ohlcv_minmax", mj.ohlcv_minmax, mj.OHLCV_MINMAX_SQL),
    ("ohlcv_history", mj.ohlcv_history, mj.OHLCV_HISTORY_SQL),
    ("vwap_daily", mj.vwap_daily, mj.VWAP_DAILY_SQL),
    ("vwap_minute", mj.vwap_minute, mj.VWAP_MINUTE_SQL),
    ("symbol_stats", mj.symbol_stats, mj.SYMBOL_STATS_SQL),
    ("trade_counts", mj.trade_counts, mj.TRADE_COUNTS_SQL),
    ("market_health", mj.market_health, mj.MARKET_HEALTH_SQL),
    ("project_trades", mj.project_trades, mj.PROJECT_TRADES_SQL),
    ("filter_wash_trades", mj.filter_wash_trades, mj.FILTER_WASH_TRADES_SQL),
    ("trailing_hour_trades", mj.trailing_hour_trades, mj.TRAILING_HOUR_TRADES_SQL),
    ("latest_per_symbol", mj.latest_per_symbol, mj.LATEST_PER_SYMBOL_SQL),
    ("recent_trades", mj.recent_trades, mj.RECENT_TRADES_SQL),
    ("historical_trades", mj.historical_trades, mj.HISTORICAL_TRADES_SQL),
    ("recent_liquidations", mj.recent_liquidations, mj.RECENT_LIQUIDATIONS_SQL),
    ("recent_open_interest", mj.recent_open_interest, mj.RECENT_OPEN_INTEREST_SQL),
    ("funding_carry", mj.funding_carry, mj.FUNDING_CARRY_SQL),
    ("recent_sentiment", mj.recent_sentiment, mj.RECENT_SENTIMENT_SQL),
    ("price_sentiment_series", mj.price_sentiment_series, mj.PRICE_SENTIMENT_SERIES_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_matches_sql(spark, data_root, name, job, sql, dataset):
    import os

    base = os.path.join(data_root, dataset)
    assert_same_rows(job(spark, base), duck(base, sql))
