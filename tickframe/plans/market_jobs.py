"""Jobs over the trade table: bars, VWAP, summaries, filters and newest-row queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators import bars, market, topk
from tickframe.plans.defaults import AS_OF, DEFAULT_SYMBOL
from tickframe.tables import read_table


def _ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "trade_ticks")


def ohlcv_bars(spark: SparkSession, base_dir: str, interval: str = "1 minute") -> DataFrame:
    return bars.ohlcv_bars(_ticks(spark, base_dir), interval)


def ohlcv_history(spark: SparkSession, base_dir: str, interval: str = "1 minute") -> DataFrame:
    return bars.ohlcv_history(_ticks(spark, base_dir), interval)


def ohlcv_minmax(spark: SparkSession, base_dir: str, interval: str = "1 minute") -> DataFrame:
    return bars.ohlcv_minmax(_ticks(spark, base_dir), interval)


def vwap_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    return bars.vwap_daily(_ticks(spark, base_dir))


def vwap_minute(spark: SparkSession, base_dir: str, interval: str = "1 minute") -> DataFrame:
    return bars.vwap_minute(_ticks(spark, base_dir), interval)


def symbol_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return market.symbol_stats(_ticks(spark, base_dir))


def trade_counts(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    return market.trade_counts(_ticks(spark, base_dir), as_of)


def market_health(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    return market.market_health(_ticks(spark, base_dir), as_of)


def active_symbols_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return market.active_symbols_approx(_ticks(spark, base_dir))


def project_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    return market.project_trades(_ticks(spark, base_dir))


def filter_wash_trades(spark: SparkSession, base_dir: str) -> DataFrame:
    return market.filter_wash_trades(_ticks(spark, base_dir), ["wash"])


def trailing_hour_trades(spark: SparkSession, base_dir: str, as_of: str = AS_OF) -> DataFrame:
    return market.trailing(_ticks(spark, base_dir), as_of, "1 hour")


def latest_per_symbol(spark: SparkSession, base_dir: str, limit: int = 1) -> DataFrame:
    return topk.latest_per_symbol(_ticks(spark, base_dir), limit)


def recent_trades(spark: SparkSession, base_dir: str, limit: int = 50) -> DataFrame:
    return topk.recent_trades(_ticks(spark, base_dir), limit)


def historical_trades(
    spark: SparkSession, base_dir: str, symbol: str = DEFAULT_SYMBOL, limit: int = 10000, start: str | None = None, end: str | None = None
) -> DataFrame:
    return topk.historical_trades(_ticks(spark, base_dir), symbol, limit, start, end)


def recent_liquidations(spark: SparkSession, base_dir: str, symbol: str = DEFAULT_SYMBOL, limit: int = 100) -> DataFrame:
    return topk.recent_liquidations(read_table(spark, base_dir, "liquidations"), symbol, limit)


def recent_open_interest(spark: SparkSession, base_dir: str, symbol: str = DEFAULT_SYMBOL, limit: int = 100) -> DataFrame:
    return topk.recent_open_interest(read_table(spark, base_dir, "open_interest"), symbol, limit)


def funding_carry(spark: SparkSession, base_dir: str, symbol: str = DEFAULT_SYMBOL, limit: int = 50) -> DataFrame:
    return topk.funding_carry(read_table(spark, base_dir, "funding_rates"), symbol, limit)


def recent_sentiment(spark: SparkSession, base_dir: str, symbol: str = DEFAULT_SYMBOL, limit: int = 50) -> DataFrame:
    return topk.recent_sentiment(read_table(spark, base_dir, "sentiment"), symbol, limit)


def price_sentiment_series(spark: SparkSession, base_dir: str, symbol: str = DEFAULT_SYMBOL, limit: int = 50) -> DataFrame:
    return topk.price_sentiment_series(
        _ticks(spark, base_dir), read_table(spark, base_dir, "sentiment"), symbol, limit
    )


# DuckDB statements of the same results, over views named after the tables.
# Windows are computed from epoch microseconds so they are epoch-aligned.

OHLCV_BARS_SQL = """
SELECT symbol_id,
       to_timestamp(0) + to_microseconds(CAST(floor(epoch_us(time_exchange) / 60000000) AS BIGINT) * 60000000) AS window_start,
       arg_min(price, (time_exchange, sequence)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (time_exchange, sequence)) AS close, sum(quantity) AS volume
FROM trade_ticks WHERE time_exchange IS NOT NULL
GROUP BY ALL
"""

OHLCV_MINMAX_SQL = """
SELECT symbol_id,
       to_timestamp(0) + to_microseconds(CAST(floor(epoch_us(time_exchange) / 60000000) AS BIGINT) * 60000000) AS window_start,
       max(time_exchange) AS window_end,
       min(price) AS open, max(price) AS high, min(price) AS low, max(price) AS close, sum(quantity) AS volume
FROM trade_ticks WHERE time_exchange IS NOT NULL
GROUP BY symbol_id, 2
"""

OHLCV_HISTORY_SQL = """
SELECT symbol_id,
       to_timestamp(0) + to_microseconds((CAST(floor(epoch_us(time_exchange) / 60000000) AS BIGINT) + 1) * 60000000) AS window_end,
       arg_min(price, (time_exchange, sequence)) AS open, max(price) AS high, min(price) AS low,
       arg_max(price, (time_exchange, sequence)) AS close, sum(quantity) AS volume,
       list(price ORDER BY time_exchange, sequence) AS price_history,
       list(quantity ORDER BY time_exchange, sequence) AS vol_history
FROM trade_ticks WHERE time_exchange IS NOT NULL
GROUP BY ALL
"""

VWAP_DAILY_SQL = """
SELECT symbol_id,
       to_timestamp(0) + to_microseconds(CAST(floor(epoch_us(time_exchange) / 86400000000) AS BIGINT) * 86400000000) AS window_start,
       sum(price * quantity) / nullif(sum(quantity), 0) AS vwap, sum(quantity) AS accumulated_volume
FROM trade_ticks WHERE time_exchange IS NOT NULL
GROUP BY ALL
"""

VWAP_MINUTE_SQL = """
SELECT symbol_id,
       to_timestamp(0) + to_microseconds(CAST(floor(epoch_us(time_exchange) / 60000000) AS BIGINT) * 60000000) AS window_start,
       sum(price * quantity) / sum(quantity) AS vwap, sum(quantity) AS volume
FROM trade_ticks WHERE time_exchange IS NOT NULL AND quantity > 0
GROUP BY ALL
"""

SYMBOL_STATS_SQL = """
SELECT symbol_id, count(*) AS trade_count, min(price) AS low, max(price) AS high
FROM trade_ticks GROUP BY symbol_id
"""

TRADE_COUNTS_SQL = """
SELECT to_timestamp(0) + to_microseconds(CAST(floor(epoch_us(time_exchange) / 60000000) AS BIGINT) * 60000000) AS window_start,
       count(*) AS trades
FROM trade_ticks WHERE time_exchange > TIMESTAMPTZ '2026-03-05 00:00:00+00' - INTERVAL 1 HOUR
GROUP BY 1
"""

MARKET_HEALTH_SQL = """
SELECT count(*) FILTER (WHERE time_exchange > TIMESTAMPTZ '2026-03-05 00:00:00+00' - INTERVAL 1 HOUR) AS volume_1h,
       coalesce((epoch_us(TIMESTAMPTZ '2026-03-05 00:00:00+00') - epoch_us(max(time_exchange))) / 1000.0, 0.0) AS latency_ms,
       count(DISTINCT symbol_id) FILTER (WHERE time_exchange > TIMESTAMPTZ '2026-03-05 00:00:00+00' - INTERVAL 1 HOUR) AS active_symbols,
       count(*) AS total_trades
FROM trade_ticks
"""

PROJECT_TRADES_SQL = "SELECT symbol_id, price, quantity, time_exchange FROM trade_ticks"

FILTER_WASH_TRADES_SQL = """
SELECT * FROM trade_ticks WHERE NOT coalesce(list_has_any(tags, ['wash']), false)
"""

TRAILING_HOUR_TRADES_SQL = """
SELECT * FROM trade_ticks WHERE time_exchange > TIMESTAMPTZ '2026-03-05 00:00:00+00' - INTERVAL 1 HOUR
"""

LATEST_PER_SYMBOL_SQL = """
SELECT symbol_id, rank, time_exchange, sequence, exchange, price, quantity FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY symbol_id ORDER BY time_exchange DESC, sequence DESC) AS INT) AS rank
  FROM trade_ticks WHERE time_exchange IS NOT NULL) WHERE rank <= 1
"""

RECENT_TRADES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY time_exchange DESC, sequence DESC, symbol_id DESC, price DESC, quantity DESC) AS INT) AS rank,
       symbol_id, price, quantity, time_exchange, sequence
FROM trade_ticks WHERE time_exchange IS NOT NULL
ORDER BY rank LIMIT 50
"""

HISTORICAL_TRADES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY time_exchange DESC, sequence DESC) AS INT) AS rank,
       time_exchange, sequence, price, quantity
FROM trade_ticks WHERE time_exchange IS NOT NULL AND symbol_id = 'BTC-USD'
ORDER BY rank LIMIT 10000
"""

RECENT_LIQUIDATIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY timestamp DESC, exchange DESC, side DESC, price DESC, quantity DESC) AS INT) AS rank,
       timestamp, exchange, side, price, quantity, price * quantity AS notional
FROM liquidations WHERE symbol = 'BTC-USD'
ORDER BY rank LIMIT 100
"""

RECENT_OPEN_INTEREST_SQL = """
SELECT CAST(row_number() OVER (ORDER BY timestamp DESC, exchange DESC NULLS LAST, oi_value DESC NULLS LAST,
                                       notional_value DESC NULLS LAST) AS INT) AS rank,
       timestamp, exchange, oi_value, notional_value
FROM open_interest WHERE symbol = 'BTC-USD'
ORDER BY rank LIMIT 100
"""

FUNDING_CARRY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY timestamp DESC, exchange DESC NULLS LAST, funding_rate DESC NULLS LAST,
                                       mark_price DESC NULLS LAST) AS INT) AS rank,
       timestamp, exchange, funding_rate, mark_price, funding_rate * 3 * 365 * 100 AS annualized_carry_pct
FROM funding_rates WHERE symbol = 'BTC-USD'
ORDER BY rank LIMIT 50
"""

RECENT_SENTIMENT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY timestamp DESC, source DESC NULLS LAST, sentiment_score DESC NULLS LAST,
                                       impact_score DESC NULLS LAST) AS INT) AS rank,
       timestamp, source, sentiment_score, impact_score
FROM sentiment WHERE symbol = 'BTC-USD'
ORDER BY rank LIMIT 50
"""

PRICE_SENTIMENT_SERIES_SQL = f"""
SELECT 'price' AS series, rank, time_exchange AS timestamp, price, NULL::DOUBLE AS sentiment_score, NULL::DOUBLE AS impact_score
FROM ({HISTORICAL_TRADES_SQL.replace('LIMIT 10000', 'LIMIT 50')})
UNION ALL
SELECT 'sentiment', rank, timestamp, NULL::DOUBLE, sentiment_score, impact_score FROM ({RECENT_SENTIMENT_SQL})
"""
