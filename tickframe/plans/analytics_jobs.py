"""Jobs over instruments, derivatives feeds, sentiment, latency and loaded bars."""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators import asof, defi, derivatives, instruments, latency, quality
from tickframe.operators.bars import resample_bars as resample
from tickframe.plans.defaults import AS_OF, DEFAULT_SYMBOL
from tickframe.session import run_dir
from tickframe.sources import loaders
from tickframe.tables import read_table


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def join_instrument_spec(spark: SparkSession, base_dir: str) -> DataFrame:
    """Trades with tick and lot size; the ids without a listing are written beside the run."""
    trades, symbols = _t(spark, base_dir, "trade_ticks"), _t(spark, base_dir, "symbols")
    instruments.missing_specs(trades, symbols).write.mode("overwrite").parquet(
        os.path.join(run_dir(spark, "missing_specs"), "symbol_ids")
    )
    return instruments.join_instrument_spec(trades, symbols)


def check_precision(spark: SparkSession, base_dir: str) -> DataFrame:
    return instruments.check_precision(_t(spark, base_dir, "trade_ticks"), _t(spark, base_dir, "symbols"))


def active_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    return instruments.active_symbols(_t(spark, base_dir, "symbols"))


def active_exchanges(spark: SparkSession, base_dir: str) -> DataFrame:
    return instruments.active_exchanges(_t(spark, base_dir, "exchanges"))


def validate_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    return instruments.validate_symbols(_t(spark, base_dir, "api_requests"))


def squeeze_signal(spark: SparkSession, base_dir: str) -> DataFrame:
    return derivatives.squeeze_signal(_t(spark, base_dir, "liquidations"), 100, 2.0)


def squeeze_report(spark: SparkSession, base_dir: str, symbol: str = DEFAULT_SYMBOL) -> DataFrame:
    return derivatives.squeeze_report(
        _t(spark, base_dir, "liquidations"), _t(spark, base_dir, "open_interest"), _t(spark, base_dir, "trade_ticks"),
        symbol,
    )


def daily_market_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return derivatives.daily_market_summary(
        _t(spark, base_dir, "trade_ticks"),
        _t(spark, base_dir, "liquidations"),
        _t(spark, base_dir, "funding_rates"),
        _t(spark, base_dir, "open_interest"),
        _t(spark, base_dir, "sentiment"),
    )


def align_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    return asof.align_sentiment(_t(spark, base_dir, "trade_ticks"), _t(spark, base_dir, "sentiment"))


def latency_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return latency.latency_stats(_t(spark, base_dir, "trade_ticks"))


def latency_p99(spark: SparkSession, base_dir: str) -> DataFrame:
    return latency.latency_p99(_t(spark, base_dir, "trade_ticks"), "5 minutes")


def latency_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    return latency.latency_quantiles_approx(_t(spark, base_dir, "trade_ticks"), "5 minutes")


def _bars(spark: SparkSession, base_dir: str) -> DataFrame:
    return loaders.bar_messages(_t(spark, base_dir, "feed_messages"), AS_OF)


def impermanent_loss_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    bars = _bars(spark, base_dir).filter(F.col("parsed"))
    return defi.impermanent_loss_hourly(bars, "1 hour")


def impermanent_loss_rolling_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return defi.impermanent_loss_rolling(_bars(spark, base_dir), 60).drop("msg_id")


def resample_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    bars = _bars(spark, base_dir).filter(F.col("parsed"))
    return resample(bars.select("msg_id", "symbol", "open", "high", "low", "close", "volume", "timestamp"), "1m", 100)


def infer_instruments(spark: SparkSession, base_dir: str) -> DataFrame:
    return instruments.infer_instruments(_bars(spark, base_dir), 100)


def risk_snapshot(spark: SparkSession, base_dir: str) -> DataFrame:
    symbols = _t(spark, base_dir, "symbols")
    listed = instruments.active_symbols(symbols).select(F.col("normalized_symbol").alias("symbol")).distinct()
    messages = _t(spark, base_dir, "feed_messages")
    market = loaders.risk_messages(messages, AS_OF)
    il = defi.impermanent_loss_rolling(loaders.bar_messages(messages, AS_OF), 60)
    return defi.risk_snapshot(listed, market, il)


def union_trade_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    from tickframe.operators.market import union_trade_feeds as union

    return union(_t(spark, base_dir, "trade_ticks"), loaders.load_trade_messages(_t(spark, base_dir, "feed_messages"), AS_OF), AS_OF)


def feed_quality_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-topic keep/drop counts; dropped messages are quarantined beside the run."""
    # Nine topic jobs read the same messages: scan them once for this run.
    messages = _t(spark, base_dir, "feed_messages").persist(StorageLevel.MEMORY_AND_DISK)
    classified = quality.classify_messages(messages, _t(spark, base_dir, "symbols"), AS_OF)
    folder = run_dir(spark, "quarantine")
    classified.write.parquet(os.path.join(folder, "classified"))
    messages.unpersist()
    classified = spark.read.schema(classified.schema).parquet(os.path.join(folder, "classified"))
    quality.dropped_messages(classified).write.parquet(os.path.join(folder, "messages"))
    return quality.feed_quality_report(classified)


ACTIVE_SYMBOLS_SQL = """
SELECT id, exchange_id, symbol, normalized_symbol, price_precision, size_precision, min_order_size
FROM symbols WHERE is_active
"""

ACTIVE_EXCHANGES_SQL = "SELECT id, name FROM exchanges WHERE is_active"

VALIDATE_SYMBOLS_SQL = r"""
SELECT symbol, count(*) AS requests, regexp_full_match(symbol, '[\p{L}\p{Nd}-]*') AS valid
FROM (SELECT regexp_extract(endpoint, '[^/]*$') AS symbol FROM api_requests WHERE starts_with(endpoint, '/v1/derivatives/'))
GROUP BY symbol
"""

_SPECS = """(SELECT normalized_symbol AS symbol_id, arg_min(price_precision, id) AS tick_size,
                    arg_min(size_precision, id) AS lot_size FROM symbols GROUP BY 1)"""

JOIN_INSTRUMENT_SPEC_SQL = f"""
SELECT t.symbol_id, sequence, time_exchange, price, quantity, tick_size, lot_size
FROM trade_ticks t LEFT JOIN {_SPECS} s USING (symbol_id)
"""

CHECK_PRECISION_SQL = f"""
SELECT * FROM (
  SELECT t.symbol_id, sequence, time_exchange, price, quantity, tick_size, lot_size,
    CASE WHEN (CASE WHEN CAST(tick_size AS DECIMAL(28,10)) = 0 THEN CAST(price AS DECIMAL(28,10)) != 0
                    ELSE CAST(price AS DECIMAL(28,10)) % CAST(tick_size AS DECIMAL(28,10)) != 0 END) THEN 'price'
         WHEN (CASE WHEN CAST(lot_size AS DECIMAL(28,10)) = 0 THEN CAST(quantity AS DECIMAL(28,10)) != 0
                    ELSE CAST(quantity AS DECIMAL(28,10)) % CAST(lot_size AS DECIMAL(28,10)) != 0 END) THEN 'quantity'
    END AS field
  FROM trade_ticks t JOIN {_SPECS} s USING (symbol_id))
WHERE field IS NOT NULL
"""

SQUEEZE_SIGNAL_SQL = """
SELECT symbol, count(*) AS liquidations, long_notional, short_notional,
       CASE WHEN short_notional > 2.0 * long_notional THEN 'short_squeeze'
            WHEN long_notional > 2.0 * short_notional THEN 'long_squeeze' ELSE 'neutral' END AS signal
FROM (
  SELECT symbol, count(*) OVER w AS c,
         coalesce(sum(CASE WHEN side = 'Long' THEN price * quantity END) OVER w, 0.0) AS long_notional,
         coalesce(sum(CASE WHEN side != 'Long' THEN price * quantity END) OVER w, 0.0) AS short_notional
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY timestamp DESC, exchange DESC, side DESC,
                                     price DESC, quantity DESC) AS rn FROM liquidations) WHERE rn <= 100
  WINDOW w AS (PARTITION BY symbol))
GROUP BY symbol, long_notional, short_notional
"""

LATENCY_STATS_SQL = """
WITH l AS (
  SELECT exchange, (epoch_us(time_ingest) - epoch_us(time_exchange)) / 1000.0 AS x
  FROM trade_ticks WHERE time_exchange IS NOT NULL AND time_ingest IS NOT NULL),
agg AS (SELECT exchange, count(*) AS n, min(x) AS min_ms, max(x) AS max_ms, avg(x) AS mean_ms,
               median(x) AS median_ms, stddev_samp(x) AS stddev_ms, list(x ORDER BY x) AS xs FROM l GROUP BY exchange),
hj AS (SELECT *, 0.95 * (n + 1) AS h95, CAST(least(greatest(floor(0.95 * (n + 1)), 1), n - 1) AS BIGINT) AS j95,
                 0.99 * (n + 1) AS h99, CAST(least(greatest(floor(0.99 * (n + 1)), 1), n - 1) AS BIGINT) AS j99 FROM agg)
SELECT exchange, n, min_ms, max_ms, mean_ms,
       CASE WHEN n >= 2 THEN median_ms END AS median_ms,
       CASE WHEN n >= 2 THEN xs[j95] + (h95 - j95) * (xs[j95 + 1] - xs[j95]) END AS p95_ms,
       CASE WHEN n >= 2 THEN xs[j99] + (h99 - j99) * (xs[j99 + 1] - xs[j99]) END AS p99_ms,
       stddev_ms
FROM hj
"""

LATENCY_P99_SQL = """
SELECT to_timestamp(0) + to_microseconds(CAST(floor(epoch_us(time_ingest) / 300000000) AS BIGINT) * 300000000) AS window_start,
       count(*) AS n, quantile_cont((epoch_us(time_ingest) - epoch_us(time_exchange)) / 1000000.0, 0.99) AS p99_s
FROM trade_ticks WHERE time_exchange IS NOT NULL AND time_ingest > time_exchange
GROUP BY 1
"""

ALIGN_SENTIMENT_SQL = """
WITH s AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, timestamp ORDER BY source DESC NULLS LAST,
                         sentiment_score DESC NULLS LAST, impact_score DESC NULLS LAST) AS rn FROM sentiment) WHERE rn = 1)
SELECT t.symbol_id, t.sequence, t.time_exchange, t.price, s.timestamp AS sentiment_time, s.source, s.sentiment_score, s.impact_score
FROM (SELECT * FROM trade_ticks WHERE time_exchange IS NOT NULL) t
ASOF LEFT JOIN s ON t.symbol_id = s.symbol AND t.time_exchange >= s.timestamp
"""

DAILY_MARKET_SUMMARY_SQL = """
WITH t AS (SELECT * FROM trade_ticks WHERE time_exchange IS NOT NULL),
b AS (SELECT symbol_id AS symbol, CAST(time_exchange AS DATE) AS day,
             arg_min(price, (time_exchange, sequence)) AS open, max(price) AS high, min(price) AS low,
             arg_max(price, (time_exchange, sequence)) AS close, sum(quantity) AS volume,
             sum(price * quantity) / nullif(sum(quantity), 0) AS vwap,
             CASE WHEN count(*) >= 3 AND min(price) > 0 THEN stddev_samp(lr) END AS volatility
      FROM (SELECT *, ln(price / lag(price) OVER (PARTITION BY symbol_id, CAST(time_exchange AS DATE)
                                                 ORDER BY time_exchange, sequence)) AS lr FROM t)
      GROUP BY 1, 2),
l AS (SELECT symbol, CAST(timestamp AS DATE) AS day,
             coalesce(sum(CASE WHEN side = 'Long' THEN price * quantity END), 0.0) AS long_notional,
             coalesce(sum(CASE WHEN side != 'Long' THEN price * quantity END), 0.0) AS short_notional
      FROM liquidations GROUP BY 1, 2),
f AS (SELECT symbol, CAST(timestamp AS DATE) AS day, avg(funding_rate) AS mean_funding_rate FROM funding_rates GROUP BY 1, 2),
o AS (SELECT symbol, CAST(timestamp AS DATE) AS day, arg_max_null(oi_value, (timestamp, oi_value IS NOT NULL, oi_value)) AS last_oi
      FROM open_interest GROUP BY 1, 2),
s AS (SELECT symbol, CAST(timestamp AS DATE) AS day, avg(sentiment_score) AS mean_sentiment FROM sentiment GROUP BY 1, 2),
k AS (SELECT symbol, day FROM b UNION SELECT symbol, day FROM l UNION SELECT symbol, day FROM f
      UNION SELECT symbol, day FROM o UNION SELECT symbol, day FROM s)
SELECT k.symbol, k.day, open, high, low, close, volume, vwap, volatility, long_notional, short_notional,
       mean_funding_rate, last_oi, mean_sentiment
FROM k LEFT JOIN b USING (symbol, day) LEFT JOIN l USING (symbol, day) LEFT JOIN f USING (symbol, day)
       LEFT JOIN o USING (symbol, day) LEFT JOIN s USING (symbol, day)
"""

SQUEEZE_REPORT_SQL = """
WITH liq AS (
  SELECT CAST(row_number() OVER (ORDER BY timestamp DESC, exchange DESC, side DESC, price DESC, quantity DESC) AS INT) AS rank,
         timestamp, side, price, quantity, price * quantity AS notional
  FROM liquidations WHERE symbol = 'BTC-USD' ORDER BY rank LIMIT 100),
sig AS (
  SELECT coalesce(sum(CASE WHEN side = 'Long' THEN notional END), 0.0) AS long_notional,
         coalesce(sum(CASE WHEN side != 'Long' THEN notional END), 0.0) AS short_notional FROM liq)
SELECT 'signal' AS section, 1 AS rank, NULL::TIMESTAMPTZ AS timestamp, NULL AS side, NULL::DOUBLE AS price,
       NULL::DOUBLE AS quantity, NULL::DOUBLE AS notional, NULL::DOUBLE AS oi_value, long_notional, short_notional,
       CASE WHEN short_notional > 2.0 * long_notional THEN 'short_squeeze'
            WHEN long_notional > 2.0 * short_notional THEN 'long_squeeze' ELSE 'neutral' END AS signal
FROM sig
UNION ALL
SELECT 'liquidation', rank, timestamp, side, price, quantity, notional, NULL, NULL, NULL, NULL FROM liq
UNION ALL
SELECT 'open_interest', rank, timestamp, NULL, NULL, NULL, notional_value, oi_value, NULL, NULL, NULL FROM (
  SELECT CAST(row_number() OVER (ORDER BY timestamp DESC, exchange DESC NULLS LAST, oi_value DESC NULLS LAST,
                                         notional_value DESC NULLS LAST) AS INT) AS rank, *
  FROM open_interest WHERE symbol = 'BTC-USD' ORDER BY rank LIMIT 50)
UNION ALL
SELECT 'price', rank, time_exchange, NULL, price, quantity, NULL, NULL, NULL, NULL, NULL FROM (
  SELECT CAST(row_number() OVER (ORDER BY time_exchange DESC, sequence DESC) AS INT) AS rank, *
  FROM trade_ticks WHERE time_exchange IS NOT NULL AND symbol_id = 'BTC-USD' ORDER BY rank LIMIT 50)
"""
