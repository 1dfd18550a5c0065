"""Jobs that normalise and load landed feed messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.plans.defaults import AS_OF
from tickframe.sources import feeds, loaders
from tickframe.tables import read_table


def _messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "feed_messages")


def _symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "symbols")


def ingest_exchange_trades_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.ingest_exchange_trades(_messages(spark, base_dir), _symbols(spark, base_dir))


def ingest_liquidations_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.ingest_liquidations(_messages(spark, base_dir), _symbols(spark, base_dir))


def ingest_funding_polls_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.ingest_funding_polls(_messages(spark, base_dir), _symbols(spark, base_dir))


def ingest_open_interest_polls_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.ingest_open_interest_polls(_messages(spark, base_dir), _symbols(spark, base_dir))


def map_symbols(spark: SparkSession, base_dir: str) -> DataFrame:
    return feeds.map_symbols(_messages(spark, base_dir), _symbols(spark, base_dir))


def load_trade_messages_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return loaders.load_trade_messages(_messages(spark, base_dir), AS_OF)


def load_bar_messages_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return loaders.load_bar_messages(_messages(spark, base_dir), AS_OF)


def load_risk_messages_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return loaders.load_risk_messages(_messages(spark, base_dir), AS_OF)


def load_sentiment_lines_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return loaders.load_sentiment_lines(_messages(spark, base_dir))


def project_packets(spark: SparkSession, base_dir: str) -> DataFrame:
    return loaders.project_packets(_messages(spark, base_dir))


MAP_SYMBOLS_SQL = """
WITH sm AS (SELECT exchange_id, symbol AS ticker, arg_min(normalized_symbol, (NOT is_active, id)) AS symbol
            FROM symbols GROUP BY 1, 2)
SELECT m.msg_id, 'binance' AS exchange, m.msg_key AS ticker, coalesce(sm.symbol, 'UNKNOWN-' || m.msg_key) AS symbol
FROM feed_messages m LEFT JOIN sm ON sm.exchange_id = 'binance' AND sm.ticker = m.msg_key
WHERE m.topic = 'binance.trade' AND m.msg_key IS NOT NULL
UNION ALL
SELECT m.msg_id, 'binance_futures', m.msg_key, sm.symbol
FROM feed_messages m JOIN sm ON sm.exchange_id = 'binance_futures' AND sm.ticker = m.msg_key
WHERE m.topic IN ('binance.forceOrder', 'binance.openInterest', 'binance.markPrice') AND m.msg_key IS NOT NULL
"""
