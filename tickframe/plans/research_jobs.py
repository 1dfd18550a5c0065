"""Jobs for research: feature tables, backtests and price gaps between exchanges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators import backtest, features, price_gaps
from tickframe.tables import read_table


def exchange_price_gaps(spark: SparkSession, base_dir: str, max_age: str = "1 minute", min_gap: float = 0.002) -> DataFrame:
    """Spans in which a symbol traded at clearly different prices on two exchanges."""
    return price_gaps.exchange_price_gaps(read_table(spark, base_dir, "trade_ticks"), max_age, min_gap)


def market_features(spark: SparkSession, base_dir: str, step: str = "5 minutes", horizon: str = "1 hour") -> DataFrame:
    """All feeds as they were known at regular moments, with the return that followed."""
    names = ("trade_ticks", "funding_rates", "open_interest", "sentiment", "liquidations")
    return features.market_features(*[read_table(spark, base_dir, name) for name in names], step, horizon)


def rsi_backtest(spark: SparkSession, base_dir: str, interval: str = "5 minutes", low: float = 30.0, high: float = 70.0) -> DataFrame:
    """Positions of the relative-strength strategy on every symbol, and their profit."""
    return backtest.rsi_backtest(read_table(spark, base_dir, "trade_ticks"), interval, low, high)


EXCHANGE_PRICE_GAPS_SQL = """
WITH q AS (SELECT symbol_id, exchange, time_exchange AS moment, arg_max(price, sequence) AS price
           FROM trade_ticks WHERE time_exchange IS NOT NULL AND price > 0 AND isfinite(price) GROUP BY ALL),
t AS (SELECT DISTINCT symbol_id, moment FROM q),
e AS (SELECT DISTINCT exchange FROM q),
p AS (SELECT t.symbol_id, t.moment, e.exchange, q.price
      FROM t CROSS JOIN e ASOF JOIN q ON q.symbol_id = t.symbol_id AND q.exchange = e.exchange AND t.moment >= q.moment
      WHERE t.moment - q.moment <= INTERVAL 1 MINUTE),
g AS (SELECT symbol_id, moment, max(price) / min(price) - 1 AS gap,
             first(exchange ORDER BY price, exchange) AS buy_exchange, min(price) AS buy_price,
             first(exchange ORDER BY price DESC, exchange) AS sell_exchange, max(price) AS sell_price
      FROM p GROUP BY ALL),
r AS (SELECT *, count(*) FILTER (gap <= 0.002) OVER (PARTITION BY symbol_id ORDER BY moment) AS run FROM g)
SELECT symbol_id, min(moment) AS started_at, max(moment) AS ended_at, max(gap) AS gap,
       first(buy_exchange ORDER BY gap DESC, moment) AS buy_exchange, first(buy_price ORDER BY gap DESC, moment) AS buy_price,
       first(sell_exchange ORDER BY gap DESC, moment) AS sell_exchange, first(sell_price ORDER BY gap DESC, moment) AS sell_price
FROM r WHERE gap > 0.002 GROUP BY symbol_id, run
"""

MARKET_FEATURES_SQL = """
WITH t AS (SELECT DISTINCT symbol_id, exchange, sequence, time_exchange, price, quantity, greatest(time_exchange, time_ingest) AS known
           FROM trade_ticks WHERE time_exchange IS NOT NULL AND price > 0 AND isfinite(price)),
a AS (SELECT symbol_id, make_timestamp((ceil(epoch_us(known) / 3e8) * 3e8)::BIGINT) AS as_of, sum(quantity) AS quantity FROM t GROUP BY ALL),
o AS (SELECT *, max(struct_pack(a := time_exchange, b := sequence, c := exchange, d := price)) OVER (PARTITION BY symbol_id ORDER BY known) AS best FROM t),
k AS (SELECT symbol_id, known, any_value(best.d) AS price FROM o GROUP BY ALL),
f AS (SELECT symbol, timestamp, max(funding_rate) AS v FROM funding_rates WHERE funding_rate IS NOT NULL GROUP BY ALL),
i AS (SELECT symbol, timestamp, max(oi_value) AS v FROM open_interest WHERE oi_value IS NOT NULL GROUP BY ALL),
s AS (SELECT symbol, timestamp, max(sentiment_score) AS v FROM sentiment WHERE sentiment_score IS NOT NULL GROUP BY ALL),
l AS (SELECT a.symbol_id, a.as_of, sum(x.price * x.quantity) AS v
      FROM a JOIN (SELECT DISTINCT * FROM liquidations) x
        ON x.symbol = a.symbol_id AND x.timestamp <= a.as_of AND x.timestamp > a.as_of - INTERVAL 1 HOUR GROUP BY ALL),
z AS (SELECT symbol_id, max(known) AS last FROM t GROUP BY ALL)
SELECT a.symbol_id, a.as_of, k.price, a.quantity, f.v AS funding_rate, i.v AS oi_value, s.v AS sentiment_score,
       coalesce(l.v, 0) AS liquidated, CASE WHEN z.last > a.as_of + INTERVAL 1 HOUR THEN n.price / k.price - 1 END AS next_return
FROM a ASOF JOIN k ON k.symbol_id = a.symbol_id AND a.as_of >= k.known
ASOF JOIN k n ON n.symbol_id = a.symbol_id AND a.as_of + INTERVAL 1 HOUR >= n.known
ASOF LEFT JOIN f ON f.symbol = a.symbol_id AND a.as_of >= f.timestamp
ASOF LEFT JOIN i ON i.symbol = a.symbol_id AND a.as_of >= i.timestamp
ASOF LEFT JOIN s ON s.symbol = a.symbol_id AND a.as_of >= s.timestamp
LEFT JOIN l ON l.symbol_id = a.symbol_id AND l.as_of = a.as_of
JOIN z ON z.symbol_id = a.symbol_id
"""
