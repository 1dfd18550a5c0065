"""Jobs that find signals across feeds: cascades, correlations, open interest trends and funding yields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.operators import cascades, correlations, derivatives
from tickframe.tables import read_table


def liquidation_cascades(spark: SparkSession, base_dir: str, gap: str = "1 minute", horizon: str = "10 minutes") -> DataFrame:
    """Runs of liquidations with the price before, at the end and after them."""
    tables = [read_table(spark, base_dir, name) for name in ("liquidations", "trade_ticks")]
    return cascades.liquidation_cascades(*tables, gap, horizon)


def return_correlations(spark: SparkSession, base_dir: str, interval: str = "1 hour") -> DataFrame:
    """Correlation of the returns of every two symbols."""
    return correlations.return_correlations(read_table(spark, base_dir, "trade_ticks"), interval)


def sentiment_risk_correlation(spark: SparkSession, base_dir: str, max_lag: int = 6) -> DataFrame:
    """Whether sentiment goes with the volatility of the hours that follow."""
    tables = [read_table(spark, base_dir, name) for name in ("trade_ticks", "sentiment")]
    return correlations.sentiment_risk_correlation(*tables, max_lag)


def open_interest_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours in which open interest and price rose together, and their changes."""
    return derivatives.open_interest_trend(read_table(spark, base_dir, "open_interest"), read_table(spark, base_dir, "trade_ticks"))


def funding_yield(spark: SparkSession, base_dir: str) -> DataFrame:
    """What a long position earned or paid in funding, payment by payment."""
    return derivatives.funding_yield(read_table(spark, base_dir, "funding_rates"))


LIQUIDATION_CASCADES_SQL = """
WITH l AS (SELECT DISTINCT * FROM liquidations),
s AS (SELECT *, coalesce(timestamp - lag(timestamp) OVER w > INTERVAL 1 MINUTE, true)::INT AS fresh
      FROM l WINDOW w AS (PARTITION BY symbol ORDER BY timestamp)),
n AS (SELECT *, sum(fresh) OVER (PARTITION BY symbol ORDER BY timestamp RANGE UNBOUNDED PRECEDING) AS run FROM s),
r AS (SELECT symbol, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS liquidations,
             coalesce(sum(price * quantity) FILTER (side = 'Long'), 0) AS long_notional,
             coalesce(sum(price * quantity) FILTER (side <> 'Long'), 0) AS short_notional
      FROM n GROUP BY symbol, run HAVING count(*) > 1),
t AS (SELECT symbol_id, time_exchange, arg_max(price, (sequence, exchange)) AS price
      FROM trade_ticks WHERE time_exchange IS NOT NULL AND price > 0 GROUP BY ALL)
SELECT r.*, b.price AS price_before, e.price AS price_end, a.price AS price_after
FROM r ASOF LEFT JOIN t b ON b.symbol_id = r.symbol AND r.started_at > b.time_exchange
ASOF LEFT JOIN t e ON e.symbol_id = r.symbol AND r.ended_at >= e.time_exchange
ASOF LEFT JOIN t a ON a.symbol_id = r.symbol AND r.ended_at + INTERVAL 10 MINUTE >= a.time_exchange
"""

RETURN_CORRELATIONS_SQL = """
WITH p AS (SELECT symbol_id, time_bucket(INTERVAL 1 HOUR, time_exchange) AS h, arg_max(price, (time_exchange, sequence, exchange)) AS price
           FROM trade_ticks WHERE time_exchange IS NOT NULL AND price > 0 GROUP BY ALL),
r AS (SELECT n.symbol_id, n.h, ln(n.price / o.price) AS r
      FROM p n JOIN p o ON o.symbol_id = n.symbol_id AND o.h = n.h - INTERVAL 1 HOUR)
SELECT a.symbol_id AS symbol_a, b.symbol_id AS symbol_b, count(*) AS windows,
       CASE WHEN min(a.r) < max(a.r) AND min(b.r) < max(b.r) THEN corr(a.r, b.r) END AS correlation
FROM r a JOIN r b ON a.h = b.h AND a.symbol_id < b.symbol_id GROUP BY ALL HAVING count(*) >= 3
"""

SENTIMENT_RISK_CORRELATION_SQL = """
WITH p AS (SELECT symbol_id AS symbol, time_bucket(INTERVAL 1 HOUR, time_exchange) AS hour,
                  ln(price / lag(price) OVER (PARTITION BY symbol_id, time_bucket(INTERVAL 1 HOUR, time_exchange)
                                              ORDER BY time_exchange, sequence)) AS r
           FROM trade_ticks WHERE time_exchange IS NOT NULL AND price > 0),
v AS (SELECT symbol, hour, stddev_samp(r) AS volatility FROM p GROUP BY ALL HAVING count(r) >= 2),
s AS (SELECT symbol, time_bucket(INTERVAL 1 HOUR, timestamp) AS hour, avg(sentiment_score) AS score, avg(impact_score) AS impact
      FROM sentiment GROUP BY ALL),
j AS (SELECT s.symbol, l.lag::INT AS lag, score, impact, volatility
      FROM s CROSS JOIN range(7) l(lag) JOIN v ON v.symbol = s.symbol AND v.hour = s.hour + l.lag * INTERVAL 1 HOUR
      WHERE score IS NOT NULL AND impact IS NOT NULL)
SELECT symbol, lag, count(*) AS hours,
       CASE WHEN count(*) >= 3 AND min(volatility) < max(volatility) AND min(score) < max(score) THEN corr(volatility, score) END AS score_correlation,
       CASE WHEN count(*) >= 3 AND min(volatility) < max(volatility) AND min(impact) < max(impact) THEN corr(volatility, impact) END AS impact_correlation
FROM j GROUP BY symbol, lag
"""

OPEN_INTEREST_TREND_SQL = """
WITH o AS (SELECT symbol, exchange, time_bucket(INTERVAL 1 HOUR, timestamp) AS hour, arg_max(oi_value, (timestamp, oi_value)) AS oi_value
           FROM open_interest WHERE oi_value IS NOT NULL GROUP BY ALL),
p AS (SELECT symbol_id AS symbol, time_bucket(INTERVAL 1 HOUR, time_exchange) AS hour, arg_max(price, (time_exchange, sequence, exchange)) AS price
      FROM trade_ticks WHERE time_exchange IS NOT NULL AND price > 0 GROUP BY ALL)
SELECT symbol, exchange, hour, oi_value, price,
       oi_value / nullif(lag(oi_value) OVER w, 0) - 1 AS oi_change, price / lag(price) OVER w - 1 AS price_change,
       oi_value > lag(oi_value) OVER w AND price > lag(price) OVER w AS strong_trend
FROM o JOIN p USING (symbol, hour) WINDOW w AS (PARTITION BY symbol, exchange ORDER BY hour)
"""

FUNDING_YIELD_SQL = """
WITH f AS (SELECT symbol, exchange, to_timestamp(ceil(epoch_us(timestamp) / 28800000000.0) * 28800)::TIMESTAMP AS paid_at,
                  max(struct_pack(t := timestamp, r := funding_rate, m := mark_price)) AS v
           FROM funding_rates WHERE funding_rate IS NOT NULL GROUP BY ALL)
SELECT symbol, exchange, paid_at, v.r AS funding_rate, v.m AS mark_price, -v.r * v.m AS payment,
       sum(-v.r * v.m) OVER (PARTITION BY symbol, exchange ORDER BY paid_at) AS total_payment
FROM f
"""
