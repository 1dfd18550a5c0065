"""Jobs computing risk indicators per symbol and window from the trade table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickframe.functions.indicators import register_indicators
from tickframe.operators import bars, risk
from tickframe.tables import read_table


def _ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "trade_ticks")


def tick_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk.tick_returns(_ticks(spark, base_dir), "1 hour")


def rsi_by_window(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk.rsi_by_window(_ticks(spark, base_dir), "1 minute")


def realized_volatility(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk.realized_volatility(_ticks(spark, base_dir), "1 minute")


def liquidity_score(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk.liquidity_score(_ticks(spark, base_dir), "1 minute")


def cvar_returns(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk.cvar_returns(_ticks(spark, base_dir), "1 day", 0.95)


def cvar_prices(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk.cvar_prices(_ticks(spark, base_dir), "1 minute")


def risk_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    return risk.risk_metrics(_ticks(spark, base_dir), "1 minute")


def indicator_sql_functions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Register the indicator SQL functions and apply them to one-minute bar histories in SQL."""
    register_indicators(spark)
    history = bars.ohlcv_history(_ticks(spark, base_dir), "1 minute")
    return spark.sql(
        """SELECT symbol_id, window_end,
                  calculate_volatility(price_history) AS volatility,
                  calculate_liquidity(vol_history, price_history) AS liquidity,
                  calculate_rsi(price_history) AS rsi,
                  calculate_cvar(price_history) AS cvar_95
           FROM {history}""",
        history=history,
    )


# DuckDB statement of the per-window indicators. {step} is the window length
# in microseconds and {conf} the CVaR confidence; the series are built as
# ordered lists and scored with list functions.
WINDOW_RISK_SQL_TEMPLATE = """
WITH win AS (
  SELECT symbol_id, CAST(floor(epoch_us(time_exchange) / {step}) AS BIGINT) AS wb,
         list(price ORDER BY time_exchange, sequence) AS p,
         list(quantity ORDER BY time_exchange, sequence) AS v
  FROM trade_ticks WHERE time_exchange IS NOT NULL GROUP BY ALL),
ser AS (
  SELECT symbol_id, to_timestamp(0) + to_microseconds((wb + 1) * {step}) AS window_end, p, v,
         list_transform(range(1, len(p)), lambda i: p[i + 1] - p[i]) AS d,
         list_transform(range(1, len(p)), lambda i: CASE WHEN p[i] > 0 AND p[i + 1] > 0 THEN ln(p[i + 1] / p[i]) END) AS lr,
         list_filter(list_transform(range(1, len(p)), lambda i: CASE WHEN p[i] != 0 THEN p[i + 1] / p[i] - 1 END),
                     lambda x: x IS NOT NULL) AS sr
  FROM win),
scored AS (
  SELECT *,
    CASE WHEN len(p) >= 15 THEN list_reduce(list_slice(d, 15, len(d)),
        lambda acc, x: {{'g': (acc.g * 13 + greatest(x, 0)) / 14, 'l': (acc.l * 13 + greatest(-x, 0)) / 14}},
        {{'g': list_sum(list_transform(list_slice(d, 1, 14), lambda x: greatest(x, 0.0))) / 14.0,
          'l': list_sum(list_transform(list_slice(d, 1, 14), lambda x: greatest(-x, 0.0))) / 14.0}}) END AS s,
    CAST(ceil((1 - {conf}::DOUBLE) * len(sr)) AS BIGINT) AS k
  FROM ser)
SELECT symbol_id, window_end,
  CASE WHEN len(p) >= 3 AND list_min(p) > 0 THEN list_stddev_samp(lr) END AS volatility,
  CASE WHEN len(p) >= 2 THEN CASE WHEN list_min(p) = list_max(p) THEN list_sum(v) * 100
                                  ELSE list_sum(v) / list_stddev_samp(p) END END AS liquidity,
  CASE WHEN s IS NULL THEN NULL WHEN s.l = 0 THEN 100.0 ELSE 100 - 100 / (1 + s.g / s.l) END AS rsi,
  len(sr) AS returns,
  CASE WHEN len(sr) > 0 THEN list_sum(list_slice(list_sort(sr), 1, k)) / k END AS cvar,
  coalesce(CASE WHEN len(sr) > 0 THEN list_sum(list_slice(list_sort(sr), 1, k)) / k END, 0.0) AS cvar_95
FROM scored
"""


def window_risk_sql(step_micros: int, confidence: float = 0.95, columns: str = "*") -> str:
    body = WINDOW_RISK_SQL_TEMPLATE.format(step=step_micros, conf=confidence)
    return f"SELECT {columns} FROM ({body})"


MINUTE = 60_000_000
DAY = 86_400_000_000

RSI_BY_WINDOW_SQL = window_risk_sql(MINUTE, columns="symbol_id, window_end, rsi")
REALIZED_VOLATILITY_SQL = window_risk_sql(MINUTE, columns="symbol_id, window_end, volatility")
LIQUIDITY_SCORE_SQL = window_risk_sql(MINUTE, columns="symbol_id, window_end, liquidity")
CVAR_RETURNS_SQL = window_risk_sql(DAY, columns="symbol_id, window_end, returns, cvar")
CVAR_PRICES_SQL = window_risk_sql(MINUTE, columns="symbol_id, window_end, cvar_95")
RISK_METRICS_SQL = window_risk_sql(MINUTE, columns="symbol_id, window_end, volatility, liquidity, rsi, cvar_95")

TICK_RETURNS_SQL = """
SELECT symbol_id, window_start, time_exchange, sequence, price, prev_price, price - prev_price AS change,
       CASE WHEN prev_price != 0 THEN price / prev_price - 1 END AS simple_return,
       CASE WHEN price > 0 AND prev_price > 0 THEN ln(price / prev_price) END AS log_return
FROM (
  SELECT *, lag(price) OVER (PARTITION BY symbol_id, window_start ORDER BY time_exchange, sequence) AS prev_price
  FROM (SELECT *, to_timestamp(0) + to_microseconds(CAST(floor(epoch_us(time_exchange) / 3600000000) AS BIGINT) * 3600000000)
                  AS window_start
        FROM trade_ticks WHERE time_exchange IS NOT NULL))
"""
