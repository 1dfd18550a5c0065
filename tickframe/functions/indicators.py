"""Risk indicators as native SQL expressions over price and volume arrays.

These are the array forms: they score one window's ordered series held in
an ``ARRAY<DOUBLE>`` with higher-order functions, so they run inside the JVM
with no Python worker. Each expression is written once as a template; the
Column helpers fill in column names and :func:`register_indicators` turns
the same bodies into session SQL functions. Every fold is a single pass
(running moments use Welford's update), so the cost is linear in the
array length. For large windows the table-level operators in
:mod:`tickframe.operators.risk` compute the same values without arrays.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Consecutive differences p[i+1] - p[i].
_CHANGES = "zip_with(slice({p}, 2, greatest(size({p}) - 1, 0)), slice({p}, 1, greatest(size({p}) - 1, 0)), (a, b) -> a - b)"

# Wilder RSI-14: seed averages over the first 14 changes, then smooth each
# later change with avg = (avg * 13 + x) / 14. No losses scores 100.
RSI_SQL = (
    "CASE WHEN size({p}) >= 15 THEN aggregate("
    "slice(" + _CHANGES + ", 15, greatest(size({p}) - 15, 0)), "
    "named_struct('g', aggregate(slice(" + _CHANGES + ", 1, 14), 0D, (a, x) -> a + greatest(x, 0D)) / 14D, "
    "'l', aggregate(slice(" + _CHANGES + ", 1, 14), 0D, (a, x) -> a + greatest(-x, 0D)) / 14D), "
    "(acc, x) -> named_struct('g', (acc.g * 13D + greatest(x, 0D)) / 14D, 'l', (acc.l * 13D + greatest(-x, 0D)) / 14D), "
    "acc -> CASE WHEN acc.l = 0D THEN 100D ELSE 100D - 100D / (1D + acc.g / acc.l) END) END"
)

# Sample standard deviation of an array by Welford's running moments.
_STDDEV = (
    "aggregate({x}, named_struct('n', 0L, 'm', 0D, 's', 0D), "
    "(acc, v) -> named_struct('n', acc.n + 1, 'm', acc.m + (v - acc.m) / (acc.n + 1), "
    "'s', acc.s + (v - acc.m) * (v - (acc.m + (v - acc.m) / (acc.n + 1)))), "
    "acc -> sqrt(acc.s / (acc.n - 1)))"
)

# Log returns ln(p[i+1] / p[i]).
_LOG_RETURNS = "zip_with(slice({p}, 2, greatest(size({p}) - 1, 0)), slice({p}, 1, greatest(size({p}) - 1, 0)), (a, b) -> ln(a / b))"

# Unannualised realised volatility: null below 3 prices or with a price <= 0.
VOLATILITY_SQL = (
    "CASE WHEN size({p}) >= 3 AND NOT exists({p}, x -> x <= 0D) THEN "
    + _STDDEV.replace("{x}", _LOG_RETURNS)
    + " END"
)

# Total volume over the sample deviation of prices; total * 100 when flat.
LIQUIDITY_SQL = (
    "CASE WHEN size({p}) >= 2 AND size({v}) = size({p}) THEN "
    "CASE WHEN array_min({p}) = array_max({p}) THEN aggregate({v}, 0D, (a, x) -> a + x) * 100D "
    "ELSE aggregate({v}, 0D, (a, x) -> a + x) / " + _STDDEV.replace("{x}", "{p}") + " END END"
)

# Simple returns p[i+1] / p[i] - 1, skipping pairs whose earlier price is 0.
SIMPLE_RETURNS_SQL = (
    "filter(zip_with(slice({p}, 2, greatest(size({p}) - 1, 0)), slice({p}, 1, greatest(size({p}) - 1, 0)), "
    "(a, b) -> CASE WHEN b != 0D THEN a / b - 1D END), x -> x IS NOT NULL)"
)

# Expected shortfall: mean of the ceil((1 - c) * n) lowest returns, the tail
# size computed in double arithmetic; null when empty or c outside (0, 1).
CVAR_RETURNS_SQL = (
    "CASE WHEN size({r}) > 0 AND {c} > 0D AND {c} < 1D THEN aggregate("
    "slice(sort_array({r}), 1, CAST(ceil((1D - {c}) * size({r})) AS INT)), 0D, (a, x) -> a + x, "
    "acc -> acc / CAST(ceil((1D - {c}) * size({r})) AS INT)) END"
)

CVAR_PRICES_SQL = "coalesce(" + CVAR_RETURNS_SQL.replace("{r}", SIMPLE_RETURNS_SQL) + ", 0D)"


def rsi(prices: str) -> Column:
    """Wilder RSI-14 of a price array column; null below 15 prices."""
    return F.expr(RSI_SQL.format(p=prices))


def realized_volatility(prices: str) -> Column:
    """Sample deviation of log returns of a price array column."""
    return F.expr(VOLATILITY_SQL.format(p=prices))


def liquidity_score(volumes: str, prices: str) -> Column:
    """Volume over price deviation; null on unequal lengths or fewer than 2 prices."""
    return F.expr(LIQUIDITY_SQL.format(v=volumes, p=prices))


def cvar_returns(returns: str, confidence: float = 0.95) -> Column:
    """Expected shortfall of a return array column."""
    return F.expr(CVAR_RETURNS_SQL.format(r=returns, c=f"CAST({float(confidence)!r} AS DOUBLE)"))


def cvar_prices(prices: str, confidence: float = 0.95) -> Column:
    """CVaR of the simple returns of a price array column; 0.0 where undefined."""
    return F.expr(CVAR_PRICES_SQL.format(p=prices, c=f"CAST({float(confidence)!r} AS DOUBLE)"))


def register_indicators(spark: SparkSession) -> None:
    """Register calculate_rsi, calculate_volatility, calculate_liquidity and calculate_cvar.

    They are SQL (not Python) functions, so calls are inlined into the plan
    and evaluated in the JVM.
    """
    defs = {
        "calculate_rsi(prices ARRAY<DOUBLE>)": RSI_SQL.format(p="prices"),
        "calculate_volatility(prices ARRAY<DOUBLE>)": VOLATILITY_SQL.format(p="prices"),
        "calculate_liquidity(volumes ARRAY<DOUBLE>, prices ARRAY<DOUBLE>)": LIQUIDITY_SQL.format(v="volumes", p="prices"),
        "calculate_cvar(prices ARRAY<DOUBLE>, confidence DOUBLE DEFAULT 0.95D)": CVAR_PRICES_SQL.format(
            p="prices", c="CAST(confidence AS DOUBLE)"
        ),
    }
    for signature, body in defs.items():
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS DOUBLE RETURN {body}")
