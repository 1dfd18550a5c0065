"""Exchange ticker to internal symbol id maps, built from the instrument table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension (in rows) that is shipped to every task as a broadcast
# hash table; anything bigger is joined with a shuffle.
BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(dim: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Broadcast ``dim`` only after checking its size; otherwise leave the join to the planner."""
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def symbol_map(symbols: DataFrame, exchange_id: str) -> DataFrame:
    """``ticker -> symbol`` for one exchange; with several listings of a ticker,
    the active one wins, then the lowest id."""
    rank = F.struct((~F.col("is_active")).alias("inactive"), F.col("id"))
    m = (
        symbols.filter(F.col("exchange_id") == F.lit(exchange_id))
        .groupBy(F.col("symbol").alias("ticker"))
        .agg(F.min_by("normalized_symbol", rank).alias("symbol"))
    )
    return bounded_broadcast(m)


def instrument_specs(symbols: DataFrame) -> DataFrame:
    """Tick and lot size per internal id from the listing with the lowest id, active or not."""
    spec = F.min_by(F.struct("price_precision", "size_precision"), F.col("id"))
    m = symbols.groupBy(F.col("normalized_symbol").alias("symbol_id")).agg(spec.alias("_s")).select(
        "symbol_id", F.col("_s.price_precision").alias("tick_size"), F.col("_s.size_precision").alias("lot_size")
    )
    return bounded_broadcast(m)
