"""Total orders over event rows as single sortable columns.

``min_by``/``max_by`` over a struct key plan as a sort-based aggregate; a
single decimal key keeps them in the hash aggregate with partial
(map-side) aggregation, so the order ``(time, sequence)`` is packed into one
DECIMAL(38,0): micros * 10^20 + (sequence + 2^63). A null sequence sorts
before every sequence at the same instant.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

_SHIFT = Decimal(10**20)
_SEQ_OFFSET = Decimal(2**63)


def event_order(time_col: str | Column, seq_col: str | Column | None = None) -> Column:
    """Packed sortable key for the order (time, sequence)."""
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    micros = F.unix_micros(t).cast("decimal(38,0)")
    if seq_col is None:
        return micros * F.lit(_SHIFT).cast("decimal(38,0)")
    s = F.col(seq_col) if isinstance(seq_col, str) else seq_col
    shifted = F.coalesce(s.cast("decimal(38,0)") + F.lit(_SEQ_OFFSET).cast("decimal(38,0)"), F.lit(-1).cast("decimal(38,0)"))
    return (micros * F.lit(_SHIFT).cast("decimal(38,0)") + shifted).cast("decimal(38,0)")
