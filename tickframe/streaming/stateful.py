"""Per-key state on streams with ``applyInPandasWithState``.

Spark invokes the function once per key and micro-batch with that key's
new rows; the state carried between batches is small and bounded (the
last n closes), and it is saved in the checkpoint, so a restarted query
continues where it stopped.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tickframe.session import ship_package

IL_OUTPUT = "symbol string, timestamp timestamp, il_score double, entry_price double, current_price double"
IL_STATE = "closes array<double>"


def _il(current: float, entry: float):
    r = current / entry
    return 2.0 * math.sqrt(r) / (1.0 + r) - 1.0


def rolling_il_state(n: int = 60):
    def fn(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        closes = list(state.get[0]) if state.exists else []
        pdf = pd.concat(list(batches), ignore_index=True).sort_values(["received_at", "msg_id"], kind="stable")
        rows = []
        for ts, close in zip(pdf["timestamp"], pdf["close"]):
            closes.append(float(close))
            if len(closes) > n:
                closes = closes[-n:]
            entry = sum(closes) / len(closes)
            if entry > 0 and close / entry >= 0:
                rows.append((key[0], ts, _il(float(close), entry), entry, float(close)))
        state.update((closes,))
        if rows:
            yield pd.DataFrame(rows, columns=["symbol", "timestamp", "il_score", "entry_price", "current_price"])

    return fn


def stream_il_rolling(bar_stream: DataFrame, n: int = 60) -> DataFrame:
    """Rolling n-bar impermanent loss per symbol in arrival order (received_at, msg_id)."""
    ship_package(bar_stream.sparkSession)
    b = bar_stream.select("symbol", "timestamp", "close", "received_at", "msg_id")
    return b.groupBy("symbol").applyInPandasWithState(
        rolling_il_state(n), IL_OUTPUT, IL_STATE, "append", GroupStateTimeout.NoTimeout
    )
