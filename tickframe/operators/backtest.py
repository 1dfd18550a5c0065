"""The relative-strength strategy replayed on every symbol's bars."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

from tickframe.operators.prices import open_and_close
from tickframe.operators.risk import RSI_PERIOD
from tickframe.session import ship_package

POSITIONS = "symbol_id string, bought_at timestamp, buy_price double, sold_at timestamp, sell_price double, profit double"


class RelativeStrength:
    """Wilder's relative strength index of a series of closes, one close at a time."""

    def __init__(self) -> None:
        self.last, self.changes, self.gain, self.loss = None, 0, 0.0, 0.0

    def add(self, close: float) -> float | None:
        """The index after ``close``, to six decimals; null until there are enough changes."""
        if self.last is not None:
            change = close - self.last
            self.changes += 1
            # the first averages are plain means
            kept = min(self.changes, RSI_PERIOD) - 1
            self.gain = (self.gain * kept + max(change, 0.0)) / (kept + 1)
            self.loss = (self.loss * kept + max(-change, 0.0)) / (kept + 1)
        self.last = close
        if self.changes < RSI_PERIOD:
            return None
        return round(100 - 100 / (1 + self.gain / self.loss), 6) if self.loss else 100.0


def rsi_backtest(trades: DataFrame, interval: str = "5 minutes", low: float = 30, high: float = 70) -> DataFrame:
    """Every position of a strategy that buys when oversold and sells when overbought.

    Below ``low`` it buys and above ``high`` it sells what it holds, each at the
    open of the symbol's next bar. The last position of a symbol may be unsold.

    The index depends on all bars before, so a symbol's bars go through one
    task in order, one at a time. There is one per interval, however many trades.
    """

    def positions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        symbol, strength, bought, signal = None, RelativeStrength(), None, False
        for bars in batches:
            done = []
            for name, start, opened, closed in zip(bars["symbol_id"], bars["window_start"], bars["open"], bars["close"]):
                if name != symbol:
                    if bought:
                        done.append((symbol, *bought, pd.NaT, None, None))
                    symbol, strength, bought, signal = name, RelativeStrength(), None, False
                if signal and bought:
                    done.append((symbol, *bought, start, opened, opened / bought[1] - 1))
                    bought = None
                elif signal:
                    bought = (start, opened)
                index = strength.add(closed)
                signal = index is not None and (index > high if bought else index < low)
            yield _table(done)
        if bought:
            yield _table([(symbol, *bought, pd.NaT, None, None)])

    ship_package(trades.sparkSession)
    bars = open_and_close(trades, interval).repartition("symbol_id").sortWithinPartitions("symbol_id", "window_start")
    return bars.mapInPandas(positions, POSITIONS)


def _table(rows: list[tuple]) -> pd.DataFrame:
    found = pd.DataFrame(rows, columns=["symbol_id", "bought_at", "buy_price", "sold_at", "sell_price", "profit"])
    times = {name: pd.to_datetime(found[name], utc=True) for name in ("bought_at", "sold_at")}
    return found.assign(**times).astype({name: "float64" for name in ("buy_price", "sell_price", "profit")})
