"""The per-user rate limit on a request stream, with admitted times in state by time slot.

State holds a user's admitted times in hourly slots, and a micro-batch reads
and writes only the slots that its requests fall into, however much else is
kept. Slots expire by event time, once no request may come that late.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tickframe.session import ship_package

STATUSES = "sequence long, user_id string, timestamp timestamp, status int"
SLOT_US = 3_600_000_000
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class RateLimiter(StatefulProcessor):
    """Admit a request if fewer than its limit of admitted ones lie in (t - window, t], in file order.

    Times older than the user's newest request by more than the window and
    ``lateness`` no longer count. That is decided request by request, so
    the cut into micro-batches changes nothing.
    """

    def __init__(self, window_us: int, lateness_us: int):
        self.window, self.kept = window_us, window_us + lateness_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.slots = handle.getMapState("admitted", "slot long", "times array<long>")
        self.seen = handle.getValueState("seen", "newest long, swept long")

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        requests = pd.concat(list(rows), ignore_index=True)
        requests = requests.sort_values(["modified", "path", "row"], ignore_index=True)
        newest, swept = self.seen.get() if self.seen.exists() else (None, None)
        read: dict[int, list[int]] = {}
        changed: set[int] = set()
        statuses = []
        for t, limit, status in zip(requests["micros"].tolist(), requests["rate_limit"].tolist(), requests["status"].tolist()):
            after = t - self.window if newest is None else max(t - self.window, newest - self.kept)
            slot, admitted = t // SLOT_US, 0
            for near in range(after // SLOT_US, slot + 1):
                times = self._times(near, read)
                admitted += max(bisect_right(times, t) - bisect_right(times, after), 0)
            if admitted < limit:
                insort(self._times(slot, read), t)
                changed.add(slot)
            statuses.append(status if admitted < limit else 429)
            newest = t if newest is None else max(newest, t)
        for slot in changed:
            self.slots.updateValue((slot,), (read[slot],))
        if swept is None or newest - swept > self.kept:  # so seldom that a slot is looked at a few times at most
            oldest = (newest - self.kept) // SLOT_US
            for slot in [slot for (slot,) in self.slots.keys() if slot < oldest]:
                self.slots.removeKey((slot,))
            swept = newest
        self.seen.update((newest, swept))
        yield requests[["sequence", "user_id", "timestamp"]].assign(status=pd.Series(statuses, dtype="int32"))

    def _times(self, slot: int, read: dict[int, list[int]]) -> list[int]:
        if slot not in read:
            found = self.slots.getValue((slot,))
            read[slot] = list(found[0]) if found else []
        return read[slot]

    def close(self) -> None:
        pass


def stream_rate_limits(
    resolved: DataFrame, window_us: int = 1_000_000, lateness_us: int = 3 * 86_400_000_000, exempt: str = ""
) -> DataFrame:
    """Live per-user rate limit over a resolved request stream; 401 and exempt rows pass unchanged.

    ``resolved`` carries ``_file_order``, a struct (modified, path, row) giving
    each request's position in the landed files. ``lateness_us`` is how far a
    request may lie behind its user's newest one and still meet all admitted
    before it. The session then keeps streaming state in RocksDB, which
    reads and writes single slots.
    """
    resolved.sparkSession.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    ship_package(resolved.sparkSession)
    free = (F.col("status") == 401) | (F.col("user_id") == exempt)
    limited = resolved.where(~free).select(
        "sequence", "user_id", "timestamp", "status", "rate_limit",
        F.unix_micros("timestamp").alias("micros"),
        F.unix_micros("_file_order.modified").alias("modified"),
        F.col("_file_order.path").alias("path"),
        F.col("_file_order.row").alias("row"),
    )
    limiter = RateLimiter(window_us, lateness_us)
    statuses = limited.groupBy("user_id").transformWithStateInPandas(limiter, STATUSES, "append", "None")
    return statuses.unionByName(resolved.where(free).select("sequence", "user_id", "timestamp", "status"))
