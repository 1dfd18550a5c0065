"""What each subscription tier's rate limit would mean for every user."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.timeutil import interval_micros
from tickframe.operators.chunks import gap_chunks
from tickframe.operators.usage import DEFAULT_RATE_LIMIT, EXEMPT_USER
from tickframe.session import ship_package

REPLAYED = "user_id string, own_tier int, rate_limit int, requests long, throttled long, peak long"


class Replay:
    """Requests of one user, under several rate limits at once."""

    def __init__(self, limits: list[int], window_us: int):
        self.window, self.requests, self.peak = window_us, 0, 0
        self.recent: deque[int] = deque()
        self.admitted = [(limit, deque()) for limit in limits]
        self.throttled = [0] * len(limits)

    def add(self, t: int) -> None:
        for times in (self.recent, *[times for _, times in self.admitted]):
            while times and times[0] <= t - self.window:
                times.popleft()
        self.recent.append(t)
        self.requests += 1
        self.peak = max(self.peak, len(self.recent))
        for k, (limit, times) in enumerate(self.admitted):
            if len(times) < limit:
                times.append(t)
            else:
                self.throttled[k] += 1


def tier_what_if(resolved: DataFrame, tiers: DataFrame, window: str = "1 second") -> DataFrame:
    """Per user and tier, how many of the user's requests the tier's rate limit would throttle.

    ``peak`` is the most requests that the user sent within one ``window``: a
    tier throttles nothing if its limit is at least that. ``current`` marks the
    user's own tier.

    A user's requests are split at gaps of a whole window, where every limit
    starts afresh. One pass over a part replays it under all limits. They come
    from the tiers, a table of a few rows whatever the log's size.
    """
    limit = F.coalesce("rate_limit_per_second", F.lit(DEFAULT_RATE_LIMIT)).alias("rate_limit")
    offers = tiers.select(F.col("id").alias("tier_id"), limit)
    limits = sorted(row.rate_limit for row in offers.select("rate_limit").distinct().collect())
    window_us = interval_micros(window)

    def replay(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, run = None, Replay(limits, window_us)

        def summary() -> list[tuple]:
            return [(part[0], part[2], n, run.requests, throttled, run.peak) for n, throttled in zip(limits, run.throttled)]

        columns = [field.split()[0] for field in REPLAYED.split(", ")]
        for requests in batches:
            done = []
            for user, chunk, tier, t in zip(*[requests[c].tolist() for c in ("user_id", "_chunk", "tier_id", "_us")]):
                if part is None or (user, chunk) != part[:2]:
                    done += summary() if part else []
                    part, run = (user, chunk, tier), Replay(limits, window_us)
                run.add(t)
            yield pd.DataFrame(done, columns=columns)
        if part:
            yield pd.DataFrame(summary(), columns=columns)

    ship_package(resolved.sparkSession)
    limited = resolved.where((F.col("status") != 401) & (F.col("user_id") != EXEMPT_USER)).select("user_id", "tier_id", "timestamp", "sequence")
    parts = gap_chunks(limited, ["user_id"], "timestamp", ["sequence"], window_us).select("user_id", "_chunk", "tier_id", "_us")
    parts = parts.repartition("user_id", "_chunk").sortWithinPartitions("user_id", "_chunk", "_us").mapInPandas(replay, REPLAYED)
    sums = [F.sum("requests").alias("requests"), F.sum("throttled").alias("throttled"), F.max("peak").alias("peak")]
    users = parts.groupBy("user_id", "own_tier", "rate_limit").agg(*sums)
    current = (F.col("tier_id") == F.col("own_tier")).alias("current")
    return users.join(offers, "rate_limit").select("user_id", "tier_id", "rate_limit", current, "requests", "throttled", "peak")
