"""Time helpers: epoch-aligned windows and epoch conversions."""

from __future__ import annotations

import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
    "week": 604_800_000_000,
}

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# Short timeframe codes accepted by the bar resampler.
TIMEFRAMES = {"1s": "1 second", "1m": "1 minute", "5m": "5 minutes", "1h": "1 hour"}


def interval_micros(interval: str) -> int:
    """Length of a fixed interval such as ``"5 minutes"`` in microseconds."""
    m = re.fullmatch(r"\s*(\d+)\s*([a-z]+?)s?\s*", interval.lower())
    if not m or m.group(2) not in _UNITS:
        raise ValueError(f"unsupported interval: {interval!r}")
    return int(m.group(1)) * _UNITS[m.group(2)]


def window_start(ts: str | Column, interval: str) -> Column:
    """Epoch-aligned start of the tumbling window holding ``ts``."""
    c = F.col(ts) if isinstance(ts, str) else ts
    step = F.lit(interval_micros(interval))
    micros = F.unix_micros(c)
    return F.timestamp_micros(micros - F.pmod(micros, step))


def as_timestamp(value: str | datetime) -> datetime:
    """Parse an ``as_of`` value into an aware UTC datetime."""
    if isinstance(value, datetime):
        return value if value.tzinfo else value.replace(tzinfo=timezone.utc)
    d = datetime.fromisoformat(value.replace("Z", "+00:00"))
    return d if d.tzinfo else d.replace(tzinfo=timezone.utc)


def ts_lit(value: str | datetime) -> Column:
    """A timestamp literal for a UTC instant."""
    return F.timestamp_micros(F.lit(epoch_micros(value)))


def epoch_micros(value: str | datetime) -> int:
    """Exact epoch microseconds of a UTC instant."""
    d = as_timestamp(value)
    return (d - _EPOCH) // timedelta(microseconds=1)
