"""Epoch and interval helpers for exchange bars.

Archives mix millisecond and microsecond epochs; an epoch longer than 13
digits is cut to its first 13 (milliseconds). Bars close at
``open + step - 1 ms``; their boundary is ``close + 1 ms``.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Bar interval names and their length in milliseconds; a month counts as 30 days.
INTERVAL_MS = {
    "1s": SECOND_MS,
    "1m": MINUTE_MS,
    "3m": 3 * MINUTE_MS,
    "5m": 5 * MINUTE_MS,
    "15m": 15 * MINUTE_MS,
    "30m": 30 * MINUTE_MS,
    "1h": HOUR_MS,
    "2h": 2 * HOUR_MS,
    "4h": 4 * HOUR_MS,
    "6h": 6 * HOUR_MS,
    "8h": 8 * HOUR_MS,
    "12h": 12 * HOUR_MS,
    "1d": DAY_MS,
    "3d": 3 * DAY_MS,
    "1w": 7 * DAY_MS,
    "1M": 30 * DAY_MS,
}
MS_DIGITS = 13


def epoch_ms(c: Column) -> Column:
    """An epoch in milliseconds; longer epochs are cut to their first 13 digits."""
    return F.when(c >= F.lit(10**MS_DIGITS), F.substring(c.cast("string"), 1, MS_DIGITS).cast("long")).otherwise(
        c.cast("long")
    )


def ms_to_ts(c: Column) -> Column:
    return F.timestamp_millis(c)


def ts_to_ms(c: Column) -> Column:
    return F.unix_millis(c)


def interval_ms(interval: Column) -> Column:
    """Length of a bar interval named like ``1m`` or ``1h``; null when unknown."""
    pairs = [x for k, v in INTERVAL_MS.items() for x in (F.lit(k), F.lit(v).cast("long"))]
    return F.create_map(*pairs)[interval]


def literal_ms(value: str | datetime) -> int:
    """Milliseconds since the epoch of a UTC time given as text or a datetime."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return int(value.timestamp() * 1000)
