"""Epoch arithmetic for per-interval ticks, exact in integers and time-zone free.

A tick ``T`` labels the interval ``[T - i, T)``: an event at epoch millis ``ms``
belongs to the tick ``floor(ms / i) * i + i``, the end of its interval.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MILLI = 1000
MILLIS_PER_SECOND = 1000


def floor_div(value: Column, divisor: int) -> Column:
    """Integer floor division (exact: the dividend is first made a multiple)."""
    return ((value - F.pmod(value, F.lit(divisor))) / divisor).cast("long")


def epoch_millis(ts: Column) -> Column:
    """Epoch milliseconds, rounded down (also before 1970)."""
    return floor_div(F.unix_micros(ts), MICROS_PER_MILLI)


def bucket_start(ms: Column, interval_ms: int) -> Column:
    """Start, in epoch millis, of the interval holding ``ms``."""
    return ms - F.pmod(ms, F.lit(interval_ms))


def millis_to_ts(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def parse_duration_ms(duration: str | int) -> int:
    """'1 second', '30 seconds', '5 minutes', '1 hour' or a number of millis."""
    if isinstance(duration, int):
        return duration
    amount, unit = duration.split()
    unit = unit.lower().rstrip("s")
    scale = {"millisecond": 1, "second": 1000, "minute": 60_000, "hour": 3_600_000, "day": 86_400_000}[unit]
    return int(float(amount) * scale)


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(floor_div(F.unix_seconds(ts), 86_400).cast("int"))
