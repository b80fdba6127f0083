"""Conversions between epoch values, UTC wall-clock times and instants.

Tables store UTC times as ``timestamp_ntz``, while watermarks require ``timestamp``. Casting
between the two would apply the session time zone; these expressions are independent of it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_S = 1_000_000

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def from_epoch_micros(micros: Column) -> Column:
    """Convert epoch microseconds to UTC time."""
    return F.expr(_EPOCH) + F.expr(_MICROSECOND) * micros


def from_epoch_millis(millis: Column | str) -> Column:
    """Convert epoch milliseconds to UTC time, returning null on overflow."""
    return from_epoch_micros(F.try_multiply(millis, F.lit(1000).cast("bigint")))


def time_literal(micros: int | None) -> Column:
    """Build a UTC time literal, supporting years outside the range of Python's ``datetime``."""
    micros_sql = "NULL" if micros is None else f"{micros:d}L"
    return F.expr(f"timestampadd(MICROSECOND, {micros_sql}, {_EPOCH})")


def to_epoch_micros(utc_time: Column) -> Column:
    """Convert UTC time to epoch microseconds.

    Casting an interval truncates it to whole seconds, so the fraction is converted separately.
    """
    since_epoch = utc_time - F.expr(_EPOCH)
    whole_seconds = since_epoch.cast("bigint")
    fraction = since_epoch - seconds(1) * whole_seconds
    return whole_seconds * MICROS_PER_S + (fraction * MICROS_PER_S).cast("bigint")


def to_instant(utc_time: Column) -> Column:
    """Convert UTC time to the ``timestamp`` type that watermarks require."""
    return F.timestamp_micros(to_epoch_micros(utc_time))


def from_instant(instant: Column | str) -> Column:
    """Convert a ``timestamp`` to UTC time."""
    return from_epoch_micros(F.unix_micros(instant))


def seconds(num_seconds: int) -> Column:
    """Build an interval literal of the given number of seconds."""
    return F.expr(f"INTERVAL '{num_seconds:d}' SECOND")


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Floor-divide integers like Python's ``//``; exact even for negatives and beyond 2**53."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend, divisor) - (dividend % divisor < 0).cast(
        "bigint"
    )
