"""Expressions for parsing sensor text fields and computing the magnitude of a reading."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from swayline.functions.clock import from_epoch_micros, from_epoch_millis

AXES = ("x", "y", "z")

# Accepted formats. Spark's casts alone would also accept dates without a time, "1d", "0x1p3", etc.
_EPOCH_MILLIS_PATTERN = r"\A\d{13}\z"
_DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d:\d\d)"
_DATETIME_RANGE_MILLIS = (-62_135_596_800_000, 253_402_300_799_999)
_DECIMAL_PATTERN = r"\A[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+\z"


def parse_time(text: Column) -> Column:
    """Parse epoch milliseconds or a datetime (UTC unless it has an offset); null if invalid."""
    text = F.trim(text)
    with_offset = F.when(
        text.rlike(_DATETIME_PATTERN + _UTC_OFFSET_PATTERN + r"\z"), text
    ).when(text.rlike(_DATETIME_PATTERN + r"\z"), F.concat(text, F.lit("Z")))
    micros = F.when(
        text.rlike(_EPOCH_MILLIS_PATTERN), text.try_cast("bigint") * 1000
    ).otherwise(F.unix_micros(with_offset.try_cast("timestamp_ltz")))
    return from_epoch_micros(micros)


def format_time(millis: Column) -> Column:
    """Format epoch milliseconds for :func:`parse_time`, including 0 from an unset clock.

    Values outside years 1 to 9999 stay numeric and require :func:`parse_replayed_time`.
    """
    use_datetime = millis.between(*_DATETIME_RANGE_MILLIS) & ~millis.between(
        10**12, 10**13 - 1
    )
    datetime_text = from_epoch_millis(millis).cast("string")
    return F.when(use_datetime, datetime_text).otherwise(millis.cast("string"))


def parse_replayed_time(text: Column) -> Column:
    """Parse any output of :func:`format_time`, treating every integer as epoch milliseconds."""
    return F.coalesce(from_epoch_millis(text.try_cast("bigint")), parse_time(text))


def parse_axis(text: Column) -> Column:
    """Parse a finite ASCII decimal number; null if invalid."""
    text = F.trim(text)
    value = text.try_cast("double")
    return F.when(is_finite(value) & text.rlike(_DECIMAL_PATTERN), value)


def is_finite(value: Column) -> Column:
    """Check for a finite value. Spark sorts NaN above infinity, so one comparison excludes both."""
    return F.abs(value) < float("inf")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def has_finite_axes() -> Column:
    """Return true if the row's x, y and z are all finite; otherwise false or null."""
    x, y, z = (is_finite(F.col(axis)) for axis in AXES)
    return x & y & z


def euclidean_norm(x: Column, y: Column, z: Column) -> Column:
    """Compute the Euclidean norm of a vector."""
    return F.sqrt(x * x + y * y + z * z)


def magnitude() -> Column:
    """Compute the magnitude of the row's (x, y, z); null unless all three are finite."""
    return F.when(has_finite_axes(), euclidean_norm(*map(F.col, AXES)))
