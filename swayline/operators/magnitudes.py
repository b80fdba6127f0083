"""Compute the acceleration magnitude of readings and aggregate it per person and window."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swayline.functions.clock import floor_div, from_epoch_millis
from swayline.functions.sensor import AXES, has_finite_axes, euclidean_norm, magnitude
from swayline.operators.windows import Windows, aggregate_windows

WINDOW_S = 30
WINDOW_MS = WINDOW_S * 1000
WINDOWS_PER_DAY = 24 * 3600 // WINDOW_S


def with_magnitude(readings: DataFrame) -> DataFrame:
    """Add ``time`` and ``mag`` to every raw reading; each is null if its input is missing."""
    return readings.withColumns(
        {"time": from_epoch_millis("time_ms"), "mag": magnitude()}
    )


def is_valid_reading() -> Column:
    """Check whether a raw reading has a pid, a timestamp and finite axes."""
    not_null_checks = (F.col(name).isNotNull() for name in ("pid", "time_ms", *AXES))
    return reduce(and_, not_null_checks) & has_finite_axes()


def get_valid_readings(readings: DataFrame) -> DataFrame:
    """Return the valid readings with ``time``, ``mag`` and ``window_no`` added.

    ``window_no`` numbers the 30-second windows from the Unix epoch.
    """
    return readings.filter(is_valid_reading()).withColumns(
        {
            "time": from_epoch_millis("time_ms"),
            "mag": euclidean_norm(*map(F.col, AXES)),
            "window_no": floor_div(F.col("time_ms"), WINDOW_MS),
        }
    )


def window_start() -> Column:
    """Return the UTC start time of the row's ``window_no``."""
    return from_epoch_millis(F.col("window_no") * WINDOW_MS).alias("window_start")


def intensity() -> Column:
    """Return the mean absolute deviation of a group's magnitudes from 1 g (a device at rest)."""
    return F.avg(F.abs(F.col("mag") - 1)).alias("intensity")


def window_intensities(valid_readings: DataFrame) -> DataFrame:
    """Compute :func:`intensity` per pid and window_no."""
    return valid_readings.groupBy("pid", "window_no").agg(intensity())


def person_windows(magnitudes: DataFrame, windows: Windows) -> DataFrame:
    """Compute count, sum, min, max and mean of ``mag`` and the time range per person and window."""
    aggregates = [
        F.count("*").alias("n_readings"),
        F.sum("mag").alias("mag_sum"),
        F.min("mag").alias("mag_min"),
        F.max("mag").alias("mag_max"),
        F.min("time").alias("first_time"),
        F.max("time").alias("last_time"),
    ]
    return _with_mean_magnitude(
        aggregate_windows(magnitudes, "time", windows, aggregates, ["pid"])
    )


def merge_windows(parts: DataFrame) -> DataFrame:
    """Merge partial :func:`person_windows` aggregates from disjoint sets of readings."""
    merged = parts.groupBy("pid", "window_start", "window_end").agg(
        *(F.sum(name).alias(name) for name in ("n_readings", "mag_sum")),
        *(F.min(name).alias(name) for name in ("mag_min", "first_time")),
        *(F.max(name).alias(name) for name in ("mag_max", "last_time")),
    )
    return _with_mean_magnitude(merged)


def cohort_levels(window_stats: DataFrame) -> DataFrame:
    """Aggregate :func:`person_windows` across persons, weighted equally regardless of sample rate."""
    return window_stats.groupBy("window_start").agg(
        F.count("*").alias("n_persons"),
        F.sum("n_readings").alias("n_readings"),
        F.avg("mag_mean").alias("level_mean"),
        F.min("mag_mean").alias("level_min"),
        F.max("mag_mean").alias("level_max"),
    )


def newest_readings(valid_readings: DataFrame) -> DataFrame:
    """Return each person's latest reading and reading count, breaking ties by highest row_no."""
    latest = F.max(F.struct("time_ms", "row_no", "mag")).alias("newest")
    person_stats = valid_readings.groupBy("pid").agg(
        latest, F.count("*").alias("n_readings")
    )
    return person_stats.select("pid", "newest.*", "n_readings")


def with_staleness(latest_readings: DataFrame) -> DataFrame:
    """Add ``silent_ms``: how far each :func:`newest_readings` row lags the latest one overall."""
    max_time_ms = latest_readings.agg(F.max("time_ms")).scalar()
    return latest_readings.select(
        "pid",
        "row_no",
        from_epoch_millis("time_ms").alias("time"),
        "mag",
        "n_readings",
        (max_time_ms - F.col("time_ms")).alias("silent_ms"),
    )


def _with_mean_magnitude(window_stats: DataFrame) -> DataFrame:
    return window_stats.withColumn("mag_mean", F.col("mag_sum") / F.col("n_readings"))
