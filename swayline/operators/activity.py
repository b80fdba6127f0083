"""Sessionization of recordings and daily activity summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swayline.functions.clock import floor_div, seconds
from swayline.operators.magnitudes import WINDOW_S, WINDOWS_PER_DAY, intensity

ACTIVE_INTENSITY = 0.1


def sessionize(windows: DataFrame, max_gap_s: int = WINDOW_S) -> DataFrame:
    """Merge each person's non-overlapping windows into sessions, split at gaps over ``max_gap_s``.

    Windows must be no longer than ``max_gap_s``, so that no session ends inside one. They are merged
    within each day first. Only the partial sessions near midnight, at most two per day, are then
    merged across days.
    """
    start = F.col("first_time")
    end = F.col("last_time")
    max_gap = seconds(max_gap_s)
    day = start.cast("date")
    is_intraday = ((start - max_gap).cast("date") == day) & (
        (end + max_gap).cast("date") == day
    )
    daily_sessions = _merge_spans_into_sessions(windows, day, max_gap)
    return _merge_spans_into_sessions(
        daily_sessions, F.when(is_intraday, day), max_gap
    ).select(
        "pid",
        "first_time",
        "last_time",
        "n_readings",
        (F.col("mag_sum") / F.col("n_readings")).alias("mag_mean"),
        "mag_max",
    )


def daily_activity(
    valid_readings: DataFrame, threshold: float = ACTIVE_INTENSITY
) -> DataFrame:
    """Compute recorded time, active time and the longest activity bout per person and UTC day."""
    windows = valid_readings.groupBy("pid", "window_no").agg(
        F.count("*").alias("n_readings"), intensity(), F.max("mag").alias("mag_max")
    )
    day = F.date_from_unix_date(
        floor_div(F.col("window_no"), WINDOWS_PER_DAY).try_cast("int")
    )
    windows = windows.withColumns(
        {"day": day, "active": F.col("intensity") >= threshold}
    )

    # Gaps and islands: window_no minus rank is constant within a run of consecutive active windows.
    rank = F.row_number().over(
        Window.partitionBy("pid", "day").orderBy("active", "window_no")
    )
    bout_spec = Window.partitionBy("pid", "day", "bout")
    windows = windows.withColumn(
        "bout", F.when(F.col("active"), F.col("window_no") - rank)
    )
    windows = windows.withColumn("bout_windows", F.count("bout").over(bout_spec))
    return windows.groupBy("pid", "day").agg(
        F.sum("n_readings").alias("n_readings"),
        (F.count("*") * WINDOW_S).alias("recorded_s"),
        (F.count_if("active") * WINDOW_S).alias("active_s"),
        (F.max("bout_windows") * WINDOW_S).alias("longest_bout_s"),
        F.avg("intensity").alias("intensity_mean"),
        F.max("mag_max").alias("mag_max"),
    )


def _merge_spans_into_sessions(
    spans: DataFrame, partition_key: Column, max_gap: Column
) -> DataFrame:
    window_spec = Window.partitionBy("pid", "_within").orderBy("first_time")
    is_new_session = (
        F.col("first_time") > F.lag("last_time").over(window_spec) + max_gap
    )
    return (
        spans.withColumn("_within", partition_key)
        .withColumn("_after_pause", is_new_session)
        .withColumn("_session", F.count_if("_after_pause").over(window_spec))
        .groupBy("pid", "_within", "_session")
        .agg(
            F.min("first_time").alias("first_time"),
            F.max("last_time").alias("last_time"),
            F.sum("n_readings").alias("n_readings"),
            F.sum("mag_sum").alias("mag_sum"),
            F.max("mag_max").alias("mag_max"),
        )
    )
