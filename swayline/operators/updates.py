"""Operators for window update logs, which hold one row per window and trigger that changed it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swayline.functions.clock import (
    MICROS_PER_S,
    floor_div,
    from_epoch_micros,
    seconds,
    to_epoch_micros,
)

WINDOW_COLUMNS = ("window_start", "window_end")

_HOUR_US = 3600 * MICROS_PER_S


def flatten_windows(updates: DataFrame) -> DataFrame:
    """Flatten the ``win`` struct into window_start and window_end."""
    bounds = F.col("win.start_ts").alias("window_start"), F.col("win.end_ts").alias(
        "window_end"
    )
    return updates.select("update_id", "query_name", *bounds, "sum_value")


def has_window() -> Column:
    """Return a predicate that is true when both window bounds are non-null."""
    return F.col("window_start").isNotNull() & F.col("window_end").isNotNull()


def get_latest_sums(updates: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the sum from each window's latest update, even if it decreased or is null."""
    return updates.groupBy(*keys, *WINDOW_COLUMNS).agg(
        F.max_by("sum_value", "update_id").alias("sum_value")
    )


def summarise_log(updates: DataFrame) -> DataFrame:
    """Return one row with the log's window count, time range and total of the latest sums."""
    return get_latest_sums(updates).agg(
        F.count("*").alias("n_windows"),
        F.min("window_start").alias("first_start"),
        F.max("window_end").alias("last_end"),
        F.sum("sum_value").alias("total"),
    )


def roll_up(updates: DataFrame, length_s: int = 30) -> DataFrame:
    """Compute hourly and daily totals per query, using only epoch-aligned tumbling windows."""
    start_us = to_epoch_micros(F.col("window_start"))
    tumbling_updates = updates.filter(
        (start_us % (length_s * MICROS_PER_S) == 0)
        & (F.col("window_end") - F.col("window_start") == seconds(length_s))
    )
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            from_epoch_micros(floor_div(start_us, span_us) * span_us).alias(
                "period_start"
            ),
        )
        for grain, span_us in (("hour", _HOUR_US), ("day", 24 * _HOUR_US))
    ]
    return (
        get_latest_sums(tumbling_updates, ["query_name"])
        .select("query_name", "sum_value", F.inline(F.array(*periods)))
        .groupBy("query_name", "grain", "period_start")
        .agg(F.count("*").alias("n_windows"), F.sum("sum_value").alias("total"))
    )
