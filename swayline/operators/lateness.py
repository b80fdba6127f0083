"""Identify the late ticks that a watermarked sum drops, and measure their impact.

Spark filters a trigger's rows using the previous trigger's watermark. The cutoff for trigger k is
therefore the maximum event time of triggers up to k-2, minus the delay. A tick is late if its
window ends at or before the cutoff. Windows are assumed not to overlap.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swayline.folders import materialize
from swayline.functions.clock import (
    MICROS_PER_S,
    floor_div,
    time_literal,
    to_epoch_micros,
)
from swayline.operators.lookup import LookupTable
from swayline.operators.windows import TUMBLING, Windows, sum_ticks

CANDIDATE_DELAYS_S = (0, 5, 20, 60, 300, 3600)


def rejected_ticks(
    ticks: DataFrame, cutoff_us: int | None, length_s: int = 30
) -> DataFrame:
    """Return a trigger's late or null-timestamp ticks, with the rejection reason and watermark."""
    is_ts_null = F.isnull("ts")
    is_late = _is_late(cutoff_us, length_s)
    reason = F.when(is_ts_null, "no_time").otherwise("late")
    rejection_cols = {
        "reason": reason,
        "watermark": F.when(is_late, time_literal(cutoff_us)),
    }
    return ticks.filter(is_ts_null | is_late).withColumns(rejection_cols)


def trigger_summary(
    ticks: DataFrame, cutoff_us: int | None, length_s: int = 30
) -> DataFrame:
    """Compute exact counts for one trigger. Spark's own metric counts dropped groups, not ticks."""
    is_late = _is_late(cutoff_us, length_s)
    return ticks.groupBy("delivery_no").agg(
        F.count("*").alias("n_input"),
        F.count_if(F.isnull("ts")).alias("n_no_time"),
        F.max("ts").alias("max_ts"),
        time_literal(cutoff_us).alias("late_cutoff"),
        F.count_if(is_late).alias("n_late"),
        F.count_distinct(F.when(~is_late, _window_end_us(length_s))).alias(
            "n_windows_updated"
        ),
    )


def delay_tradeoff(
    ticks: DataFrame, delays_s: Sequence[int] = CANDIDATE_DELAYS_S, length_s: int = 30
) -> DataFrame:
    """Count late ticks and affected windows per watermark delay, with one trigger per delivery."""
    windows = materialize(_aggregate_by_delivery_and_window(ticks, length_s))
    delays = sorted(set(delays_s))
    lateness_us = F.col("clock_us") - F.col("end_us")
    late_counts = [
        F.sum(F.when(lateness_us >= d * MICROS_PER_S, F.col("n"))).alias(f"d{d}")
        for d in delays
    ]
    per_window = (
        windows.filter(F.col("end_us").isNotNull())
        .join(_compute_event_time_clocks(windows), "delivery_no")
        .groupBy("end_us")
        .agg(F.sum("n").alias("n"), *late_counts)
    )

    def build_delay_metrics(delay: int) -> Column:
        n_ticks, n_late = (
            F.coalesce(F.sum(name), F.lit(0)) for name in ("n", f"d{delay}")
        )
        return F.struct(
            F.lit(delay).alias("delay_s"),
            n_ticks.alias("n_ticks"),
            n_late.alias("n_late"),
            F.try_divide(n_late, n_ticks).alias("late_share"),
            F.count(f"d{delay}").alias("n_windows_hit"),
        )

    metrics = per_window.agg(
        F.array(*map(build_delay_metrics, delays)).alias("outcomes")
    )
    return metrics.select(F.inline("outcomes"))


def lateness_by_source(
    ticks: DataFrame, delay_s: int = 5, length_s: int = 30
) -> DataFrame:
    """Report each source's late tick count at ``delay_s`` and the minimum delay that drops none."""
    windows = materialize(
        _aggregate_by_delivery_and_window(ticks, length_s, "source_id")
    )
    lateness_s = floor_div(F.col("clock_us") - F.col("end_us"), MICROS_PER_S)
    return (
        LookupTable(_compute_event_time_clocks(windows), ["delivery_no"])
        .join(windows.filter(F.col("end_us").isNotNull()))
        .groupBy("source_id")
        .agg(
            F.sum("n").alias("n_ticks"),
            F.sum(F.when(lateness_s >= delay_s, F.col("n")).otherwise(0)).alias(
                "n_late"
            ),
            F.greatest(F.max(lateness_s) + 1, F.lit(0)).alias("delay_needed_s"),
        )
    )


def compute_corrections(
    stored: DataFrame, history: DataFrame, windows: Windows = TUMBLING
) -> DataFrame:
    """Return the rows to upsert to reconcile stored per-source sums with the complete history.

    Windows are compared by tick count, which also detects dropped ticks with a null value.
    ``streamed_sum`` keeps the value written by the stream.
    """
    join_keys = ["source_id", "window_start"]
    existing = stored.select(
        *join_keys, "streamed_sum", "action", F.col("n_ticks").alias("n_stored")
    )
    joined = sum_ticks(history, windows, ["source_id"]).join(
        existing, join_keys, "left"
    )
    mismatched = joined.filter(~F.col("n_ticks").eqNullSafe(F.col("n_stored")))
    was_streamed = F.col("action").isin("unchanged", "updated")
    action = F.when(was_streamed, "updated").otherwise("inserted")
    return mismatched.withColumn("action", action).drop("n_stored")


def _is_late(cutoff_us: int | None, length_s: int) -> Column:
    """Check whether a tick's window ends by the cutoff, i.e. precedes the cutoff's own window."""
    if cutoff_us is None:
        return F.lit(False)
    return F.col("ts") < time_literal(cutoff_us - cutoff_us % (length_s * MICROS_PER_S))


def _window_end_us(length_s: int) -> Column:
    length_us = F.lit(length_s * MICROS_PER_S)
    time_us = to_epoch_micros(F.col("ts"))
    return time_us - F.pmod(time_us, length_us) + length_us


def _aggregate_by_delivery_and_window(
    ticks: DataFrame, length_s: int, *keys: str
) -> DataFrame:
    """Compute the tick count and maximum event time per delivery, window and ``keys``.

    Ticks with a null timestamp form their own group, so their trigger is still counted.
    """
    return ticks.groupBy(
        *keys, "delivery_no", _window_end_us(length_s).alias("end_us")
    ).agg(F.count("*").alias("n"), F.max("ts").alias("max_ts"))


def _compute_event_time_clocks(windows: DataFrame) -> DataFrame:
    """Return ``clock_us`` per delivery: the maximum event time as of two deliveries earlier."""
    # This unpartitioned window sorts only one row per trigger, regardless of the number of ticks.
    lagged_frame = Window.orderBy("delivery_no").rowsBetween(
        Window.unboundedPreceding, -2
    )
    return (
        windows.groupBy("delivery_no")
        .agg(F.max("max_ts").alias("max_ts"))
        .select(
            "delivery_no",
            to_epoch_micros(F.max("max_ts").over(lagged_frame)).alias("clock_us"),
        )
    )
