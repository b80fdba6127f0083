"""Smoothing and resampling of each person's magnitude signal, partitioned by short time slices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swayline.functions.clock import floor_div, from_epoch_millis
from swayline.operators.lookup import LookupTable
from swayline.operators.skew import split_crowded

_SECONDS_PER_SLICE = 3600
_SPANS_PER_SLICE = 64
# A single magnitude above this would cause precision loss when subtracting later prefix sums.
_OUTLIER_THRESHOLD_G = 1000.0


def smooth(valid_readings: DataFrame, span_ms: int = 5000) -> DataFrame:
    """Add the rolling count and mean of each person's magnitudes over (time - span, time].

    Each time slice includes a copy of the preceding span as lookback. Skewed slices (caused by an
    unset device clock, for example) and slices with outliers are pre-aggregated per millisecond,
    and the results are joined back to their readings.
    """
    time_ms = F.col("time_ms")
    slice_ms = span_ms * _SPANS_PER_SLICE
    source_slice = floor_div(time_ms, slice_ms)
    target_slice = F.explode(
        F.sequence(source_slice, floor_div(time_ms + (span_ms - 1), slice_ms))
    )
    df = valid_readings.select(
        "row_no", "pid", "time_ms", "mag", target_slice.alias("slice")
    )
    regular_df, skewed_df = split_crowded(
        df, ["slice", "pid"], also=F.max("mag") > _OUTLIER_THRESHOLD_G
    )

    in_source_slice = F.col("slice") == source_slice
    smoothed_df = _smooth_by_prefix_sums(regular_df, span_ms).filter(in_source_slice)
    if skewed_df is not None:
        totals_per_ms = skewed_df.groupBy("slice", "pid", "time_ms").agg(
            F.count("*").alias("n"), F.sum("mag").alias("mag")
        )
        means = LookupTable(
            _smooth_by_panes(totals_per_ms, span_ms).filter(in_source_slice),
            ["slice", "pid", "time_ms"],
        )
        smoothed_df = smoothed_df.unionByName(
            means.join(skewed_df.filter(in_source_slice))
        )
    time = from_epoch_millis("time_ms").alias("time")
    return smoothed_df.select("row_no", "pid", time, "mag", "n_readings", "mag_smooth")


def resample(valid_readings: DataFrame, max_gap_s: int = 5) -> DataFrame:
    """Return the mean magnitude per person and second, interpolating gaps up to ``max_gap_s``."""
    second = F.col("second")
    means = valid_readings.groupBy(
        "pid", floor_div(F.col("time_ms"), 1000).alias("second")
    ).agg(F.count("*").alias("n_readings"), F.avg("mag").alias("mag"))
    # Copy each slice's first seconds into the previous slice to fill gaps across the boundary.
    source_slice = floor_div(second, _SECONDS_PER_SLICE)
    target_slices = F.sequence(
        floor_div(second - max_gap_s, _SECONDS_PER_SLICE), source_slice
    )
    window = Window.partitionBy("slice", "pid").orderBy("second")
    lead_cols = {
        "gap": F.lead("second").over(window) - second,
        "next": F.lead("mag").over(window),
    }
    with_next_df = means.withColumn("slice", F.explode(target_slices)).withColumns(
        lead_cols
    )

    gap = F.col("gap")
    step = F.col("step")
    mag = F.col("mag")
    steps = F.sequence(F.lit(0), F.when(gap <= max_gap_s, gap - 1).otherwise(0))
    return (
        with_next_df.filter(F.col("slice") == source_slice)
        .withColumn("step", F.explode(steps))
        .select(
            "pid",
            from_epoch_millis((second + step) * 1000).alias("time"),
            F.when(step == 0, F.col("n_readings")).otherwise(0).alias("n_readings"),
            F.when(step == 0, mag)
            .otherwise(mag + (F.col("next") - mag) * step / gap)
            .alias("mag"),
        )
    )


def _smooth_by_prefix_sums(df: DataFrame, span_ms: int) -> DataFrame:
    """Compute the rolling count and mean from the difference of prefix sums one span apart."""
    window = Window.partitionBy("slice", "pid").orderBy("time_ms")

    def rolling_total(agg_expr: Column) -> Column:
        prior_total = agg_expr.over(
            window.rangeBetween(Window.unboundedPreceding, -span_ms)
        )
        return agg_expr.over(window) - F.coalesce(prior_total, F.lit(0))

    count = rolling_total(F.count("*"))
    return df.withColumns(
        {"n_readings": count, "mag_smooth": rolling_total(F.sum("mag")) / count}
    )


def _smooth_by_panes(totals_per_ms: DataFrame, span_ms: int) -> DataFrame:
    """Compute the rolling count and mean using panes of length ``span_ms``.

    Each span covers a prefix of one pane and a suffix of the previous one. Replicating each row
    into the next pane makes both parts running sums within one pane, which avoids subtraction.
    """
    time_ms, replica = F.col("time_ms"), F.col("echo")
    df = totals_per_ms.withColumn("echo", F.explode(F.lit([0, 1]))).withColumns(
        {
            "pane": floor_div(time_ms, span_ms) + replica,
            "offset": F.pmod(time_ms, F.lit(span_ms)),
        }
    )
    window = Window.partitionBy("pane", "slice", "pid")
    prefix = window.orderBy("offset").rangeBetween(Window.unboundedPreceding, 0)
    suffix = window.orderBy(F.desc("offset")).rangeBetween(
        Window.unboundedPreceding, -1
    )

    def rolling_total(name: str) -> Column:
        prefix_sum = F.sum(F.when(replica == 0, F.col(name))).over(prefix)
        return prefix_sum + F.coalesce(
            F.sum(F.when(replica == 1, F.col(name))).over(suffix), F.lit(0)
        )

    totals = df.withColumns(
        {"n_readings": rolling_total("n"), "total": rolling_total("mag")}
    )
    mean = (F.col("total") / F.col("n_readings")).alias("mag_smooth")
    return totals.filter(replica == 0).select(
        "slice", "pid", "time_ms", "n_readings", mean
    )
