"""Statistical features of the magnitude signal per person and 30-second window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swayline.folders import materialize
from swayline.operators.lookup import LookupTable
from swayline.operators.magnitudes import intensity, window_start
from swayline.operators.ordered import BLOCK_BITS, SUM, with_preceding_aggregate
from swayline.operators.skew import split_crowded

_WINDOW_KEYS = ["window_no", "pid"]


def motion_features(valid_readings: DataFrame) -> DataFrame:
    """Compute one row of features per person and window.

    The median and the mean step require sorted readings. A normal-sized window is sorted in one
    task. Skewed windows use distributed algorithms that produce the same exact values.
    """
    readings = valid_readings.select(*_WINDOW_KEYS, "time_ms", "row_no", "mag")
    non_skewed, skewed = split_crowded(readings, _WINDOW_KEYS)
    prev_mag = F.lag("mag").over(
        Window.partitionBy(*_WINDOW_KEYS).orderBy("time_ms", "row_no")
    )
    features = (
        non_skewed.withColumn("step", F.abs(F.col("mag") - prev_mag))
        .groupBy(*_WINDOW_KEYS)
        .agg(
            *_order_independent_aggregates(),
            _small_group_median(),
            F.sum("step").alias("path"),
        )
    )
    if skewed is not None:
        totals = LookupTable(
            skewed.groupBy(*_WINDOW_KEYS).agg(*_order_independent_aggregates()),
            _WINDOW_KEYS,
        )
        features = features.unionByName(
            totals.table.join(_medians_from_counts(skewed, totals), _WINDOW_KEYS).join(
                _path_lengths(skewed), _WINDOW_KEYS
            )
        )
    return features.select(
        "pid",
        window_start(),
        "n_readings",
        "mag_mean",
        F.when(F.col("mag_range") == 0, 0.0).otherwise(F.col("mag_sd")).alias("mag_sd"),
        "mag_median",
        "mag_range",
        "intensity",
        F.try_divide("path", F.col("n_readings") - 1).alias("mean_step"),
    )


def magnitude_quantiles(valid_readings: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate each person's p50, p90 and p99, with a relative rank error of ``1 / accuracy``."""
    estimates = F.percentile_approx("mag", [0.5, 0.9, 0.99], accuracy).alias(
        "estimates"
    )
    person_stats = valid_readings.groupBy("pid").agg(
        F.count("*").alias("n_readings"), estimates
    )
    quantile_cols = (
        F.col("estimates")[i].alias(name)
        for i, name in enumerate(("p50", "p90", "p99"))
    )
    return person_stats.select("pid", "n_readings", *quantile_cols)


def _order_independent_aggregates() -> list[Column]:
    return [
        F.count("*").alias("n_readings"),
        F.avg("mag").alias("mag_mean"),
        F.stddev_pop("mag").alias("mag_sd"),
        (F.max("mag") - F.min("mag")).alias("mag_range"),
        intensity(),
    ]


def _small_group_median() -> Column:
    """Compute the median by sorting, which costs less than Spark's frequency map for small groups."""
    sorted_mags = F.sort_array(F.collect_list("mag"))
    last_index = F.count("*") - 1
    low, high = (
        F.get(sorted_mags, round_fn(last_index / 2).cast("int"))
        for round_fn in (F.floor, F.ceil)
    )
    return ((low + high) / 2).alias("mag_median")


def _medians_from_counts(readings: DataFrame, totals: LookupTable) -> DataFrame:
    """Compute each window's exact median from cumulative counts of its distinct magnitudes."""
    # The bit pattern of a non-negative double, read as an integer, preserves its sort order.
    bits = F.reflect(F.lit("java.lang.Double"), F.lit("doubleToLongBits"), "mag").cast(
        "bigint"
    )
    counts = readings.groupBy(*_WINDOW_KEYS, "mag").agg(F.count("*").alias("n"))
    histogram = materialize(counts.withColumn("bits", bits))
    ranked = with_preceding_aggregate(
        histogram, _WINDOW_KEYS, "bits", "n", SUM, "below"
    ).fillna({"below": 0})
    n_below = F.col("below")
    n_total = F.col("n_readings")
    covers_median_rank = (2 * n_below <= n_total) & (
        2 * (n_below + F.col("n")) >= n_total
    )
    middle_values = totals.join(ranked).filter(covers_median_rank)
    return middle_values.groupBy(*_WINDOW_KEYS).agg(F.avg("mag").alias("mag_median"))


def _path_lengths(readings: DataFrame) -> DataFrame:
    """Sum absolute differences of consecutive magnitudes by merging segments hierarchically."""
    segments = readings.withColumns(
        {
            "place": F.col("row_no"),
            "head": F.col("mag"),
            "tail": F.col("mag"),
            "path": F.lit(0.0),
        }
    )
    for bits in BLOCK_BITS:
        blocks = segments.withColumn("block", F.shiftright("place", bits))
        segments = _link(blocks, [*_WINDOW_KEYS, "time_ms", "block"], "place")
        segments = segments.withColumnRenamed("block", "place")
    per_timestamp = _link(segments, [*_WINDOW_KEYS, "time_ms"], "place")
    return _link(per_timestamp, _WINDOW_KEYS, "time_ms").select(*_WINDOW_KEYS, "path")


def _link(segments: DataFrame, group_cols: list[str], order_col: str) -> DataFrame:
    prev_tail = F.lag("tail").over(Window.partitionBy(*group_cols).orderBy(order_col))
    step = F.coalesce(F.abs(F.col("head") - prev_tail), F.lit(0.0))
    return (
        segments.withColumn("path", F.col("path") + step)
        .groupBy(*group_cols)
        .agg(
            F.min_by("head", order_col).alias("head"),
            F.max_by("tail", order_col).alias("tail"),
            F.sum("path").alias("path"),
        )
    )
