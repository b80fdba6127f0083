"""Data quality audits of delivered files, readings, ticks and written results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swayline.folders import materialize
from swayline.functions.sensor import AXES, has_finite_axes
from swayline.operators.lines import is_complete
from swayline.operators.lookup import LookupTable
from swayline.operators.ordered import (
    MAX,
    MIN,
    summarise_distinct_blocks,
    with_preceding_aggregate,
)

# The sensors' range limit, and the minimum number of identical readings to flag a stuck sensor.
CLIP_G = 4.0
MIN_STUCK_READINGS = 10


def audit_deliveries(files: DataFrame) -> DataFrame:
    """Count missing, empty, out-of-order and resent files per watched folder.

    File bodies are read once and never shuffled; they are compared by SHA-256 digest.
    """
    arrivals = materialize(
        files.withColumn("digest", F.sha2("body", 256))
        .groupBy("folder", "file_no", "landed_at")
        .agg(
            F.count("*").alias("n"),
            F.count_if(F.coalesce(F.octet_length("body"), F.lit(0)) == 0).alias(
                "n_empty"
            ),
            F.min("digest").alias("low"),
            F.max("digest").alias("high"),
        )
    )
    file_stats = arrivals.groupBy("folder", "file_no").agg(
        F.min("landed_at").alias("first_at"),
        (F.min("low") != F.max("high")).alias("conflicting"),
    )
    file_stats = file_stats.withColumn("downwards", -F.col("file_no").cast("bigint"))
    file_stats = with_preceding_aggregate(
        file_stats, ["folder"], "downwards", "first_at", MIN, "overtaken_at"
    )

    n_files = F.col("n")
    is_first = F.col("landed_at") == F.col("first_at")
    n_expected = F.greatest(F.max("file_no"), F.lit(0))
    is_out_of_order = F.col("landed_at") > F.col("overtaken_at")
    return (
        arrivals.join(file_stats, ["folder", "file_no"])
        .groupBy("folder")
        .agg(
            F.sum(n_files).alias("n_files"),
            (F.sum(n_files) - F.count_if(is_first)).alias("n_resent"),
            F.count_if(is_first & F.col("conflicting")).alias("n_conflicting"),
            (n_expected - F.count_if(is_first & (F.col("file_no") > 0))).alias(
                "n_missing"
            ),
            F.sum("n_empty").alias("n_empty"),
            F.sum(F.when(is_out_of_order, n_files).otherwise(0)).alias(
                "n_out_of_order"
            ),
            F.max("landed_at").alias("last_landed_at"),
        )
    )


def audit_results(results: DataFrame) -> DataFrame:
    """Report duplicates, nulls and row count shortfall per working folder and person.

    The shortfall is relative to the person with the most rows in the same folder.
    """
    person_stats = materialize(
        results.groupBy("work_dir", "pid").agg(
            F.count_distinct("file_id").alias("n_files"),
            F.count("*").alias("n_rows"),
            (F.count("*") - F.count_distinct(F.struct("time_text", "mag_text"))).alias(
                "n_repeats"
            ),
            F.count_if(F.col("time_text").isNull()).alias("n_no_time"),
            F.count_if(F.col("mag_text").isNull()).alias("n_no_mag"),
        )
    )
    max_counts = LookupTable(
        person_stats.groupBy("work_dir").agg(F.max("n_rows").alias("most")),
        ["work_dir"],
    )
    shortfall = (F.col("most") - F.col("n_rows")).alias("shortfall")
    return max_counts.join(person_stats).select(*person_stats.columns, shortfall)


def audit_streams(readings: DataFrame) -> DataFrame:
    """Report missing values, duplicate times, out-of-order rows and the longest gap per person."""
    readings = readings.filter(F.col("pid").isNotNull()).select(
        "pid", "row_no", "time_ms", has_finite_axes().alias("sound")
    )
    lag_ms = F.col("newest_before") - F.col("time_ms")
    arrival_stats = (
        with_preceding_aggregate(
            readings, ["pid"], "row_no", "time_ms", MAX, "newest_before"
        )
        .groupBy("pid")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("time_ms").alias("n_timed"),
            F.count_if("sound").alias("n_sound"),
            F.count_if(lag_ms > 0).alias("n_out_of_order"),
            F.greatest(F.max(lag_ms), F.lit(0)).alias("max_lag_ms"),
        )
    )
    time_blocks = summarise_distinct_blocks(
        readings, ["pid"], "time_ms", _max_step_length
    )
    time_stats = time_blocks.groupBy("pid").agg(
        F.sum("n_values").alias("n_times"),
        F.max(F.greatest("inner", _step_length(F.col("entry")))).alias(
            "longest_gap_ms"
        ),
    )
    return arrival_stats.join(time_stats, "pid", "left").select(
        "pid",
        "n_rows",
        (F.col("n_rows") - F.col("n_timed")).alias("n_no_time"),
        (F.col("n_rows") - F.col("n_sound")).alias("n_bad_axes"),
        (F.col("n_timed") - F.coalesce("n_times", F.lit(0))).alias("n_repeated_times"),
        "n_out_of_order",
        "max_lag_ms",
        "longest_gap_ms",
    )


def detect_sensor_faults(
    valid_readings: DataFrame, clip_g: float = CLIP_G
) -> DataFrame:
    """Count all-zero readings, clipped readings and stuck-sensor windows per person."""
    is_constant = F.greatest(*(F.max(axis) - F.min(axis) for axis in AXES)) == 0
    is_stuck = (
        is_constant
        & (F.count("*") >= MIN_STUCK_READINGS)
        & (F.max("time_ms") > F.min("time_ms"))
    )
    window_stats = valid_readings.groupBy("pid", "window_no").agg(
        F.count("*").alias("n_readings"),
        F.count_if(F.col("mag") == 0).alias("n_zero"),
        F.count_if(F.greatest(*map(F.abs, AXES)) >= clip_g).alias("n_clipped"),
        is_stuck.alias("stuck"),
    )
    return window_stats.groupBy("pid").agg(
        *(F.sum(name).alias(name) for name in ("n_readings", "n_zero", "n_clipped")),
        F.count("*").alias("n_windows"),
        F.count_if("stuck").alias("n_stuck_windows"),
    )


def upload_delays(lines: DataFrame) -> DataFrame:
    """Summarise the delay from event time to arrival of complete readings per watched folder."""
    delay_s = (F.col("landed_at") - F.col("time")).cast("bigint")
    delays = lines.filter(is_complete()).select("folder", delay_s.alias("delay_s"))
    return delays.groupBy("folder").agg(
        F.count("*").alias("n_readings"),
        F.count_if(F.col("delay_s") >= 60).alias("n_minute_late"),
        F.count_if(F.col("delay_s") >= 3600).alias("n_hour_late"),
        F.count_if(F.col("delay_s") >= 24 * 3600).alias("n_day_late"),
        F.min("delay_s").alias("min_delay_s"),
        F.max("delay_s").alias("max_delay_s"),
    )


def find_counter_gaps(ticks: DataFrame) -> DataFrame:
    """Return the missing ranges between each source's delivered counter values."""
    blocks = summarise_distinct_blocks(ticks, ["source_id"], "tick_value", _filter_gaps)
    gaps = _filter_gaps(F.array_prepend("inner", F.col("entry")))
    first_missing = F.col("low") + 1
    last_missing = F.col("high") - 1
    return blocks.select("source_id", F.inline(gaps)).select(
        "source_id",
        first_missing.alias("first_missing"),
        last_missing.alias("last_missing"),
        (last_missing - first_missing + 1).alias("n_missing"),
    )


def _step_length(step: Column) -> Column:
    return step["high"] - step["low"]


def _max_step_length(steps: Column) -> Column:
    return F.array_max(F.transform(steps, _step_length))


def _filter_gaps(steps: Column) -> Column:
    return F.filter(steps, lambda step: step["low"] + 1 < step["high"])
