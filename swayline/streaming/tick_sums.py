"""Watermarked window sums of counter streams."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swayline.folders import Folder
from swayline.functions.clock import MICROS_PER_S, to_epoch_micros
from swayline.operators.windows import Watermark, Windows, sum_ticks
from swayline.session import get_shuffle_partitions
from swayline.sinks.exports import export_table
from swayline.streaming.outputs import UpsertTableOutput, NamedUpdateLogOutput

SOURCE_WINDOW_KEYS = ("source_id", "window_start")


def build_named_sums_output(
    ticks: DataFrame,
    windows: Windows,
    watermark: Watermark,
    name: str,
    work_dir: Folder,
    state_partitions: int | None = None,
) -> NamedUpdateLogOutput:
    """Build an output that sums each window across all sources and logs updates under ``name``."""
    sums = sum_ticks(ticks, windows, watermark=watermark).drop("n_ticks")
    n_partitions = state_partitions or pooled_state_partitions(work_dir.spark)
    return NamedUpdateLogOutput(
        sums, name, work_dir / name, state_partitions=n_partitions
    )


def source_sums(
    ticks: DataFrame,
    windows: Windows,
    watermark: Watermark,
    work_dir: Folder,
    state_partitions: int | None = None,
) -> UpsertTableOutput:
    """Build an output that upserts the current tick count and sum per source and window."""
    sums = sum_ticks(ticks, windows, ["source_id"], watermark)
    return UpsertTableOutput(
        sums, SOURCE_WINDOW_KEYS, work_dir, state_partitions=state_partitions
    )


def export_named_sums(update_log: NamedUpdateLogOutput, target_dir: Folder) -> None:
    """Print the first rows of the update log and export the full log as JSON to a new folder."""
    updates_df = update_log.read()
    updates_df.orderBy("update_id", "window_start").show(20, truncate=False)
    export_table(
        updates_df.withColumn("query_name", F.lit(update_log.name)), target_dir
    )


def watermark_for_history(history: DataFrame) -> Watermark:
    """Return a watermark whose origin is early enough to cover every tick in ``history``."""
    return watermark_from_earliest(history.agg(to_epoch_micros(F.min("ts"))).first()[0])


def watermark_from_earliest(earliest_us: int | None) -> Watermark:
    return Watermark(origin_s=min((earliest_us or 0) // MICROS_PER_S, 0))


def pooled_state_partitions(spark: SparkSession) -> int:
    """Return the number of state partitions for window sums across all sources.

    There are few windows and rows reach the state store pre-aggregated, so few partitions suffice.
    """
    return math.isqrt(get_shuffle_partitions(spark))
