"""Aggregations over epoch-aligned event-time windows, for batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType

from swayline.functions.clock import from_instant, seconds, to_instant


@dataclass(frozen=True)
class Windows:
    """End-exclusive windows of ``length_s`` seconds that slide every ``slide_s`` seconds."""

    length_s: int
    slide_s: int

    def __post_init__(self):
        if not 0 < self.slide_s <= self.length_s:
            raise ValueError("the slide must be positive and no longer than the window")

    def of(self, time_col: Column | str) -> Column:
        """Return the windows containing ``time_col``. Spark drops rows with a null timestamp."""
        return F.window(time_col, f"{self.length_s} seconds", f"{self.slide_s} seconds")


@dataclass(frozen=True)
class Watermark:
    """Watermark that closes a window once the max event time is ``delay_s`` seconds past its end.

    Spark initializes every watermark to the Unix epoch, so all earlier events count as late. For
    streams with pre-epoch events, set ``origin_s`` to an epoch second before the earliest one.
    """

    delay_s: int = 5
    origin_s: int = 0


TUMBLING = Windows(30, 30)
SLIDING = Windows(30, 15)


def aggregate_windows(
    df: DataFrame,
    time_col: str,
    windows: Windows,
    agg_exprs: Sequence[Column],
    keys: Sequence[str] = (),
    watermark: Watermark | None = None,
) -> DataFrame:
    """Group by keys and window, returning the keys, window_start, window_end and the aggregates.

    ``time_col`` names a ``timestamp_ntz`` column. Without a watermark, a streaming query keeps
    every window open.
    """
    start, end = F.col("window.start"), F.col("window.end")
    if watermark is not None:
        # Shift event time by a multiple of the slide interval to preserve window alignment.
        offset_s = -(min(watermark.origin_s, 0) // windows.slide_s) * windows.slide_s
        df = df.withColumn(time_col, to_instant(_shift_time(F.col(time_col), offset_s)))
        df = df.withWatermark(time_col, f"{watermark.delay_s} seconds")
        start, end = (
            _shift_time(from_instant(bound), -offset_s) for bound in (start, end)
        )
    agg_df = df.groupBy(*keys, windows.of(time_col)).agg(*agg_exprs)
    bounds = [start.alias("window_start"), end.alias("window_end")]
    return agg_df.select(
        *keys, *bounds, *map(_quoted_col, agg_df.columns[len(keys) + 1 :])
    )


def sum_ticks(
    ticks: DataFrame,
    windows: Windows = TUMBLING,
    keys: Sequence[str] = (),
    watermark: Watermark | None = None,
    extra: Sequence[Column] = (),
) -> DataFrame:
    """Count each window's ticks as ``n_ticks`` and sum their values as ``sum_value``."""
    agg_exprs = [
        F.count("*").alias("n_ticks"),
        F.sum("tick_value").alias("sum_value"),
        *extra,
    ]
    return aggregate_windows(ticks, "ts", windows, agg_exprs, keys, watermark)


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the integer, decimal and floating-point columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def sum_numeric_columns(
    df: DataFrame,
    time_col: str,
    windows: Windows = TUMBLING,
    keys: Sequence[str] = (),
    watermark: Watermark | None = None,
) -> DataFrame:
    """Sum each numeric column ``c`` as ``sum_c``, casting integers to decimal to avoid overflow."""
    agg_exprs = []
    for name in numeric_columns(df.drop(*keys)):
        value = _quoted_col(name)
        if isinstance(df.schema[name].dataType, IntegralType):
            value = value.cast("decimal(38,0)")
        agg_exprs.append(F.sum(value).alias(f"sum_{name}"))
    if not agg_exprs:
        raise ValueError("there is no numeric column to sum")
    return aggregate_windows(df, time_col, windows, agg_exprs, keys, watermark)


def count_sources(
    ticks: DataFrame, windows: Windows = SLIDING, watermark: Watermark | None = None
) -> DataFrame:
    """Compute each window's tick count and approximate distinct source count.

    A theta sketch of 2**14 entries is exact up to that many sources and has a standard error of
    0.8% above it. Its estimate depends only on the set of sources, not on order or duplicates.
    """
    source_count = F.theta_sketch_estimate(F.theta_sketch_agg("source_id", 14))
    agg_exprs = [F.count("*").alias("n_ticks"), source_count.alias("n_sources")]
    return aggregate_windows(ticks, "ts", windows, agg_exprs, watermark=watermark)


def _shift_time(time_col: Column, offset_s: int) -> Column:
    return time_col + seconds(offset_s) if offset_s else time_col


def _quoted_col(name: str) -> Column:
    """Return a quoted column reference, so the name may contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
