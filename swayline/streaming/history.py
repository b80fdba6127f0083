"""Prune a stream's output history to the rows that a micro-batch can affect."""

from __future__ import annotations

from functools import reduce
from operator import or_

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swayline.functions.clock import MICROS_PER_S, floor_div, to_epoch_micros
from swayline.operators.bloom import apply_bloom_filter

# Spark can skip row groups using statistics on integer columns, but not on timestamp_ntz columns.
MINUTE_COLUMN = "epoch_minute"

# A micro-batch with more distinct minutes than this falls back to a full scan of the output.
_MAX_MINUTES = 500_000
_MAX_MINUTE_RANGES = 24


def with_epoch_minute(df: DataFrame, time_col: str) -> DataFrame:
    return df.withColumn(
        MINUTE_COLUMN, floor_div(to_epoch_micros(F.col(time_col)), 60 * MICROS_PER_S)
    )


def same_minutes(history: DataFrame, fresh: DataFrame, owner: str) -> DataFrame:
    """Return the ``history`` rows whose ``owner`` and minute also appear in ``fresh``.

    Predicate pushdown skips unaffected time ranges using Parquet statistics, and a Bloom filter
    drops other owners, so shuffle size scales with the micro-batch rather than the history. The
    result may include a few false positives.
    """
    keys_df = fresh.select(owner, MINUTE_COLUMN)
    return apply_bloom_filter(
        history.filter(_minute_range_filter(keys_df)),
        keys_df,
        F.xxhash64(owner, MINUTE_COLUMN),
    )


def _minute_range_filter(df: DataFrame) -> Column:
    """Build a range predicate that covers every minute in ``df`` and excludes the largest gaps."""
    distinct_minutes = (
        df.select(MINUTE_COLUMN).distinct().limit(_MAX_MINUTES + 1).toArrow()
    )
    if not 0 < len(distinct_minutes) <= _MAX_MINUTES:
        return F.lit(len(distinct_minutes) > 0)
    minutes = np.sort(distinct_minutes[MINUTE_COLUMN].to_numpy())
    split_indices = np.sort(np.argsort(-np.diff(minutes))[: _MAX_MINUTE_RANGES - 1] + 1)
    predicates = (
        F.col(MINUTE_COLUMN).between(int(chunk[0]), int(chunk[-1]))
        for chunk in np.split(minutes, split_indices)
    )
    return reduce(or_, predicates)
