"""Helpers for handling data skew and balancing work across tasks."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swayline.operators.lookup import LookupTable
from swayline.session import get_core_count

# Maximum number of rows from one group to process in a single task.
GROUP_LIMIT = 100_000

_SMALL_KEY_SET_LIMIT = 1000
_NUM_QUANTILES = 1024


def split_crowded(
    rows: DataFrame,
    keys: Sequence[str],
    also: Column | None = None,
    sizes: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows into groups of at most ``GROUP_LIMIT`` rows and skewed groups (None if absent).

    Callers can then process each small group in a single task, which is fastest, and distribute
    the skewed groups across the cluster. ``also`` is an aggregate condition that marks additional
    groups as skewed. If each key's ``n_rows`` is already known, pass it in ``sizes`` to skip the
    count. Keys must be non-null; with no keys, all rows form one group.
    """
    if not keys:
        return (
            (rows, None)
            if rows.count() <= GROUP_LIMIT
            else (rows.filter(F.lit(False)), rows)
        )
    if sizes is None:
        exceeds_limit = F.count("*") > GROUP_LIMIT
        is_skewed = (exceeds_limit if also is None else exceeds_limit | also).alias(
            "_crowded"
        )
        skewed_keys = (
            rows.groupBy(*keys).agg(is_skewed).filter("_crowded").select(*keys)
        )
    else:
        skewed_keys = sizes.filter(F.col("n_rows") > GROUP_LIMIT).select(*keys)
    if not (collected_keys := skewed_keys.take(_SMALL_KEY_SET_LIMIT + 1)):
        return rows, None
    if len(collected_keys) <= _SMALL_KEY_SET_LIMIT:
        arrow_table = pa.Table.from_pylist([key.asDict() for key in collected_keys])
        skewed_keys = rows.sparkSession.createDataFrame(
            arrow_table, skewed_keys.schema
        ).coalesce(1)
    lookup = LookupTable(skewed_keys, keys)
    return lookup.join(rows, "left_anti"), lookup.join(rows, "left_semi")


def count_scan_tasks(rows: DataFrame) -> int:
    """Return the number of scan tasks for a DataFrame read directly from files."""
    return rows.rdd.getNumPartitions()


def spread(rows: DataFrame, id_col: str) -> DataFrame:
    """Repartition so expensive processing uses every core. Large scans are left unchanged."""
    num_cores = get_core_count(rows.sparkSession)
    return (
        rows
        if count_scan_tasks(rows) >= num_cores
        else rows.repartition(num_cores, id_col)
    )


class Distribution:
    """Single-pass row count (``total``), minimum (``least``) and quantiles of an integer column."""

    def __init__(self, rows: DataFrame, value: Column):
        self.spark, self.value = rows.sparkSession, value
        fractions = F.expr(
            f"array({', '.join(f'{n / _NUM_QUANTILES}D' for n in range(_NUM_QUANTILES))})"
        )
        agg_exprs = (
            F.count("*"),
            F.min("value"),
            F.percentile_approx("value", fractions, _NUM_QUANTILES),
        )
        values = rows.select(value.alias("value"))
        self.total, self.least, self._quantiles = values.agg(*agg_exprs).first()

    def parts(self, count: int) -> Column:
        """Assign each row to one of up to ``count`` quantile buckets, with nulls in the first."""
        indices = range(1, count if self._quantiles else 0)
        bounds = {self._quantiles[i * _NUM_QUANTILES // count] for i in indices}
        return _bucket_index(self.value, sorted(bounds), 0)


def _bucket_index(value: Column, bounds: Sequence[int], first: int) -> Column:
    """Build a binary search expression for ``first`` plus the number of bounds below the value."""
    if not bounds:
        return F.lit(first)
    mid = len(bounds) // 2
    upper = _bucket_index(value, bounds[mid + 1 :], first + mid + 1)
    return F.when(value > bounds[mid], upper).otherwise(
        _bucket_index(value, bounds[:mid], first)
    )
