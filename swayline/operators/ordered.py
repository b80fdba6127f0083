"""Skew-safe ordered computations per key, such as running aggregates and row numbers.

A plain window function sorts all rows of a key in one task, so it is used only for small keys.
Skewed keys are split into blocks by position. Each block is processed independently, and one
aggregate value is carried from block to block. The block aggregates are processed recursively in
the same way, so no group exceeds 2**24 rows, regardless of the size of a key.

A position is an integer that is unique within its key. Keys and positions must not be null.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from swayline.folders import materialize
from swayline.operators.skew import split_crowded

# A block spans 2**16 positions and a group spans 2**24 blocks, which leaves 2**24 groups.
BLOCK_BITS = (16, 24)

BlockSelector = Callable[[DataFrame], DataFrame]


class AssociativeAggregate(NamedTuple):
    """An associative aggregate and a function that merges two nullable partial results."""

    aggregate: Callable[[str], Column]
    combine: Callable[[Column, Column], Column]


SUM = AssociativeAggregate(F.sum, lambda a, b: F.coalesce(a + b, a, b))
MAX = AssociativeAggregate(F.max, F.greatest)
MIN = AssociativeAggregate(F.min, F.least)


def with_preceding_aggregate(
    rows: DataFrame,
    keys: Sequence[str],
    position: str,
    value: str,
    agg: AssociativeAggregate,
    into: str,
) -> DataFrame:
    """Add the aggregate of ``value`` over the key's preceding rows; null for the first row."""
    running_agg = _RunningAggregate(keys, position, value, agg, into)
    non_skewed, skewed = split_crowded(rows, keys)
    aggregated = running_agg.in_blocks(non_skewed, ())
    return (
        aggregated
        if skewed is None
        else aggregated.unionByName(running_agg.in_blocks(skewed))
    )


def with_row_number(
    rows: DataFrame, keys: Sequence[str], position: str, into: str
) -> DataFrame:
    """Add a 1-based bigint row number per key, ordered by ``position``."""
    non_skewed, skewed = split_crowded(rows, keys)
    numbered = non_skewed.withColumn(into, _row_number(keys, position))
    if skewed is None:
        return numbered
    return numbered.unionByName(_number_rows_by_block(skewed, keys, position, into))


def leading_rows(
    rows: DataFrame,
    keys: Sequence[str],
    position: str,
    into: str,
    count: int | DataFrame,
    sizes: DataFrame | None = None,
    gapless: DataFrame | None = None,
) -> DataFrame:
    """Return the first ``count`` rows of each key, numbered from 1.

    ``count`` is one limit for all keys, or a DataFrame of the keys to keep with a ``count`` column.
    Blocks of a skewed key that lie beyond its limit are pruned before sorting.
    ``sizes`` optionally supplies each key's n_rows, which avoids a count. ``gapless`` optionally
    supplies the output of :func:`summarise_contiguous_blocks` for ``rows``, which avoids counting
    and sorting the blocks of skewed keys.
    """

    def with_limit(df: DataFrame) -> DataFrame:
        # Expects few rows per key, so the join needs no skew handling.
        if isinstance(count, DataFrame):
            return df.join(count.select(*keys, "count"), list(keys))
        return df.withColumn("count", F.lit(count))

    def prune_blocks(blocks: DataFrame) -> DataFrame:
        return with_limit(blocks).filter(F.coalesce(into, F.lit(0)) < F.col("count"))

    non_skewed, skewed = split_crowded(rows, keys, sizes=sizes)
    numbered = with_limit(non_skewed).withColumn(into, _row_number(keys, position))
    if skewed is not None and gapless is not None:
        # These blocks also cover the non-skewed keys, so a single scan is enough.
        numbered = _number_rows_by_block(
            rows, keys, position, into, prune_blocks, gapless
        )
    elif skewed is not None:
        numbered = numbered.unionByName(
            _number_rows_by_block(skewed, keys, position, into, prune_blocks)
        )
    return numbered.filter(F.col(into) <= F.col("count")).drop("count")


def summarise_contiguous_blocks(
    rows: DataFrame, keys: Sequence[str], position: str
) -> DataFrame:
    """Materialize the row count and first position of each key's blocks.

    A key's positions must be contiguous within a block. Monotonically increasing IDs satisfy this
    if they were assigned after sorting by the keys.
    """
    blocks = rows.groupBy(*keys, F.shiftright(position, BLOCK_BITS[0]).alias("_block"))
    return materialize(
        blocks.agg(F.count("*").alias("n_rows"), F.min(position).alias("_first"))
    )


def summarise_distinct_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    summarise_steps: Callable[[Column], Column],
) -> DataFrame:
    """Summarise each key's distinct non-null values in blocks of at most 2**16, in one pass.

    A step is a struct of two adjacent sorted values, ``low`` and ``high``. Each block has
    ``n_values``, ``entry`` (the step from the previous block, whose low is null in the first
    block), and ``inner`` (``summarise_steps`` applied to the array of steps within the block).
    """
    non_null = rows.filter(F.col(value).isNotNull())
    value_sets = non_null.groupBy(
        F.shiftright(value, BLOCK_BITS[0]).alias("block"), *keys
    ).agg(F.sort_array(F.collect_set(value)).alias("values"))
    n_values = F.size("values")
    lows, highs = (F.slice("values", start, n_values - 1) for start in (1, 2))
    steps = F.arrays_zip(lows.alias("low"), highs.alias("high"))
    blocks = value_sets.select(
        *keys,
        "block",
        n_values.alias("n_values"),
        F.array_min("values").alias("high"),
        F.array_max("values").alias("last"),
        summarise_steps(steps).alias("inner"),
    )
    with_prev_max = with_preceding_aggregate(
        materialize(blocks), keys, "block", "last", MAX, "low"
    )
    return with_prev_max.select(
        *keys, "n_values", F.struct("low", "high").alias("entry"), "inner"
    )


@dataclass(frozen=True)
class _RunningAggregate:
    """Running aggregate of ``value`` over a key's preceding rows, written to column ``into``."""

    keys: Sequence[str]
    position: str
    value: str
    fold: AssociativeAggregate
    into: str

    def in_blocks(
        self,
        rows: DataFrame,
        bits: Sequence[int] = BLOCK_BITS,
        choose: BlockSelector | None = None,
    ) -> DataFrame:
        """Compute the running aggregate, with one level of blocks per entry in ``bits``.

        ``choose`` optionally filters the blocks, whose ``into`` aggregates all preceding blocks.
        """
        if not bits:
            return rows.withColumn(self.into, self._within(*self.keys))
        block = f"_block{len(bits)}"
        # Coalescing stops Spark from inferring null filters, so all levels share one scan for totals.
        position = F.coalesce(F.col(self.position).cast("bigint"), F.lit(0))
        block_rows = rows.withColumn(block, F.shiftright(position, bits[0]))
        total = self.fold.aggregate(self.value).alias(self.value)
        block_totals = block_rows.groupBy(*self.keys, block).agg(total)

        prefix_aggs = (
            replace(self, position=block)
            .in_blocks(block_totals, bits[1:])
            .drop(self.value)
        )
        if choose is not None:
            prefix_aggs = materialize(choose(prefix_aggs))
            block_rows = block_rows.filter(
                self._up_to_last(prefix_aggs, block, bits[0])
            )
        joined = block_rows.join(prefix_aggs, [block, *self.keys])
        running_value = self.fold.combine(
            F.col(self.into), self._within(block, *self.keys)
        )
        return joined.withColumn(self.into, running_value).drop(block)

    def _up_to_last(self, selected_blocks: DataFrame, block: str, bits: int) -> Column:
        """Return a predicate that excludes positions after the last selected block.

        Unlike a join with the selected blocks, it can be pushed down so the scan skips later data.
        """
        last_block = selected_blocks.orderBy(F.desc(block)).first()
        if last_block is None:
            return F.lit(False)
        position = F.col(self.position)
        return position.isNull() | (position <= ((last_block[block] + 1) << bits) - 1)

    def _within(self, *group: str) -> Column:
        window_spec = Window.partitionBy(*group).orderBy(self.position)
        preceding_frame = window_spec.rowsBetween(Window.unboundedPreceding, -1)
        return self.fold.aggregate(self.value).over(preceding_frame)


def _row_number(keys: Sequence[str], position: str) -> Column:
    return (
        F.row_number().over(Window.partitionBy(*keys).orderBy(position)).cast("bigint")
    )


def _number_rows_by_block(
    rows: DataFrame,
    keys: Sequence[str],
    position: str,
    into: str,
    choose: BlockSelector | None = None,
    gapless: DataFrame | None = None,
) -> DataFrame:
    """Number rows block by block. With ``gapless``, use position offsets to avoid sorting rows."""
    row_number = F.coalesce(into, F.lit(0)) + 1
    if gapless is None:
        with_ones = rows.withColumn("_one", F.lit(1))
        counted = _RunningAggregate(keys, position, "_one", SUM, into).in_blocks(
            with_ones, choose=choose
        )
        return counted.withColumn(into, row_number).drop("_one")

    block_offsets = with_preceding_aggregate(
        gapless, keys, "_block", "n_rows", SUM, into
    ).drop("n_rows")
    block_rows = rows.withColumn("_block", F.shiftright(position, BLOCK_BITS[0]))
    joined = block_rows.join(
        materialize(choose(block_offsets) if choose else block_offsets),
        ["_block", *keys],
    )
    offset_in_block = F.col(position) - F.col("_first")
    return joined.withColumn(into, row_number + offset_in_block).drop(
        "_block", "_first"
    )
