"""Bloom filtering before a join, to avoid shuffling most rows that cannot match."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOT_BITS = 21


def apply_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, key_hash: Column
) -> DataFrame:
    """Return the rows whose 64-bit ``key_hash`` occurs in ``build_df``, plus some false positives.

    Uses a blocked Bloom filter stored as a table. At most ``2 ** SLOT_BITS`` pairs of integers are
    broadcast, regardless of the size of ``build_df``. The false positive rate is about 1% for up
    to ten million distinct hashes, and rises beyond that.
    """
    joined, bloom_condition = _probe(probe_df, build_df, key_hash, "inner")
    return joined.filter(bloom_condition).drop("_slot", "_bits")


def split_by_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, key_hash: Column
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches (see :func:`apply_bloom_filter`) and definite non-matches."""
    hashed_dfs = (df.withColumn("_hash", key_hash) for df in (probe_df, build_df))
    joined, bloom_condition = _probe(*hashed_dfs, F.col("_hash"), "left")
    is_candidate = bloom_condition.eqNullSafe(True)
    temp_cols = ("_hash", "_slot", "_bits")
    return joined.filter(is_candidate).drop(*temp_cols), joined.filter(
        ~is_candidate
    ).drop(*temp_cols)


def _probe(
    probe_df: DataFrame, build_df: DataFrame, key_hash: Column, how: str
) -> tuple[DataFrame, Column]:
    """Return ``probe_df`` joined to its Bloom filter slots, and the membership predicate."""
    slot = F.shiftrightunsigned(key_hash, 64 - SLOT_BITS)
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bit_masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), pos)
        for pos in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bit_masks)

    bloom_table = build_df.groupBy(slot.alias("_slot")).agg(
        F.bit_or(mask).alias("_bits")
    )
    joined = probe_df.withColumn("_slot", slot).join(
        F.broadcast(bloom_table), "_slot", how
    )
    return joined, F.col("_bits").bitwiseAND(mask) == mask
