"""Skew-aware joins against a lookup table with one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swayline.folders import materialize, create_scratch_folder

BROADCAST_BYTES = 16 * 1024 * 1024
# A hot key has more than 1 / MAX_FREQUENT_KEYS of the rows, which bounds the number of hot keys.
MAX_FREQUENT_KEYS = 100_000

# Disable compression and dictionary encoding so that on-disk size approximates in-memory size.
_UNCOMPRESSED_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
}


class LookupTable:
    """A table with one row per key, materialized and sized once for joins with large DataFrames.

    Does not rely on Spark's skew join optimisation, which is skipped whenever a downstream window
    or aggregation would reuse the join's partitioning.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        table_dir = create_scratch_folder(table.sparkSession, "lookup") / "rows"
        table.write.options(**_UNCOMPRESSED_PARQUET_OPTIONS).parquet(table_dir.path)
        self.table = table.sparkSession.read.schema(table.schema).parquet(
            table_dir.path
        )
        self.keys = list(keys)
        self.is_small = table_dir.size() <= BROADCAST_BYTES

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Perform an inner, left, semi or anti join without shuffling a hot key into one task.

        A small table is broadcast. For a large table, only the hot keys' rows are broadcast and
        the remaining keys use a shuffle join. Left and anti joins require non-null keys in ``df``.
        """
        keys = self.keys
        if self.is_small:
            return df.join(F.broadcast(self.table), keys, how)

        is_hot = F.count("*") > df.count() / MAX_FREQUENT_KEYS
        key_flags = df.groupBy(*keys).agg(is_hot.alias("_frequent"))
        hot_keys = F.broadcast(materialize(key_flags.filter("_frequent").select(*keys)))
        hot_lookup = F.broadcast(self.table.join(hot_keys, keys, "left_semi"))
        broadcast_joined = df.join(hot_keys, keys, "left_semi").join(
            hot_lookup, keys, how
        )
        shuffle_joined = df.join(hot_keys, keys, "left_anti").join(
            self.table, keys, how
        )
        return broadcast_joined.unionByName(shuffle_joined)

    def join_in_one_pass(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join in one scan, for input that is expensive to read and not grouped by the keys next.

        In that case Spark's skew join optimisation applies, so hot keys need not be detected.
        """
        return df.join(
            F.broadcast(self.table) if self.is_small else self.table, self.keys, how
        )
