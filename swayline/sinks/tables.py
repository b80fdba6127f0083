"""Parquet tables updated through atomic loads, so that writes can be safely retried.

A load is a partition folder, ``load=<number>-<label>``. It is staged and then committed by a
rename, and a trigger whose load is already committed adds nothing. No data is overwritten, so the
table stays readable after any failure, and readers are unaffected by the table's single writer.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from swayline.folders import Folder
from swayline.operators.bloom import split_by_bloom_filter
from swayline.session import small_file_settings

LOAD_COLUMN = "load"
LOAD_NUMBER_SQL = "CAST(substring_index(load, '-', 1) AS BIGINT)"
_SNAPSHOT_LABEL = "snapshot"


class AppendOnlyTable:
    """A table in which every load appends rows."""

    def __init__(
        self, folder: Folder, schema: StructType, partition_by: Sequence[str] = ()
    ):
        self.folder = folder
        self.schema = schema
        self.partition_by = list(partition_by)

    def append(self, df: DataFrame) -> None:
        self._commit(df, "rows")

    def append_trigger(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch as an idempotent ``foreachBatch`` sink."""
        if f"trigger-{batch_id}" in self._numbers:
            # A replayed micro-batch must still be evaluated, or Spark won't commit its state.
            batch_df.write.save(format="noop", mode="append")
        else:
            self._commit(batch_df, f"trigger-{batch_id}")

    def is_new(self) -> bool:
        """Return whether the table's writer has yet to commit its first load."""
        return not self._numbers

    def trigger(self, batch_id: int) -> DataFrame:
        """Return the rows appended by one micro-batch. Intended for the table's writer."""
        label = f"trigger-{batch_id}"
        return self._read([_load_name(self._numbers[label], label)])

    def history(self) -> DataFrame:
        """Return the rows of all loads, with a ``load`` column that sorts in commit order."""
        return self._read_paths([self.folder.path] if self.folder.exists() else [])

    @cached_property
    def _numbers(self) -> dict[str, int]:
        """The latest load number per label, cached so the writer lists the folder only once."""
        return {
            label: load_no
            for load_no, label in map(_parse_load_name, self.folder.names())
        }

    def _commit(self, df: DataFrame, label: str) -> None:
        load_no = max(self._numbers.values(), default=-1) + 1
        with self.folder.staging() as staging_dir:
            df.select(*self.schema.names).write.parquet(
                staging_dir.path, partitionBy=self.partition_by
            )
            staging_dir.move_to(self.folder / _load_name(load_no, label))
        self._numbers[label] = load_no

    def _read(self, loads: Sequence[str]) -> DataFrame:
        return self._read_paths([(self.folder / load).path for load in loads])

    def _read_paths(self, paths: Sequence[str]) -> DataFrame:
        schema = StructType(
            [*self.schema.fields, StructField(LOAD_COLUMN, StringType())]
        )
        reader = self.folder.spark.read.schema(schema)
        if not paths:
            return reader.parquet()
        with small_file_settings(self.folder.spark):
            return reader.option("basePath", self.folder.path).parquet(*paths)


class SnapshotTable(AppendOnlyTable, ABC):
    """A table whose current state is derived from its latest snapshot and subsequent loads."""

    @abstractmethod
    def current(self) -> DataFrame:
        """Return the table's current contents."""

    def replace(self, df: DataFrame) -> None:
        """Replace the table's contents by committing ``df`` as a new snapshot."""
        self._commit(df, _SNAPSHOT_LABEL)

    def compact(self) -> None:
        self.replace(self.current())

    def superseded(self) -> list[Folder]:
        """Return the loads before the latest snapshot, which a retention policy may remove."""
        loads = self.folder.names()
        return [self.folder / load for load in loads[: _last_snapshot_index(loads)]]

    def _live_loads(self) -> list[str]:
        loads = self.folder.names()
        return loads[_last_snapshot_index(loads) :]


class AggregateTable(SnapshotTable):
    """A table of partial aggregates, which ``merge_fn`` combines per key across loads."""

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        merge_fn: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(folder, schema)
        self.fold = merge_fn

    def current(self) -> DataFrame:
        loads = self._live_loads()
        df = self._read(loads)
        return (self.fold(df) if len(loads) > 1 else df).select(*self.schema.names)


class UpsertTable(SnapshotTable):
    """A merge-on-read table with one current row per key; later loads supersede earlier ones.

    An upsert writes only the incoming rows, regardless of table size. :meth:`compact` merges them
    into a snapshot, a plain Parquet folder with one row per key.
    """

    def __init__(self, folder: Folder, schema: StructType, keys: Sequence[str]):
        super().__init__(folder, schema)
        self.keys = list(keys)

    def upsert(self, df: DataFrame) -> None:
        """Insert new keys and replace existing ones. ``df`` must have at most one row per key."""
        self.append(df)

    def merge(self, df: DataFrame, version: Sequence[str]) -> None:
        """Upsert the highest version of each key, unless the stored version is at least as high.

        Merges are therefore idempotent and order-independent. Versions are compared column by
        column, with nulls lowest. Columns missing from ``df`` keep their stored values. Keys must
        not be null. ``df`` is evaluated twice, so materialize it first if it is expensive to
        compute or may change between reads.
        """
        value_cols = [name for name in df.columns if name not in (*self.keys, *version)]
        missing_cols = [name for name in self.schema.names if name not in df.columns]
        latest_record = F.max(F.struct(*version, *value_cols)).alias("best")
        incoming_df = (
            df.groupBy(*self.keys).agg(latest_record).select(*self.keys, "best.*")
        )
        if self.is_new():
            self.replace(incoming_df.to(self.schema))
            return

        # Prefilter with a Bloom filter to avoid a full-table shuffle, even with many incoming keys.
        existing_df, _ = split_by_bloom_filter(self.current(), df, self._key_hash())
        existing_df = existing_df.select(
            *self.keys, *missing_cols, F.struct(*version).alias("old_version")
        )
        is_newer = F.col("old_version").isNull() | (
            F.struct(*version) > F.col("old_version")
        )
        self.upsert(incoming_df.join(existing_df, self.keys, "left").filter(is_newer))

    def current(self) -> DataFrame:
        """Return the latest row per key. Filters the snapshot and aggregates only later changes."""
        loads = self._live_loads()
        if len(loads) < 2 or _parse_load_name(loads[0])[1] != _SNAPSHOT_LABEL:
            return self._newest(loads)
        snapshot = self._newest(loads[:1])
        changes = self._read(loads[1:])
        candidates, unchanged_df = split_by_bloom_filter(
            snapshot, changes, self._key_hash()
        )
        join_conditions = (
            F.col(f"old.{key}").eqNullSafe(F.col(f"new.{key}")) for key in self.keys
        )
        unmatched_df = candidates.alias("old").join(
            changes.alias("new"), reduce(and_, join_conditions), "left_anti"
        )
        return unchanged_df.unionByName(unmatched_df).unionByName(
            self._newest(loads[1:])
        )

    def _key_hash(self) -> Column:
        """Hash the key columns. Stored rows are shuffled only if a change may share their hash."""
        return F.xxhash64(
            *(F.col(key).cast(self.schema[key].dataType) for key in self.keys)
        )

    def _newest(self, loads: Sequence[str]) -> DataFrame:
        df = self._read(loads)
        if len(loads) > 1:
            load_no = F.expr(LOAD_NUMBER_SQL)
            value_cols = [name for name in self.schema.names if name not in self.keys]
            latest_values = (F.max_by(name, load_no).alias(name) for name in value_cols)
            df = df.groupBy(*self.keys).agg(*latest_values)
        return df.select(*self.schema.names)


def _load_name(load_no: int, label: str) -> str:
    return f"{LOAD_COLUMN}={load_no:010d}-{label}"


def _parse_load_name(load: str) -> tuple[int, str]:
    load_no, label = load.removeprefix(f"{LOAD_COLUMN}=").split("-", 1)
    return int(load_no), label


def _last_snapshot_index(loads: Sequence[str]) -> int:
    indices = (
        i
        for i, load in enumerate(loads)
        if _parse_load_name(load)[1] == _SNAPSHOT_LABEL
    )
    return max(indices, default=0)
