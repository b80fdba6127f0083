"""Streaming sinks: append-only files, a current-state table, or a named update log.

Each output stores its data and checkpoint in one folder. Restarting on the same folder resumes
from the checkpoint, and reprocessing a micro-batch is idempotent.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from swayline.folders import Folder
from swayline.functions.csv_text import READ_OPTIONS, WRITE_OPTIONS
from swayline.sinks.tables import (
    LOAD_COLUMN,
    LOAD_NUMBER_SQL,
    UpsertTable,
    AppendOnlyTable,
    SnapshotTable,
)
from swayline.streaming.control import CATCH_UP, TriggerPolicy, start


class StreamOutput(ABC):
    """Base class that pairs a streaming DataFrame with its sink and checkpoint."""

    def __init__(
        self,
        stream_df: DataFrame,
        folder: Folder,
        name: str | None = None,
        state_partitions: int | None = None,
    ):
        self.spark = folder.spark
        self.rows = stream_df
        self.checkpoint = folder / "checkpoint"
        self.name = name
        self.state_partitions = state_partitions

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the rows the query has written so far."""

    @abstractmethod
    def _writer(self) -> DataStreamWriter:
        """Return a stream writer configured with the output mode and sink."""

    def start(self, trigger_policy: TriggerPolicy) -> StreamingQuery:
        """Start the query, or resume it from its checkpoint."""
        return start(
            self._writer(),
            self.checkpoint,
            trigger_policy,
            self.name,
            self.state_partitions,
        )

    @contextmanager
    def running(self, trigger_policy: TriggerPolicy) -> Iterator[StreamingQuery]:
        """Start the query on entry and stop it on exit, even if the block raises."""
        query = self.start(trigger_policy)
        try:
            yield query
        finally:
            query.stop()

    def catch_up(self) -> DataFrame:
        """Process all input that arrived since the last run, then stop and return the output."""
        with self.running(CATCH_UP) as query:
            query.awaitTermination()
        return self.read()


class AppendFileOutput(StreamOutput):
    """Writes finalized rows exactly once to Parquet or headerless CSV files."""

    def __init__(
        self,
        stream_df: DataFrame,
        folder: Folder,
        file_format: str = "parquet",
        **options,
    ):
        super().__init__(stream_df, folder, **options)
        self.files = folder / "output"
        self.file_format = file_format

    def read(self) -> DataFrame:
        """Return the committed rows. Spark's commit log excludes files from failed attempts."""
        reader = self.spark.read.options(
            **(READ_OPTIONS if self.file_format == "csv" else {})
        )
        return reader.load(self.files.path, self.file_format, self.rows.schema)

    def _writer(self) -> DataStreamWriter:
        options = WRITE_OPTIONS if self.file_format == "csv" else {}
        writer = self.rows.writeStream.format(self.file_format).outputMode("append")
        return writer.options(path=self.files.path, **options)


class UpdateLogOutput(StreamOutput):
    """Appends every row emitted in update mode to a table, as one load per micro-batch."""

    def __init__(
        self,
        stream_df: DataFrame,
        folder: Folder,
        table: AppendOnlyTable | None = None,
        **options,
    ):
        super().__init__(stream_df, folder, **options)
        self.table = table or AppendOnlyTable(folder / "table", stream_df.schema)

    def read(self) -> DataFrame:
        return self.table.history().drop(LOAD_COLUMN)

    def _writer(self) -> DataStreamWriter:
        return self.rows.writeStream.outputMode("update").foreachBatch(self._land)

    def _land(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append_trigger(batch_df, batch_id)


class CompactingTableOutput(UpdateLogOutput):
    """Writes each micro-batch to a table and compacts it every ``compact_every`` batches.

    Compaction keeps reads from slowing down over the lifetime of the stream.
    """

    def __init__(
        self,
        stream_df: DataFrame,
        folder: Folder,
        table: SnapshotTable,
        compact_every: int = 500,
        **options,
    ):
        super().__init__(stream_df, folder, table, **options)
        self.compact_every = compact_every

    def read(self) -> DataFrame:
        return self.table.current()

    def _land(self, batch_df: DataFrame, batch_id: int) -> None:
        super()._land(batch_df, batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            self.table.compact()


class UpsertTableOutput(CompactingTableOutput):
    """Upserts the changed rows of a streaming aggregation into a table on each micro-batch."""

    def __init__(
        self, stream_df: DataFrame, keys: Sequence[str], folder: Folder, **options
    ):
        super().__init__(
            stream_df,
            folder,
            UpsertTable(folder / "table", stream_df.schema, keys),
            **options,
        )


class NamedUpdateLogOutput(UpdateLogOutput):
    """An update log exposed as a temporary view, both while the query runs and after it stops.

    Unlike Spark's memory sink it is file-backed, so it can grow to any size and survives restarts.
    The ``update_id`` column increases with each micro-batch.
    """

    def __init__(self, stream_df: DataFrame, name: str, folder: Folder, **options):
        if not name.isidentifier():
            raise ValueError(f"{name!r} can't name a table")
        super().__init__(stream_df, folder, name=name, **options)
        self._follows_files = False

    def start(self, trigger_policy: TriggerPolicy) -> StreamingQuery:
        if any(query.name == self.name for query in self.spark.streams.active):
            raise ValueError(f"a query named {self.name} is already active")
        self._publish()
        return super().start(trigger_policy)

    def read(self) -> DataFrame:
        return self.spark.table(f"`{self.name}`")

    def _land(self, batch_df: DataFrame, batch_id: int) -> None:
        super()._land(batch_df, batch_id)
        if not self._follows_files:
            self._publish()

    def _publish(self) -> None:
        """Register the temporary view. Defining it in SQL makes each query re-list the files."""
        self._follows_files = not self.table.is_new()
        if self._follows_files:
            path = self.table.folder.path.replace("`", "``")
            self.spark.sql(
                f"CREATE OR REPLACE TEMPORARY VIEW `{self.name}` AS "
                f"SELECT * EXCEPT ({LOAD_COLUMN}), {LOAD_NUMBER_SQL} AS update_id FROM parquet.`{path}`"
            )
        else:
            empty_df = self.table.history().withColumn(
                "update_id", F.expr(LOAD_NUMBER_SQL)
            )
            empty_df.drop(LOAD_COLUMN).createOrReplaceTempView(f"`{self.name}`")
