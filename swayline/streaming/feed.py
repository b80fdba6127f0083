"""Replay stored rows through a streaming query in a specified order.

A single Spark job partitions the rows into numbered deliveries, each a directory with any number
of files. A delivery is moved into the source directory with one rename, and the next is released
only after the queries have processed it, so each delivery maps to exactly one micro-batch.

Deliveries are staged in ``<work>/feed``. If they already exist, the job resumes from where the
previous run was interrupted.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from swayline.folders import Folder
from swayline.functions.names import to_safe_folder_name
from swayline.operators.skew import Distribution, count_scan_tasks
from swayline.session import get_core_count, small_file_settings
from swayline.sinks.named_files import write_chunks
from swayline.sources.tables import stream_parquet
from swayline.streaming.control import TriggerPolicy, drain, get_committed_offset
from swayline.streaming.outputs import StreamOutput

# No-data micro-batches would advance the watermark between deliveries.
PER_DELIVERY = TriggerPolicy(0, idle_triggers=False)
ROWS_PER_CORE = 5_000_000
MAX_UNGROUPED_TASKS = 256

_DELIVERY_COLUMN = "delivery"
_FLUSH = "flush"
_POLL_INTERVAL_S = 0.02
# A micro-batch may contain only one file; small row groups let several tasks read it in parallel.
STAGING_PARQUET_OPTIONS = {
    "parquet.block.row.count.limit": 250_000,
    "parquet.block.size": 4 << 20,
}


class Feed:
    """A queue of deliveries staged in ``<folder>/staged`` and released to ``<folder>/inbox``."""

    def __init__(self, folder: Folder):
        self.staged = folder / "staged"
        self.inbox = (folder / "inbox").create()

    def pending(self) -> list[str]:
        """Return the unreleased deliveries, sorted by delivery number."""
        return sorted(self.staged.names(), key=delivery_number)

    def halves(self) -> tuple[list[str], list[str]]:
        """Split the pending deliveries into a first and a second half."""
        pending = self.pending()
        midpoint = math.ceil(len(pending) / 2)
        return pending[:midpoint], pending[midpoint:]

    def release(self, delivery: str) -> None:
        """Atomically make all files in a delivery visible to the streams."""
        (self.staged / delivery).move_to(self.inbox / delivery)

    def one_by_one(self) -> Iterator[int]:
        """Release each pending delivery and yield its number.

        On resume, the last released delivery is yielded first, as it may have been interrupted.
        """
        if released := self.inbox.names():
            yield max(map(delivery_number, released))
        for delivery in self.pending():
            self.release(delivery)
            yield delivery_number(delivery)

    def play(
        self,
        *queries: StreamingQuery,
        deliveries: Sequence[str] | None = None,
        time_limit_s: float = math.inf,
    ) -> None:
        """Release the given deliveries (all pending ones by default), one per micro-batch."""
        deadline = time.monotonic() + time_limit_s
        num_released = len(self.inbox.names())
        for query in queries:
            if get_committed_offset(query) < num_released - 1:
                drain(query, time_limit_s)
        deliveries = self.pending() if deliveries is None else deliveries
        for offset, delivery in enumerate(deliveries, start=num_released):
            self.release(delivery)
            for query in queries:
                _await_offset(query, offset, deadline)

    def run(self, output: StreamOutput) -> DataFrame:
        """Start an output on this feed, replay all deliveries, stop it and return its result."""
        with output.running(PER_DELIVERY) as query:
            self.play(query)
        return output.read()


class TableFeed(Feed):
    """A feed of table rows, staged as Parquet."""

    def __init__(self, folder: Folder, schema: StructType):
        super().__init__(folder)
        self.schema = schema

    def stream(self) -> DataFrame:
        """Stream the released rows with no micro-batch size limit, as :meth:`play` requires."""
        spark, path = self.inbox.spark, self.inbox.path
        return stream_parquet(
            spark, path, self.schema, at_once=True, recursiveFileLookup=True
        )

    def flush(self, *queries: StreamingQuery) -> None:
        """Run a final empty micro-batch to close the windows that the watermark has passed."""
        if self.staged.exists() and _FLUSH not in self.inbox.names():
            with (self.inbox / _FLUSH).publishing() as temp_dir:
                self.inbox.spark.read.schema(self.schema).parquet().write.parquet(
                    temp_dir.path
                )
        self.play(*queries)


@contextmanager
def feed_by(rows: DataFrame, delivery: Column, work: Folder) -> Iterator[TableFeed]:
    """Stage rows as Parquet, partitioned by the integer ``delivery`` expression."""

    def stage(target: Folder) -> None:
        _delivery_writer(rows, delivery, "*").options(
            **STAGING_PARQUET_OPTIONS
        ).parquet(target.path)

    with _ensure_staged(work, stage) as folder:
        yield TableFeed(folder, rows.schema)


@contextmanager
def feed_files(
    files: DataFrame, delivery: Column, work: Folder, packed: bool = False
) -> Iterator[Feed]:
    """Stage the ``body`` of each archived file as ``<folder>.<file_id>.csv``.

    A stream lists, logs and opens every file, and for small files this overhead exceeds the parsing
    time. If ``packed``, each task concatenates its part of a delivery into one file, preserving
    every line.
    """
    # Prepend a blank line to a byte order mark so it is read as data at any position in the file.
    body = F.coalesce("body", F.lit(""))
    text = F.when(body.startswith("\ufeff"), F.concat(F.lit("\n"), body)).otherwise(
        body
    )

    def stage_packed_files(target: Folder) -> None:
        _delivery_writer(files, delivery, text).text(target.path)

    def stage_files(target: Folder) -> None:
        template = f"{_DELIVERY_COLUMN}=%d/%s.%d.csv"
        path = F.format_string(
            template, delivery, to_safe_folder_name(F.col("folder")), "file_id"
        )
        chunks_df = files.select(path, F.lit(0), text.cast("binary")).toDF(
            "path", "line_no", "text"
        )
        write_chunks(chunks_df, target.create().uri).write.save(
            format="noop", mode="append"
        )

    with _ensure_staged(work, stage_packed_files if packed else stage_files) as folder:
        with small_file_settings(work.spark):
            yield Feed(folder)


def parse_file_id(file_name: Column) -> Column:
    """Extract the file_id from a file name generated by :func:`feed_files`."""
    return F.split_part(file_name, F.lit("."), F.lit(-2)).cast("bigint")


def delivery_number(delivery: str) -> int:
    return int(delivery.removeprefix(f"{_DELIVERY_COLUMN}="))


def assign_ordered_deliveries(
    distribution: Distribution,
    min_deliveries: int = 2,
    rows_per_core: int = ROWS_PER_CORE,
) -> Column:
    """Range-partition rows into deliveries of roughly equal size, numbered in ascending order.

    The number of deliveries scales with the table, which bounds the micro-batch size.
    """
    return distribution.parts(
        max(
            min_deliveries,
            math.ceil(
                distribution.total
                / (rows_per_core * get_core_count(distribution.spark))
            ),
        )
    )


@contextmanager
def _ensure_staged(work: Folder, stage: Callable[[Folder], None]) -> Iterator[Folder]:
    """Yield the feed directory, staging the data first if the directory does not exist.

    The run that staged the data deletes it on success, leaving the empty directory in place.
    """
    folder = work / "feed"
    if folder.exists():
        yield folder
    else:
        with folder.emptied_on_success(lambda temp_dir: stage(temp_dir / "staged")):
            yield folder


def _delivery_writer(
    rows: DataFrame, delivery: Column, *columns: Column | str
) -> DataFrameWriter:
    """Return a writer partitioned by delivery.

    Each task writes one file per delivery, so inputs with many scan tasks are rebalanced first.
    Rebalancing still splits a large delivery across as many tasks as its size requires.
    """
    deliveries_df = rows.select(*columns, delivery.alias(_DELIVERY_COLUMN))
    if count_scan_tasks(rows) > MAX_UNGROUPED_TASKS:
        deliveries_df = deliveries_df.hint("rebalance", _DELIVERY_COLUMN)
    return deliveries_df.write.partitionBy(_DELIVERY_COLUMN)


def _await_offset(query: StreamingQuery, offset: int, deadline: float) -> None:
    while get_committed_offset(query) < offset:
        if query.awaitTermination(_POLL_INTERVAL_S):
            raise RuntimeError(
                f"query {query.name or query.id} stopped before its input ended"
            )
        if time.monotonic() > deadline:
            raise TimeoutError(
                f"query {query.name or query.id} did not read its input in time"
            )
