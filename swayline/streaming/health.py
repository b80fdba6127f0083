"""External health monitoring for file streams: throughput, backlog and lag detection."""

from __future__ import annotations

import json
import logging
import math
import time
from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import UTC, datetime
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from swayline.folders import Folder
from swayline.session import small_file_settings
from swayline.sinks.tables import AppendOnlyTable

log = logging.getLogger(__name__)

_HEALTH_SCHEMA = """
    stream string, checked_at timestamp_ntz, active boolean, status string, batch_id bigint,
    input_rows_per_s double, processed_rows_per_s double, trigger_ms bigint,
    files_done bigint, backlog_files bigint, backlog_bytes bigint, stuck_s double,
    stalled boolean, falling_behind boolean
"""


@dataclass(frozen=True)
class MonitoredStream:
    """A streaming query whose only source is the files under ``inbox``."""

    name: str
    query: StreamingQuery
    inbox: Folder
    checkpoint: Folder


@dataclass(frozen=True)
class StreamHealth:
    """A health snapshot of a stream. Rates and duration are from its last non-empty micro-batch."""

    stream: str
    checked_at: datetime
    active: bool
    status: str
    batch_id: int | None
    input_rows_per_s: float | None
    processed_rows_per_s: float | None
    trigger_ms: int | None
    files_done: int = 0
    backlog_files: int = 0
    backlog_bytes: int = 0
    stuck_s: float = 0.0
    stalled: bool = False
    falling_behind: bool = False


class HealthMonitor:
    """Records stream health in a table. Call :meth:`check` periodically to add a row per stream.

    A stream is *stalled* if it has a backlog and has either stopped or processed no files for
    ``stall_after_s``. It is *falling behind* if an existing backlog has grown since the last check.
    """

    def __init__(
        self,
        streams: Sequence[MonitoredStream],
        folder: Folder,
        stall_after_s: float = 60,
    ):
        self.streams = list(streams)
        self.stall_after_s = stall_after_s
        self.table = AppendOnlyTable(folder, StructType.fromDDL(_HEALTH_SCHEMA))
        self._last: dict[str, StreamHealth] = {}
        self._checked = -math.inf

    def check(self) -> list[StreamHealth]:
        """Check the health of every stream, log the results and append them to the table."""
        spark = self.table.folder.spark
        # Capture each status together with its file listings, since counting the files is slow.
        with small_file_settings(spark):
            samples = [
                (_list_stream_files(stream), _get_stream_health(stream))
                for stream in self.streams
            ]
        backlogs = _backlogs(
            reduce(DataFrame.unionByName, (files for files, _ in samples))
        )
        results = [
            self._assess(replace(now, **backlogs.get(now.stream, {})))
            for _, now in samples
        ]

        self._last = {health.stream: health for health in results}
        self._checked = time.monotonic()
        arrow_table = pa.Table.from_pylist([asdict(health) for health in results])
        self.table.append(spark.createDataFrame(arrow_table, self.table.schema))
        return results

    def check_if_due(self, interval_s: float) -> None:
        """Run a check if at least ``interval_s`` seconds have passed since the last one ended."""
        if time.monotonic() >= self._checked + interval_s:
            self.check()

    def read(self) -> DataFrame:
        """Return all recorded checks, with the fields of :class:`StreamHealth` as columns."""
        return self.table.history().select(*self.table.schema.names)

    def _assess(self, now: StreamHealth) -> StreamHealth:
        previous = self._last.get(now.stream)
        had_backlog = previous is not None and previous.backlog_files > 0
        stuck_s = 0.0
        if had_backlog and now.backlog_files and now.files_done == previous.files_done:
            stuck_s = (
                previous.stuck_s
                + (now.checked_at - previous.checked_at).total_seconds()
            )
        health = replace(
            now,
            stuck_s=stuck_s,
            stalled=now.backlog_files > 0
            and (not now.active or stuck_s > self.stall_after_s),
            falling_behind=had_backlog and now.backlog_files > previous.backlog_files,
        )
        is_unhealthy = health.stalled or health.falling_behind
        log.log(logging.WARNING if is_unhealthy else logging.INFO, "%s", health)
        return health


def _get_stream_health(stream: MonitoredStream) -> StreamHealth:
    query = stream.query
    progress = next((p for p in reversed(query.recentProgress) if p.numInputRows), None)
    return StreamHealth(
        stream=stream.name,
        checked_at=datetime.now(UTC).replace(tzinfo=None),
        active=query.isActive,
        status=query.status["message"],
        batch_id=progress and progress.batchId,
        input_rows_per_s=progress and progress.inputRowsPerSecond,
        processed_rows_per_s=progress and progress.processedRowsPerSecond,
        trigger_ms=progress and progress.batchDuration,
    )


def _backlogs(files: DataFrame) -> dict[str, dict[str, int]]:
    is_pending = ~F.col("done")
    metrics = F.struct(
        F.count_if("done").alias("files_done"),
        F.count_if(is_pending).alias("backlog_files"),
        F.sum(F.when(is_pending, F.col("length")).otherwise(0)).alias("backlog_bytes"),
    )
    unique_df = files.groupBy("stream", "path").agg(
        F.max("done").alias("done"), F.max("length").alias("length")
    )
    return {
        name: row.asDict()
        for name, row in unique_df.groupBy("stream").agg(metrics).collect()
    }


def _list_stream_files(stream: MonitoredStream) -> DataFrame:
    """List the files in the inbox and those the checkpoint records for committed micro-batches."""
    spark = stream.inbox.spark
    # A processed file may be archived after it is listed but before it is counted.
    options = {"recursiveFileLookup": True, "ignoreMissingFiles": True}
    inbox_df = spark.read.load(stream.inbox.path, "binaryFile", **options)
    files = inbox_df.select(
        _normalise_uri("_metadata.file_path"), "length", F.lit(False).alias("done")
    )
    if commits := (stream.checkpoint / "commits").names():
        offsets = (stream.checkpoint / "offsets").read_note(max(commits, key=int))
        offset = json.loads(offsets.splitlines()[-1])["logOffset"]
        source_log = (stream.checkpoint / "sources" / "0").path
        reader = spark.read.schema("path string, batchId bigint").option(
            "ignoreMissingFiles", True
        )
        committed_df = reader.json(source_log).filter(F.col("batchId") <= offset)
        files = files.union(
            committed_df.select(_normalise_uri("path"), F.lit(0), F.lit(True))
        )
    return files.withColumn("stream", F.lit(stream.name))


def _normalise_uri(uri_col: str) -> Column:
    """Strip the scheme, since Spark writes the same URI as both ``file:/a`` and ``file:///a``."""
    return F.regexp_replace(uri_col, "^[^:/]+:/+", "").alias("path")
