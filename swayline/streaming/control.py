"""Utilities to start, inspect, await and stop streaming queries."""

from __future__ import annotations

import math
import re
import signal
import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from swayline.folders import Folder
from swayline.session import default_settings, required_settings, get_shuffle_partitions

_POLL_INTERVAL_S = 0.1
_GRACE_PERIOD_S = 3
_STREAMING_CONF_PREFIX = "spark.sql.streaming"
_STREAMING_PACKAGE = "org.apache.spark.sql.execution.streaming"
# Keep state on disk rather than on the heap, and upload only the changelog on each commit.
_STATE_DEFAULTS = {
    f"{_STREAMING_CONF_PREFIX}.stateStore.providerClass": f"{_STREAMING_PACKAGE}.state.RocksDBStateStoreProvider",
    f"{_STREAMING_CONF_PREFIX}.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# On a mounted file system, renames are atomic and Hadoop already maintains checksums.
_MOUNTED_DEFAULTS = {
    f"{_STREAMING_CONF_PREFIX}.checkpointFileManagerClass": (
        f"{_STREAMING_PACKAGE}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
    f"{_STREAMING_CONF_PREFIX}.checkpoint.fileChecksum.enabled": "false",
}


@dataclass(frozen=True)
class TriggerPolicy:
    """Trigger configuration for a streaming query.

    If ``interval_s`` is set, the query runs until stopped. Otherwise it terminates after processing
    the input available at startup. ``idle_triggers`` enables no-data micro-batches, which finalise
    windows when there is no new input.
    """

    interval_s: float | None
    idle_triggers: bool = True


LIVE = TriggerPolicy(20)
AS_FILES_ARRIVE = TriggerPolicy(0)
CATCH_UP = TriggerPolicy(None)


@dataclass(frozen=True)
class QueryStatus:
    """A snapshot of an active query's status."""

    name: str | None
    message: str
    has_new_data: bool
    in_trigger: bool


def start(
    writer: DataStreamWriter,
    checkpoint: Folder,
    policy: TriggerPolicy,
    name: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query or resume it from its checkpoint. Spark rejects a name that is already in use.

    The first run permanently fixes the number of state partitions: ``state_partitions`` if given,
    then the session's ``spark.sql.shuffle.partitions`` if set, otherwise one per core.
    """
    spark = checkpoint.spark
    defaults = _STATE_DEFAULTS | (
        _MOUNTED_DEFAULTS if checkpoint.uri.startswith("file:") else {}
    )
    required = {
        f"{_STREAMING_CONF_PREFIX}.noDataMicroBatches.enabled": policy.idle_triggers,
        "spark.sql.shuffle.partitions": state_partitions
        or get_shuffle_partitions(spark),
    }

    if policy.interval_s is None:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(
            processingTime=f"{int(policy.interval_s * 1000)} milliseconds"
        )
    # The query takes a copy of the session configuration when it starts.
    with required_settings(spark, required), default_settings(spark, defaults):
        return writer.option("checkpointLocation", checkpoint.path).start(
            queryName=name
        )


def drain(query: StreamingQuery, time_limit_s: float = math.inf) -> None:
    """Block until the query has processed all available input. On timeout, stop it and raise."""
    timer = threading.Timer(min(time_limit_s, threading.TIMEOUT_MAX), query.stop)
    timer.daemon = True
    timer.start()
    try:
        # The first call can return after a trigger that polled the source before the input arrived.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        timer.cancel()
    if not query.isActive:
        raise TimeoutError(
            f"query {query.name or query.id} was stopped before it had caught up"
        )


def run_until(query: StreamingQuery, is_done: Callable[[], bool]) -> None:
    """Block until ``is_done()``, Ctrl-C, SIGTERM or query termination, and raise any query error.

    An in-flight micro-batch gets a short grace period to finish so that it need not be reprocessed.
    """
    with _capture_stop_signals() as stop_requested:
        while query.isActive and not stop_requested.is_set() and not is_done():
            time.sleep(_POLL_INTERVAL_S)
        grace_deadline = time.monotonic() + _GRACE_PERIOD_S
        while query.status["isTriggerActive"] and time.monotonic() < grace_deadline:
            time.sleep(_POLL_INTERVAL_S)
    if error := query.exception():
        raise error


def get_committed_offset(query: StreamingQuery) -> int:
    """Return the file source's last committed offset, or -1 if none has been reported.

    The source assigns an offset to each set of new files it discovers, starting at 0.
    """
    progress = query.lastProgress
    offset_match = (
        re.search(r"\d+", progress.sources[0].endOffset) if progress else None
    )
    return int(offset_match.group()) if offset_match else -1


def report_active_queries(spark: SparkSession) -> list[QueryStatus]:
    """Print and return the status of every active query in the session."""
    statuses = []
    for query in spark.streams.active:
        raw = query.status
        status = QueryStatus(
            query.name, raw["message"], raw["isDataAvailable"], raw["isTriggerActive"]
        )
        print(f"active query {query.name or query.id}: {status.message}")
        statuses.append(status)
    return statuses


@contextmanager
def _capture_stop_signals() -> Iterator[threading.Event]:
    """Set an event on SIGINT or SIGTERM instead of raising, which would interrupt a JVM call."""
    stop_requested = threading.Event()
    in_main_thread = threading.current_thread() is threading.main_thread()
    signals = (signal.SIGINT, signal.SIGTERM) if in_main_thread else ()
    old_handlers = {
        sig: signal.signal(sig, lambda *_: stop_requested.set()) for sig in signals
    }
    try:
        yield stop_requested
    finally:
        for sig, handler in old_handlers.items():
            signal.signal(sig, handler)
