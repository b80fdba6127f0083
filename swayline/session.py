"""Spark session creation and temporary configuration overrides."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_SESSION_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every column expression dominates the runtime of small jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_settings_lock = threading.RLock()


def build_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a session that displays times in UTC. Results don't depend on its time zone."""
    builder = SparkSession.builder.appName("swayline")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_OPTIONS, **(options or {})}).getOrCreate()


def get_core_count(spark: SparkSession) -> int:
    """Return the number of tasks the cluster can run concurrently."""
    return spark.sparkContext.defaultParallelism


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, defaulting to the core count."""
    return int(
        spark.conf.get("spark.sql.shuffle.partitions", None) or get_core_count(spark)
    )


@contextmanager
def required_settings(
    spark: SparkSession, values: Mapping[str, object]
) -> Iterator[None]:
    """Override SQL settings and restore them on exit. Holds a lock, so keep the block short."""
    with _settings_lock:
        previous_conf = {key: spark.conf.get(key, None) for key in values}
        try:
            _apply_conf(spark, values)
            yield
        finally:
            _apply_conf(spark, previous_conf)


@contextmanager
def default_settings(
    spark: SparkSession, values: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already configured on the session."""
    with _settings_lock:
        missing = {
            key: value
            for key, value in values.items()
            if spark.conf.get(key, None) is None
        }
        _apply_conf(spark, missing)
    try:
        yield
    finally:
        with _settings_lock:
            _apply_conf(spark, dict.fromkeys(missing))


def small_file_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily tune the session for reading many small files.

    By default, Spark uses one listing task per path and one read task per 32 files.
    """
    return default_settings(
        spark,
        {
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": get_core_count(
                spark
            ),
            "spark.sql.files.openCostInBytes": 128 * 1024,
        },
    )


def _apply_conf(spark: SparkSession, values: Mapping[str, object]) -> None:
    for key, value in values.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, str(value))
