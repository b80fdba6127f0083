"""Readers for tables stored at ``<data_dir>/<name>.parquet`` as a single file or a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from swayline.folders import Folder
from swayline.operators.magnitudes import get_valid_readings
from swayline.operators.skew import spread
from swayline.session import get_core_count

SCHEMAS = {
    "accel_readings": "row_no bigint, time_ms bigint, pid string, x double, y double, z double",
    "activity_labels": (
        "label_id bigint, pid string, start_ms bigint, end_ms bigint, activity string"
    ),
    "landed_files": (
        "file_id bigint, folder string, file_no int, landed_at timestamp_ntz, body string"
    ),
    "rate_ticks": "source_id bigint, ts timestamp_ntz, tick_value bigint, delivery_no int",
    "replay_runs": (
        "run_id bigint, work_dir string, pids array<string>, "
        "batch_size int, max_batches int, delay_s int"
    ),
    "sink_files": "file_id bigint, work_dir string, rel_path string, body string",
    "window_updates": (
        "update_id bigint, query_name string, "
        "win struct<start_ts: timestamp_ntz, end_ts: timestamp_ntz>, sum_value bigint"
    ),
}

TRIGGER_BYTES_PER_CORE = 256 * 1024 * 1024
# By default Spark skips files a week older than the newest one, but uploads can be months late.
MAX_FILE_AGE = "36500d"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw readings that have a pid, a timestamp and finite axes, and add the magnitude."""
    return get_valid_readings(read_table(spark, data_dir, "accel_readings"))


def read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read archived sensor files and repartition them across all cores.

    Parsing the files costs more than shuffling them.
    """
    return spread(read_table(spark, data_dir, "landed_files"), "file_id")


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read any table, inferring the schema from its files."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stream_table(
    spark: SparkSession, data_dir: str, name: str, at_once: bool = False
) -> DataFrame:
    """Stream a table directly from its files, for jobs that do not depend on row order."""
    table = Folder(spark, f"{data_dir}/{name}.parquet")
    # The streaming file source accepts a directory or a glob, but not a single file path.
    path = f"{data_dir}/{{{name}.parquet}}" if table.is_file() else table.path
    return stream_parquet(spark, path, SCHEMAS[name], at_once)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    at_once: bool = False,
    **options,
) -> DataFrame:
    """Stream Parquet files in micro-batches sized to the cluster, or uncapped if ``at_once``."""
    reader = spark.readStream.options(maxFileAge=MAX_FILE_AGE, **options)
    if not at_once:
        reader = reader.option(
            "maxBytesPerTrigger", TRIGGER_BYTES_PER_CORE * get_core_count(spark)
        )
    return reader.schema(schema).parquet(path)
