"""JSON exports of window tables and CSV exports of magnitudes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swayline.folders import Folder
from swayline.functions.csv_text import (
    READ_OPTIONS,
    TIME_FORMAT,
    format_csv_line,
    quote_field,
)
from swayline.sinks.merged_files import merge_groups, read_merged

MAGNITUDE_SCHEMA = "time timestamp_ntz, pid string, mag double"
_JSON_OPTIONS = {"timestampNTZFormat": TIME_FORMAT}
_UPDATE_COLUMNS = ("update_id", "query_name", "window", "sum_value")
_UPDATE_SCHEMA = (
    "update_id bigint, query_name string, "
    "window struct<start: timestamp_ntz, end: timestamp_ntz>, sum_value bigint"
)


def export_table(updates: DataFrame, target: Folder) -> None:
    """Write a table of window updates as a single JSON Lines file in a new folder.

    ``updates`` must have update_id, query_name, window_start, window_end and sum_value. The folder
    is published only once the export is complete; if it already exists, nothing is written.
    """
    with target.publishing() as staging_dir:
        _to_export_records(updates).repartition(1).write.options(**_JSON_OPTIONS).json(
            staging_dir.path
        )


def export_tables(updates: DataFrame, target: Folder) -> None:
    """Export multiple tables like :func:`export_table`, with one subfolder per query_name."""
    line = F.to_json(F.struct(*_UPDATE_COLUMNS), _JSON_OPTIONS)
    with target.publishing() as staging_dir:
        merge_groups(
            _to_export_records(updates), "query_name", line, staging_dir, "json"
        )


def read_exported_updates(export_dir: Folder) -> DataFrame:
    """Read one or more exported tables with an explicit schema, failing on malformed records."""
    reader = export_dir.spark.read.schema(_UPDATE_SCHEMA).option("mode", "FAILFAST")
    return read_merged(reader, export_dir, "json").select(
        "update_id",
        "query_name",
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "sum_value",
    )


def merge_magnitudes(
    magnitudes: DataFrame,
    keys_df: DataFrame,
    target: Folder,
    pids_have_line_breaks: bool = False,
) -> DataFrame:
    """Write time, pid and mag to one headerless CSV file per key in the one-column ``keys_df``.

    Keys with no rows get an empty file, which overwrites any stale result. Returns the rows read
    back from these files, with their ``folder`` name. An empty pid is read back as null.
    """
    (key,) = keys_df.columns
    line = format_csv_line(F.col("time"), quote_field(F.col("pid")), F.col("mag"))
    folders = merge_groups(magnitudes, key, line, target, "csv", expected=keys_df)
    reader = target.spark.read.options(**READ_OPTIONS, multiLine=pids_have_line_breaks)
    return read_merged(reader.schema(MAGNITUDE_SCHEMA), target, "csv", folders)


def publish_magnitudes(magnitudes: DataFrame, work_dir: Folder) -> DataFrame:
    """Replace ``<work>/merged/magnitudes/merged.csv`` by all of ``output``, and read it back."""
    key_col = F.lit("magnitudes").alias("result")
    keys_df = work_dir.spark.range(1, numPartitions=1).select(key_col)
    return merge_magnitudes(
        magnitudes.select("*", key_col), keys_df, work_dir / "merged"
    ).drop("folder")


def _to_export_records(updates: DataFrame) -> DataFrame:
    window = F.struct(
        F.col("window_start").alias("start"), F.col("window_end").alias("end")
    )
    return updates.withColumn("window", window).select(*_UPDATE_COLUMNS)
