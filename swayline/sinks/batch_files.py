"""Numbered CSV batch files, written to one watched folder per stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swayline.folders import Folder, write_table_atomically
from swayline.functions.csv_text import format_csv_line, quote_field
from swayline.functions.names import to_safe_folder_name
from swayline.functions.sensor import AXES, format_time
from swayline.sinks.named_files import concat_lines, write_chunks


def stream_folder(key: Column) -> Column:
    """Return the path of a stream's watched folder, relative to the streams root."""
    return F.concat(to_safe_folder_name(key), F.lit("/stream"))


def format_sensor_line() -> Column:
    """A raw reading as the CSV line that a device would send: time, pid, x, y, z."""
    return format_csv_line(
        format_time(F.col("time_ms")), quote_field(F.col("pid")), *map(F.col, AXES)
    )


def write_batch_files(
    batched_df: DataFrame,
    key: str,
    line: Column,
    streams_dir: Folder,
    manifest_dir: Folder,
) -> DataFrame:
    """Write each row's ``line`` to ``<streams_dir>/<key>/stream/<batch_no>.csv``.

    ``batched_df`` must have row_no, batch_no and line_no. Returns the manifest table written to
    ``manifest_dir``: the path, key, batch_no, n_rows, first_row_no and last_row_no of each file.
    """
    chunks = concat_lines(batched_df, [key, "batch_no"], line, "line_no", "row_no")
    path = F.format_string("%s/%d.csv", stream_folder(F.col(key)), "batch_no")
    chunk_metadata = write_chunks(chunks.withColumn("path", path), streams_dir.uri)
    manifest = chunk_metadata.groupBy("path", key, "batch_no").agg(
        F.sum("n_rows").alias("n_rows"),
        F.min("first_id").alias("first_row_no"),
        F.max("last_id").alias("last_row_no"),
    )
    return write_table_atomically(manifest, manifest_dir)
