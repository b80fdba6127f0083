"""Tables of typed readings ingested from landed sensor files."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swayline.folders import Folder, materialize
from swayline.functions.clock import floor_div, from_epoch_millis, to_epoch_micros
from swayline.functions.sensor import AXES
from swayline.operators.lines import (
    is_complete,
    rejection_reason,
    sensor_lines,
    split_lines,
)
from swayline.operators.magnitudes import is_valid_reading
from swayline.operators.skew import split_crowded
from swayline.session import get_core_count
from swayline.sinks.tables import UpsertTable

# Sorting this many raw rows takes about 250 MB of memory per task.
ROWS_PER_TASK = 2_500_000

_READING_SCHEMA = "time timestamp_ntz, pid string, x double, y double, z double"
_LINE_ORIGIN_COLUMNS = ("landed_at", "file_id", "line_no")


class ReadingsTable(UpsertTable):
    """One reading per pid and time, with lineage to a raw row, a landed line, or both."""

    def __init__(self, folder: Folder):
        lineage_ddl = (
            "row_no bigint, landed_at timestamp_ntz, file_id bigint, line_no int"
        )
        # Time comes first because it is the most selective key, which speeds up sorting in merges.
        super().__init__(
            folder,
            StructType.fromDDL(f"{_READING_SCHEMA}, {lineage_ddl}"),
            ["time", "pid"],
        )

    def load_raw(self, readings: DataFrame) -> int:
        """Overwrite the table with each key's last valid raw row. Returns the invalid row count."""
        n_rows, n_valid = readings.agg(
            F.count("*"), F.count_if(is_valid_reading())
        ).first()
        n_partitions = max(
            get_core_count(readings.sparkSession), math.ceil(n_valid / ROWS_PER_TASK)
        )
        deduped_df = _deduplicate_readings(
            readings.filter(is_valid_reading()), n_partitions
        )
        self.replace(
            deduped_df.withColumn("time", from_epoch_millis("time_ms")).to(self.schema)
        )
        return n_rows - n_valid

    def merge_files(self, files: DataFrame) -> int:
        """Upsert readings, keeping the most recently landed line regardless of merge order.

        Returns the number of incomplete lines, which are skipped.
        """
        lines = materialize(
            sensor_lines(files).select(*self.keys, *AXES, *_LINE_ORIGIN_COLUMNS)
        )
        self.merge(lines.filter(is_complete()), version=_LINE_ORIGIN_COLUMNS)
        return lines.filter(~is_complete()).count()

    def readings(self) -> DataFrame:
        """Return the current readings with their merge ``action``: kept, inserted or updated."""
        action = (
            F.when(F.col("file_id").isNull(), "kept")
            .when(F.col("row_no").isNull(), "inserted")
            .otherwise("updated")
        )
        return self.current().select("pid", "time", *AXES, action.alias("action"))

    def _key_hash(self) -> Column:
        """Hash pid and a roughly one-minute bucket, to broadcast far fewer hashes than keys."""
        return F.xxhash64("pid", F.shiftright(to_epoch_micros(F.col("time")), 26))


class ValidatedLines:
    """The ``verdict=accepted`` and ``verdict=rejected`` tables, written in a single pass."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def write(self, files: DataFrame) -> tuple[int, int]:
        """Validate and write the lines of landed files. Returns the accepted and rejected counts.

        Raises RuntimeError if the counts don't add up to the number of non-blank input lines.
        """
        lines = sensor_lines(files).withColumn("reason", rejection_reason())
        is_rejected = F.col("reason").isNotNull()
        lines.select(
            "file_id",
            "line_no",
            "time",
            "pid",
            *AXES,
            "reason",
            F.when(is_rejected, F.col("line")).alias("line"),
            F.when(is_rejected, "rejected").otherwise("accepted").alias("verdict"),
        ).write.partitionBy("verdict").parquet(self.folder.path)

        counts = self.accepted().count(), self.rejected().count()
        if sum(counts) != (n_expected := split_lines(files).count()):
            raise RuntimeError(
                f"{self.folder} holds {sum(counts)} of {n_expected} lines"
            )
        return counts

    def accepted(self) -> DataFrame:
        return self._read("accepted", _READING_SCHEMA)

    def rejected(self) -> DataFrame:
        return self._read("rejected", "reason string, line string")

    def _read(self, verdict: str, columns_ddl: str) -> DataFrame:
        schema = f"file_id bigint, line_no int, {columns_ddl}, verdict string"
        lines = self.folder.spark.read.schema(schema).parquet(self.folder.path)
        return lines.filter(F.col("verdict") == verdict).drop("verdict")


def _deduplicate_readings(sound: DataFrame, n_partitions: int) -> DataFrame:
    """Deduplicate valid readings on pid and time_ms, keeping the highest row_no.

    Nearly every key is unique, so map-side aggregation would hold entire input splits in memory
    without reducing the shuffle. It is used only for skewed minutes. Other rows are shuffled
    unaggregated, partitioned by pid and minute because adjacent readings compress well.
    """
    value_cols = (*AXES, "row_no")
    minute = floor_div(F.col("time_ms"), 60_000).alias("minute")
    df = sound.select("pid", "time_ms", *value_cols, minute)
    unskewed_df, skewed_df = split_crowded(df, ["pid", "minute"])
    window_spec = Window.partitionBy("minute", "pid").orderBy("time_ms", "row_no")
    partitioned_df = unskewed_df.repartition(n_partitions, "minute", "pid")
    with_next_df = partitioned_df.withColumn(
        "next_ms", F.lead("time_ms").over(window_spec)
    )
    deduped_df = with_next_df.filter(
        ~F.col("next_ms").eqNullSafe(F.col("time_ms"))
    ).drop("minute", "next_ms")
    if skewed_df is None:
        return deduped_df
    latest_values = (F.max_by(name, "row_no").alias(name) for name in value_cols)
    return deduped_df.unionByName(
        skewed_df.groupBy("pid", "time_ms").agg(*latest_values)
    )
