"""Windowed magnitude aggregates that are updated when readings of any age are corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swayline.folders import Folder
from swayline.functions.sensor import magnitude
from swayline.operators.lines import is_complete, sensor_lines
from swayline.operators.magnitudes import get_valid_readings
from swayline.operators.windows import TUMBLING, aggregate_windows
from swayline.sinks.tables import LOAD_COLUMN, UpsertTable, AppendOnlyTable
from swayline.streaming.history import MINUTE_COLUMN, same_minutes, with_epoch_minute
from swayline.streaming.outputs import CompactingTableOutput

# Sort key for a reading's versions; the highest is the latest. Raw rows have only the last column.
_VERSION_COLUMNS = ("landed_at", "file_id", "place")


class CorrectedWindows(CompactingTableOutput):
    """Maintains the count, sum and maximum of magnitudes per person and 30-second window.

    Only the latest version of each reading counts. A maximum cannot be retracted from an aggregate,
    so every version is logged in time order, and each micro-batch recomputes only the minutes in
    which a person has new rows.
    """

    def __init__(self, files_df: DataFrame, folder: Folder):
        lines_df = (
            sensor_lines(files_df).filter(is_complete()).withColumn("mag", magnitude())
        )
        lines_df = with_epoch_minute(
            lines_df.withColumn("place", F.col("line_no").cast("bigint")), "time"
        )
        versions_df = lines_df.select(
            "pid", "time", MINUTE_COLUMN, *_VERSION_COLUMNS, "mag"
        )
        table = UpsertTable(
            folder / "table",
            _aggregate_latest_versions(versions_df).schema,
            ["pid", "window_start"],
        )
        super().__init__(versions_df, folder, table)
        self.versions = AppendOnlyTable(folder / "versions", versions_df.schema)

    def load_history(self, readings_df: DataFrame) -> None:
        """Backfill both tables from the raw readings, unless a previous run already did."""
        if self.versions.is_new():
            raw_df = with_epoch_minute(
                get_valid_readings(readings_df), "time"
            ).withColumnRenamed("row_no", "place")
            aligned_df = raw_df.to(self.versions.schema.toNullable())
            self.versions.append(aligned_df.sortWithinPartitions(MINUTE_COLUMN))
        if self.table.is_new():
            self.table.replace(_aggregate_latest_versions(self.versions.history()))

    def _land(self, batch_df: DataFrame, batch_id: int) -> None:
        self.versions.append_trigger(
            batch_df.sortWithinPartitions(MINUTE_COLUMN), batch_id
        )
        new_df = self.versions.trigger(batch_id)
        affected_df = same_minutes(
            self.versions.history().drop(LOAD_COLUMN), new_df, "pid"
        )
        super()._land(_aggregate_latest_versions(affected_df), batch_id)


def _aggregate_latest_versions(versions_df: DataFrame) -> DataFrame:
    latest_mag = F.max_by("mag", F.struct(*_VERSION_COLUMNS)).alias("mag")
    latest_df = versions_df.groupBy("time", "pid").agg(latest_mag)
    totals = [F.count("*").alias("n_readings"), F.sum("mag").alias("mag_sum")]
    agg_exprs = [*totals, F.max("mag").alias("mag_max")]
    return aggregate_windows(latest_df, "time", TUMBLING, agg_exprs, ["pid"]).drop(
        "window_end"
    )
