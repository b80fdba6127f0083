"""Deduplication across micro-batches, with no limit on the number or lateness of duplicates.

Without a watermark, Spark's ``dropDuplicates`` keeps every key in state indefinitely, shuffles all
duplicates of a row to one task, and retains whichever it sees first. These streams are stateless:
they look up duplicates in their own output, reading only the part that overlaps the micro-batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swayline.folders import Folder
from swayline.operators.magnitudes import with_magnitude
from swayline.operators.updates import WINDOW_COLUMNS
from swayline.operators.windows import TUMBLING, Windows, sum_ticks
from swayline.sinks.tables import AppendOnlyTable
from swayline.streaming.history import MINUTE_COLUMN, same_minutes, with_epoch_minute
from swayline.streaming.outputs import UpdateLogOutput


class StreamDeduplicator(UpdateLogOutput):
    """Appends one row per key, in the micro-batch where the key first appears.

    ``keys`` must start with the column that identifies the sender and must include ``time``. Rows
    with a null ``time`` are dropped; the other keys use null-safe equality. Within a micro-batch,
    non-key columns come from the row with the lowest ``arrival``.
    """

    def __init__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        time: str,
        folder: Folder,
        arrival: str | None = None,
    ):
        super().__init__(
            with_epoch_minute(df.filter(F.col(time).isNotNull()), time), folder
        )
        self.keys = [*keys, MINUTE_COLUMN]
        value_cols = (name for name in df.columns if name not in keys)
        self._values = [F.min_by(name, arrival).alias(name) for name in value_cols]

    def read(self) -> DataFrame:
        return super().read().drop(MINUTE_COLUMN)

    def _land(self, batch_df: DataFrame, batch_id: int) -> None:
        flagged_df = batch_df.withColumn("_new", F.lit(True))
        if not self.table.is_new():
            existing_df = same_minutes(self.table.history(), batch_df, self.keys[0])
            existing_df = existing_df.select(*self.keys, F.lit(False).alias("_new"))
            flagged_df = flagged_df.unionByName(existing_df, allowMissingColumns=True)
        unique_df = flagged_df.groupBy(*self.keys).agg(
            F.every("_new").alias("_new"), *self._values
        )
        # Sort by time so that the few outlier timestamps skew only one Parquet page's statistics.
        super()._land(
            unique_df.filter("_new").sortWithinPartitions(MINUTE_COLUMN), batch_id
        )


def distinct_readings(readings_df: DataFrame, folder: Folder) -> StreamDeduplicator:
    """Deduplicate readings by person and time, keeping the first to arrive and its magnitude."""
    valid_df = with_magnitude(readings_df).filter(F.col("pid").isNotNull())
    magnitudes_df = valid_df.select("pid", "time", "row_no", "mag")
    return StreamDeduplicator(
        magnitudes_df, ["pid", "time"], "time", folder, arrival="row_no"
    )


class DistinctTickSums(StreamDeduplicator):
    """Sums deduplicated ticks per window. Each micro-batch logs partial sums for its new ticks."""

    def __init__(
        self, ticks_df: DataFrame, folder: Folder, windows: Windows = TUMBLING
    ):
        keys = ["source_id", "ts", "tick_value"]
        super().__init__(ticks_df.select(*keys), keys, "ts", folder)
        self.windows = windows
        self.additions = AppendOnlyTable(
            folder / "additions", sum_ticks(ticks_df, windows).schema
        )

    def read(self) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in ("n_ticks", "sum_value"))
        return self.additions.history().groupBy(*WINDOW_COLUMNS).agg(*totals)

    def _land(self, batch_df: DataFrame, batch_id: int) -> None:
        super()._land(batch_df, batch_id)
        new_ticks_df = self.table.trigger(batch_id)
        self.additions.append_trigger(sum_ticks(new_ticks_df, self.windows), batch_id)
