"""Streaming outputs that compute acceleration magnitudes from sensor readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swayline.folders import Folder
from swayline.functions.clock import from_epoch_micros
from swayline.functions.sensor import magnitude
from swayline.operators.lines import is_complete
from swayline.operators.magnitudes import merge_windows, person_windows, with_magnitude
from swayline.operators.windows import TUMBLING, Windows
from swayline.sinks.tables import AggregateTable, AppendOnlyTable
from swayline.streaming.outputs import (
    AppendFileOutput,
    UpdateLogOutput,
    CompactingTableOutput,
)

PERSON_BUCKETS = 32
# Files per core in one micro-batch: about a million lines for typical uploads.
FILES_PER_CORE = 10_000


def build_magnitude_csv_output(lines: DataFrame, work_dir: Folder) -> AppendFileOutput:
    """Build an output that appends each parsed line's time, pid and mag to headerless CSV files.

    A single query reads all persons' folders. Multiple queries can't share one sink: their batch
    IDs would collide and rows would be silently skipped.
    """
    return AppendFileOutput(
        lines.select("time", "pid", magnitude().alias("mag")), work_dir, "csv"
    )


class PersonFanout(UpdateLogOutput):
    """Writes all magnitudes to one table, partitioned for efficient lookup by person.

    Pids are hashed into ``n_buckets`` buckets, so the file count doesn't grow with the number of
    persons. The bucket count is stored with the output, so later runs and readers can omit it.
    Files are sorted by pid, so file statistics let readers skip other persons in the same bucket.
    Buckets too large for one write task are split.
    """

    def __init__(
        self, readings: DataFrame, folder: Folder, n_buckets: int | None = None
    ):
        if n_buckets is not None and n_buckets < 1:
            raise ValueError("an output needs at least one bucket")
        folder.write_note("buckets", str(n_buckets or PERSON_BUCKETS))
        self.buckets = int(folder.read_note("buckets"))
        if n_buckets not in (None, self.buckets):
            raise ValueError(f"{folder} already has {self.buckets} buckets")
        stream_df = with_magnitude(readings).withColumn(
            "pid", F.nullif(F.col("pid"), F.lit(""))
        )
        stream_df = stream_df.select(
            "time", "pid", "mag", self._bucket("pid").alias("pid_bucket")
        )
        super().__init__(
            stream_df,
            folder,
            AppendOnlyTable(folder / "output", stream_df.schema, ["pid_bucket"]),
        )

    def read_person(self, pid: str | None) -> DataFrame:
        """Return one person's rows, scanning only their bucket. None selects rows without a pid."""
        target_pid = F.lit(pid or None).cast("string")
        matches_pid = (F.col("pid_bucket") == self._bucket(target_pid)) & F.col(
            "pid"
        ).eqNullSafe(target_pid)
        return self.read().filter(matches_pid).drop("pid_bucket")

    def _land(self, batch_df: DataFrame, batch_id: int) -> None:
        bucketed_df = batch_df.hint("rebalance", "pid_bucket").sortWithinPartitions(
            "pid_bucket", "pid"
        )
        super()._land(bucketed_df, batch_id)

    def _bucket(self, pid: Column | str) -> Column:
        return F.pmod(F.hash(pid), F.lit(self.buckets))


class PersonWindows(CompactingTableOutput):
    """Aggregates magnitudes per person and window, accepting arbitrarily late readings.

    No streaming state is needed because counts, sums, minima and maxima are mergeable. Each
    micro-batch appends its partial aggregates, which are merged on read or during compaction.
    """

    def __init__(
        self, magnitudes: DataFrame, windows: Windows, folder: Folder, **options
    ):
        self.windows = windows
        schema = person_windows(magnitudes, windows).schema
        table = AggregateTable(folder / "table", schema, merge_windows)
        super().__init__(
            magnitudes.select("pid", "time", "mag"), folder, table, **options
        )

    def _land(self, batch_df: DataFrame, batch_id: int) -> None:
        super()._land(person_windows(batch_df, self.windows), batch_id)


class LandedWindows(PersonWindows):
    """Computes window aggregates over the complete lines of landed files.

    Incomplete lines are counted under a null pid, so their count has the same accuracy and
    durability guarantees as the window aggregates.
    """

    def __init__(self, lines: DataFrame, folder: Folder, windows: Windows = TUMBLING):
        is_complete_line = is_complete()
        magnitudes = lines.select(
            F.when(is_complete_line, F.col("pid")).alias("pid"),
            F.when(is_complete_line, F.col("time"))
            .otherwise(from_epoch_micros(F.lit(0)))
            .alias("time"),
            magnitude().alias("mag"),
        )
        super().__init__(magnitudes, windows, folder)

    def read(self) -> DataFrame:
        return super().read().filter(F.col("pid").isNotNull())

    def lines_left_out(self) -> int:
        return (
            super()
            .read()
            .filter(F.col("pid").isNull())
            .agg(F.max("n_readings"))
            .first()[0]
            or 0
        )
