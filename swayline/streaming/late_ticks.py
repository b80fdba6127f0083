"""Track late ticks in a counter stream using the per-batch cutoff of a watermarked sum."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swayline.folders import Folder
from swayline.functions.clock import MICROS_PER_S, to_epoch_micros
from swayline.sinks.tables import AppendOnlyTable
from swayline.streaming.outputs import UpdateLogOutput

LatenessAssessor = Callable[[DataFrame, int | None], DataFrame]


class LatenessLog(UpdateLogOutput):
    """Appends the result of ``assessor(batch_df, cutoff_us)`` to a table for each micro-batch.

    Spark drops late rows silently and reports its watermark only to millisecond precision. This
    stream therefore stores the maximum event time next to its checkpoint after each micro-batch,
    and derives each cutoff from the value stored two micro-batches earlier.
    """

    def __init__(
        self,
        ticks_df: DataFrame,
        assessor: LatenessAssessor,
        folder: Folder,
        delay_s: int = 5,
    ):
        super().__init__(
            ticks_df,
            folder,
            AppendOnlyTable(folder / "table", assessor(ticks_df, None).schema),
        )
        self.assess = assessor
        self.delay_us = delay_s * MICROS_PER_S
        self.clock = folder / "clock"
        self._newest_us = to_epoch_micros(F.max("ts"))

    def _land(self, batch_df: DataFrame, batch_id: int) -> None:
        lagged_max_us = self._newest_after(batch_id - 2)
        cutoff_us = None if lagged_max_us is None else lagged_max_us - self.delay_us
        super()._land(self.assess(batch_df, cutoff_us), batch_id)

        event_times = (
            batch_df.agg(self._newest_us).first()[0],
            self._newest_after(batch_id - 1),
        )
        max_event_time = max(
            (time for time in event_times if time is not None), default=""
        )
        self.clock.write_note(str(batch_id), str(max_event_time))

    def _newest_after(self, batch_id: int) -> int | None:
        stored_value = self.clock.read_note(str(batch_id)) if batch_id >= 0 else ""
        return int(stored_value) if stored_value else None
