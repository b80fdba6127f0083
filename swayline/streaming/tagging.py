"""Enrich a stream of readings with activity labels from each person's diary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from swayline.folders import Folder, scratch_scope
from swayline.functions.sensor import AXES
from swayline.operators.diary import DiaryIndex, tag_readings
from swayline.operators.magnitudes import get_valid_readings
from swayline.sinks.tables import AppendOnlyTable
from swayline.streaming.outputs import UpdateLogOutput

_TAGGED_SCHEMA = (
    "row_no bigint, pid string, time timestamp_ntz, mag double, "
    "label_id bigint, activity string, disputed boolean"
)


class TaggedReadings(UpdateLogOutput):
    """Appends each valid reading once, tagged from a diary snapshot taken at stream start."""

    def __init__(self, readings: DataFrame, diary_entries: DataFrame, folder: Folder):
        table = AppendOnlyTable(folder / "output", StructType.fromDDL(_TAGGED_SCHEMA))
        super().__init__(get_valid_readings(readings).drop(*AXES), folder, table)
        self.diary = DiaryIndex(diary_entries, unit_ms=1)

    def _land(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            super()._land(tag_readings(batch_df, self.diary), batch_id)
