"""Streaming file source for directories of headerless CSV files."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from swayline.folders import Folder
from swayline.functions.sensor import parse_time
from swayline.operators.lines import (
    SENSOR_SCHEMA,
    clean_lines,
    cast_sensor_fields,
    with_fields,
)
from swayline.sources.tables import MAX_FILE_AGE


@dataclass(frozen=True)
class Inbox:
    """A streaming source for the files that arrive under ``folder``.

    Spark lists the entire directory on every trigger and tracks every file name it has seen. Two
    options bound this overhead: processed files are moved to ``archive``, and tracked names expire
    once they are ``max_age_days`` older than the newest file. A new file whose modification time
    is already that old is skipped.
    """

    folder: Folder
    files_per_trigger: int | None = None
    archive: Folder | None = None
    max_age_days: int | None = None

    def reader(self) -> DataStreamReader:
        max_age = MAX_FILE_AGE if self.max_age_days is None else f"{self.max_age_days}d"
        reader = self.folder.spark.readStream.options(
            recursiveFileLookup=True, maxFileAge=max_age
        )
        if self.files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", self.files_per_trigger)
        if self.archive is not None:
            reader = reader.options(
                cleanSource="archive", sourceArchiveDir=self.archive.path
            )
        return reader

    def sensor_lines(
        self, time_parser: Callable[[Column], Column] = parse_time
    ) -> DataFrame:
        """Stream the files, parsing each line into five string fields and casting them.

        The output has time, pid, x, y and z, plus the raw ``line`` and its ``file_name``. Files
        are split into lines before fields are parsed, so a stray CR or quote cannot change the row
        count, and streaming and batch jobs parse every line the same way.
        """
        raw_df = self.reader().text(self.folder.path, lineSep="\n")
        lines_df = raw_df.select("_metadata.file_name", F.col("value").alias("line"))
        return cast_sensor_fields(
            with_fields(clean_lines(lines_df), SENSOR_SCHEMA), time_parser
        )
