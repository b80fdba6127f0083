"""Jobs that compact and audit the result files written by magnitude streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swayline.folders import Folder, resolve_working_folder
from swayline.functions.csv_text import READ_OPTIONS, format_csv_line, quote_field
from swayline.functions.names import to_safe_folder_name
from swayline.operators.audits import audit_results
from swayline.operators.lines import RESULT_SCHEMA
from swayline.operators.lookup import LookupTable
from swayline.plans.shared_sql import RESULT_LINES_SQL
from swayline.sinks.merged_files import merge_groups, read_merged
from swayline.sources.result_files import parse_archived_result_rows, read_result_rows
from swayline.sources.tables import read_table


def compact_sink_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compact the archived result files of each working folder into one CSV file in ``merged``.

    A stream writes one small file per task and trigger, which makes its output slow to read and
    hard to share. Only ``part-*.csv`` files directly in a working folder are read, and they are not
    modified. Fields are copied as text, and any existing merged file is overwritten. Returns the
    merged rows: work_dir, time_text, pid and mag_text.
    """
    files = read_table(spark, data_dir, "sink_files")
    target = resolve_working_folder(spark, work_dir, "compaction") / "merged"
    return _compact(
        parse_archived_result_rows(files), files.select("work_dir").distinct(), target
    )


RESULT_ROWS_SQL = (
    f"WITH {RESULT_LINES_SQL} SELECT work_dir, time_text, pid, mag_text FROM results"
)


def compact_result_folders(
    spark: SparkSession, root: str, work_dir: str | None = None
) -> DataFrame:
    """Compact the ``part-*.csv`` files of each folder in ``root`` into one CSV file in ``merged``.

    Like :func:`compact_sink_files`, but for working folders that are still on the file system. If a
    folder contains its stream's commit log, uncommitted files from failed attempts are skipped.
    """
    root_folder = Folder(spark, root)
    work_dirs = spark.createDataFrame(list(zip(root_folder.names())), "work_dir string")
    target = resolve_working_folder(spark, work_dir, "compaction") / "merged"
    return _compact(read_result_rows(root_folder), work_dirs, target)


def sink_output_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit archived results per person for duplicates, missing values and missing rows.

    All streams in a run have the same length, so a row count below the run's maximum indicates data
    loss. Returns one row per work_dir and pid: n_files, n_rows, n_repeats, n_no_time, n_no_mag and
    shortfall (the difference from that maximum).
    """
    return audit_results(
        parse_archived_result_rows(read_table(spark, data_dir, "sink_files"))
    )


RESULT_AUDIT_SQL = f"""
WITH {RESULT_LINES_SQL}
SELECT work_dir, pid, count(DISTINCT file_id) AS n_files, count(*) AS n_rows,
       count(*) - count(DISTINCT (time_text, mag_text)) AS n_repeats,
       count(*) - count(time_text) AS n_no_time, count(*) - count(mag_text) AS n_no_mag,
       max(count(*)) OVER (PARTITION BY work_dir) - count(*) AS shortfall
FROM results GROUP BY work_dir, pid
"""


def _compact(df: DataFrame, work_dirs: DataFrame, target: Folder) -> DataFrame:
    """Overwrite the merged files with the rows of ``df``, values unchanged, and read them back."""
    csv_line = format_csv_line(
        *(quote_field(F.col(name)) for name in RESULT_SCHEMA.names)
    )
    folders = merge_groups(df, "work_dir", csv_line, target, "csv")
    reader = target.spark.read.schema(RESULT_SCHEMA).options(**READ_OPTIONS)
    merged = read_merged(reader, target, "csv", folders)
    work_dir_lookup = LookupTable(
        work_dirs.withColumn("folder", to_safe_folder_name(F.col("work_dir"))),
        ["folder"],
    )
    return work_dir_lookup.join(merged).select("work_dir", *RESULT_SCHEMA.names)
