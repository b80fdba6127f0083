"""Batch jobs that ingest and profile the raw readings before any stream is set up."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swayline.folders import materialize, write_table_atomically, resolve_working_folder
from swayline.functions.clock import from_epoch_millis
from swayline.functions.sensor import AXES
from swayline.operators.profile import (
    first_rows,
    number_keys_by_first_appearance,
    profile_columns,
    filter_by_keys,
)
from swayline.sources.raw_csv import RawExports
from swayline.sources.tables import read_with_inferred_schema, read_table


def intake_raw_csv(
    spark: SparkSession,
    csv_path: str,
    work_dir: str | None = None,
    number_rows: bool = False,
    quoted_line_breaks: bool = False,
) -> DataFrame:
    """Load raw CSV files into ``accel_readings`` and show its profile, first rows and persons.

    Every file needs a header with row_no, time, pid, x, y and z, in any order. Extra columns are
    allowed, but a missing one fails the load. With ``number_rows``, row_no is not required and rows
    are numbered in file order. Input time is in epoch milliseconds. Empty pids and axis values that
    aren't finite numbers become null; no rows are dropped.

    The reports are computed from the table and list every pid. That list is also written to the
    ``persons`` table in ``work_dir``, which can then be used as the ``data_dir`` of other jobs.
    Returns row_no, time, pid, x, y and z.
    """
    work = resolve_working_folder(spark, work_dir, "intake")
    exports = RawExports(spark, csv_path, number_rows, quoted_line_breaks)
    exports.require_all_columns()
    raw = write_table_atomically(
        exports.read().drop("file_path", "lacking"), work / "accel_readings.parquet"
    )
    readings = raw.select("row_no", *_typed_reading_columns())
    persons = write_table_atomically(
        number_keys_by_first_appearance(readings, "pid", "row_no"),
        work / "persons.parquet",
    )

    profile_columns(readings).show(truncate=False)
    first_rows(readings, "row_no").show(truncate=False)
    print(
        f"{persons.count()} distinct pids, also stored in {work / 'persons.parquet'}:"
    )
    print("appearance_no pid")
    for person in persons.orderBy("appearance_no").toLocalIterator():
        print(person.appearance_no, repr(person.pid))
    return readings


def load_raw_exports(
    spark: SparkSession,
    csv_path: str,
    work_dir: str | None = None,
    number_rows: bool = False,
    quoted_line_breaks: bool = False,
) -> DataFrame:
    """Load raw CSV files with differing headers, and quarantine files missing a required column.

    Files are read as in :func:`intake_raw_csv`, but an invalid file doesn't fail the load. Its rows
    go to the ``quarantine`` table, with their file_path and the missing column names, and all other
    rows go to ``accel_readings``. Returns the union of both tables: row_no, status (``loaded`` or
    ``quarantined``), time, pid, x, y and z.
    """
    work = resolve_working_folder(spark, work_dir, "mixed-exports")
    exports = RawExports(spark, csv_path, number_rows, quoted_line_breaks)
    rows = exports.read()
    needs_validation = exports.may_be_faulty()
    has_missing_columns = F.size("lacking") > 0
    # Stage only potentially invalid files; the rest are parsed directly into the target table.
    # Persisting the flag lets the scan for each table skip the other table's rows.
    staged = materialize(
        rows.filter(needs_validation).withColumn("faulty", has_missing_columns)
    )
    valid_rows = rows.filter(~needs_validation).unionByName(
        staged.filter("NOT faulty").drop("faulty")
    )
    loaded = write_table_atomically(
        valid_rows.drop("file_path", "lacking"), work / "accel_readings.parquet"
    )
    quarantined = write_table_atomically(
        staged.filter("faulty").drop("faulty"), work / "quarantine.parquet"
    )
    status = (
        F.when(has_missing_columns, "quarantined").otherwise("loaded").alias("status")
    )
    all_rows = loaded.unionByName(quarantined, allowMissingColumns=True)
    return all_rows.select("row_no", status, *_typed_reading_columns())


def readings_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data type and completeness of each column in the raw table.

    One row per column: column_name, column_no (0-based), data_type, n_rows, and n_present, the
    count of values that are neither null nor NaN.
    """
    return profile_columns(read_with_inferred_schema(spark, data_dir, "accel_readings"))


READINGS_PROFILE_SQL = """
SELECT unnest(['row_no', 'time_ms', 'pid', 'x', 'y', 'z']) AS column_name,
       unnest([0, 1, 2, 3, 4, 5]) AS column_no,
       unnest(['bigint', 'bigint', 'string', 'double', 'double', 'double']) AS data_type,
       count(*) AS n_rows,
       unnest([count(row_no), count(time_ms), count(pid), count(*) FILTER (NOT isnan(x)),
               count(*) FILTER (NOT isnan(y)), count(*) FILTER (NOT isnan(z))]) AS n_present
FROM accel_readings
"""


def first_readings(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Return the first ``count`` rows of the raw table, in file order."""
    return first_rows(read_table(spark, data_dir, "accel_readings"), "row_no", count)


FIRST_READINGS_SQL = "SELECT * FROM accel_readings ORDER BY row_no LIMIT 5"


def distinct_pids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct pids in the raw table, numbered in order of first appearance.

    This list is used to select streams, so pids are returned exactly as stored, including null.
    One row per pid: appearance_no (1-based), pid and first_row_no.
    """
    return number_keys_by_first_appearance(
        read_table(spark, data_dir, "accel_readings"), "pid", "row_no"
    )


PIDS_BY_APPEARANCE_SQL = """
SELECT row_number() OVER (ORDER BY min(row_no)) AS appearance_no, pid, min(row_no) AS first_row_no
FROM accel_readings GROUP BY pid
"""


def listed_person_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings whose pid appears in any replay request.

    Pids must match exactly. Each reading is returned once and unchanged, even if several requests
    list its pid. The raw table is scanned once regardless of the number of pids.
    """
    requested_pids = read_table(spark, data_dir, "replay_runs").select(
        F.explode("pids").alias("pid")
    )
    return filter_by_keys(
        read_table(spark, data_dir, "accel_readings"), requested_pids, "pid"
    )


LISTED_READINGS_SQL = """
SELECT * FROM accel_readings WHERE pid IN (SELECT unnest(pids) FROM replay_runs)
"""


def _typed_reading_columns() -> list[Column | str]:
    return [from_epoch_millis("time_ms").alias("time"), "pid", *AXES]
