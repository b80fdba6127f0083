"""Jobs that plan replays of stored readings and run them through the magnitude stream.

A replay resends stored readings to simulate live input. Each listed person is one stream, whose
rows are split into batches in row_no order. The streams of a run advance in lockstep, so the run
ends when its shortest stream has no full batch left, or when it reaches its batch limit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swayline.folders import require_empty_working_folder, resolve_working_folder
from swayline.operators import replay
from swayline.plans.shared_sql import READINGS_SQL
from swayline.sinks.batch_files import format_sensor_line, write_batch_files
from swayline.sources.tables import read_with_inferred_schema, read_table
from swayline.streaming.batch_replay import Batching, replay_table
from swayline.streaming.person_replay import replay_persons, replay_runs

# The study's long-term participants.
SAMPLE_PIDS = ("QAV4821", "WEN3057", "ZOT7716", "KUL2290", "RIX6634")

# CTEs that derive each run's streams, batch count and replayed readings from a ``runs`` table.
REPLAY_SQL = f"""
{READINGS_SQL},
streams AS (
    SELECT run_id, work_dir, pid, coalesce(n, 0) AS n_rows
    FROM (SELECT DISTINCT run_id, work_dir, unnest(pids) AS pid FROM runs)
    LEFT JOIN (SELECT pid, count(*) AS n FROM accel_readings GROUP BY pid) USING (pid)
    WHERE pid IS NOT NULL),
sized AS (
    SELECT run_id, coalesce(batch_size, 500) AS size, max_batches, coalesce(delay_s, 10) AS delay,
           count(pid) AS n_streams, coalesce(min(n_rows), 0) AS shortest,
           coalesce(sum(n_rows), 0)::BIGINT AS total
    FROM runs LEFT JOIN streams USING (run_id) GROUP BY ALL),
planned AS (
    SELECT *, CASE WHEN size > 0 THEN shortest // size ELSE 0 END AS batches_max,
           greatest(least(batches_max, max_batches), 0) AS batches
    FROM sized),
replayed AS (
    SELECT * FROM planned JOIN streams USING (run_id)
    JOIN (SELECT *, row_number() OVER (PARTITION BY pid ORDER BY row_no) - 1 AS place
          FROM readings) USING (pid)
    WHERE place < batches * size)
"""


def two_person_magnitude_job(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pids: Sequence[str] = SAMPLE_PIDS[:2],
    batch_size: int = replay.DEFAULT_BATCH_SIZE,
    max_batches: int | None = None,
    delay_s: float = 0,
) -> DataFrame:
    """Replay two persons' readings as CSV streams and merge their magnitudes into one CSV file.

    Each person has an input folder, where each batch arrives as a complete, headerless CSV file. A
    checkpointed query appends time, pid and mag to a CSV output. Once all batches are processed,
    the query stops and its output overwrites ``merged/magnitudes/merged.csv``, whose rows are
    returned. Batches are sent without delay by default; ``delay_s=10`` simulates a live run.
    """
    work_folder = resolve_working_folder(spark, work_dir, "two-persons")
    readings = read_table(spark, data_dir, "accel_readings")
    return replay_persons(
        readings, pids, work_folder, Batching(batch_size, max_batches, delay_s)
    )


TWO_PERSON_MAGNITUDES_SQL = f"""
WITH runs AS (
    SELECT 1 AS run_id, '' AS work_dir, {list(SAMPLE_PIDS[:2])} AS pids,
           500 AS batch_size, NULL::INT AS max_batches, 10 AS delay_s),
{REPLAY_SQL}
SELECT time, pid, mag FROM replayed
"""


def five_person_magnitude_job(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    max_batches: int | None = 20,
    delay_s: float = 0,
) -> DataFrame:
    """Replay up to 20 batches for five persons and merge their magnitudes into one CSV file.

    This is a smoke test of the magnitude stream with more producers. The steps and output columns
    match :func:`two_person_magnitude_job`; ``delay_s=5`` simulates a live run.
    """
    work_folder = resolve_working_folder(spark, work_dir, "five-persons")
    readings = read_table(spark, data_dir, "accel_readings")
    return replay_persons(
        readings, SAMPLE_PIDS, work_folder, Batching(limit=max_batches, delay_s=delay_s)
    )


FIVE_PERSON_MAGNITUDES_SQL = f"""
WITH runs AS (
    SELECT 1 AS run_id, '' AS work_dir, {list(SAMPLE_PIDS)} AS pids,
           500 AS batch_size, 20 AS max_batches, 5 AS delay_s),
{REPLAY_SQL}
SELECT time, pid, mag FROM replayed
"""


def replay_by_column_job(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    table: str = "lineitem",
    column: str = "l_returnflag",
    values: Sequence[str] = ("A", "N", "R"),
    order_by: Sequence[str] = (),
    batch_size: int = replay.DEFAULT_BATCH_SIZE,
    max_batches: int | None = None,
    delay_s: float = 0,
) -> DataFrame:
    """Replay any table as CSV streams, one per value of a column, into one typed output.

    Each of the ``values`` has an input folder. Its rows are sorted by ``order_by``, then by all
    columns from left to right, nulls first, and written in full batches to numbered, headerless
    files. Batches are sent without delay by default; ``delay_s=10`` simulates a live run. Returns
    the output: batch_no and the table's columns, unchanged except that empty strings become null.
    """
    work_folder = resolve_working_folder(spark, work_dir, "table-replay")
    source_df = read_with_inferred_schema(spark, data_dir, table)
    batching = Batching(batch_size, max_batches, delay_s)
    return replay_table(source_df, column, values, order_by, work_folder, batching)


REPLAYED_ITEMS_SQL = """
WITH numbered AS (
    SELECT (row_number() OVER (PARTITION BY l_returnflag ORDER BY
        l_orderkey NULLS FIRST, l_partkey NULLS FIRST, l_suppkey NULLS FIRST,
        l_linenumber NULLS FIRST, l_quantity NULLS FIRST, l_extendedprice NULLS FIRST,
        l_discount NULLS FIRST, l_tax NULLS FIRST, l_linestatus NULLS FIRST, l_shipdate NULLS FIRST
    ) - 1) // 500 + 1 AS batch_no, *
    FROM lineitem WHERE l_returnflag IN ('A', 'N', 'R')),
sizes AS (
    SELECT count(batch_no) AS n
    FROM unnest(['A', 'N', 'R']) AS flags(flag) LEFT JOIN numbered ON flag = l_returnflag
    GROUP BY flag)
SELECT * REPLACE (nullif(l_linestatus, '') AS l_linestatus)
FROM numbered WHERE batch_no <= (SELECT min(n) // 500 FROM sizes)
"""


def configured_runs_magnitude_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Replay each configured run into its own CSV file and summarise the output per stream.

    A single streaming query handles any number of runs. A run with nothing to replay is reported
    and produces an empty file. Returns one row per run_id and pid, aggregated from
    ``runs/<run_id>/merged.csv``: n_rows, n_mag, mag_sum and mag_max.
    """
    work_folder = resolve_working_folder(spark, work_dir, "configured-runs")
    merged = replay_runs(*_read_runs_and_readings(spark, data_dir), work_folder)
    return merged.groupBy("run_id", "pid").agg(
        F.count("*").alias("n_rows"),
        F.count("mag").alias("n_mag"),
        F.sum("mag").alias("mag_sum"),
        F.max("mag").alias("mag_max"),
    )


RUN_MAGNITUDES_SQL = f"""
WITH runs AS (SELECT * FROM replay_runs), {REPLAY_SQL}
SELECT run_id, pid, count(*) AS n_rows, count(mag) AS n_mag, sum(mag) AS mag_sum,
       max(mag) AS mag_max
FROM replayed GROUP BY ALL
"""


def stream_setup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the input folder, checkpoint folder and reading count of each configured stream.

    This is a dry run that creates nothing; a misspelt pid shows up with 0 readings before a run
    starts. Returns one row per run_id and distinct listed pid: stream_dir, checkpoint_dir and
    n_rows.
    """
    return replay.build_stream_setup(
        replay.get_run_streams(*_read_runs_and_readings(spark, data_dir))
    )


STREAM_SETUP_SQL = f"""
WITH runs AS (SELECT * FROM replay_runs), {REPLAY_SQL}
SELECT run_id, pid, work_dir || '/' || pid || '/stream' AS stream_dir,
       work_dir || '/' || pid || '/checkpoint' AS checkpoint_dir, n_rows
FROM streams
"""


def replay_batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the full batches that each run replays and the readings left over.

    Returns one row per run_id: n_streams, batch_size (500 by default), batches_max (full batches in
    the shortest stream), batches (capped at the configured limit), rows_replayed and rows_left. A
    run without streams, or with a batch size or limit below 1, has no batches.
    """
    runs, readings = _read_runs_and_readings(spark, data_dir)
    return replay.compute_batch_counts(runs, replay.get_run_streams(runs, readings))


BATCH_COUNTS_SQL = f"""
WITH runs AS (SELECT * FROM replay_runs), {REPLAY_SQL}
SELECT run_id, n_streams, size AS batch_size, batches_max, batches,
       batches * size * n_streams AS rows_replayed, total - rows_replayed AS rows_left
FROM planned
"""


def replay_batch_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each run's readings to numbered, scheduled batches of equal size.

    Returns one row per run_id and replayed reading: row_no, pid, batch_no and line_no (both
    1-based), and due_s (the batch's send time in seconds from the start of the run).
    """
    runs, readings = _read_runs_and_readings(spark, data_dir)
    streams = replay.get_run_streams(runs, readings)
    batch_counts = replay.compute_batch_counts(runs, streams)
    return replay.assign_batches(
        runs, readings.select("row_no", "pid"), streams, batch_counts
    )


BATCH_ASSIGNMENT_SQL = f"""
WITH runs AS (SELECT * FROM replay_runs), {REPLAY_SQL}
SELECT run_id, row_no, pid, place // size + 1 AS batch_no, place % size + 1 AS line_no,
       place // size * delay AS due_s
FROM replayed
"""


def replay_files_with_tail(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batch_size: int = replay.DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Split all readings into ``streams/<pid>/stream/<batch_no>.csv``, including partial batches.

    Unlike a replay, this writes every reading that has a pid, so streams can reprocess the full
    history from the files. A file becomes visible only once it is complete. Returns one row per
    file: pid, batch_no, n_rows, first_row_no and last_row_no.
    """
    work_folder = require_empty_working_folder(spark, work_dir, "batch-files")
    readings = read_table(spark, data_dir, "accel_readings").filter(F.col("pid") != "")
    batched = replay.split_into_batches(readings, batch_size)
    files = write_batch_files(
        batched,
        "pid",
        format_sensor_line(),
        work_folder / "streams",
        work_folder / "manifest",
    )
    return files.drop("path")


BATCH_FILES_SQL = """
SELECT pid, batch_no, count(*) AS n_rows, min(row_no) AS first_row_no, max(row_no) AS last_row_no
FROM (SELECT *, (row_number() OVER (PARTITION BY pid ORDER BY row_no) - 1) // 500 + 1 AS batch_no
      FROM accel_readings WHERE pid <> '')
GROUP BY ALL
"""


def _read_runs_and_readings(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "replay_runs"), read_table(
        spark, data_dir, "accel_readings"
    )
