"""Jobs that process the archive of sensor CSV files landed in the watched folders.

The line format is ``time,pid,x,y,z``. Time is either 13-digit epoch milliseconds or a timestamp
string, which is UTC unless it has an offset. Unparseable fields become null and never fail a job.

Streaming jobs replay each archived file as a separate file. With ``pack_files`` they are compacted
into a few large files, which is much faster for a large archive. An interrupted stream resumes
when its job is rerun with the same ``work_dir``.
"""

from __future__ import annotations

from contextlib import ExitStack
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swayline.folders import (
    require_empty_working_folder,
    prepare_resumable_folder,
    resolve_working_folder,
)
from swayline.functions.clock import to_epoch_micros
from swayline.functions.sensor import magnitude
from swayline.operators.lines import SENSOR_SCHEMA, sensor_lines
from swayline.operators.skew import Distribution
from swayline.plans.shared_sql import READINGS_SQL, SENSOR_LINES_SQL
from swayline.session import get_core_count
from swayline.sinks.exports import publish_magnitudes
from swayline.sinks.readings import ReadingsTable, ValidatedLines
from swayline.sinks.reports import write_report
from swayline.sinks.tables import LOAD_COLUMN, AppendOnlyTable
from swayline.sources.sensor_files import Inbox
from swayline.sources.tables import read_landed_files, read_table
from swayline.streaming import control
from swayline.streaming.corrections import CorrectedWindows
from swayline.streaming.feed import (
    Feed,
    feed_by,
    feed_files,
    parse_file_id,
    assign_ordered_deliveries,
)
from swayline.streaming.health import HealthMonitor, MonitoredStream
from swayline.streaming.outputs import AppendFileOutput
from swayline.streaming.sensors import (
    FILES_PER_CORE,
    LandedWindows,
    build_magnitude_csv_output,
)

_PUBLISHED_TOTALS_SCHEMA = (
    "month date, pid string, n_rows bigint, n_mag bigint, mag_sum double"
)


def typed_sensor_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every line of the landed files into a typed row with its file ID and line number.

    Only blank lines are skipped. They still count towards line numbers, so any unexpected value can
    be traced to its source line. Returns file_id, line_no (1-based), time, pid, x, y and z.
    """
    lines = sensor_lines(read_landed_files(spark, data_dir))
    return lines.select("file_id", "line_no", *SENSOR_SCHEMA.names)


TYPED_LINES_SQL = (
    f"WITH {SENSOR_LINES_SQL} SELECT file_id, line_no, time, pid, x, y, z FROM typed"
)


def folder_magnitude_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pack_files: bool = False,
) -> DataFrame:
    """Replay files into a watched folder, and append each line's time, pid and mag to CSV files.

    This reprocesses the archive with the query used for live folders, and stops it once every file
    is read. Nothing is filtered: headers and malformed lines produce rows with nulls. Returns the
    output's time, pid and mag.
    """
    work = prepare_resumable_folder(spark, work_dir, "folder-stream", data_dir)
    files = read_table(spark, data_dir, "landed_files")
    with feed_files(
        files, _delivery_number(files, at_least=1), work, pack_files
    ) as feed:
        return feed.run(
            build_magnitude_csv_output(Inbox(feed.inbox).sensor_lines(), work)
        )


LINE_MAGNITUDES_SQL = f"WITH {SENSOR_LINES_SQL} SELECT time, pid, mag FROM typed"


def watched_folders_to_csv_job(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pack_files: bool = False,
) -> DataFrame:
    """Stream the files by month, publishing all magnitudes as one CSV file after each month.

    The query keeps running while its committed output overwrites ``merged/magnitudes/merged.csv``,
    and stops after the last month. One row per publication and pid, aggregated from that file:
    month (its first day), pid, n_rows, n_mag and mag_sum.
    """
    work = prepare_resumable_folder(spark, work_dir, "published-magnitudes", data_dir)
    files = read_table(spark, data_dir, "landed_files")
    month_start = F.unix_date(F.trunc(F.col("landed_at").cast("date"), "month"))
    publications = AppendOnlyTable(
        work / "publications", StructType.fromDDL(_PUBLISHED_TOTALS_SCHEMA)
    )
    agg_exprs = F.count("*"), F.count("mag"), F.sum("mag")
    with feed_files(files, month_start, work, pack_files) as feed:
        output = build_magnitude_csv_output(_stream_typed_lines(feed), work)
        with output.running(control.AS_FILES_ARRIVE) as query:
            for epoch_day in feed.one_by_one():
                control.drain(query)
                published = publish_magnitudes(output.read(), work)
                totals = published.groupBy(
                    F.date_from_unix_date(F.lit(epoch_day)), "pid"
                ).agg(*agg_exprs)
                publications.append_trigger(
                    totals.toDF(*publications.schema.names), epoch_day
                )
    return publications.history().drop(LOAD_COLUMN)


PUBLISHED_TOTALS_SQL = f"""
WITH {SENSOR_LINES_SQL}
SELECT month, pid, count(*) AS n_rows, count(mag) AS n_mag, sum(mag) AS mag_sum
FROM typed JOIN (SELECT DISTINCT date_trunc('month', landed_at)::DATE AS month FROM landed_files)
    ON date_trunc('month', landed_at) <= month
GROUP BY ALL
"""


def magnitude_stream_restart(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream the files in two runs that share a checkpoint, and count each file's output rows.

    This simulates an outage. The second half of the files lands while the stream is stopped, the
    restart reads only those, and a final restart is a no-op. One row per file_id, aggregated from
    the output: n_rows, n_timed, n_mag and mag_sum.
    """
    work = prepare_resumable_folder(spark, work_dir, "restarted-stream", data_dir)
    files = read_table(spark, data_dir, "landed_files")
    derived_columns = {"mag": magnitude(), "file_id": parse_file_id(F.col("file_name"))}
    with feed_files(files, _delivery_number(files), work) as feed:
        output = AppendFileOutput(
            _stream_typed_lines(feed)
            .withColumns(derived_columns)
            .select("time", "pid", *derived_columns),
            work,
        )
        for deliveries in feed.halves():
            for delivery in deliveries:
                feed.release(delivery)
            output.catch_up()
        output_rows = output.catch_up()
    return output_rows.groupBy("file_id").agg(
        F.count("*").alias("n_rows"),
        F.count("time").alias("n_timed"),
        F.count("mag").alias("n_mag"),
        F.sum("mag").alias("mag_sum"),
    )


FILE_TOTALS_SQL = f"""
WITH {SENSOR_LINES_SQL}
SELECT file_id, count(*) AS n_rows, count(time) AS n_timed, count(mag) AS n_mag,
       sum(mag) AS mag_sum
FROM typed GROUP BY file_id
"""


def landed_window_magnitude(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pack_files: bool = False,
) -> DataFrame:
    """Maintain a table of magnitude aggregates per person and 30-second window as files arrive.

    Each trigger upserts the windows affected by its files, even if the data is months late. Lines
    missing any of their five values are dropped and counted in the report. One row per pid and
    window_start: n_readings, mag_sum and mag_max.
    """
    work = prepare_resumable_folder(spark, work_dir, "landed-windows", data_dir)
    files = read_table(spark, data_dir, "landed_files")
    with feed_files(files, _delivery_number(files), work, pack_files) as feed:
        output = LandedWindows(Inbox(feed.inbox).sensor_lines(), work)
        windows = feed.run(output)
    write_report(work, lines_left_out=output.lines_left_out())
    return windows.select("pid", "window_start", "n_readings", "mag_sum", "mag_max")


LANDED_WINDOWS_SQL = f"""
WITH {SENSOR_LINES_SQL}
SELECT pid, time_bucket(INTERVAL 30 SECOND, time) AS window_start, count(*) AS n_readings,
       sum(mag) AS mag_sum, max(mag) AS mag_max
FROM complete GROUP BY ALL
"""


def stream_health_monitor(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    streams: int = 2,
    trigger_s: float = 0,
    stall_after_s: float = 60,
) -> DataFrame:
    """Hash-partition the folders across magnitude streams, and log their health as files arrive.

    A health check runs after each round of deliveries and once all files are processed. Each check
    logs one row per stream: status, input and processing rates, trigger duration, files processed,
    the backlog in files and bytes, and two flags: falling_behind if the backlog has grown, and
    stalled if no pending file has completed for ``stall_after_s`` seconds.
    """
    work = prepare_resumable_folder(
        spark, work_dir, "watched-streams", data_dir, streams
    )
    files = read_table(spark, data_dir, "landed_files")
    delivery_no = _delivery_number(files)
    shard = F.pmod(F.hash("folder"), F.lit(streams))
    with ExitStack() as stack:
        feeds, monitored_streams = [], []
        for shard_id in range(streams):
            name = f"sensors_{shard_id}"
            feed = stack.enter_context(
                feed_files(files.filter(shard == shard_id), delivery_no, work / name)
            )
            output = build_magnitude_csv_output(_stream_typed_lines(feed), work / name)
            query = stack.enter_context(
                output.running(control.TriggerPolicy(trigger_s))
            )
            feeds.append(feed)
            monitored_streams.append(
                MonitoredStream(name, query, feed.inbox, output.checkpoint)
            )

        monitor = HealthMonitor(monitored_streams, work / "health", stall_after_s)
        for deliveries in zip_longest(*(feed.pending() for feed in feeds)):
            for feed, delivery in zip(feeds, deliveries):
                if delivery is not None:
                    feed.release(delivery)
            monitor.check()
        for stream in monitored_streams:
            control.drain(stream.query)
        monitor.check()
    return monitor.read()


def landed_line_quarantine(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write valid lines as typed rows, and quarantine invalid ones with their source and a reason.

    The reason is the first match among ``header``, ``field_count``, ``no_pid``, ``bad_time`` and
    ``bad_axis``. The job fails unless the two tables together contain every non-blank line.
    Returns the quarantine table: file_id, line_no, reason and the raw line.
    """
    work = require_empty_working_folder(spark, work_dir, "validation")
    lines = ValidatedLines(work / "lines")
    accepted_count, rejected_count = lines.write(read_landed_files(spark, data_dir))
    write_report(work, accepted_lines=accepted_count, rejected_lines=rejected_count)
    return lines.rejected()


REJECTED_LINES_SQL = f"""
WITH {SENSOR_LINES_SQL}
SELECT file_id, line_no,
       CASE WHEN line = 'time,pid,x,y,z' THEN 'header' WHEN n_fields <> 5 THEN 'field_count'
            WHEN pid IS NULL THEN 'no_pid' WHEN time IS NULL THEN 'bad_time'
            WHEN mag IS NULL THEN 'bad_axis' END AS reason,
       line
FROM typed WHERE reason IS NOT NULL
"""


def readings_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the landed files into the ``readings`` table, which is seeded from the raw readings.

    The table is keyed by pid and time. A landed line overwrites a stored reading, and the latest
    line to land takes precedence, so the merge is idempotent. Incomplete rows and lines are dropped
    and counted in the report. Returns pid, time, x, y, z and the action: ``kept``, ``inserted`` or
    ``updated``.
    """
    work = resolve_working_folder(spark, work_dir, "readings-upsert")
    table = ReadingsTable(work / "readings")
    dropped_row_count = 0
    if table.is_new():
        dropped_row_count = table.load_raw(
            read_table(spark, data_dir, "accel_readings")
        )
    dropped_line_count = table.merge_files(read_landed_files(spark, data_dir))
    write_report(
        work, raw_rows_left_out=dropped_row_count, lines_left_out=dropped_line_count
    )
    return table.readings()


MERGED_READINGS_SQL = f"""
WITH {READINGS_SQL}, {SENSOR_LINES_SQL},
stored AS (SELECT * FROM sound QUALIFY row_no = max(row_no) OVER (PARTITION BY pid, time)),
landed AS (
    SELECT * FROM complete QUALIFY 1 = row_number() OVER (
        PARTITION BY pid, time ORDER BY landed_at DESC, file_id DESC, line_no DESC))
SELECT pid, time, coalesce(landed.x, stored.x) AS x, coalesce(landed.y, stored.y) AS y,
       coalesce(landed.z, stored.z) AS z,
       CASE WHEN file_id IS NULL THEN 'kept' WHEN row_no IS NULL THEN 'inserted'
            ELSE 'updated' END AS action
FROM stored FULL JOIN landed USING (pid, time)
"""


def corrected_window_refresh_job(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Build each person's window magnitudes from the raw readings, and refresh them as files land.

    Each (pid, time) uses the latest complete line to land, falling back to the last valid raw row.
    Superseded readings are excluded, so even an old window's sum and maximum may decrease. One row
    per pid and window_start, from the final table: n_readings, mag_sum and mag_max.
    """
    work = prepare_resumable_folder(spark, work_dir, "corrected-windows", data_dir)
    files = read_table(spark, data_dir, "landed_files").select(
        "file_id", "landed_at", "body"
    )
    with feed_by(files, _delivery_number(files, at_least=3), work) as feed:
        windows = CorrectedWindows(feed.stream(), work)
        windows.load_history(read_table(spark, data_dir, "accel_readings"))
        return feed.run(windows)


CORRECTED_WINDOWS_SQL = f"""
SELECT pid, time_bucket(INTERVAL 30 SECOND, time) AS window_start, count(*) AS n_readings,
       sum(mag) AS mag_sum, max(mag) AS mag_max
FROM (SELECT *, sqrt(x * x + y * y + z * z) AS mag FROM ({MERGED_READINGS_SQL})) GROUP BY ALL
"""


def _delivery_number(files: DataFrame, at_least: int = 2) -> Column:
    """Return a column that assigns each archived file a replay delivery number by arrival time."""
    arrival_times = Distribution(files, to_epoch_micros(F.col("landed_at")))
    return assign_ordered_deliveries(arrival_times, at_least, FILES_PER_CORE)


def _stream_typed_lines(feed: Feed) -> DataFrame:
    """Stream a feed's lines as typed rows, capping the number of files per trigger."""
    return Inbox(
        feed.inbox, FILES_PER_CORE * get_core_count(feed.inbox.spark)
    ).sensor_lines()
