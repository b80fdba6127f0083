"""Data quality audits of the data delivered by senders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swayline.operators import audits
from swayline.operators.lines import sensor_lines
from swayline.plans.shared_sql import READINGS_SQL, SENSOR_LINES_SQL
from swayline.sources.tables import read_landed_files, read_valid_readings, read_table


def folder_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, empty, out-of-order and duplicate files per input folder.

    Senders number their files sequentially from 1, which exposes problems that a stream cannot
    detect by itself. Returns one row per folder with:

    - n_files: total files received
    - n_resent: repeat deliveries of a file number
    - n_conflicting: file numbers delivered with different contents
    - n_missing: file numbers below the maximum that never arrived
    - n_empty: files with no content
    - n_out_of_order: files that landed after a higher-numbered file
    - last_landed_at: latest arrival time
    """
    return audits.audit_deliveries(read_table(spark, data_dir, "landed_files"))


DELIVERY_AUDIT_SQL = """
SELECT folder, count(*) AS n_files, count(*) - count(DISTINCT file_no) AS n_resent,
       count(DISTINCT file_no) FILTER (n_bodies > 1) AS n_conflicting,
       greatest(max(file_no), 0) - count(DISTINCT file_no) FILTER (file_no > 0) AS n_missing,
       count(*) FILTER (body IS NULL OR body = '') AS n_empty,
       count(*) FILTER (overtaken) AS n_out_of_order, max(landed_at) AS last_landed_at
FROM (SELECT *, count(DISTINCT body) OVER (PARTITION BY folder, file_no) AS n_bodies,
             EXISTS (SELECT 1 FROM landed_files AS other
                     WHERE other.folder = own.folder AND other.file_no > own.file_no
                           AND other.landed_at < own.landed_at) AS overtaken
      FROM landed_files AS own)
GROUP BY folder
"""


def upload_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the upload delay of readings per input folder.

    This shows which senders' data a watermark on the sensor streams would drop as late. Delay is
    measured in whole seconds from a complete reading's event time to its file's arrival, and is
    negative if the device clock runs ahead. Returns one row per folder with n_readings, the number
    of readings at least a minute, an hour and a day late, min_delay_s and max_delay_s.
    """
    return audits.upload_delays(sensor_lines(read_landed_files(spark, data_dir)))


UPLOAD_DELAYS_SQL = f"""
WITH {SENSOR_LINES_SQL}
SELECT folder, count(*) AS n_readings, count(*) FILTER (delay_s >= 60) AS n_minute_late,
       count(*) FILTER (delay_s >= 3600) AS n_hour_late,
       count(*) FILTER (delay_s >= 86400) AS n_day_late,
       min(delay_s) AS min_delay_s, max(delay_s) AS max_delay_s
FROM (SELECT folder, (epoch_us(landed_at) - epoch_us(time)) // 1000000 AS delay_s FROM complete)
GROUP BY folder
"""


def person_stream_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each person's stream for missing values, duplicates, out-of-order rows and gaps.

    Returns one row per pid with:

    - n_rows: total rows
    - n_no_time: rows with a null timestamp
    - n_bad_axes: rows with a null or non-finite axis
    - n_repeated_times: duplicate timestamps
    - n_out_of_order: rows that arrived after a row with a later timestamp
    - max_lag_ms: maximum lag of an out-of-order row
    - longest_gap_ms: longest gap between consecutive timestamps

    Timestamps are used as is, so an unset device clock shows up as a very large lag or gap.
    """
    return audits.audit_streams(read_table(spark, data_dir, "accel_readings"))


STREAM_QUALITY_SQL = f"""
WITH {READINGS_SQL}
SELECT pid, count(*) AS n_rows, count(*) - count(time_ms) AS n_no_time,
       count(*) - count(mag) AS n_bad_axes,
       count(time_ms) - count(DISTINCT time_ms) AS n_repeated_times,
       count(*) FILTER (lag_ms > 0) AS n_out_of_order, coalesce(max(lag_ms), 0) AS max_lag_ms,
       max(nullif(gap_ms, 0)) AS longest_gap_ms
FROM (SELECT *, max(time_ms) OVER (PARTITION BY pid ORDER BY row_no) - time_ms AS lag_ms,
             time_ms - lag(time_ms) OVER (PARTITION BY pid ORDER BY time_ms) AS gap_ms
      FROM readings WHERE pid IS NOT NULL)
GROUP BY pid
"""


def sensor_fault_report(
    spark: SparkSession, data_dir: str, clip_g: float = audits.CLIP_G
) -> DataFrame:
    """Find devices whose readings are well-formed but indicate a sensor fault.

    These readings pass validation but distort the magnitudes. Returns one row per pid with:

    - n_readings: total valid readings
    - n_zero: readings with zero magnitude (not even gravity)
    - n_clipped: readings with an axis at the limit of its range
    - n_windows: 30-second windows with readings
    - n_stuck_windows: windows with ten or more readings, all identical while time advanced
    """
    return audits.detect_sensor_faults(read_valid_readings(spark, data_dir), clip_g)


SENSOR_FAULTS_SQL = f"""
WITH {READINGS_SQL},
stuck AS (
    SELECT pid, window_start, true AS is_stuck FROM sound GROUP BY ALL
    HAVING count(*) >= 10 AND count(DISTINCT (x, y, z)) = 1 AND count(DISTINCT time_ms) > 1)
SELECT pid, count(*) AS n_readings, count(*) FILTER (mag = 0) AS n_zero,
       count(*) FILTER (abs(x) >= 4 OR abs(y) >= 4 OR abs(z) >= 4) AS n_clipped,
       count(DISTINCT window_start) AS n_windows,
       count(DISTINCT window_start) FILTER (is_stuck) AS n_stuck_windows
FROM sound LEFT JOIN stuck USING (pid, window_start) GROUP BY pid
"""


def tick_counter_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing ticks from gaps in each source's counter.

    The counter increments by one per tick, so any values missing between two delivered values were
    lost, regardless of delivery order. Returns one row per gap with source_id, first_missing,
    last_missing and n_missing.
    """
    return audits.find_counter_gaps(read_table(spark, data_dir, "rate_ticks"))


COUNTER_GAPS_SQL = """
SELECT source_id, previous + 1 AS first_missing, tick_value - 1 AS last_missing,
       tick_value - previous - 1 AS n_missing
FROM (SELECT *, lag(tick_value) OVER (PARTITION BY source_id ORDER BY tick_value) AS previous
      FROM rate_ticks)
WHERE tick_value - previous > 1
"""
