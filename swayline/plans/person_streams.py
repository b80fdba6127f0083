"""Streaming jobs over all persons' readings.

Uploads can arrive hours late, so none of these jobs uses a watermark or drops late data. All except
:func:`reading_dedup_stream` stream directly from the raw table's files: when rerun with the same
``work_dir``, they process only the files added since the previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swayline.folders import prepare_resumable_folder, resolve_working_folder
from swayline.operators import magnitudes
from swayline.operators.activity import sessionize
from swayline.operators.skew import Distribution
from swayline.operators.windows import SLIDING, TUMBLING, Windows
from swayline.plans.shared_sql import READINGS_SQL
from swayline.sources.tables import read_table, stream_table
from swayline.streaming.alerts import ImpactAlerts
from swayline.streaming.dedup import distinct_readings
from swayline.streaming.feed import feed_by, assign_ordered_deliveries
from swayline.streaming.outputs import UpsertTableOutput
from swayline.streaming.sensors import PersonFanout, PersonWindows
from swayline.streaming.tagging import TaggedReadings


def person_fanout_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Stream all readings into one output bucketed by person, and return per-person totals.

    A single query handles any number of persons, and ``PersonFanout.read_person`` reads one person
    back from their bucket. There are 32 ``buckets`` unless the first run specifies more. Rows with
    a null or empty pid are grouped under null. Returns one row per pid, aggregated from the output:
    n_rows, n_mag, mag_sum, first_time and last_time.
    """
    work_folder = resolve_working_folder(spark, work_dir, "fanout")
    fanout = PersonFanout(
        stream_table(spark, data_dir, "accel_readings"), work_folder, buckets
    )
    return (
        fanout.catch_up()
        .groupBy("pid")
        .agg(
            F.count("*").alias("n_rows"),
            F.count("mag").alias("n_mag"),
            F.sum("mag").alias("mag_sum"),
            F.min("time").alias("first_time"),
            F.max("time").alias("last_time"),
        )
    )


PERSON_TOTALS_SQL = f"""
WITH {READINGS_SQL}
SELECT nullif(pid, '') AS pid, count(*) AS n_rows, count(mag) AS n_mag, sum(mag) AS mag_sum,
       min(time) AS first_time, max(time) AS last_time
FROM readings GROUP BY ALL
"""


def reading_dedup_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate readings by pid and time, appending the magnitude of the first to arrive.

    Devices retry an upload when they miss its acknowledgement. Readings are streamed in row_no
    order, and the first is kept even if a later duplicate has different axis values. Readings with
    a null pid or time are dropped. Returns the output: pid, time, row_no and mag.
    """
    work_folder = prepare_resumable_folder(
        spark, work_dir, "distinct-readings", data_dir
    )
    readings = read_table(spark, data_dir, "accel_readings")
    deliveries = assign_ordered_deliveries(Distribution(readings, F.col("row_no")))
    with feed_by(readings, deliveries, work_folder) as feed:
        return feed.run(distinct_readings(feed.stream(), work_folder))


FIRST_ARRIVALS_SQL = f"""
WITH {READINGS_SQL}
SELECT pid, time, row_no, mag FROM readings WHERE pid IS NOT NULL AND time IS NOT NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY pid, time)
"""


def person_sliding_magnitude(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Aggregate each person's magnitude over 30-second windows that slide every 15 seconds.

    Returns the final aggregates, one row per pid and window: window_start, window_end, n_readings,
    mag_sum, mag_mean, mag_min and mag_max.
    """
    windows = _run_person_windows(spark, data_dir, work_dir, SLIDING)
    summary_columns = ("n_readings", "mag_sum", "mag_mean", "mag_min", "mag_max")
    return windows.select("pid", "window_start", "window_end", *summary_columns)


SLIDING_MAGNITUDES_SQL = f"""
WITH {READINGS_SQL}
SELECT pid, start AS window_start, start + INTERVAL 30 SECOND AS window_end, count(*) AS n_readings,
       sum(mag) AS mag_sum, avg(mag) AS mag_mean, min(mag) AS mag_min, max(mag) AS mag_max
FROM (SELECT *, time_bucket(INTERVAL 15 SECOND, time) - to_seconds(unnest([0, 15])) AS start
      FROM sound)
GROUP BY pid, start
"""


def cohort_window_magnitude(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Aggregate the magnitude across all persons per 30-second window, weighting persons equally.

    A mean over all readings would be biased towards devices with high sampling rates, so each
    person's mean magnitude (their level) is computed first. Returns one row per window_start:
    n_persons, n_readings, level_mean, level_min and level_max.
    """
    return magnitudes.cohort_levels(
        _run_person_windows(spark, data_dir, work_dir, TUMBLING)
    )


COHORT_LEVELS_SQL = f"""
WITH {READINGS_SQL}
SELECT window_start, count(*) AS n_persons, sum(n)::BIGINT AS n_readings, avg(level) AS level_mean,
       min(level) AS level_min, max(level) AS level_max
FROM (SELECT pid, window_start, count(*) AS n, avg(mag) AS level FROM sound GROUP BY ALL)
GROUP BY window_start
"""


def recording_sessions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sessionize each person's readings, splitting at gaps of more than 30 seconds.

    The streaming state holds 30-second windows rather than sessions: windows distribute evenly
    across the cluster, and a late reading that merges two sessions updates only one window. Returns
    one row per session, including open sessions: pid, first_time, last_time, n_readings, mag_mean
    and mag_max.
    """
    return sessionize(_run_person_windows(spark, data_dir, work_dir, TUMBLING))


SESSIONS_SQL = f"""
WITH {READINGS_SQL},
paused AS (
    SELECT *, time_ms - lag(time_ms) OVER (PARTITION BY pid ORDER BY time_ms) > 30000 AS after_pause
    FROM sound),
numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY pid ORDER BY time_ms) AS session
    FROM paused)
SELECT pid, min(time) AS first_time, max(time) AS last_time, count(*) AS n_readings,
       avg(mag) AS mag_mean, max(mag) AS mag_max
FROM numbered GROUP BY pid, session
"""


def latest_reading_per_person(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Upsert each person's latest magnitude into a table and report its staleness.

    The latest reading is selected by time, with ties broken by the highest row_no, so the result is
    independent of arrival order. Returns one row per pid: that reading's row_no, time and mag, the
    total n_readings, and silent_ms (its lag behind the latest reading across all persons).
    """
    work_folder = resolve_working_folder(spark, work_dir, "newest-readings")
    valid_readings = magnitudes.get_valid_readings(
        stream_table(spark, data_dir, "accel_readings")
    )
    latest_readings = magnitudes.newest_readings(valid_readings)
    output = UpsertTableOutput(
        latest_readings, ["pid"], work_folder, state_partitions=state_partitions
    )
    return magnitudes.with_staleness(output.catch_up())


LATEST_READINGS_SQL = f"""
WITH {READINGS_SQL}
SELECT pid, row_no, time, mag, count(*) OVER (PARTITION BY pid) AS n_readings,
       max(time_ms) OVER () - time_ms AS silent_ms
FROM sound QUALIFY row_number() OVER (PARTITION BY pid ORDER BY time_ms DESC, row_no DESC) = 1
"""


def impact_alerts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Raise an alert when a magnitude reaches 3 g, at most once every 30 seconds per person.

    A fall produces a burst of impacts but should trigger only one alert. The cooldown starts at the
    alert, and suppressed impacts don't extend it. Returns one row per alert: row_no, pid, time and
    mag of the triggering impact, and n_suppressed.
    """
    work_folder = resolve_working_folder(spark, work_dir, "alerts")
    return ImpactAlerts(
        stream_table(spark, data_dir, "accel_readings"), work_folder
    ).catch_up()


IMPACT_ALERTS_SQL = f"""
WITH RECURSIVE {READINGS_SQL},
impacts AS (SELECT * FROM sound WHERE mag >= 3),
alerts AS (
    SELECT pid, min(time_ms) AS alert_ms FROM impacts GROUP BY pid
    UNION ALL
    SELECT pid, min(time_ms) FROM alerts JOIN impacts USING (pid)
    WHERE time_ms >= alert_ms + 30000 GROUP BY pid)
SELECT row_no, pid, time, mag, count(*) OVER (PARTITION BY pid, alert_ms) - 1 AS n_suppressed
FROM alerts JOIN impacts USING (pid) WHERE time_ms >= alert_ms AND time_ms < alert_ms + 30000
QUALIFY row_number() OVER (PARTITION BY pid, alert_ms ORDER BY time_ms, row_no) = 1
"""


def diary_tagged_stream(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Tag each reading with the matching activity from the person's diary and append it.

    An entry matches readings from its start (inclusive) to its end (exclusive). Where entries
    overlap, the lowest label_id takes precedence. Returns the output: row_no, pid, time, mag,
    label_id and activity (null if no entry matches), and disputed (true if the entries conflict).
    """
    work_folder = resolve_working_folder(spark, work_dir, "tagged-readings")
    readings = stream_table(spark, data_dir, "accel_readings")
    return TaggedReadings(
        readings, read_table(spark, data_dir, "activity_labels"), work_folder
    ).catch_up()


TAGGED_READINGS_SQL = f"""
WITH {READINGS_SQL}
SELECT row_no, sound.pid, time, mag, min(label_id) AS label_id,
       arg_min(activity, label_id) AS activity, count(DISTINCT activity) > 1 AS disputed
FROM sound LEFT JOIN (FROM activity_labels WHERE activity IS NOT NULL) AS entries
    ON sound.pid = entries.pid AND start_ms <= time_ms AND time_ms < end_ms
GROUP BY row_no, sound.pid, time, mag
"""


def _run_person_windows(
    spark: SparkSession, data_dir: str, work_dir: str | None, windows: Windows
) -> DataFrame:
    work_folder = (
        resolve_working_folder(spark, work_dir, "person-windows")
        / f"summaries_every_{windows.slide_s}s"
    )
    valid_readings = magnitudes.get_valid_readings(
        stream_table(spark, data_dir, "accel_readings")
    )
    return PersonWindows(valid_readings, windows, work_folder).catch_up()
