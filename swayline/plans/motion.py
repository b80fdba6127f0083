"""Per-person motion metrics, computed from the magnitude of the stored readings.

Only readings with a pid, a time and finite axes are included. Windows are 30 seconds long, and a
window's *intensity* is the mean absolute deviation of its magnitudes from 1 g (a device at rest).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from swayline.operators.activity import daily_activity
from swayline.operators.features import magnitude_quantiles, motion_features
from swayline.operators.rhythm import compute_dominant_frequencies
from swayline.operators.signal import resample, smooth
from swayline.plans.shared_sql import INTENSITIES_SQL, READINGS_SQL
from swayline.sources.tables import read_valid_readings


def daily_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise recorded time, active time and the longest activity bout per person and day.

    Durations are counted in whole windows, and a window is active if its intensity is at least
    0.1 g. Returns one row per pid and UTC day: n_readings, recorded_s, active_s, longest_bout_s
    (the longest run of consecutive active windows), intensity_mean over the windows, and mag_max.
    """
    return daily_activity(read_valid_readings(spark, data_dir))


DAILY_ACTIVITY_SQL = f"""
WITH {INTENSITIES_SQL},
ranked AS (
    SELECT *, window_start::DATE AS day, intensity >= 0.1 AS active,
           epoch(window_start) / 30
               - row_number() OVER (PARTITION BY pid, day, active ORDER BY window_start) AS bout
    FROM intensities),
measured AS (SELECT *, count(*) OVER (PARTITION BY pid, day, active, bout) AS length FROM ranked)
SELECT pid, day, sum(n)::BIGINT AS n_readings, 30 * count(*) AS recorded_s,
       30 * count(*) FILTER (active) AS active_s,
       30 * coalesce(max(length) FILTER (active), 0) AS longest_bout_s,
       avg(intensity) AS intensity_mean, max(mag_max) AS mag_max
FROM measured GROUP BY pid, day
"""


def smoothed_magnitude(
    spark: SparkSession, data_dir: str, span_ms: int = 5000
) -> DataFrame:
    """Smooth each person's magnitude with a trailing moving average, five seconds by default.

    Averaging dampens individual steps and spikes. The window frame includes all readings with the
    current timestamp and excludes those exactly ``span_ms`` earlier. Returns one row per reading:
    row_no, pid, time, mag, n_readings in the frame, and mag_smooth.
    """
    return smooth(read_valid_readings(spark, data_dir), span_ms)


SMOOTHED_MAGNITUDES_SQL = f"""
WITH {READINGS_SQL}
SELECT row_no, pid, time, mag, count(*) OVER span AS n_readings, avg(mag) OVER span AS mag_smooth
FROM sound
WINDOW span AS (PARTITION BY pid ORDER BY time_ms RANGE BETWEEN 4999 PRECEDING AND CURRENT ROW)
"""


def resampled_magnitude(
    spark: SparkSession, data_dir: str, max_gap_s: int = 5
) -> DataFrame:
    """Resample each person's magnitude to one-second intervals, interpolating short gaps.

    Resampling makes devices with different sampling rates comparable. Readings are averaged per
    second. Missing seconds between two measured ones at most ``max_gap_s`` apart are linearly
    interpolated. Returns one row per pid and second: time, n_readings (0 if interpolated) and mag.
    """
    return resample(read_valid_readings(spark, data_dir), max_gap_s)


RESAMPLED_MAGNITUDES_SQL = f"""
WITH {READINGS_SQL},
measured AS (
    SELECT pid, time_bucket(INTERVAL 1 SECOND, time) AS start, count(*) AS n, avg(mag) AS level
    FROM sound GROUP BY ALL),
linked AS (
    SELECT *, epoch(lead(start) OVER later - start)::BIGINT AS gap, lead(level) OVER later AS goal
    FROM measured WINDOW later AS (PARTITION BY pid ORDER BY start))
SELECT pid, start AS time, n AS n_readings, level AS mag FROM measured
UNION ALL
SELECT pid, start + to_seconds(step), 0, level + (goal - level) * step / gap
FROM (SELECT *, unnest(range(1, gap)) AS step FROM linked WHERE gap <= 5)
"""


def window_motion_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of the magnitude per person and 30-second window.

    Returns one row per pid and window_start: n_readings, mag_mean, mag_sd (population standard
    deviation), the exact mag_median, mag_range, intensity, and mean_step (the mean absolute
    difference between consecutive readings).
    """
    return motion_features(read_valid_readings(spark, data_dir))


MOTION_FEATURES_SQL = f"""
WITH {READINGS_SQL}
SELECT pid, window_start, count(*) AS n_readings, avg(mag) AS mag_mean, stddev_pop(mag) AS mag_sd,
       median(mag) AS mag_median, max(mag) - min(mag) AS mag_range,
       avg(abs(mag - 1)) AS intensity, avg(abs(mag - previous)) AS mean_step
FROM (SELECT *, lag(mag) OVER (PARTITION BY pid, window_start ORDER BY time_ms, row_no) AS previous
      FROM sound)
GROUP BY pid, window_start
"""


def window_dominant_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dominant frequency, such as the step rate, per person and 30-second window.

    Candidate frequencies range from 0.5 to 4 Hz in whole cycles per window, and require more than
    two readings per cycle. Actual timestamps are used, without resampling. Returns one row per pid
    and window_start with at least 31 readings: n_readings, the peak amplitude, and peak_hz (the
    lowest frequency with that amplitude). A constant signal has amplitude 0 and a null peak_hz.
    """
    return compute_dominant_frequencies(read_valid_readings(spark, data_dir))


DOMINANT_FREQUENCIES_SQL = f"""
WITH {READINGS_SQL},
centred AS (
    SELECT pid, window_start, count(*) OVER w AS n_readings, mag - avg(mag) OVER w AS swing,
           2 * pi() * (time_ms - epoch_ms(window_start)) / 30000 AS angle
    FROM sound WINDOW w AS (PARTITION BY pid, window_start)),
spectrum AS (
    SELECT pid, window_start, n_readings, k, 2 / n_readings
           * sqrt(sum(swing * cos(k * angle)) ** 2 + sum(swing * sin(k * angle)) ** 2) AS a
    FROM centred, range(15, 121) AS cycles(k) WHERE 2 * k < n_readings GROUP BY 1, 2, 3, 4)
SELECT pid, window_start, n_readings, if(top < 1e-9, 0, top) AS amplitude,
       min(k / 30) FILTER (top >= 1e-9 AND a >= top - 1e-9) AS peak_hz
FROM (SELECT *, max(a) OVER (PARTITION BY pid, window_start) AS top FROM spectrum)
GROUP BY pid, window_start, n_readings, top
"""


def magnitude_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and the 90th and 99th percentiles of each person's magnitude.

    These show a person's typical and extreme values, for example to set an alert threshold.
    Returns one row per pid: the exact n_readings, and p50, p90 and p99, each with a rank error of
    at most 0.05%.
    """
    return magnitude_quantiles(read_valid_readings(spark, data_dir))
