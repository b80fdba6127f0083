"""Jobs that train models on the stored readings and apply them.

Models operate on 30-second windows per person. A window's *intensity* is the mean absolute
deviation of its magnitudes from 1 g. Persons whose pid ends in 0, 1 or 2 are held out of
supervised training.
"""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swayline.folders import materialize, resolve_working_folder
from swayline.models import calibration, classifier, levels
from swayline.models.forecast import Forecaster, forecast_rmse, build_lag_features
from swayline.models.holdout import is_held_out
from swayline.operators.diary import label_windows
from swayline.operators.magnitudes import window_intensities, window_start
from swayline.plans.shared_sql import INTENSITIES_SQL, READINGS_SQL
from swayline.sinks.reports import write_report
from swayline.sources.tables import read_valid_readings, read_table


def activity_level_clusters(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Cluster all persons' 30-second windows into three activity levels.

    Runs up to 20 iterations of k-means on the intensity and writes the centroids to a report.
    Returns one row per person and window: pid, window_start, intensity, level (0 is least active)
    and centre (the level's centroid).
    """
    windows = materialize(window_intensities(read_valid_readings(spark, data_dir)))
    centroids = levels.fit_centroids(windows)
    write_report(resolve_working_folder(spark, work_dir, "levels"), centres=centroids)
    clustered = levels.with_level(windows, centroids)
    return clustered.select("pid", window_start(), "intensity", "level", "centre")


ACTIVITY_LEVELS_SQL = f"""
WITH RECURSIVE {INTENSITIES_SQL},
fits AS (
    SELECT 0 AS step, [0.0, 0.2, 0.6]::DOUBLE[] AS c
    UNION ALL
    SELECT step + 1, [coalesce(avg(intensity) FILTER (place = 1), c[1]),
                      coalesce(avg(intensity) FILTER (place = 2), c[2]),
                      coalesce(avg(intensity) FILTER (place = 3), c[3])]
    FROM (SELECT *, [abs(intensity - v) FOR v IN c] AS d, list_position(d, list_min(d)) AS place
          FROM intensities JOIN fits ON step < 20)
    GROUP BY step, c)
SELECT pid, window_start, intensity, place - 1 AS level, c[place] AS centre
FROM (SELECT *, [abs(intensity - v) FOR v IN c] AS d, list_position(d, list_min(d)) AS place
      FROM intensities JOIN fits ON step = 20)
"""


def sensor_offset_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the axis offsets that bring each device's magnitude at rest close to 1 g.

    An offset makes a stationary device appear to move. Returns one row per pid with at least three
    stationary windows: n_still, offset_x, offset_y, offset_z, error_before and error_after (the
    RMSE of those windows against 1 g, before and after calibration).
    """
    return calibration.fit_offsets(
        calibration.find_stationary_points(read_valid_readings(spark, data_dir))
    )


SENSOR_OFFSETS_SQL = f"""
WITH RECURSIVE {READINGS_SQL},
points AS (
    SELECT pid, avg(x) AS px, avg(y) AS py, avg(z) AS pz FROM sound GROUP BY pid, window_start
    HAVING count(*) >= 10 AND greatest(stddev_pop(x), stddev_pop(y), stddev_pop(z)) < 0.013),
fits AS (
    SELECT DISTINCT pid, 0 AS step, 0::DOUBLE AS ox, 0::DOUBLE AS oy, 0::DOUBLE AS oz FROM points
    UNION ALL
    SELECT pid, step + 1, avg(px - coalesce((px - ox) / d, 0)),
           avg(py - coalesce((py - oy) / d, 0)), avg(pz - coalesce((pz - oz) / d, 0))
    FROM (SELECT *, nullif(list_distance([px, py, pz], [ox, oy, oz]), 0) AS d
          FROM fits JOIN points USING (pid) WHERE step < 20)
    GROUP BY pid, step)
SELECT pid, count(*) AS n_still, ox AS offset_x, oy AS offset_y, oz AS offset_z,
       sqrt(avg((list_distance([px, py, pz], [0, 0, 0]) - 1) ** 2)) AS error_before,
       sqrt(avg((list_distance([px, py, pz], [ox, oy, oz]) - 1) ** 2)) AS error_after
FROM fits JOIN points USING (pid) WHERE step = 20 GROUP BY ALL HAVING n_still >= 3
"""


def activity_classifier(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Train an activity classifier on diary labels and score all windows, including held-out ones.

    Each window is labelled by the first diary entry that fully covers it. The job reports the
    accuracy on held-out persons and, if ``model_dir`` is given, saves the Spark ML pipeline to that
    new folder. Returns one row per window with at least ten readings: pid, window_start, label,
    held_out and predicted.
    """
    features = materialize(
        classifier.window_features(read_valid_readings(spark, data_dir))
    )
    labelled = label_windows(features, read_table(spark, data_dir, "activity_labels"))
    windows = materialize(labelled.withColumn("held_out", is_held_out()))

    training = windows.filter(~F.col("held_out") & F.col("label").isNotNull())
    model = classifier.train(training)
    if model_dir is not None:
        model.save(model_dir)
    predictions = classifier.predict(model, windows)
    accuracy = classifier.accuracy(predictions.filter("held_out"))
    write_report(
        resolve_working_folder(spark, work_dir, "classifier"),
        held_out_accuracy=accuracy,
    )
    return predictions.select("pid", window_start(), "label", "held_out", "predicted")


def next_window_forecast(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fit and apply a model that forecasts a window's intensity from the previous two windows.

    The job reports the least-squares coefficients and the RMSE on held-out persons. Returns one row
    per window that directly follows two others of the same person: pid, window_start, held_out,
    intensity and forecast (null if the fit has no unique solution).
    """
    examples = build_lag_features(
        window_intensities(read_valid_readings(spark, data_dir))
    )
    examples = materialize(examples.withColumn("held_out", is_held_out()))

    model = Forecaster.fit(examples.filter(~F.col("held_out")))
    forecast = F.lit(None).cast("double") if model is None else model.forecast()
    forecasts = examples.withColumn("forecast", forecast)
    write_report(
        resolve_working_folder(spark, work_dir, "forecast"),
        coefficients=model and asdict(model),
        held_out_rms_error=forecast_rmse(forecasts.filter("held_out")),
    )
    return forecasts.select("pid", window_start(), "held_out", "intensity", "forecast")


INTENSITY_FORECASTS_SQL = f"""
WITH {INTENSITIES_SQL},
examples AS (
    SELECT *, pid[-1] IN ('0', '1', '2') AS held_out,
           lag(intensity) OVER person AS a, lag(intensity, 2) OVER person AS b
    FROM intensities WINDOW person AS (PARTITION BY pid ORDER BY window_start)
    QUALIFY lag(window_start, 2) OVER person = window_start - INTERVAL 60 SECOND),
moments AS (
    SELECT avg(a) AS mean_a, avg(b) AS mean_b, avg(intensity) AS mean_y,
           var_pop(a) AS aa, var_pop(b) AS bb, covar_pop(a, b) AS ab,
           covar_pop(a, intensity) AS ay, covar_pop(b, intensity) AS "by"
    FROM examples WHERE NOT held_out)
SELECT pid, window_start, held_out, intensity,
       mean_y + ((ay * bb - "by" * ab) * (a - mean_a) + ("by" * aa - ay * ab) * (b - mean_b))
                / (aa * bb - ab * ab) AS forecast
FROM examples LEFT JOIN moments ON aa * bb - ab * ab > 1e-12 * aa * bb
"""
