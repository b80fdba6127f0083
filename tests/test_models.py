import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from swayline.models import calibration, classifier, levels
from swayline.models.forecast import Forecaster
from swayline.plans import learning, motion
from swayline.sinks.reports import read_latest_report
from swayline.sources.tables import read_valid_readings
from tests.helpers import START_MS, row_multiset, write_table


def test_saved_classifier_generalises_to_held_out_persons(spark, medium_data, work):
    model_path = (work / "model").path
    predictions_df = learning.activity_classifier(
        spark, medium_data, work.path, model_path
    )
    held_out_rows = predictions_df.filter("held_out AND label IS NOT NULL").collect()
    accuracy = sum(row.label == row.predicted for row in held_out_rows) / len(
        held_out_rows
    )
    assert len(held_out_rows) >= 50 and accuracy >= 0.85
    assert read_latest_report(work)["held_out_accuracy"] == pytest.approx(accuracy)

    features_df = classifier.window_features(read_valid_readings(spark, medium_data))
    rescored_df = classifier.predict(PipelineModel.load(model_path), features_df)
    assert row_multiset(rescored_df.select("pid", "predicted")) == row_multiset(
        predictions_df.select("pid", "predicted")
    )


@pytest.mark.parametrize("taught", [None, "rest"])
def test_held_out_labels_do_not_leak_into_training(spark, tmp_path, taught):
    readings = [
        (100 * index + n, START_MS + n, pid, x, 0.0, 0.0)
        for index, (pid, x) in enumerate([("P9", 1.0), ("P0", 2.0), ("P8", 1e200)])
        for n in range(10)
    ]
    write_table(tmp_path, "accel_readings", readings)
    interval = (START_MS, START_MS + 30_000)
    labels = [(1, "P9", *interval, taught), (2, "P0", *interval, "run")]
    predictions_df = learning.activity_classifier(
        spark, write_table(tmp_path, "activity_labels", labels)
    )
    assert set(row_multiset(predictions_df.drop("window_start"))) == {
        ("P9", taught, False, taught),
        ("P0", "run", True, taught),
        ("P8", None, False, taught),
    }


def test_forecaster_coefficients_match_numpy_least_squares(spark):
    values = np.random.default_rng(1).random((200, 3))
    model = Forecaster.fit(
        spark.createDataFrame(values.tolist(), ["lag1", "lag2", "intensity"])
    )
    expected, *_ = np.linalg.lstsq(np.c_[np.ones(200), values[:, :2]], values[:, 2])
    assert [model.intercept, model.lag1, model.lag2] == pytest.approx(
        expected, rel=1e-9
    )


@pytest.mark.parametrize(
    "lags",
    [
        [(0.1, 0.2), (0.3, 0.1)],
        [(0.1, n / 7) for n in range(9)],
        [(n / 7, 0.3 * n + 1) for n in range(9)],
    ],
    ids=["too few", "constant", "collinear"],
)
def test_forecaster_fit_returns_none_without_unique_solution(spark, lags):
    train_df = spark.createDataFrame(lags, ["lag1", "lag2"]).withColumn(
        "intensity", F.rand(1)
    )
    assert Forecaster.fit(train_df) is None


def test_ties_go_to_lower_cluster_and_empty_clusters_keep_their_centroids(spark):
    windows_df = spark.createDataFrame([(0.0,), (0.1,)], ["intensity"])
    assert levels.fit_centroids(windows_df) == [0.05, 0.2, 0.6]


def test_calibration_recovers_a_known_offset(spark):
    offset = np.array([0.03, -0.02, 0.05])
    axis_points = [
        ("P", tuple(point.tolist())) for point in np.r_[np.eye(3), -np.eye(3)] + offset
    ]
    points_df = spark.createDataFrame(
        axis_points, "pid string, point struct<x:double, y:double, z:double>"
    )
    (fit,) = calibration.fit_offsets(points_df).collect()
    assert [fit.offset_x, fit.offset_y, fit.offset_z] == pytest.approx(offset, abs=1e-4)
    assert fit.error_after < fit.error_before / 100


@pytest.mark.parametrize("data", ["awkward_data", "medium_data"])
def test_approximate_quantiles_are_within_rank_error_bounds(spark, request, data):
    data_dir = request.getfixturevalue(data)
    magnitudes_df = (
        read_valid_readings(spark, data_dir).groupBy("pid").agg(F.collect_list("mag"))
    )
    magnitudes = {pid: sorted(values) for pid, values in magnitudes_df.collect()}
    estimates = motion.magnitude_quantiles_approx(spark, data_dir).collect()

    assert {row.pid for row in estimates} == set(magnitudes)
    for pid, n, *values in estimates:
        assert n == len(magnitudes[pid])
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            low = math.floor((quantile - 0.001) * n)
            high = math.ceil((quantile + 0.001) * n)
            assert (
                magnitudes[pid][max(low, 1) - 1]
                <= value
                <= magnitudes[pid][min(high, n) - 1]
            )
