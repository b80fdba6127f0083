"""Estimate each device's axis offsets from its stationary windows.

A stationary device measures only gravity, so its readings should lie on the unit sphere. Each
iteration shifts the offset by the mean residual between the stationary points and the unit sphere
centred on the current offset.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swayline.folders import materialize
from swayline.functions.sensor import AXES, euclidean_norm
from swayline.operators.lookup import LookupTable
from swayline.operators.skew import split_crowded
from swayline.session import get_core_count

STATIONARY_SD_THRESHOLD = 0.013
MIN_READINGS = 10
MIN_STATIONARY_WINDOWS = 3
ITERATIONS = 20


def find_stationary_points(valid_readings: DataFrame) -> DataFrame:
    """Return the mean (x, y, z), as ``point``, of each window with low variance on every axis."""
    windows = valid_readings.groupBy("pid", "window_no").agg(
        F.count("*").alias("n"),
        F.greatest(*map(F.stddev_pop, AXES)).alias("spread"),
        _build_vector(F.avg).alias("point"),
    )
    is_stationary = (F.col("n") >= MIN_READINGS) & (
        F.col("spread") < STATIONARY_SD_THRESHOLD
    )
    return windows.filter(is_stationary).select("pid", "point")


def fit_offsets(points: DataFrame, iterations: int = ITERATIONS) -> DataFrame:
    """Fit each person's offsets, and report the RMS calibration error before and after correction.

    People with few points are collected into one row each, where all iterations run in a single
    pass. Skewed keys are fitted with one distributed aggregation per iteration.
    """
    non_skewed, skewed = split_crowded(materialize(points), ["pid"])
    fits = _fit_in_rows(non_skewed, iterations)
    if skewed is not None:
        fits = fits.unionByName(_fit_distributed(skewed, iterations))
    return fits.filter(F.col("n_still") >= MIN_STATIONARY_WINDOWS).select(
        "pid",
        "n_still",
        *(F.col("offset")[axis].alias(f"offset_{axis}") for axis in AXES),
        F.sqrt("before").alias("error_before"),
        F.sqrt("after").alias("error_after"),
    )


def _fit_in_rows(points: DataFrame, iterations: int) -> DataFrame:
    def mean(point_fn: Callable[[Column], Column]) -> Column:
        return F.aggregate(
            "points", F.lit(0.0), lambda acc, p: acc + point_fn(p)
        ) / F.size("points")

    def update_offset(offset: Column, _: Column) -> Column:
        return _build_vector(
            lambda axis: mean(lambda point: _axis_residual(point, offset, axis))
        )

    # Spark sizes partitions by bytes and would otherwise put these few expensive rows in one task.
    repartitioned = points.repartition(get_core_count(points.sparkSession), "pid")
    points_by_person = repartitioned.groupBy("pid").agg(
        F.collect_list("point").alias("points")
    )
    fitted_offset = F.aggregate(
        F.array_repeat(F.lit(0), iterations), _origin(), update_offset
    )
    return points_by_person.withColumn("offset", fitted_offset).select(
        "pid",
        F.size("points").cast("bigint").alias("n_still"),
        "offset",
        mean(lambda point: _squared_error(point, _origin())).alias("before"),
        mean(lambda point: _squared_error(point, F.col("offset"))).alias("after"),
    )


def _fit_distributed(points: DataFrame, iterations: int) -> DataFrame:
    point, offset = F.col("point"), F.col("offset")
    new_offset = _build_vector(
        lambda axis: F.avg(_axis_residual(point, offset, axis))
    ).alias("offset")
    with_offsets = points.withColumn("offset", _origin())
    for _ in range(iterations):
        with_offsets = LookupTable(
            with_offsets.groupBy("pid").agg(new_offset), ["pid"]
        ).join(points)
    return with_offsets.groupBy("pid", "offset").agg(
        F.count("*").alias("n_still"),
        F.avg(_squared_error(point, _origin())).alias("before"),
        F.avg(_squared_error(point, offset)).alias("after"),
    )


def _build_vector(axis_fn: Callable[[str], Column]) -> Column:
    return F.struct(*(axis_fn(axis).alias(axis) for axis in AXES))


def _origin() -> Column:
    return _build_vector(lambda _: F.lit(0.0))


def _distance(point: Column, offset: Column) -> Column:
    return euclidean_norm(*(point[axis] - offset[axis] for axis in AXES))


def _axis_residual(point: Column, offset: Column, axis: str) -> Column:
    direction = F.try_divide(point[axis] - offset[axis], _distance(point, offset))
    return point[axis] - F.coalesce(direction, F.lit(0.0))


def _squared_error(point: Column, offset: Column) -> Column:
    return (_distance(point, offset) - 1) ** 2
