"""Forecast a window's intensity from the previous two windows with a least-squares AR(2) model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Relative tolerances for floating-point noise when detecting zero variance or perfect collinearity.
_ZERO_VARIANCE_TOLERANCE = 1e-24
_COLLINEARITY_TOLERANCE = 1e-12


def build_lag_features(windows: DataFrame) -> DataFrame:
    """Return the windows with two immediate predecessors, whose intensities become lag1 and lag2.

    Each value is exploded to its own window and the next two, which avoids a per-person sort.
    """
    names = ("intensity", "lag1", "lag2")
    lag = F.col("lag")
    lag_cols = (
        F.max(F.when(lag == i, F.col("intensity"))).alias(n)
        for i, n in enumerate(names)
    )
    return (
        windows.withColumn("lag", F.explode(F.lit(list(range(len(names))))))
        .groupBy("pid", (F.col("window_no") + lag).alias("window_no"))
        .agg(F.count("*").alias("n"), *lag_cols)
        .filter(F.col("n") == len(names))
        .drop("n")
    )


@dataclass(frozen=True)
class Forecaster:
    """The intercept and coefficients for the previous window (lag1) and the one before (lag2)."""

    intercept: float
    lag1: float
    lag2: float

    @classmethod
    def fit(cls, examples: DataFrame) -> Forecaster | None:
        """Solve the centred normal equations in one aggregation. Return None if no fit is unique."""
        n, mean1, mean2, mean, var1, var2, cov12, cov1, cov2 = examples.agg(
            F.count("*"),
            *map(F.avg, ("lag1", "lag2", "intensity")),
            *map(F.var_pop, ("lag1", "lag2")),
            F.covar_pop("lag1", "lag2"),
            F.covar_pop("lag1", "intensity"),
            F.covar_pop("lag2", "intensity"),
        ).first()
        if (
            n < 3
            or var1 <= _ZERO_VARIANCE_TOLERANCE * mean1 * mean1
            or var2 <= _ZERO_VARIANCE_TOLERANCE * mean2 * mean2
        ):
            return None
        determinant = var1 * var2 - cov12 * cov12
        if not determinant > _COLLINEARITY_TOLERANCE * var1 * var2:
            return None
        lag1 = (cov1 * var2 - cov2 * cov12) / determinant
        lag2 = (cov2 * var1 - cov1 * cov12) / determinant
        return cls(mean - lag1 * mean1 - lag2 * mean2, lag1, lag2)

    def forecast(self) -> Column:
        return self.intercept + self.lag1 * F.col("lag1") + self.lag2 * F.col("lag2")


def forecast_rmse(forecasts: DataFrame) -> float | None:
    """Return the RMSE of forecast against actual intensity, or None if there are no forecasts."""
    error = F.col("forecast") - F.col("intensity")
    return forecasts.agg(F.sqrt(F.avg(error * error))).first()[0]
