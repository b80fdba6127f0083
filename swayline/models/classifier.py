"""Decision tree activity classifier for 30-second windows."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import (
    IndexToString,
    SQLTransformer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swayline.functions.sensor import AXES, euclidean_norm
from swayline.operators.magnitudes import intensity

MIN_READINGS = 10
FEATURES = ("mag_mean", "mag_sd", "intensity", "axis_spread", "calm_share")

# Extreme readings can overflow the features, and the tree requires finite values.
_FEATURE_CEILING = 1e12
_CALM_G = 0.05


def window_features(valid_readings: DataFrame) -> DataFrame:
    """Compute per-window features that are invariant to device orientation and sampling rate."""
    features = (
        F.avg("mag"),
        F.stddev_pop("mag"),
        intensity(),
        euclidean_norm(*map(F.stddev_pop, AXES)),
        F.avg((F.abs(F.col("mag") - 1) < _CALM_G).cast("double")),
    )
    capped = (
        F.least(f, F.lit(_FEATURE_CEILING)).alias(n) for f, n in zip(features, FEATURES)
    )
    windows = valid_readings.groupBy("pid", "window_no").agg(
        F.count("*").alias("n"), *capped
    )
    return windows.filter(F.col("n") >= MIN_READINGS).drop("n")


def train(labelled: DataFrame, max_depth: int = 4) -> PipelineModel:
    """Train on labelled window features. A shallow tree is robust to label noise.

    If there are no labelled windows, the model predicts null.
    """
    indexer = StringIndexer(inputCol="label", outputCol="class").fit(labelled)
    if not indexer.labels:
        null_prediction_sql = (
            "SELECT *, CAST(NULL AS STRING) AS predicted FROM __THIS__"
        )
        return PipelineModel([SQLTransformer(statement=null_prediction_sql)])
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    estimator = DecisionTreeClassifier(
        labelCol="class", maxDepth=max_depth, maxBins=64, minInstancesPerNode=3, seed=1
    )
    tree = estimator.fit(assembler.transform(indexer.transform(labelled)))
    decoder = IndexToString(
        inputCol="prediction", outputCol="predicted", labels=indexer.labels
    )
    return PipelineModel([assembler, tree, decoder])


def predict(model: PipelineModel, windows: DataFrame) -> DataFrame:
    """Add the ``predicted`` activity column to the output of :func:`window_features`."""
    return model.transform(windows).select(*windows.columns, "predicted")


def accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of labelled windows predicted correctly, or None if there are none."""
    is_correct = (F.col("predicted") == F.col("label")).cast("double")
    return predictions.agg(F.avg(is_correct)).first()[0]
