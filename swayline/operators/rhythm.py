"""Dominant frequency of the magnitude per person and window, from irregularly sampled readings."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swayline.operators.magnitudes import WINDOW_MS, WINDOW_S, window_start

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Integer cycles per window, covering 0.5 to 4 Hz (slow walking to sprinting).
CYCLES_PER_WINDOW = range(15, 121)
# Amplitudes within this tolerance are treated as equal; an amplitude below it is not a peak.
AMPLITUDE_TOLERANCE_G = 1e-9

_KEYS = ["pid", "window_no"]
_PEAK_SCHEMA = (
    "pid string, window_no bigint, n_readings bigint, amplitude double, peak_hz double"
)


def compute_dominant_frequencies(valid_readings: DataFrame) -> DataFrame:
    """Find each window's strongest frequency in ``CYCLES_PER_WINDOW`` using a direct Fourier sum.

    Windows with too few readings are dropped. Readings are pre-aggregated per millisecond, which
    limits a window to 30,000 terms regardless of its reading count.
    """
    offset = F.pmod("time_ms", F.lit(WINDOW_MS)).alias("offset")
    agg_exprs = F.count("*").alias("n"), F.sum("mag").alias("mag")
    totals_per_ms = valid_readings.groupBy(*_KEYS, offset).agg(*agg_exprs)
    terms = F.collect_list(F.struct("offset", "n", "mag")).alias("terms")
    windows = totals_per_ms.groupBy(*_KEYS).agg(F.sum("n").alias("n_readings"), terms)
    peaks = windows.filter(
        F.col("n_readings") > 2 * CYCLES_PER_WINDOW.start
    ).mapInArrow(_find_peaks, _PEAK_SCHEMA)
    return peaks.select("pid", window_start(), "n_readings", "amplitude", "peak_hz")


def _find_peaks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    phasors = np.exp(-2j * np.pi * np.arange(WINDOW_MS) / WINDOW_MS)
    for batch in batches:
        peaks = [
            _find_peak(phasors, *map(np.asarray, row.values.flatten()))
            for row in batch["terms"]
        ]
        result = batch.drop_columns("terms")
        for i, name in enumerate(("amplitude", "peak_hz")):
            result = result.append_column(
                name, pa.array([peak[i] for peak in peaks], pa.float64())
            )
        yield result


def _find_peak(
    phasors: np.ndarray, offsets: np.ndarray, counts: np.ndarray, sums: np.ndarray
) -> tuple[float, float | None]:
    n = counts.sum()
    cycles = np.arange(
        CYCLES_PER_WINDOW.start, min(CYCLES_PER_WINDOW.stop, (n + 1) // 2)
    )
    centred = sums - counts * (sums.sum() / n)
    spectrum = np.einsum(
        "kt,t", phasors[np.outer(cycles, offsets) % WINDOW_MS], centred
    )
    amplitudes = 2 / n * np.abs(spectrum)
    if (max_amp := amplitudes.max()) < AMPLITUDE_TOLERANCE_G:
        return 0.0, None
    return (
        max_amp,
        cycles[np.argmax(amplitudes >= max_amp - AMPLITUDE_TOLERANCE_G)] / WINDOW_S,
    )
