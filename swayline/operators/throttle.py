"""Throttle alerts to at most one per person and cooldown period.

Whether an impact raises an alert depends on the previous alert, and so on back to the first.
However, the only state a time slice needs is when the cooldown expires, and that directly affects
only the impacts at its start. This avoids a sequential pass over a person's full history:

1. For each slice, compute the last alert time for every candidate first alert.
2. Scan these summaries in order to propagate the cooldown state between slices.
3. Within each slice, assign impacts to their alerts.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Pickle this module by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

IMPACT_THRESHOLD_G = 3.0
COOLDOWN_MS = 30_000

# A slice spans 2**21 ms (about 35 minutes) and holds at most one row per millisecond.
_SLICE_BITS = 21
_NO_ALERT_SENTINEL = -(2**63)


def deduplicate_impacts(impacts: DataFrame) -> DataFrame:
    """Keep the first impact by row_no per person and millisecond, with the total count in ``n``.

    The input also has an ``n`` column, so partial results can be merged by applying this again.
    """
    return impacts.groupBy("pid", "time_ms").agg(
        F.sum("n").alias("n"),
        F.min("row_no").alias("row_no"),
        F.min_by("mag", "row_no").alias("mag"),
    )


def throttle(
    impacts: DataFrame, cooldown_ms: int = COOLDOWN_MS, slice_bits: int = _SLICE_BITS
) -> DataFrame:
    """Compute throttled alerts from the output of :func:`deduplicate_impacts`.

    Returns row_no, pid, time_ms, mag and n_suppressed for each alert.
    """
    if cooldown_ms < 1:
        raise ValueError("the quiet period must be positive")
    sorted_impacts = F.sort_array(
        F.collect_list(F.struct("time_ms", "n", "row_no", "mag"))
    )
    slices = impacts.groupBy(
        "pid", F.shiftright("time_ms", slice_bits).alias("slice")
    ).agg(sorted_impacts.alias("impacts"))

    @F.pandas_udf("array<bigint>")
    def last_alert_times_udf(times: pd.Series) -> pd.Series:
        return pd.Series(
            [_candidate_last_alert_times(row, cooldown_ms) for row in times]
        )

    @F.pandas_udf("array<bigint>")
    def alert_times_udf(times: pd.Series, prev_alerts: pd.Series) -> pd.Series:
        return pd.Series(
            [_assign_alert_times(*row, cooldown_ms) for row in zip(times, prev_alerts)]
        )

    times = F.col("impacts.time_ms")
    slice_states = (
        slices.withColumn("lasts", last_alert_times_udf(times))
        .select(
            "pid", "slice", F.slice(times, 1, F.size("lasts")).alias("firsts"), "lasts"
        )
        .repartition("pid")
        .sortWithinPartitions("pid", "slice")
        .mapInPandas(
            lambda batches: _propagate_last_alerts(batches, cooldown_ms),
            "pid string, slice bigint, before bigint",
        )
    )
    return (
        slices.join(slice_states, ["pid", "slice"])
        .withColumn("alert_ms", alert_times_udf(times, "before"))
        .select("pid", F.inline(F.arrays_zip("impacts", "alert_ms")))
        .groupBy("pid", F.col("alert_ms").alias("time_ms"))
        .agg(
            F.min_by("impacts.row_no", "impacts.time_ms").alias("row_no"),
            F.min_by("impacts.mag", "impacts.time_ms").alias("mag"),
            (F.sum("impacts.n") - 1).alias("n_suppressed"),
        )
    )


def _candidate_last_alert_times(times: np.ndarray, cooldown_ms: int) -> np.ndarray:
    """Return a slice's last alert time for each leading impact that could be its first alert."""
    next_indices = np.searchsorted(times, times + cooldown_ms)
    alert_indices = np.arange(min(next_indices[0] + 1, len(times)))
    while (has_next := next_indices[alert_indices] < len(times)).any():
        alert_indices = np.where(has_next, next_indices[alert_indices], alert_indices)
    return times[alert_indices]


def _propagate_last_alerts(
    summaries: Iterable[pd.DataFrame], cooldown_ms: int
) -> Iterator[pd.DataFrame]:
    """Scan the sorted summaries and yield the person's last alert time before each slice."""
    current_pid = None
    last_alert_ms = _NO_ALERT_SENTINEL
    for pdf in summaries:
        prev_alerts = []
        for pid, first_times, last_times in zip(
            pdf["pid"], pdf["firsts"], pdf["lasts"]
        ):
            if pid != current_pid:
                current_pid = pid
                last_alert_ms = _NO_ALERT_SENTINEL
            prev_alerts.append(last_alert_ms)
            first_index = np.searchsorted(first_times, last_alert_ms + cooldown_ms)
            if first_index < len(last_times):
                last_alert_ms = int(last_times[first_index])
        yield pdf[["pid", "slice"]].assign(before=np.array(prev_alerts, dtype=np.int64))


def _assign_alert_times(
    times: np.ndarray, prev_alert_ms: int, cooldown_ms: int
) -> np.ndarray:
    """Map each impact in a slice to the time of the alert that it raises or is suppressed by."""
    alerts = [prev_alert_ms]
    while (next_index := np.searchsorted(times, alerts[-1] + cooldown_ms)) < len(times):
        alerts.append(times[next_index])
    return np.array(alerts, dtype=np.int64)[
        np.searchsorted(alerts, times, side="right") - 1
    ]
