"""Batch backfills that run the streaming computations over historical data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swayline.folders import resolve_working_folder
from swayline.operators.magnitudes import with_magnitude
from swayline.operators.windows import (
    TUMBLING,
    Windows,
    aggregate_windows,
    sum_numeric_columns,
)
from swayline.plans.shared_sql import READINGS_SQL
from swayline.sinks.tables import UpsertTable
from swayline.sources.tables import read_with_inferred_schema, read_table


def window_sum_all_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum every numeric column in the events table's inferred schema per 30-second window.

    Returns one row per non-empty window with window_start, window_end and ``sum_<column>`` for each
    numeric column. Integers are summed as decimals to avoid overflow.
    """
    return sum_numeric_columns(
        read_with_inferred_schema(spark, data_dir, "events"), "ts", TUMBLING
    )


NUMERIC_SUMS_SQL = """
SELECT time_bucket(INTERVAL 30 SECOND, ts) AS window_start,
       window_start + INTERVAL 30 SECOND AS window_end,
       sum(event_id)::DECIMAL(38, 0) AS sum_event_id, sum(user_id)::DECIMAL(38, 0) AS sum_user_id,
       sum(value) AS sum_value
FROM events WHERE ts IS NOT NULL GROUP BY window_start
"""


def sliding_sum_backfill(
    spark: SparkSession, data_dir: str, length_s: int = 3600, slide_s: int = 1800
) -> DataFrame:
    """Count events and sum their values per event type over sliding windows.

    Backfills a sliding sum using the same windows as the streaming query. Returns one row per
    event_type (including null) and window, with window_start, window_end, n_events and sum_value.
    Events with a null timestamp are dropped.
    """
    agg_exprs = [F.count("*").alias("n_events"), F.sum("value").alias("sum_value")]
    events = read_with_inferred_schema(spark, data_dir, "events")
    return aggregate_windows(
        events, "ts", Windows(length_s, slide_s), agg_exprs, ["event_type"]
    )


EVENT_TYPE_SUMS_SQL = """
SELECT event_type, time_bucket(INTERVAL 30 MINUTE, ts) - to_minutes(back) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end, count(*) AS n_events, sum(value) AS sum_value
FROM (SELECT *, unnest([0, 30]) AS back FROM events WHERE ts IS NOT NULL)
GROUP BY event_type, window_start
"""


def magnitude_backfill(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the magnitude of every raw reading to the ``magnitudes`` table.

    A rerun overwrites the table atomically, so readers never see a mix of old and new data. Returns
    the stored row_no, time, pid and mag. All rows are kept; mag is null unless all three axes are
    finite.
    """
    readings = read_table(spark, data_dir, "accel_readings")
    magnitudes = with_magnitude(readings).select("row_no", "time", "pid", "mag")
    table_dir = resolve_working_folder(spark, work_dir, "backfill") / "magnitudes"
    table = UpsertTable(table_dir, magnitudes.schema, ["row_no"])
    table.replace(magnitudes)
    return table.current()


MAGNITUDES_SQL = f"WITH {READINGS_SQL} SELECT row_no, time, pid, mag FROM readings"
