"""Export, upsert and rollup jobs for the update logs of earlier window queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swayline.folders import resolve_working_folder
from swayline.operators.skew import Distribution
from swayline.operators.updates import (
    WINDOW_COLUMNS,
    flatten_windows,
    has_window,
    roll_up,
)
from swayline.sinks.exports import export_tables, read_exported_updates
from swayline.sinks.reports import write_report
from swayline.sinks.tables import UpsertTable
from swayline.sources.tables import read_table


def export_result_tables(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Export each result table as one JSON file under a new ``export`` folder and read it back.

    Each query_name gets a subfolder. Updates are written as JSON Lines, with the window as a nested
    object. If ``export`` already exists, the job fails without changing anything. Returns
    update_id, query_name, window_start, window_end and sum_value.
    """
    export_dir = resolve_working_folder(spark, work_dir, "window-export") / "export"
    export_tables(_read_window_updates(spark, data_dir), export_dir)
    return read_exported_updates(export_dir)


FLAT_UPDATES_SQL = """
SELECT update_id, query_name, win.start_ts AS window_start, win.end_ts AS window_end, sum_value
FROM window_updates
"""


def window_table_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, loads: int = 2
) -> DataFrame:
    """Upsert the update logs into the ``current_windows`` table in ``loads`` batches.

    A log has one row per window change; the table keeps only the latest. The highest update_id
    takes precedence, so loads are idempotent and order-independent. Updates missing either window
    bound are rejected and counted in the report. Returns the table: query_name, window_start,
    window_end, update_id and sum_value.
    """
    job_dir = resolve_working_folder(spark, work_dir, "window-upsert")
    updates = _read_window_updates(spark, data_dir).select(
        "query_name", *WINDOW_COLUMNS, "update_id", "sum_value"
    )
    n_total, n_accepted = updates.agg(F.count("*"), F.count_if(has_window())).first()
    write_report(
        job_dir, accepted_updates=n_accepted, rejected_updates=n_total - n_accepted
    )

    table = UpsertTable(
        job_dir / "current_windows", updates.schema, [*WINDOW_COLUMNS, "query_name"]
    )
    load_no_col = Distribution(updates, F.col("update_id")).parts(loads)
    for load_no in range(max(loads, 1)):
        table.merge(
            updates.filter(has_window() & (load_no_col == load_no)),
            version=["update_id"],
        )
    table.compact()
    return table.current()


CURRENT_WINDOWS_SQL = f"""
SELECT query_name, window_start, window_end, update_id, sum_value
FROM ({FLAT_UPDATES_SQL}) WHERE window_start IS NOT NULL AND window_end IS NOT NULL
QUALIFY update_id = max(update_id) OVER (PARTITION BY query_name, window_start, window_end)
"""


def window_table_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the current 30-second sums into hourly and daily totals per query.

    Summing the raw log would double-count superseded updates and overlapping windows, so only the
    latest update of each window aligned to a 30-second boundary is included. Returns n_windows and
    total for each query_name, grain (``hour`` or ``day``) and period_start.
    """
    return roll_up(_read_window_updates(spark, data_dir))


PERIOD_TOTALS_SQL = f"""
SELECT query_name, grain, date_trunc(grain, window_start)::TIMESTAMP AS period_start,
       count(*) AS n_windows, sum(sum_value)::BIGINT AS total
FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM ({CURRENT_WINDOWS_SQL}))
WHERE epoch_us(window_start) % 30000000 = 0 AND window_end = window_start + INTERVAL 30 SECOND
GROUP BY ALL
"""


def _read_window_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return flatten_windows(read_table(spark, data_dir, "window_updates"))
