"""Windowed aggregations over counter streams with no late data.

These jobs replay captured ticks through the same streaming queries used for a live counter. Windows
are aligned to the Unix epoch and end-exclusive; ticks with a null timestamp belong to no window.
An interrupted job resumes from its checkpoint when rerun with the same ``work_dir``.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swayline.folders import Folder, prepare_resumable_folder
from swayline.functions.clock import to_epoch_micros
from swayline.operators.skew import Distribution
from swayline.operators.updates import get_latest_sums, summarise_log
from swayline.operators.windows import (
    SLIDING,
    TUMBLING,
    Watermark,
    Windows,
    count_sources,
    numeric_columns,
    sum_numeric_columns,
)
from swayline.plans.shared_sql import TICK_WINDOWS_SQL
from swayline.sinks.exports import read_exported_updates
from swayline.sources.counter import stream_live_counter
from swayline.sources.tables import read_with_inferred_schema, read_table, stream_table
from swayline.streaming.control import (
    LIVE,
    TriggerPolicy,
    report_active_queries,
    run_until,
)
from swayline.streaming.dedup import DistinctTickSums
from swayline.streaming.feed import (
    PER_DELIVERY,
    TableFeed,
    feed_by,
    assign_ordered_deliveries,
)
from swayline.streaming.outputs import UpsertTableOutput
from swayline.streaming.tick_sums import (
    export_named_sums,
    build_named_sums_output,
    source_sums,
    watermark_for_history,
    watermark_from_earliest,
)


def tumbling_sum_job(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    trigger_s: float = 0,
) -> DataFrame:
    """Sum ticks in 30-second tumbling windows, log updates to ``tumbling_sums`` and export them.

    Ticks from all sources are combined and streamed in event-time order with a 5-second watermark.
    Each trigger appends its updated windows to the named table. The job then stops the query, shows
    the first 20 rows and exports the full table as one JSON file to a new ``export`` folder.
    Triggers run back to back by default; ``trigger_s=20`` matches the interval of a live run.

    Returns each window's latest update from the export: window_start, window_end and sum_value.
    """
    return _run_window_sum_job(
        spark, data_dir, TUMBLING, "tumbling_sums", work_dir, trigger_s
    )


TUMBLING_SUMS_SQL = f"""
WITH {TICK_WINDOWS_SQL}
SELECT window_start, window_end, sum(tick_value)::BIGINT AS sum_value FROM tumbling GROUP BY ALL
"""


def sliding_sum_job(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    trigger_s: float = 0,
) -> DataFrame:
    """Sum ticks in 30-second sliding windows, log updates to ``sliding_sums`` and export them.

    The steps and output schema match :func:`tumbling_sum_job`. Windows slide by 15 seconds, so a
    new sum is produced twice as often and every tick is counted in two windows.
    """
    return _run_window_sum_job(
        spark, data_dir, SLIDING, "sliding_sums", work_dir, trigger_s
    )


SLIDING_SUMS_SQL = f"""
WITH {TICK_WINDOWS_SQL}
SELECT window_start, window_end, sum(tick_value)::BIGINT AS sum_value FROM sliding GROUP BY ALL
"""


def concurrent_window_queries(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    time_limit_s: float = 6 * 3600,
) -> DataFrame:
    """Run the ``tumbling`` and ``sliding`` queries concurrently, stop them and summarise each.

    Each has its own table and checkpoint, and a query name that is already active is rejected. The
    job prints the active queries with their status, and fails if they haven't read all ticks within
    ``time_limit_s``. Both tables can still be queried by name afterwards.

    One row per query: query_name, n_windows, first_start, last_end and the total of its final sums.
    """
    work = prepare_resumable_folder(spark, work_dir, "concurrent-sums", data_dir)
    ticks = read_table(spark, data_dir, "rate_ticks").select("ts", "tick_value")
    with _time_ordered_feed(ticks, work) as (feed, watermark), ExitStack() as stack:
        logs = [
            build_named_sums_output(feed.stream(), windows, watermark, name, work)
            for name, windows in (("tumbling", TUMBLING), ("sliding", SLIDING))
        ]
        queries = [stack.enter_context(log.running(PER_DELIVERY)) for log in logs]
        report_active_queries(spark)
        feed.play(*queries, time_limit_s=time_limit_s)
    summaries = (
        summarise_log(log.read()).select(F.lit(log.name).alias("query_name"), "*")
        for log in logs
    )
    return reduce(DataFrame.unionByName, summaries)


QUERY_SUMMARIES_SQL = f"""
WITH {TICK_WINDOWS_SQL}
SELECT 'tumbling' AS query_name, count(DISTINCT window_start) AS n_windows,
       min(window_start) AS first_start, max(window_end) AS last_end,
       sum(tick_value)::BIGINT AS total
FROM tumbling
UNION ALL
SELECT 'sliding', count(DISTINCT window_start), min(window_start), max(window_end),
       sum(tick_value)::BIGINT
FROM sliding
"""


def live_rate_window_sum(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    live_triggers: float = 1,
    trigger_s: float = LIVE.interval_s,
) -> DataFrame:
    """Backfill window sums from captured ticks, then add a live counter of one row per second.

    The first trigger processes the history, and later ones fire every ``trigger_s`` seconds. The
    job ends once ``live_triggers`` of those have received ticks (``inf`` for no limit), or when the
    ``live_sums`` query is stopped. Returns the current window_start, window_end and sum_value of
    every 30-second window, historical and live.
    """
    work = prepare_resumable_folder(spark, work_dir, "live-sums", data_dir)
    watermark = watermark_for_history(read_table(spark, data_dir, "rate_ticks"))
    # Read all history in one trigger, as the first live tick advances the watermark to the present.
    history = stream_table(spark, data_dir, "rate_ticks", at_once=True).select(
        "ts", "tick_value"
    )
    updates = build_named_sums_output(
        stream_live_counter(spark).union(history),
        TUMBLING,
        watermark,
        "live_sums",
        work,
    )
    initial_batch_count = len(updates.table.folder.names())
    with updates.running(TriggerPolicy(trigger_s, idle_triggers=False)) as query:
        run_until(
            query,
            lambda: len(updates.table.folder.names())
            > initial_batch_count + live_triggers,
        )
    return get_latest_sums(updates.read())


def window_sum_restart(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Maintain a table of 30-second sums per source, restarting halfway through the ticks.

    This simulates an outage. The query stops while windows are open, and a new one restores their
    state from the checkpoint, so the final table matches an uninterrupted run. Returns that table:
    source_id, window_start, window_end, n_ticks and sum_value.
    """
    work = prepare_resumable_folder(spark, work_dir, "source-sums", data_dir)
    ticks = read_table(spark, data_dir, "rate_ticks").drop("delivery_no")
    with _time_ordered_feed(ticks, work) as (feed, watermark):
        for deliveries in feed.halves():
            output = source_sums(
                feed.stream(), TUMBLING, watermark, work, state_partitions
            )
            with output.running(PER_DELIVERY) as query:
                feed.play(query, deliveries=deliveries)
    return output.read()


SOURCE_SUMS_SQL = f"""
WITH {TICK_WINDOWS_SQL}
SELECT source_id, window_start, window_end, count(*) AS n_ticks,
       sum(tick_value)::BIGINT AS sum_value
FROM tumbling GROUP BY ALL
"""


def deduplicated_tick_sums(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate ticks and sum them in 30-second windows.

    The deduplication key is (source_id, ts, tick_value). Ticks are streamed in delivery order, and
    none is dropped as late. One row per window, aggregated across sources: window_start,
    window_end, n_ticks and sum_value.
    """
    work = prepare_resumable_folder(spark, work_dir, "distinct-sums", data_dir)
    ticks = read_table(spark, data_dir, "rate_ticks")
    deliveries = assign_ordered_deliveries(Distribution(ticks, F.col("delivery_no")))
    with feed_by(ticks, deliveries, work) as feed:
        return feed.run(DistinctTickSums(feed.stream(), work))


DISTINCT_TICK_SUMS_SQL = f"""
WITH {TICK_WINDOWS_SQL}
SELECT window_start, window_end, count(*) AS n_ticks, sum(tick_value)::BIGINT AS sum_value
FROM (SELECT DISTINCT * EXCLUDE (delivery_no) FROM tumbling) GROUP BY ALL
"""


def active_sources_approx(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute a streaming approximate distinct count of sources per sliding window.

    A drop in this count reveals an outage that the sums would hide. Each window stores a fixed-size
    sketch instead of its source IDs. One row per window: window_start, window_end, the exact
    n_ticks, and n_sources, which is exact at low cardinality and otherwise has about 1% error.
    """
    work = prepare_resumable_folder(spark, work_dir, "active-sources", data_dir)
    ticks = read_table(spark, data_dir, "rate_ticks").select("source_id", "ts")
    with _time_ordered_feed(ticks, work) as (feed, watermark):
        counts = count_sources(feed.stream(), SLIDING, watermark)
        return feed.run(UpsertTableOutput(counts, ["window_start"], work))


def numeric_sums_stream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    length_s: int = SLIDING.length_s,
    slide_s: int = SLIDING.slide_s,
) -> DataFrame:
    """Maintain sliding-window sums of every numeric column in an event stream.

    Columns are discovered from the schema, so new measures are summed without a code change.
    Events are streamed in event-time order with a 5-second watermark. One row per window:
    window_start, window_end and ``sum_<column>`` for each numeric column.
    """
    work = prepare_resumable_folder(
        spark, work_dir, "numeric-sums", data_dir, length_s, slide_s
    )
    events = read_with_inferred_schema(spark, data_dir, "events")
    events = events.select("ts", *numeric_columns(events))
    with _time_ordered_feed(events, work) as (feed, watermark):
        windows = Windows(length_s, slide_s)
        sums = sum_numeric_columns(feed.stream(), "ts", windows, watermark=watermark)
        return feed.run(UpsertTableOutput(sums, ["window_start"], work))


SLIDING_NUMERIC_SUMS_SQL = """
SELECT time_bucket(INTERVAL 15 SECOND, ts) - to_seconds(back) AS window_start,
       window_start + INTERVAL 30 SECOND AS window_end,
       sum(event_id)::DECIMAL(38, 0) AS sum_event_id, sum(user_id)::DECIMAL(38, 0) AS sum_user_id,
       sum(value) AS sum_value
FROM (SELECT *, unnest([0, 15]) AS back FROM events WHERE ts IS NOT NULL) GROUP BY window_start
"""


def _run_window_sum_job(
    spark: SparkSession,
    data_dir: str,
    windows: Windows,
    name: str,
    work_dir: str | None,
    trigger_s: float,
) -> DataFrame:
    work = prepare_resumable_folder(spark, work_dir, name, data_dir)
    if (work / "export").exists():
        raise FileExistsError(f"{work / 'export'} already exists")
    ticks = read_table(spark, data_dir, "rate_ticks").select("ts", "tick_value")
    with _time_ordered_feed(ticks, work) as (feed, watermark):
        updates = build_named_sums_output(feed.stream(), windows, watermark, name, work)
        with updates.running(TriggerPolicy(trigger_s, idle_triggers=False)) as query:
            feed.play(query)
    export_named_sums(updates, work / "export")
    return get_latest_sums(read_exported_updates(work / "export"))


@contextmanager
def _time_ordered_feed(
    ticks: DataFrame, work: Folder
) -> Iterator[tuple[TableFeed, Watermark]]:
    event_times = Distribution(ticks, to_epoch_micros(F.col("ts")))
    with feed_by(ticks, assign_ordered_deliveries(event_times), work) as feed:
        yield feed, watermark_from_earliest(event_times.least)
