"""Late-data jobs that replay counter streams in delivery order, one delivery per trigger.

A tick is late for a window that ended at least 5 seconds before the maximum event time seen as of
two triggers earlier. This matches the rule Spark's watermark uses to drop rows.
An interrupted stream resumes when its job is rerun with the same ``work_dir``.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from swayline.folders import Folder, prepare_resumable_folder
from swayline.operators import lateness
from swayline.operators.windows import SLIDING, TUMBLING, sum_ticks
from swayline.plans.shared_sql import TICK_WINDOWS_SQL
from swayline.sources.tables import read_table
from swayline.streaming.feed import PER_DELIVERY, TableFeed, feed_by
from swayline.streaming.late_ticks import LatenessLog
from swayline.streaming.outputs import (
    AppendFileOutput,
    UpsertTableOutput,
    NamedUpdateLogOutput,
    StreamOutput,
)
from swayline.streaming.tick_sums import (
    SOURCE_WINDOW_KEYS,
    pooled_state_partitions,
    watermark_for_history,
)

# ``clocks`` holds each delivery's max event time from two triggers earlier and its 5-second cutoff.
LATENESS_SQL = f"""
{TICK_WINDOWS_SQL},
clocks AS (
    SELECT delivery_no,
           max(max(ts)) OVER (
               ORDER BY delivery_no ROWS BETWEEN UNBOUNDED PRECEDING AND 2 PRECEDING) AS clock,
           clock - INTERVAL 5 SECOND AS cutoff
    FROM rate_ticks GROUP BY delivery_no),
judged AS (
    SELECT *, coalesce(window_end <= cutoff, false) AS late
    FROM tumbling JOIN clocks USING (delivery_no))
"""


def tumbling_update_changelog(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Log every update of the 30-second sums, by delivery, to the ``tumbling_changelog`` table.

    The changelog records how each window's sum evolved, and so what a consumer saw at any point. It
    can be queried by name in SQL during and after the run. One row per delivery and window that it
    updated: delivery_no, window_start, window_end and the cumulative sum_value.
    """
    work = prepare_resumable_folder(spark, work_dir, "changelog", data_dir)
    ticks = read_table(spark, data_dir, "rate_ticks").drop("source_id")
    # A window is emitted when it receives a tick, so its max delivery_no is the current trigger's.
    latest_delivery = F.max("delivery_no").alias("delivery_no")
    with _feed_by_delivery(ticks, work) as feed:
        sums = sum_ticks(
            feed.stream(),
            TUMBLING,
            watermark=watermark_for_history(ticks),
            extra=[latest_delivery],
        )
        state_partitions = pooled_state_partitions(spark)
        updates = feed.run(
            NamedUpdateLogOutput(
                sums, "tumbling_changelog", work, state_partitions=state_partitions
            )
        )
    return updates.select("delivery_no", "window_start", "window_end", "sum_value")


UPDATE_CHANGELOG_SQL = f"""
WITH {LATENESS_SQL}
SELECT delivery_no, window_start, window_end,
       (sum(sum(tick_value)) OVER (PARTITION BY window_start ORDER BY delivery_no))::BIGINT
           AS sum_value
FROM judged WHERE NOT late GROUP BY delivery_no, window_start, window_end
"""


def sliding_sums_with_late_ticks(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute final sliding-window sums, excluding ticks that arrived after a window closed.

    A tick can be too late for the earlier of its two windows and still count in the other. State
    for closed windows is evicted. One row per window, aggregated across sources: window_start,
    window_end, n_ticks and sum_value.
    """
    work = prepare_resumable_folder(spark, work_dir, "sliding-sums", data_dir)
    ticks = read_table(spark, data_dir, "rate_ticks").drop("source_id")
    with _feed_by_delivery(ticks, work) as feed:
        sums = sum_ticks(feed.stream(), SLIDING, watermark=watermark_for_history(ticks))
        state_partitions = pooled_state_partitions(spark)
        output = UpsertTableOutput(
            sums, ["window_start"], work, state_partitions=state_partitions
        )
        return _run_and_close_windows(feed, output)


ACCEPTED_SLIDING_SUMS_SQL = f"""
WITH {LATENESS_SQL}
SELECT window_start, window_end, count(*) AS n_ticks, sum(tick_value)::BIGINT AS sum_value
FROM sliding JOIN clocks USING (delivery_no)
WHERE cutoff IS NULL OR window_end > cutoff GROUP BY ALL
"""


def closed_windows_append(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Append each source's 30-second sum to files once, after the watermark closes its window.

    This suits consumers that can't handle retractions. Windows still open at the end of the input
    remain in the checkpoint and are not emitted. Returns the output rows: source_id, window_start,
    window_end, n_ticks and sum_value.
    """
    work = prepare_resumable_folder(spark, work_dir, "closed-windows", data_dir)
    ticks = read_table(spark, data_dir, "rate_ticks")
    with _feed_by_delivery(ticks, work) as feed:
        sums = sum_ticks(
            feed.stream(), TUMBLING, ["source_id"], watermark_for_history(ticks)
        )
        output = AppendFileOutput(sums, work, state_partitions=state_partitions)
        return _run_and_close_windows(feed, output)


CLOSED_WINDOWS_SQL = f"""
WITH {LATENESS_SQL}
SELECT source_id, window_start, window_end, count(*) AS n_ticks,
       sum(tick_value)::BIGINT AS sum_value
FROM judged
WHERE NOT late AND window_end <= (SELECT max(ts) FROM rate_ticks) - INTERVAL 5 SECOND
GROUP BY ALL
"""


def late_tick_quarantine(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write ticks that the 30-second aggregation would drop to a quarantine table, with a reason.

    Spark drops them silently; quarantining lets them be inspected and reprocessed. Returns the
    original ticks with the reason (``no_time`` or ``late``) and, for late ticks, the watermark in
    effect when they arrived.
    """
    work = prepare_resumable_folder(spark, work_dir, "tick-quarantine", data_dir)
    with _feed_by_delivery(read_table(spark, data_dir, "rate_ticks"), work) as feed:
        return feed.run(LatenessLog(feed.stream(), lateness.rejected_ticks, work))


REJECTED_TICKS_SQL = f"""
WITH {LATENESS_SQL}
SELECT source_id, ts, tick_value, delivery_no, 'late' AS reason, cutoff AS watermark
FROM judged WHERE late
UNION ALL
SELECT source_id, ts, tick_value, delivery_no, 'no_time', NULL FROM rate_ticks WHERE ts IS NULL
"""


def trigger_progress_log(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Log per-trigger metrics: ticks read and dropped, the late-data cutoff and windows updated.

    One row per delivery: delivery_no, n_input, n_no_time, max_ts within the delivery, late_cutoff
    (null in the first two triggers), n_late and n_windows_updated.
    """
    work = prepare_resumable_folder(spark, work_dir, "trigger-progress", data_dir)
    ticks = read_table(spark, data_dir, "rate_ticks").select("ts", "delivery_no")
    with _feed_by_delivery(ticks, work) as feed:
        return feed.run(LatenessLog(feed.stream(), lateness.trigger_summary, work))


TRIGGER_PROGRESS_SQL = f"""
WITH {LATENESS_SQL},
inputs AS (
    SELECT delivery_no, count(*) AS n_input, count(*) - count(ts) AS n_no_time, max(ts) AS max_ts
    FROM rate_ticks GROUP BY ALL),
verdicts AS (
    SELECT delivery_no, count(*) FILTER (late) AS n_late,
           count(DISTINCT window_start) FILTER (NOT late) AS n_windows
    FROM judged GROUP BY ALL)
SELECT inputs.*, cutoff AS late_cutoff, coalesce(n_late, 0) AS n_late,
       coalesce(n_windows, 0) AS n_windows_updated
FROM inputs JOIN clocks USING (delivery_no) LEFT JOIN verdicts USING (delivery_no)
"""


def watermark_delay_tradeoff(
    spark: SparkSession,
    data_dir: str,
    delays_s: Sequence[int] = lateness.CANDIDATE_DELAYS_S,
) -> DataFrame:
    """Count the dropped ticks and affected windows for each candidate watermark delay.

    A longer delay drops less data, but closes windows later and retains more state. All delays are
    evaluated in one pass, without running a stream. One row per delay: delay_s, n_ticks, n_late,
    late_share and n_windows_hit.
    """
    return lateness.delay_tradeoff(read_table(spark, data_dir, "rate_ticks"), delays_s)


DELAY_TRADEOFF_SQL = f"""
WITH {LATENESS_SQL},
delays AS (SELECT unnest({list(lateness.CANDIDATE_DELAYS_S)}) AS delay_s)
SELECT delay_s, (SELECT count(*) FROM judged) AS n_ticks, count(ts) AS n_late,
       count(ts) / nullif((SELECT count(*) FROM judged), 0) AS late_share,
       count(DISTINCT window_end) AS n_windows_hit
FROM delays LEFT JOIN judged ON to_seconds(delay_s) <= clock - window_end
GROUP BY delay_s
"""


def source_lateness_report(
    spark: SparkSession, data_dir: str, delay_s: int = 5
) -> DataFrame:
    """Report each source's late tick count and the watermark delay it would need.

    Fixing a few sources with lagging clocks is better than increasing the delay for all. One row
    per source with a timestamped tick: source_id, n_ticks, n_late at ``delay_s``, and
    delay_needed_s, the minimum delay in whole seconds at which none of its ticks is late.
    """
    return lateness.lateness_by_source(
        read_table(spark, data_dir, "rate_ticks"), delay_s
    )


SOURCE_LATENESS_SQL = f"""
WITH {LATENESS_SQL}
SELECT source_id, count(*) AS n_ticks, count(*) FILTER (late) AS n_late,
       coalesce(max(epoch_us(clock - window_end) // 1000000 + 1) FILTER (clock >= window_end), 0)
           AS delay_needed_s
FROM judged GROUP BY source_id
"""


def late_tick_repair_merge(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Stream per-source sums into a table, then upsert corrections for windows missing late ticks.

    The stream provides low-latency sums and a batch repair completes them. The repair writes only
    windows that differ from the full history, so it is idempotent. One row per source and window:
    source_id, window_start, streamed_sum, the repaired sum_value, and the action: ``unchanged``,
    ``updated``, or ``inserted`` if the stream had missed the whole window.
    """
    work = prepare_resumable_folder(spark, work_dir, "repaired-sums", data_dir)
    ticks = read_table(spark, data_dir, "rate_ticks")
    audit_columns = {"streamed_sum": F.col("sum_value"), "action": F.lit("unchanged")}
    with _feed_by_delivery(ticks, work) as feed:
        sums = sum_ticks(
            feed.stream(), TUMBLING, ["source_id"], watermark_for_history(ticks)
        )
        sums = sums.withColumns(audit_columns)
        output = UpsertTableOutput(
            sums, SOURCE_WINDOW_KEYS, work, state_partitions=state_partitions
        )
        streamed_sums = feed.run(output)
    output.table.upsert(lateness.compute_corrections(streamed_sums, ticks))
    return output.read().select(
        *SOURCE_WINDOW_KEYS, "streamed_sum", "sum_value", "action"
    )


REPAIRED_SUMS_SQL = f"""
WITH {LATENESS_SQL}
SELECT source_id, window_start, (sum(tick_value) FILTER (NOT late))::BIGINT AS streamed_sum,
       sum(tick_value)::BIGINT AS sum_value,
       CASE WHEN bool_and(late) THEN 'inserted' WHEN bool_or(late) THEN 'updated'
            ELSE 'unchanged' END AS action
FROM judged GROUP BY source_id, window_start
"""


def _feed_by_delivery(
    ticks: DataFrame, work: Folder
) -> AbstractContextManager[TableFeed]:
    return feed_by(ticks, F.col("delivery_no"), work)


def _run_and_close_windows(feed: TableFeed, output: StreamOutput) -> DataFrame:
    with output.running(PER_DELIVERY) as query:
        feed.play(query)
        feed.flush(query)
    return output.read()
