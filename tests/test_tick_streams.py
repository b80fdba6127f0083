"""Tests for counter streams: named tables, watermarks, restarts and micro-batch retries."""

import json
import signal
from collections import Counter
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from swayline.functions.clock import from_instant
from swayline.operators import lateness
from swayline.operators.skew import Distribution
from swayline.operators.updates import get_latest_sums
from swayline.operators.windows import SLIDING, TUMBLING, Watermark, sum_ticks
from swayline.plans import counter_sums, live
from swayline.session import required_settings
from swayline.sinks.exports import read_exported_updates
from swayline.sources.counter import stream_live_counter
from swayline.sources.tables import stream_table
from swayline.streaming import control, dedup
from swayline.streaming.dedup import DistinctTickSums
from swayline.streaming.feed import (
    MAX_UNGROUPED_TASKS,
    PER_DELIVERY,
    feed_by,
    assign_ordered_deliveries,
)
from swayline.streaming.late_ticks import LatenessLog
from swayline.streaming.outputs import UpsertTableOutput
from swayline.streaming.tick_sums import build_named_sums_output, source_sums
from tests.helpers import (
    EPOCH,
    at,
    row_multiset,
    read_files,
    delete_last_commit,
    table,
    write_table,
)


def feed_one_tick_per_delivery(spark, work, *seconds):
    rows = [(1, at(second), 10**i, i) for i, second in enumerate(seconds)]
    return feed_by(table(spark, "rate_ticks", rows), F.col("delivery_no"), work)


def test_sum_job_prints_and_exports_updates_once(spark, tmp_path, work, capsys):
    ticks = [(1, at(second), 10**second, 1) for second in range(4)]
    data_dir = write_table(tmp_path, "rate_ticks", ticks)
    counter_sums.tumbling_sum_job(spark, data_dir, work.path, trigger_s=0.5)

    export_dir = work / "export"
    expected_updates = Counter([(11,), (1111,)])
    assert "|1111 " in capsys.readouterr().out
    assert (
        row_multiset(spark.sql("SELECT sum_value FROM tumbling_sums"))
        == expected_updates
    )
    assert (
        row_multiset(read_exported_updates(export_dir).select("sum_value"))
        == expected_updates
    )
    assert len(export_dir.names()) == 1

    files_before = read_files(export_dir)
    with pytest.raises(FileExistsError):
        counter_sums.tumbling_sum_job(spark, data_dir, work.path)
    assert read_files(export_dir) == files_before


def test_named_table_is_queryable_while_running_and_after_stop(spark, work):
    def read_logged_sums():
        sql = "SELECT sum_value FROM probe ORDER BY update_id"
        return [value for (value,) in spark.sql(sql).collect()]

    with feed_one_tick_per_delivery(spark, work, 1, 2) as feed:
        output = build_named_sums_output(
            feed.stream(), TUMBLING, Watermark(), "probe", work
        )
        with output.running(PER_DELIVERY) as query:
            assert read_logged_sums() == []
            feed.play(query, deliveries=feed.pending()[:1])
            assert read_logged_sums() == [1]

            same_name_output = build_named_sums_output(
                feed.stream(), SLIDING, Watermark(), "probe", work / "twin"
            )
            with pytest.raises(ValueError, match="already active"):
                same_name_output.start(PER_DELIVERY)
            assert [status.name for status in control.report_active_queries(spark)] == [
                "probe"
            ]
            feed.play(query)
    assert read_logged_sums() == [1, 11]
    assert control.report_active_queries(spark) == []


def test_watermark_lags_one_trigger_and_evicts_closed_windows(spark, work):
    with feed_one_tick_per_delivery(spark, work, 10, 90, 12, 13, 200) as feed:
        output = source_sums(feed.stream(), TUMBLING, Watermark(), work)
        with output.running(PER_DELIVERY) as query:
            feed.play(query)
            feed.flush(query)
            assert query.lastProgress.stateOperators[0].numRowsTotal == 1
    sums_by_window = dict(output.read().select("window_start", "sum_value").collect())
    assert sums_by_window == {at(0): 101, at(90): 10, at(180): 10_000}


def test_batch_retry_is_idempotent_and_preserves_open_window_state(
    spark, tmp_path, work
):
    def run_stream(*ticks):
        data_dir = (
            write_table(tmp_path, "rate_ticks", ticks) if ticks else str(tmp_path)
        )
        stream = stream_table(spark, data_dir, "rate_ticks")
        output = source_sums(stream, TUMBLING, Watermark(), work)
        with output.running(control.TriggerPolicy(None, idle_triggers=False)) as query:
            assert query.awaitTermination(120)
        return row_multiset(output.read().select("n_ticks", "sum_value"))

    run_stream((1, at(1), 1, 1))
    run_stream((1, at(2), 2, 1))
    files_before = read_files(work / "table")
    delete_last_commit(work / "checkpoint")
    assert run_stream() == Counter([(2, 3)])
    assert read_files(work / "table") == files_before
    assert run_stream((1, at(3), 4, 1)) == Counter([(3, 7)])


def test_upsert_output_compacts_periodically(spark, work):
    with feed_one_tick_per_delivery(spark, work, 1, 31, 2) as feed:
        output = UpsertTableOutput(
            sum_ticks(feed.stream()), ["window_start"], work, compact_every=2
        )
        assert row_multiset(feed.run(output).select("sum_value")) == Counter(
            [(101,), (10,)]
        )
    assert len(output.table.superseded()) == 2


def test_redelivered_ticks_are_deduplicated_after_crash(spark, tmp_path, work):
    ticks = [(1, at(1), 5, 1), (1, at(1), None, 1), (2, at(1), 5, 1)]
    for batch in (ticks[:2], ticks):
        data_dir = write_table(tmp_path, "rate_ticks", batch)
        sums_df = DistinctTickSums(
            stream_table(spark, data_dir, "rate_ticks"), work
        ).catch_up()
        delete_last_commit(work / "checkpoint")
    assert row_multiset(sums_df) == Counter([(at(0), at(30), 3, 10)])


def test_lateness_log_preserves_cutoff_across_restarts_and_empty_files(
    spark, tmp_path, work
):
    for ticks in ([(1, at(35), 1, 1)], [], [(1, at(29), 1, 3), (1, at(30), 1, 3)]):
        stream = stream_table(
            spark, write_table(tmp_path, "rate_ticks", ticks), "rate_ticks"
        )
        progress_df = LatenessLog(stream, lateness.trigger_summary, work).catch_up()
    actual_df = progress_df.select(
        "delivery_no", "late_cutoff", "n_late", "n_windows_updated"
    )
    assert row_multiset(actual_df) == Counter([(1, None, 0, 1), (3, at(30), 1, 1)])


def test_feed_times_out_when_input_is_not_consumed(spark, work):
    with feed_one_tick_per_delivery(spark, work, 1, 2) as feed:
        output = source_sums(feed.stream(), TUMBLING, Watermark(), work)
        with pytest.raises(TimeoutError), output.running(
            control.TriggerPolicy(10**6)
        ) as query:
            feed.play(query, time_limit_s=1)
    assert spark.streams.active == []


def test_run_until_returns_on_sigint_and_restores_handler(spark, work):
    original_handler = signal.getsignal(signal.SIGINT)
    output = build_named_sums_output(
        stream_live_counter(spark), TUMBLING, Watermark(), "interrupted", work
    )
    with output.running(control.LIVE) as query:
        control.run_until(query, lambda: signal.raise_signal(signal.SIGINT))
        assert query.isActive
    assert signal.getsignal(signal.SIGINT) is original_handler


def test_ordered_deliveries_scale_with_row_count_and_do_not_overlap(spark):
    df = spark.range(40_000).select((F.col("id") * F.col("id")).alias("order"))
    delivery = assign_ordered_deliveries(
        Distribution(df, F.col("order")), rows_per_core=2000
    )
    ranges_df = df.groupBy(delivery).agg(F.min("order"), F.max("order"), F.count("*"))
    _, lower_bounds, upper_bounds, row_counts = zip(*sorted(ranges_df.collect()))
    assert len(row_counts) == 5 and max(row_counts) < 10_000
    assert all(
        upper < next_lower for upper, next_lower in zip(upper_bounds, lower_bounds[1:])
    )


def test_staging_coalesces_small_partitions_and_splits_large_deliveries(spark, work):
    df = spark.range(60_000, numPartitions=MAX_UNGROUPED_TASKS + 1)
    small_partition_conf = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"}
    is_rare = (F.col("id") % 100 == 0).cast("int")
    with required_settings(spark, small_partition_conf), feed_by(
        df, is_rare, work
    ) as feed:
        large_delivery_files, small_delivery_files = (
            len((feed.staged / name).names()) for name in feed.pending()
        )
        assert spark.read.parquet(feed.staged.path).count() == 60_000
    assert small_delivery_files == 1 < large_delivery_files < 20


def test_rate_micro_batch_source_sums_to_expected_totals(spark, work):
    options = {"rowsPerBatch": 20, "advanceMillisPerBatch": 20_000, "startTimestamp": 0}
    counter_df = spark.readStream.load(format="rate-micro-batch", **options)
    ticks_df = counter_df.select(from_instant("timestamp"), "value").toDF(
        "ts", "tick_value"
    )
    output = build_named_sums_output(ticks_df, TUMBLING, Watermark(), "generated", work)
    with output.running(control.AS_FILES_ARRIVE) as query:
        while len(query.recentProgress) < 3:
            query.awaitTermination(0.1)
    sums_by_window = dict(get_latest_sums(output.read()).drop("window_end").collect())
    assert sums_by_window[EPOCH] == sum(range(40))
    assert sums_by_window[EPOCH + timedelta(seconds=30)] == sum(range(40, 60))


def test_live_counter_sums_all_ticks_and_exports_updates(spark, work, capsys):
    export_dir = work / "export"
    short_run_options = {"rows_per_second": 9, "trigger_s": 1, "run_s": 1}
    sums_df = live.sum_live_counter(
        spark, work.path, slide_s=15, export_dir=export_dir.path, **short_run_options
    )
    doubled_prefix_sums = [n * (n - 1) for n in range(9, 9000, 9)]
    assert sums_df.agg(F.sum("sum_value")).first()[0] in doubled_prefix_sums
    assert len(export_dir.names()) == 1
    assert row_multiset(
        get_latest_sums(read_exported_updates(export_dir))
    ) == row_multiset(sums_df)
    assert "sum_value" in capsys.readouterr().out


def test_live_sum_includes_history_and_uses_20_second_trigger(spark, tmp_path, work):
    data_dir = write_table(tmp_path, "rate_ticks", [(1, at(1), 4, 1), (2, at(2), 5, 9)])
    historical_row, *live_rows = sorted(
        counter_sums.live_rate_window_sum(spark, data_dir, work.path).collect()
    )
    assert tuple(historical_row) == (at(0), at(30), 9)

    offsets_dir = work / "live_sums" / "checkpoint" / "offsets"
    _, batch_metadata, offset_seconds, _ = offsets_dir.read_note("1").splitlines()
    first_batch_ms = json.loads(offsets_dir.read_note("0").splitlines()[1])[
        "batchTimestampMs"
    ]
    assert offsets_dir.names() == ["0", "1"]
    assert (
        json.loads(batch_metadata)["batchTimestampMs"] // 20_000
        > first_batch_ms // 20_000
    )
    assert live_rows and sum(row.sum_value for row in live_rows) == sum(
        range(int(offset_seconds))
    )


@pytest.mark.parametrize("asked, expected", [(None, 5), (2, 2)])
def test_state_store_uses_requested_partition_count(
    spark, tmp_path, work, asked, expected
):
    data_dir = write_table(tmp_path, "rate_ticks", [(1, at(1), 4, 1)])
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 5)
    counter_sums.window_sum_restart(session, data_dir, work.path, asked)
    assert len((work / "checkpoint" / "state" / "0").names()) == expected


def test_dedup_lookup_is_limited_to_batch_sources_and_minutes(spark, monkeypatch, work):
    lookup_counts = []
    original_same_minutes = dedup.same_minutes

    def spy_same_minutes(*args):
        lookup_counts.append((history_df := original_same_minutes(*args)).count())
        return history_df

    monkeypatch.setattr(dedup, "same_minutes", spy_same_minutes)
    ticks = [(source, at(20 * n), n, source) for source in range(12) for n in range(90)]
    duplicates = [(source, at(0), 0, source + 1) for source in range(11)]
    with feed_by(
        table(spark, "rate_ticks", ticks + duplicates), F.col("delivery_no"), work
    ) as feed:
        sums_df = feed.run(DistinctTickSums(feed.stream(), work))
    assert sums_df.agg(F.sum("n_ticks")).first()[0] == len(ticks)
    assert lookup_counts == [3] * 11
