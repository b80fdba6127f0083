"""Tests for sensor streams: folder watching, replays, fan-out, late data and health checks."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from swayline.operators.magnitudes import person_windows, get_valid_readings
from swayline.operators.windows import SLIDING
from swayline.plans import landed_files, live, person_streams, replays, result_files
from swayline.sinks.reports import read_latest_report
from swayline.sources.sensor_files import Inbox
from swayline.sources.tables import read_valid_readings, read_table, stream_table
from swayline.streaming import control, health
from swayline.streaming.dedup import distinct_readings
from swayline.streaming.health import HealthMonitor, MonitoredStream
from swayline.streaming.sensors import (
    LandedWindows,
    PersonFanout,
    PersonWindows,
    build_magnitude_csv_output,
)
from tests.awkward_tables import EDGE_CASE_KEYS
from tests.comparison import assert_same_rows
from tests.helpers import (
    START_MS,
    at,
    row_multiset,
    read_files,
    delete_last_commit,
    write_table,
)

DAY_MS = 24 * 3600 * 1000


def land_file(inbox, name: str, text: str) -> None:
    target = Path(inbox.path) / name
    target.parent.mkdir(parents=True, exist_ok=True)
    temp_file = target.with_name(".draft")
    temp_file.write_text(text)
    temp_file.rename(target)


def make_reading(row_no, offset_ms, pid="P", x=1.0):
    return (row_no, START_MS + offset_ms, pid, x, 0.0, 0.0)


def test_landed_lines_are_written_exactly_once_across_restarts(spark, work):
    inbox = work / "inbox"
    land_file(inbox, "A/1.csv", f"{START_MS},A,3,4,0\n")
    live.catch_up_sensor_folders(spark, inbox.path, work.path)
    land_file(inbox, "B/1.csv", f"{START_MS},B,0,0,2\n,,,,\n")
    delete_last_commit(work / "checkpoint")
    live.catch_up_sensor_folders(spark, inbox.path, work.path)

    files_before = read_files(work / "output")
    output_df = live.watch_sensor_folders(spark, inbox.path, work.path, run_s=1)
    assert row_multiset(output_df) == Counter(
        [(at(0), "A", 5.0), (at(0), "B", 2.0), (None, None, None)]
    )
    assert read_files(work / "output") == files_before
    checks_df = spark.read.parquet((work / "health").path)
    assert set(row_multiset(checks_df.select("files_done", "backlog_files"))) == {
        (2, 0)
    }


def test_throttled_replay_delivers_full_batches_and_overwrites_output(
    spark, tmp_path, work
):
    rows = [make_reading(n, n, "A" if n % 3 else "b/c", float(n)) for n in range(21)]
    data_dir = write_table(tmp_path, "accel_readings", rows)

    def run_replay(pids, **options):
        return replays.two_person_magnitude_job(
            spark, data_dir, work.path, pids, 3, **options
        )

    merged_df = run_replay(["A", "b/c", "A"], delay_s=0.5)
    assert sorted(row.mag for row in merged_df.collect()) == [*range(10), 12, 15]
    attempt_dir = Path(read_latest_report(work)["folder"])
    batches = {
        file.name: file.read_text() for file in attempt_dir.rglob("streams/A/stream/*")
    }
    assert {name: text.count("\n") for name, text in batches.items()} == {
        "1.csv": 3,
        "2.csv": 3,
    }
    assert list(read_files(work / "merged")) == ["magnitudes/merged.csv"]

    assert run_replay(["A", "unknown"]).isEmpty()
    assert read_files(work / "merged") == {"magnitudes/merged.csv": b""}


def test_each_run_writes_separate_file_and_empty_runs_are_reported(
    spark, tmp_path, work
):
    def run_job(name, *run_configs):
        write_table(
            tmp_path / name, "accel_readings", [make_reading(n, 0) for n in range(5)]
        )
        data_dir = write_table(tmp_path / name, "replay_runs", run_configs)
        return replays.configured_runs_magnitude_job(spark, data_dir, work.path)

    run_job(
        "first", (1, "same", ["P"], 2, None, 0), (2, "same", ["nobody"], 2, None, 0)
    )
    assert read_latest_report(work)["runs_without_batches"] == 1
    second_df = run_job("second", (3, "same", ["P"], 1, 1, 0))

    assert row_multiset(second_df.select("run_id", "n_rows")) == Counter([(3, 1)])
    line = b"2024-03-10 02:00:00,P,1.0\n"
    expected = {"1/merged.csv": line * 4, "2/merged.csv": b"", "3/merged.csv": line}
    assert read_files(work / "runs") == expected


@pytest.mark.parametrize("buckets", [None, 3])
def test_read_person_prunes_to_one_bucket(spark, tmp_path, work, capsys, buckets):
    rows = [make_reading(n, 0, pid) for n, pid in enumerate((*EDGE_CASE_KEYS, None))]
    data_dir = write_table(tmp_path, "accel_readings", rows)
    person_streams.person_fanout_stream(spark, data_dir, work.path, buckets)
    stream = stream_table(spark, data_dir, "accel_readings")
    fanout = PersonFanout(stream, work)
    assert fanout.buckets == (buckets or 32) and fanout.catch_up().count() == len(rows)
    with pytest.raises(ValueError, match="already has"):
        PersonFanout(stream, work, 5)

    assert row_multiset(fanout.read_person("a/b")) == Counter([(at(0), "a/b", 1.0)])
    assert fanout.read_person(None).count() == 2
    fanout.read_person("a/b").explain("formatted")
    assert "PartitionFilters: [isnotnull(pid_bucket" in capsys.readouterr().out


@pytest.mark.parametrize("months", [2, 40])
def test_duplicates_are_dropped_regardless_of_lateness(spark, tmp_path, work, months):
    offsets = [-START_MS, *(31 * DAY_MS * n for n in range(months))]
    first_batch = [make_reading(n, offset, x=None) for n, offset in enumerate(offsets)]
    second_batch = [
        make_reading(100 + n, offset) for n, offset in enumerate([*offsets, 1])
    ]
    for rows in (first_batch, second_batch):
        data_dir = write_table(tmp_path, "accel_readings", rows)
        deduped_df = distinct_readings(
            stream_table(spark, data_dir, "accel_readings"), work
        ).catch_up()
    expected = [
        *((row_no, None) for row_no, *_ in first_batch),
        (second_batch[-1][0], 1.0),
    ]
    assert row_multiset(deduped_df.select("row_no", "mag")) == Counter(expected)


def test_late_reading_merges_two_sessions(spark, tmp_path, work):
    def sessionize(*rows):
        data_dir = write_table(tmp_path, "accel_readings", rows)
        sessions_df = person_streams.recording_sessions(spark, data_dir, work.path)
        return row_multiset(sessions_df.select("first_time", "n_readings"))

    assert sessionize(make_reading(1, 0), make_reading(2, 60_000)) == Counter(
        [(at(0), 1), (at(60), 1)]
    )
    assert sessionize(make_reading(3, 30_000)) == Counter([(at(0), 3)])


def test_late_reading_does_not_overwrite_newer_reading(spark, tmp_path, work):
    for rows in (
        [make_reading(5, 1000)],
        [make_reading(6, 0), make_reading(4, 1000), make_reading(7, 400, "Q")],
    ):
        data_dir = write_table(tmp_path, "accel_readings", rows)
        latest_df = person_streams.latest_reading_per_person(spark, data_dir, work.path)
    actual_df = latest_df.select("pid", "row_no", "n_readings", "silent_ms")
    assert row_multiset(actual_df) == Counter([("P", 5, 3, 0), ("Q", 7, 1, 600)])


def test_landed_windows_count_skipped_lines(spark, work):
    for name in ("1.csv", "2.csv"):
        land_file(
            work / "inbox",
            name,
            f"time,pid,x,y,z\n{START_MS},P,1,0,0\n{START_MS},P,1,0\n",
        )
        output = LandedWindows(Inbox(work / "inbox").sensor_lines(), work)
        windows_df = output.catch_up()
    assert row_multiset(windows_df.select("pid", "n_readings")) == Counter([("P", 2)])
    assert output.lines_left_out() == 4


def test_monitor_flags_stream_with_growing_backlog(spark, work):
    inbox = (work / "in box").create()
    line = f"{START_MS},P,1,0,0\n"
    output = build_magnitude_csv_output(Inbox(inbox).sensor_lines(), work)
    land_file(inbox, "P/1.csv", line)
    with output.running(control.TriggerPolicy(10**6)) as query:
        while query.lastProgress is None:
            query.awaitTermination(0.1)
        monitored_stream = MonitoredStream("slow", query, inbox, output.checkpoint)
        monitor = HealthMonitor([monitored_stream], work / "health", stall_after_s=0)
        checks = monitor.check()
        for name in ("P/2.csv", "P/3.csv"):
            land_file(inbox, name, line)
            checks += monitor.check()

    assert [
        (c.files_done, c.backlog_files, c.stalled, c.falling_behind) for c in checks
    ] == [
        (1, 0, False, False),
        (1, 1, False, False),
        (1, 2, True, True),
    ]
    assert checks[-1].backlog_bytes == 2 * len(line) and checks[-1].trigger_ms > 0
    assert monitor.read().count() == 3


@pytest.mark.parametrize("data", ["awkward_data", "empty_data"])
def test_monitored_streams_finish_without_backlog(spark, request, data):
    data_dir = request.getfixturevalue(data)
    checks_df = landed_files.stream_health_monitor(spark, data_dir)
    files_done_by_stream = dict(checks_df.groupBy("stream").max("files_done").collect())
    assert (
        sum(files_done_by_stream.values())
        == read_table(spark, data_dir, "landed_files").count()
    )
    state = F.struct("active", "backlog_files", "stalled", "falling_behind")
    latest_df = checks_df.groupBy("stream").agg(
        F.max_by(state, "checked_at").alias("state")
    )
    assert row_multiset(latest_df.select("state.*")) == Counter(
        {(True, 0, False, False): 2}
    )


def test_monitoring_job_flags_slow_stream_as_stalled_and_falling_behind(
    spark, monkeypatch, tmp_path
):
    files = [(n, "P", n, at(n), f"{START_MS},P,1,0,0") for n in range(16)]
    data_dir = write_table(tmp_path, "landed_files", files)
    monkeypatch.setattr(landed_files, "FILES_PER_CORE", 1)
    monkeypatch.setattr(control, "drain", lambda query: None)
    slow_stream_options = {"streams": 1, "trigger_s": 10**6, "stall_after_s": 0}
    checks_df = landed_files.stream_health_monitor(
        spark, data_dir, **slow_stream_options
    )
    assert not checks_df.filter("stalled AND falling_behind").isEmpty()
    assert (
        checks_df.agg(F.max(F.col("files_done") + F.col("backlog_files"))).first()[0]
        == 16
    )


def test_health_check_tolerates_concurrent_file_archival(spark, monkeypatch, work):
    inbox = work / "inbox"
    original_backlogs = health._backlogs
    land_file(inbox, "1.csv", f"{START_MS},P,1,0,0\n")
    live.catch_up_sensor_folders(spark, inbox.path, work.path)

    def archive_and_count(files):
        (inbox / "1.csv").move_to(work / "archived.csv")
        return original_backlogs(files)

    monkeypatch.setattr(health, "_backlogs", archive_and_count)
    assert live.watch_sensor_folders(spark, inbox.path, work.path, run_s=0).count() == 1
    assert spark.read.parquet((work / "health").path).first().files_done == 1


def test_only_committed_output_is_merged(spark, work):
    inbox, run_dir = work / "inbox", work / "run"
    land_file(inbox, "A/1.csv", f"{START_MS},A,3,4,0\n")
    live.catch_up_sensor_folders(spark, inbox.path, run_dir.path, publish=True)
    land_file(
        run_dir / "output",
        "part-00000-failed-attempt.csv",
        "2024-01-01T00:00:00,ghost,1.0\n",
    )
    land_file(inbox, "B/1.csv", f"{START_MS},B,0,0,2\n")
    live.catch_up_sensor_folders(spark, inbox.path, run_dir.path)
    live.watch_sensor_folders(
        spark, inbox.path, run_dir.path, run_s=0, publish_every_s=0
    )

    ((name, content),) = read_files(run_dir / "merged").items()
    assert name == "magnitudes/merged.csv"
    assert sorted(content.split(b"\n")[:-1]) == [
        b"2024-03-10 02:00:00,A,5.0",
        b"2024-03-10 02:00:00,B,2.0",
    ]
    compacted_df = result_files.compact_result_folders(spark, run_dir.path)
    assert row_multiset(compacted_df.select("pid")) == Counter([("A",), ("B",)])


def test_replay_preserves_out_of_range_timestamps(spark, tmp_path):
    times_ms = [1_714_953_628_100_000, -70_000_000_000_000, 0]
    data_dir = write_table(
        tmp_path, "accel_readings", [make_reading(t, t - START_MS) for t in times_ms]
    )
    merged_df = replays.two_person_magnitude_job(
        spark, data_dir, pids=["P"], batch_size=1
    )
    assert sorted(
        merged_df.toArrow()["time"].cast("int64").to_numpy() // 1000
    ) == sorted(times_ms)


def test_replay_supports_custom_table_split_column_and_sort_order(spark, tmp_path):
    events = [(n, at(-n), n % 3, f'"type",\n{n}', n / 7) for n in range(14)]
    data_dir = write_table(tmp_path, "events", events)
    options = {
        "table": "events",
        "column": "user_id",
        "values": ["0", "2"],
        "order_by": ["ts"],
    }
    replayed_df = replays.replay_by_column_job(
        spark, data_dir, **options, batch_size=2, delay_s=0.1
    )
    batches = {1: (12, 9, 11, 8), 2: (6, 3, 5, 2)}
    assert row_multiset(replayed_df) == Counter(
        (batch_no, *events[n]) for batch_no, ids in batches.items() for n in ids
    )


def test_person_windows_handle_late_readings_across_triggers_without_state_store(
    spark, tmp_path, work
):
    for trigger in range(5):
        rows = [
            make_reading(0, (7 * n - 11 * trigger) * 1000, x=n / 3 + trigger)
            for n in range(9)
        ]
        data_dir = write_table(tmp_path, "accel_readings", rows)
        valid_df = get_valid_readings(stream_table(spark, data_dir, "accel_readings"))
        streamed_df = PersonWindows(valid_df, SLIDING, work, compact_every=3).catch_up()
        delete_last_commit(work / "checkpoint")
    batch_df = person_windows(read_valid_readings(spark, data_dir), SLIDING)
    assert_same_rows(streamed_df.toArrow(), batch_df.toArrow())
    assert "state" not in (work / "checkpoint").names()
