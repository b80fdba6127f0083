"""Tests comparing job output with hand-computed results on a small synthetic dataset."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from swayline.plans import (
    audits,
    counter_sums,
    landed_files,
    late_ticks,
    motion,
    person_streams,
    replays,
    result_files,
    window_tables,
)
from tests.helpers import START_MS, at, write_table

MONTH_S = 30 * 24 * 3600


def window(start_s):
    return at(start_s), at(start_s + 30)


def update(update_id, start_s, total):
    return update_id, "q", dict(zip(("start_ts", "end_ts"), window(start_s))), total


TABLES = {
    # In delivery 3 the watermark is 40 - 5 seconds, so the tick at 25 is late for window [0, 30).
    "rate_ticks": [
        *[(1, at(10), 1, 1), (2, at(40), 100, 1)],
        *[(1, at(20), 2, 2), (2, at(70), 101, 2)],
        *[(1, at(25), 5, 3), (1, None, 6, 3), (2, at(70), 101, 3)],
    ],
    "accel_readings": [
        (1, START_MS, "P", 1.0, 0.0, 0.0),
        (2, START_MS + 2000, "P", 1.0, 2.0, 2.0),
        (3, START_MS + 31_000, "P", 0.0, -1.0, 0.0),
        (4, START_MS + 1000, "Q", 4.0, 0.0, 0.0),
        (5, START_MS, "Q", 0.0, 0.0, 0.0),
        (6, None, "Q", None, 0.0, 0.0),
        (7, START_MS + 1000, "Q", 3.0, 0.0, -4.0),
    ],
    "activity_labels": [
        (2, "P", START_MS, START_MS + 2001, "walk"),
        (1, "P", START_MS + 2000, START_MS + 31_000, "run"),
    ],
    "landed_files": [
        (1, "P", 1, at(100), f"{START_MS + 2000},P,0,0,2"),
        (2, "P", 4, at(4000), f"{START_MS + 2000},P,0,0,0.5\njunk"),
        (3, "P", 1, at(MONTH_S), ""),
    ],
    "sink_files": [
        (1, "w", "part-0.csv", "t1,A,1\nt1,A,1\n,B,2"),
        (2, "w", "part-1.csv", "t2,A,"),
        (3, "w", "old/part-0.csv", "t3,A,1"),
    ],
    "window_updates": [
        update(1, 0, 5),
        update(2, 0, 7),
        update(3, 15, 99),
        update(4, 3600, None),
    ],
    "replay_runs": [(1, "w", ["P", "P", "Z", None], None, None, None)],
    "events": [(1, at(1), 10, "view", 0.5), (2, at(16), 20, "view", None)],
}

EXPECTED_RESULTS = {
    counter_sums.concurrent_window_queries: [
        ("tumbling", 3, at(0), at(90), 310),
        ("sliding", 6, at(-15), at(90), 620),
    ],
    counter_sums.numeric_sums_stream: [
        (*window(-15), 1, 10, 0.5),
        (*window(0), 3, 30, 0.5),
        (*window(15), 2, 20, None),
    ],
    late_ticks.tumbling_update_changelog: [
        *[(1, *window(0), 1), (1, *window(30), 100)],
        *[(2, *window(0), 3), (2, *window(60), 101)],
        (3, *window(60), 202),
    ],
    late_ticks.sliding_sums_with_late_ticks: [
        *[(*window(-15), 1, 1), (*window(0), 2, 3), (*window(15), 3, 107)],
        *[(*window(30), 1, 100), (*window(45), 2, 202), (*window(60), 2, 202)],
    ],
    late_ticks.closed_windows_append: [(1, *window(0), 2, 3), (2, *window(30), 1, 100)],
    late_ticks.late_tick_quarantine: [
        (1, at(25), 5, 3, "late", at(35)),
        (1, None, 6, 3, "no_time", None),
    ],
    late_ticks.watermark_delay_tradeoff: [
        *((delay_s, 6, 1, 1 / 6, 1) for delay_s in (0, 5)),
        *((delay_s, 6, 0, 0, 0) for delay_s in (20, 60, 300, 3600)),
    ],
    late_ticks.source_lateness_report: [(1, 3, 1, 11), (2, 3, 0, 0)],
    audits.tick_counter_gaps: [(1, 3, 4, 2)],
    audits.folder_delivery_audit: [("P", 3, 1, 1, 2, 1, 1, at(MONTH_S))],
    audits.upload_delay_report: [("P", 2, 2, 1, 0, 98, 3998)],
    audits.person_stream_quality: [
        ("P", 3, 0, 0, 0, 0, 0, 29_000),
        ("Q", 4, 1, 1, 1, 1, 1000, 1000),
    ],
    audits.sensor_fault_report: [("P", 3, 0, 0, 2, 0), ("Q", 3, 1, 2, 1, 0)],
    window_tables.window_table_rollup: [
        ("q", "hour", at(0), 1, 7),
        ("q", "hour", at(3600), 1, None),
        ("q", "day", at(-7200), 2, 7),
    ],
    replays.stream_setup_report: [
        (1, "P", "w/P/stream", "w/P/checkpoint", 3),
        (1, "Z", "w/Z/stream", "w/Z/checkpoint", 0),
    ],
    result_files.sink_output_audit: [
        ("w", "A", 2, 3, 1, 0, 1, 0),
        ("w", "B", 1, 1, 0, 1, 0, 2),
    ],
    person_streams.person_sliding_magnitude: [
        *(("P", *window(start_s), 2, 4, 2, 1, 3) for start_s in (-15, 0)),
        *(("P", *window(start_s), 1, 1, 1, 1, 1) for start_s in (15, 30)),
        *(("Q", *window(start_s), 3, 9, 3, 0, 5) for start_s in (-15, 0)),
    ],
    person_streams.cohort_window_magnitude: [
        (at(0), 2, 5, 2.5, 2, 3),
        (at(30), 1, 1, 1, 1, 1),
    ],
    person_streams.diary_tagged_stream: [
        (1, "P", at(0), 1, 2, "walk", False),
        (2, "P", at(2), 3, 1, "run", True),
        (3, "P", at(31), 1, None, None, False),
        (4, "Q", at(1), 4, None, None, False),
        (5, "Q", at(0), 0, None, None, False),
        (7, "Q", at(1), 5, None, None, False),
    ],
    motion.daily_activity_summary: [
        ("P", date(2024, 3, 10), 3, 60, 30, 30, 0.5, 3),
        ("Q", date(2024, 3, 10), 3, 30, 30, 30, 8 / 3, 5),
    ],
    motion.smoothed_magnitude: [
        *[
            (1, "P", at(0), 1, 1, 1),
            (2, "P", at(2), 3, 2, 2),
            (3, "P", at(31), 1, 1, 1),
        ],
        *[(4, "Q", at(1), 4, 3, 3), (5, "Q", at(0), 0, 1, 0), (7, "Q", at(1), 5, 3, 3)],
    ],
    motion.resampled_magnitude: [
        *[
            ("P", at(0), 1, 1),
            ("P", at(1), 0, 2),
            ("P", at(2), 1, 3),
            ("P", at(31), 1, 1),
        ],
        *[("Q", at(0), 1, 0), ("Q", at(1), 2, 4.5)],
    ],
    motion.window_motion_features: [
        ("P", at(0), 2, 2, 1, 2, 2, 1, 2),
        ("P", at(30), 1, 1, 0, 1, 0, 0, None),
        ("Q", at(0), 3, 3, (14 / 3) ** 0.5, 4, 5, 8 / 3, 2.5),
    ],
    landed_files.corrected_window_refresh_job: [
        ("P", at(0), 2, 1.5, 1),
        ("P", at(30), 1, 1, 1),
        ("Q", at(0), 2, 5, 5),
    ],
    landed_files.watched_folders_to_csv_job: [
        (date(2024, month, 1), *totals)
        for month in (3, 4)
        for totals in (("P", 2, 2, 2.5), (None, 1, 0, None))
    ],
}


def normalise_rows(rows):
    def normalise_value(value):
        return round(float(value), 9) if hasattr(value, "__float__") else value

    return sorted((tuple(map(normalise_value, row)) for row in rows), key=repr)


@pytest.fixture(scope="module")
def results(spark, request, tmp_path_factory):
    """Run the selected jobs concurrently, since scheduling overhead dominates small jobs."""
    data_dir = tmp_path_factory.mktemp("known")
    for name, rows in TABLES.items():
        write_table(data_dir, name, rows)
    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    with ThreadPoolExecutor(4) as pool:
        yield {
            job: pool.submit(
                lambda job=job: job(spark.newSession(), str(data_dir)).collect()
            )
            for job in (item.callspec.params["job"] for item in selected_items)
        }


@pytest.mark.parametrize("job", EXPECTED_RESULTS)
def test_job_matches_expected_results(results, job):
    assert normalise_rows(results[job].result()) == normalise_rows(
        EXPECTED_RESULTS[job]
    )
