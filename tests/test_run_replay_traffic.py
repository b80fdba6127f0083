"""Tests that replay runs share row-numbering scans and each run receives the correct readings."""

from collections import Counter

import pytest

from swayline.operators import lookup, ordered, replay, skew
from swayline.session import required_settings
from swayline.sources.tables import read_table
from swayline.streaming.person_replay import replay_runs
from tests.helpers import row_multiset, table, write_table

BLOCK_SIZE = 1 << ordered.BLOCK_BITS[0]


@pytest.fixture(autouse=True)
def small_groups(monkeypatch):
    monkeypatch.setattr(skew, "GROUP_LIMIT", 4)


def test_hot_and_regular_keys_are_numbered_together(spark, monkeypatch, work):
    pids_per_call = []
    leading_rows = replay.leading_rows

    def spy_leading_rows(*args, sizes):
        pids_per_call.append(sorted(row.pid for row in sizes.collect()))
        return leading_rows(*args, sizes=sizes)

    monkeypatch.setattr(replay, "leading_rows", spy_leading_rows)
    readings_df = table(
        spark, "accel_readings", [(n, n, "PQ"[n % 2], n, 0, 0) for n in range(4)]
    )
    runs_df = table(
        spark,
        "replay_runs",
        [(n, "w", ["P" if n else "Q"], 2, 1, 0) for n in range(40)],
    )
    assert replay_runs(runs_df, readings_df, work).count() == 80
    assert pids_per_call == [["P", "Q"]]


def test_skewed_group_scan_is_bounded_by_last_required_block(spark, tmp_path):
    row_nos = [
        None,
        -1,
        0,
        BLOCK_SIZE,
        2 * BLOCK_SIZE - 1,
        2 * BLOCK_SIZE,
        9 * BLOCK_SIZE,
    ]
    data_dir = write_table(
        tmp_path, "accel_readings", [(n, 0, "P", 1, 0, 0) for n in row_nos]
    )
    readings_df = read_table(spark, data_dir, "accel_readings")
    result_df = ordered.leading_rows(readings_df, ["pid"], "row_no", "place", 5)
    with required_settings(spark, {"spark.sql.maxMetadataStringLength": 1000}):
        plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert row_multiset(result_df.select("row_no")) == Counter(
        (n,) for n in row_nos[:5]
    )
    assert f"LessThanOrEqual(row_no,{2 * BLOCK_SIZE - 1})" in plan


@pytest.mark.parametrize("many_persons", [False, True])
def test_each_run_retains_duplicate_and_incomplete_readings(
    spark, monkeypatch, work, many_persons
):
    if many_persons:
        monkeypatch.setattr(replay, "_FEW_PERSONS", 1)
        monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    values = [1.0, 1.0, None, 2.0, 3.0, 4.0, 5.0]
    row_counts = {"large and popular": 7, "": 4, "large": 7, "small": 3, None: 7}
    reading_keys = [
        (n, pid) for n in range(7) for pid, count in row_counts.items() if n < count
    ]
    readings = [
        (n // 2 * BLOCK_SIZE + (n > 2) * n, None, pid, values[n], 0, 0)
        for n, pid in reading_keys
    ]
    run_configs = [
        (n, "w", ["large and popular", "", "", None], 2, 1 + n % 2, 0)
        for n in range(40)
    ]
    run_configs += [
        (40, "w", ["large", "large and popular"], 5, None, None),
        (41, "w", ["small", "large"], 1, None, None),
        (42, "w", None, None, None, None),
    ]
    row_limits = [2, 4] * 20 + [5, 3, 0]
    runs_df = table(spark, "replay_runs", run_configs)
    with required_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        merged_df = replay_runs(runs_df, table(spark, "accel_readings", readings), work)
    assert row_multiset(merged_df.select("run_id", "pid", "mag")) == Counter(
        (run_id, pid, mag)
        for (run_id, _, pids, *_), limit in zip(run_configs, row_limits)
        for pid in set(pids or ()) - {None}
        for mag in values[:limit]
    )
