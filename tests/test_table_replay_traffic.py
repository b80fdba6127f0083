"""Tests that replay batches are correct when assigned within a sorted table's existing partitions."""

from collections import Counter

import pytest

from swayline.operators import ordered, skew
from swayline.plans import replays
from swayline.session import required_settings
from tests.helpers import at, row_multiset, write_table

EVENT_TYPE_REPLAY_OPTIONS = {"table": "events", "column": "event_type", "batch_size": 4}


@pytest.fixture(autouse=True)
def small_groups(monkeypatch):
    monkeypatch.setattr(skew, "GROUP_LIMIT", 20)
    monkeypatch.setattr(ordered, "BLOCK_BITS", (3, 24))


@pytest.mark.parametrize("broadcast_bytes", [-1, 1 << 20])
def test_batch_assignment_handles_duplicates_and_nulls(
    spark, tmp_path, broadcast_bytes
):
    streams = {
        "copies": [(1, at(0), 1, "copies", 0.5)] * 40,
        "gaps": [(None, None, None, "gaps", None)] * 5
        + [(n // 2, None, 1, "gaps", None) for n in range(25)],
        "short": [(n, at(n), None, "short", n / 7) for n in range(18)],
    }
    unselected_rows = [
        (0, at(0), 1, event_type, 1.0)
        for event_type in (None, "", "Short")
        for _ in range(30)
    ]
    events = [
        row for rows in streams.values() for row in reversed(rows)
    ] + unselected_rows
    for start in range(3):
        data_dir = write_table(tmp_path, "events", events[start::3])
    multi_partition_conf = {
        "spark.sql.shuffle.partitions": 7,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.autoBroadcastJoinThreshold": broadcast_bytes,
    }
    with required_settings(spark, multi_partition_conf):
        replayed_df = replays.replay_by_column_job(
            spark, data_dir, **EVENT_TYPE_REPLAY_OPTIONS, values=list(streams)
        )
    expected = ((i // 4 + 1, *rows[i]) for rows in streams.values() for i in range(16))
    assert row_multiset(replayed_df) == Counter(expected)


def test_empty_stream_limits_large_stream_to_zero_batches(spark, tmp_path):
    data_dir = write_table(
        tmp_path, "events", [(n, at(n), 1, "a", 0.5) for n in range(30)]
    )
    assert replays.replay_by_column_job(
        spark, data_dir, **EVENT_TYPE_REPLAY_OPTIONS, values=["a", "b"]
    ).isEmpty()
