"""Tests for scans, shuffles and Python execution in physical plans."""

import re

import pytest

from swayline.operators import ordered
from swayline.plans import (
    audits,
    backfills,
    counter_sums,
    inspection,
    landed_files,
    motion,
    replays,
)


@pytest.fixture
def plan_of(spark, small_data, capsys):
    def explain(job) -> str:
        job(spark, small_data).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job, most",
    [
        (inspection.first_readings, 0),
        (inspection.listed_person_readings, 0),
        (inspection.readings_profile, 1),
        (backfills.window_sum_all_numeric, 1),
        (backfills.sliding_sum_backfill, 1),
        (landed_files.typed_sensor_rows, 1),
        (motion.smoothed_magnitude, 1),
        (motion.window_motion_features, 1),
        (motion.daily_activity_summary, 2),
        (motion.resampled_magnitude, 2),
        (audits.sensor_fault_report, 2),
    ],
)
def test_jobs_stay_in_jvm_and_within_shuffle_limit(plan_of, job, most):
    plan = plan_of(job)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) <= most
    assert not re.search("Python|Pandas|MapInArrow|Cartesian|NestedLoop", plan)


def test_scans_use_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of(backfills.sliding_sum_backfill)
    assert "PushedFilters: [IsNotNull(ts)]" in plan
    assert "ReadSchema: struct<ts:timestamp_ntz,event_type:string,value:double>" in plan
    schemas = re.findall("ReadSchema: (.*)", plan_of(motion.daily_activity_summary))
    assert schemas == ["struct<time_ms:bigint,pid:string,x:double,y:double,z:double>"]


def test_gap_detection_does_not_rescan_ticks(plan_of):
    assert "rate_ticks" not in plan_of(audits.tick_counter_gaps)


@pytest.mark.parametrize(
    "job", [replays.two_person_magnitude_job, replays.replay_batch_assignment]
)
def test_replay_row_numbering_reuses_precomputed_group_sizes(
    spark, monkeypatch, small_data, job
):
    sizes_reused = []
    split_crowded = ordered.split_crowded

    def spy_split_crowded(df, keys, sizes=None):
        sizes_reused.append(
            sizes is not None and "accel_readings" not in str(sizes.inputFiles())
        )
        return split_crowded(df, keys, sizes=sizes)

    monkeypatch.setattr(ordered, "split_crowded", spy_split_crowded)
    job(spark, small_data)
    assert sizes_reused and all(sizes_reused)


def test_tumbling_sum_stages_only_required_columns(spark, monkeypatch, small_data):
    staged_columns, feed_by = [], counter_sums.feed_by

    def spy_feed_by(df, *args):
        staged_columns.append(df.columns)
        return feed_by(df, *args)

    monkeypatch.setattr(counter_sums, "feed_by", spy_feed_by)
    counter_sums.tumbling_sum_job(spark, small_data)
    assert staged_columns == [["ts", "tick_value"]]
