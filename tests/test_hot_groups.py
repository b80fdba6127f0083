"""Tests that operators splitting skewed groups across tasks match reference implementations."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from swayline.folders import materialize
from swayline.models.calibration import fit_offsets, find_stationary_points
from swayline.operators import lookup, ordered, replay, skew
from swayline.operators.diary import label_windows
from swayline.operators.magnitudes import WINDOW_MS
from swayline.plans import (
    audits,
    inspection,
    motion,
    person_streams,
    replays,
    result_files,
)
from swayline.session import required_settings
from swayline.sources.tables import read_valid_readings
from swayline.streaming import person_replay
from tests.comparison import assert_matches_sql, assert_same_rows
from tests.helpers import row_multiset, table
from tests.job_sql import SQL_BY_JOB

LARGE_DATA_CONF = {
    "spark.sql.shuffle.partitions": 16,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


@pytest.fixture(scope="module")
def series() -> dict[str, list[tuple[int, int | None]]]:
    """Return (position, value) pairs per key that cross block boundaries at every level."""
    rng = random.Random(7)
    centres = [-(2**62), -(2**40), 0, 2**16, 2**20, 2**40, 2**62]
    return {
        key: [
            (centre + offset, rng.choice([None, *range(-50, 50, 7)]))
            for centre in centres
            for offset in sorted(rng.sample(range(-20, 20), size))
        ]
        for key, size in {"a": 8, "b": 8, "c": 8, "short": 1}.items()
    }


def series_to_df(spark, series):
    rows = [
        (key, *point) for key, points in series.items() for point in reversed(points)
    ]
    return spark.createDataFrame(rows, "key string, position bigint, value bigint")


@pytest.mark.parametrize(
    "fold, plain", [(ordered.SUM, sum), (ordered.MAX, max), (ordered.MIN, min)]
)
def test_preceding_values_are_aggregated_across_blocks(
    spark, monkeypatch, series, fold, plain
):
    monkeypatch.setattr(skew, "GROUP_LIMIT", 20)
    expected = Counter()
    for key, points in series.items():
        for index, (position, value) in enumerate(points):
            preceding = [v for _, v in points[:index] if v is not None]
            expected[key, position, value, plain(preceding) if preceding else None] += 1
    result_df = ordered.with_preceding_aggregate(
        series_to_df(spark, series), ["key"], "position", "value", fold, "f"
    )
    assert row_multiset(result_df.select("key", "position", "value", "f")) == expected


def test_leading_rows_applies_per_key_limits(spark, monkeypatch, series):
    monkeypatch.setattr(skew, "GROUP_LIMIT", 20)
    limits = {"a": 13, "b": 1000, "short": 3}
    limits_df = spark.createDataFrame(list(limits.items()), "key string, count bigint")
    result_df = ordered.leading_rows(
        series_to_df(spark, series), ["key"], "position", "place", limits_df
    )
    assert row_multiset(result_df.select("key", "position", "place")) == Counter(
        (key, position, rank)
        for key, limit in limits.items()
        for rank, (position, _) in enumerate(series[key][:limit], start=1)
    )


def test_row_numbering_for_one_person_is_distributed_across_partitions(spark):
    readings_df = spark.range(1_500_000).select(
        F.col("id").alias("row_no"), F.lit("P").alias("pid")
    )
    with required_settings(spark, LARGE_DATA_CONF):
        batched_df = replay.split_into_batches(readings_df)
        mismatch_count = F.count_if(
            F.expr("(batch_no - 1) * 500 + line_no - 1 <> row_no")
        )
        partition_stats = (
            batched_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), mismatch_count)
            .collect()
        )
    assert sum(mismatches for _, _, mismatches in partition_stats) == 0
    assert max(size for _, size, _ in partition_stats) < 1_500_000 / 4


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_large_lookup_join_keeps_hot_keys_distributed(spark, monkeypatch, how):
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "MAX_FREQUENT_KEYS", 10)
    # Keys 0 and 1 each account for a third of the rows; the lookup table has only even keys.
    skewed_df = spark.range(6000, numPartitions=8).selectExpr(
        "IF(id % 3 < 2, id % 3, id) AS key", "id"
    )
    lookup_df = spark.range(0, 6000, 2).selectExpr("id AS key", "-id AS value")
    with required_settings(spark, LARGE_DATA_CONF):
        joined_df = lookup.LookupTable(lookup_df, ["key"]).join(skewed_df, how)
        rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert Counter(row[:-1] for row in rows) == row_multiset(
        skewed_df.join(lookup_df, "key", how)
    )
    assert max(Counter(row.task for row in rows).values()) < 1000


def test_hot_key_readings_are_assigned_once_per_run(spark):
    readings_df = spark.range(10_000).select(
        F.col("id").alias("row_no"), F.lit("P").alias("pid")
    )
    runs_df = table(
        spark, "replay_runs", [(n, "w", ["P"], 128, n, None) for n in range(1, 81)]
    )
    streams_df = replay.get_run_streams(runs_df, readings_df)
    assigned_df = replay.assign_batches(
        runs_df,
        readings_df,
        streams_df,
        replay.compute_batch_counts(runs_df, streams_df),
    )
    result_df = assigned_df.groupBy("run_id").agg(F.count("*"), F.sum("row_no"))
    row_limits = {n: min(n, 78) * 128 for n in range(1, 81)}
    assert row_multiset(result_df) == Counter(
        (n, limit, sum(range(limit))) for n, limit in row_limits.items()
    )


def test_readings_shared_by_many_runs_are_streamed_once(spark, monkeypatch, work):
    readings_df = table(
        spark, "accel_readings", [(n, n, "PQ"[n % 2], n, 0, 0) for n in range(12)]
    )
    run_configs = [(n, "w", ["P"], 2, 2, 0) for n in range(40)] + [
        (40, "w", ["P", "Q"], 3, 1, 0)
    ]
    input_counts = []
    stream_parquet = person_replay.stream_parquet

    def spy_stream_parquet(session, path, schema):
        input_counts.append(session.read.parquet(path).count())
        return stream_parquet(session, path, schema)

    monkeypatch.setattr(person_replay, "stream_parquet", spy_stream_parquet)
    merged_df = person_replay.replay_runs(
        table(spark, "replay_runs", run_configs), readings_df, work
    )
    single_person_rows = [(run_id, mag) for run_id in range(40) for mag in (0, 2, 4, 6)]
    assert row_multiset(merged_df.select("run_id", "mag")) == Counter(
        single_person_rows + [(40, mag) for mag in range(6)]
    )
    assert sum(input_counts) == 4 + 3


@pytest.mark.parametrize(
    "job",
    [
        audits.folder_delivery_audit,
        audits.person_stream_quality,
        audits.tick_counter_gaps,
        inspection.distinct_pids,
        inspection.listed_person_readings,
        motion.smoothed_magnitude,
        motion.window_motion_features,
        person_streams.diary_tagged_stream,
        replays.configured_runs_magnitude_job,
        replays.replay_batch_assignment,
        replays.replay_by_column_job,
        replays.two_person_magnitude_job,
        result_files.compact_sink_files,
    ],
)
def test_jobs_match_sql_with_skewed_groups_and_broadcast_disabled(
    spark, monkeypatch, awkward_data, job
):
    monkeypatch.setattr(skew, "GROUP_LIMIT", 3)
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "MAX_FREQUENT_KEYS", 6)
    with required_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        assert_matches_sql(job(spark, awkward_data), SQL_BY_JOB[job], awkward_data)


def test_skew_handling_does_not_change_calibration_offsets(
    spark, monkeypatch, awkward_data
):
    points_df = materialize(
        find_stationary_points(read_valid_readings(spark, awkward_data))
    )
    baseline = fit_offsets(points_df, iterations=3).toArrow()
    assert (
        min(baseline["n_still"].to_pylist()) <= 5 < max(baseline["n_still"].to_pylist())
    )
    monkeypatch.setattr(skew, "GROUP_LIMIT", 5)
    assert_same_rows(fit_offsets(points_df, iterations=3).toArrow(), baseline)


def test_binned_diary_range_join_matches_brute_force(spark):
    rng = random.Random(8)
    entries = []
    for label_id in range(150):
        start = rng.randrange(-6000, 6000) * WINDOW_MS + rng.choice([-1, 0, 0, 1])
        end = start + int(2 ** (label_id / 12) * rng.random()) * WINDOW_MS
        entries.append((label_id, rng.choice("PQ"), start, end, f"activity {label_id}"))
    window_nos = list(accumulate(rng.choices([1, 1, 2, 15], k=2500), initial=-6000))
    windows_df = spark.createDataFrame(
        [("P", n) for n in window_nos], "pid string, window_no bigint"
    )

    def find_expected_label(window_no):
        low = window_no * WINDOW_MS
        high = (window_no + 1) * WINDOW_MS
        return next(
            (a for _, p, s, e, a in entries if p == "P" and s <= low and high <= e),
            None,
        )

    result_df = label_windows(windows_df, table(spark, "activity_labels", entries))
    assert row_multiset(result_df) == Counter(
        ("P", n, find_expected_label(n)) for n in window_nos
    )
