"""Tests that upserts shuffle only the necessary rows and produce correct results."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swayline.folders import materialize
from swayline.operators import bloom, skew
from swayline.plans import landed_files
from swayline.session import required_settings
from swayline.sinks import readings
from swayline.sinks.tables import UpsertTable
from tests.comparison import assert_matches_sql
from tests.helpers import START_MS, at, row_multiset, table


def create_raw_readings(spark, count):
    """Create readings for a single person at one-second intervals."""
    columns = F.col("id"), START_MS + F.col("id") * 1000, F.lit("P"), *[F.lit(1.0)] * 3
    df = (
        spark.range(count)
        .select(*columns)
        .toDF("row_no", "time_ms", "pid", "x", "y", "z")
    )
    return materialize(df)


def count_shuffled_rows(plan) -> int:
    """Return the total shuffle records written by the exchanges in an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    shuffle_metric = plan.metrics().get("shuffleRecordsWritten")
    children = plan.children()
    child_total = sum(
        count_shuffled_rows(children.apply(i)) for i in range(children.size())
    )
    return child_total + (
        shuffle_metric.get().value() if shuffle_metric.isDefined() else 0
    )


def test_readings_outside_corrected_time_ranges_are_not_shuffled(spark, work):
    readings_table = readings.ReadingsTable(work)
    readings_table.load_raw(create_raw_readings(spark, 5000))
    readings_table.merge_files(
        table(spark, "landed_files", [(1, "P", 1, at(0), f"{START_MS},P,2,0,0")])
    )
    with required_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        actions_df = readings_table.readings().select("action")
        assert row_multiset(actions_df) == Counter({("kept",): 4999, ("updated",): 1})
    assert (
        0 < count_shuffled_rows(actions_df._jdf.queryExecution().executedPlan()) < 100
    )


def test_raw_load_parallelism_scales_with_row_count(spark, monkeypatch, work):
    monkeypatch.setattr(readings, "ROWS_PER_TASK", 1000)
    readings_table = readings.ReadingsTable(work)
    assert readings_table.load_raw(create_raw_readings(spark, 10_000)) == 0
    assert readings_table.current().count() == 10_000
    assert len(readings_table.current().inputFiles()) == 10


def test_upsert_is_correct_with_skewed_minutes_and_saturated_bloom_filter(
    spark, monkeypatch, awkward_data
):
    monkeypatch.setattr(skew, "GROUP_LIMIT", 3)
    monkeypatch.setattr(bloom, "SLOT_BITS", 1)
    merged_df = landed_files.readings_upsert(spark, awkward_data)
    assert_matches_sql(merged_df, landed_files.MERGED_READINGS_SQL, awkward_data)


def test_merge_matches_existing_row_when_source_key_type_is_narrower(spark, work):
    target_table = UpsertTable(
        work, StructType.fromDDL("key bigint, version int"), ["key"]
    )
    target_table.replace(spark.createDataFrame([(1, 5)], target_table.schema))
    target_table.merge(
        spark.createDataFrame([(1, 4)], "key int, version int"), version=["version"]
    )
    assert row_multiset(target_table.current()) == Counter([(1, 5)])
