from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from swayline.functions import clock
from swayline.operators.windows import (
    SLIDING,
    TUMBLING,
    Watermark,
    Windows,
    count_sources,
    sum_numeric_columns,
    sum_ticks,
)
from swayline.plans.counter_sums import active_sources_approx
from tests.awkward_tables import make_all_tables
from tests.helpers import EPOCH, at, row_multiset, table


def test_timestamp_conversions_preserve_microsecond_precision(spark):
    microsecond = timedelta(microseconds=1)
    times = [
        at(1800.000001),
        EPOCH - microsecond,
        datetime(2024, 11, 3, 1, 30),
        datetime.max - microsecond,
    ]
    df = spark.createDataFrame([(time,) for time in times], "t timestamp_ntz")
    round_tripped = clock.from_instant(clock.to_instant(F.col("t")))
    actual_df = df.select(clock.to_epoch_micros(F.col("t")), round_tripped)
    assert row_multiset(actual_df) == Counter(
        ((time - EPOCH) // microsecond, time) for time in times
    )


def test_floor_division_is_exact_at_bigint_limits(spark):
    numbers = [-(2**63), -31, -30, -1, 0, 29, 2**63 - 1]
    df = spark.createDataFrame([(number,) for number in numbers], "n bigint")
    actual_df = df.select("n", clock.floor_div(F.col("n"), 30))
    assert dict(actual_df.collect()) == {number: number // 30 for number in numbers}


@pytest.mark.parametrize("watermark", [None, Watermark(), Watermark(origin_s=-1000)])
def test_windows_are_end_exclusive_and_can_start_before_first_tick(spark, watermark):
    rows = [
        (1, at(0), 1, 1),
        (1, at(29.999999), 2, 1),
        (1, at(30), 4, 1),
        (1, None, 8, 1),
    ]
    ticks_df = table(spark, "rate_ticks", rows)

    def sum_by_window(windows):
        sums_df = sum_ticks(ticks_df, windows, watermark=watermark)
        return dict(sums_df.select("window_start", "sum_value").collect())

    assert sum_by_window(TUMBLING) == {at(0): 3, at(30): 4}
    assert sum_by_window(SLIDING) == {at(-15): 1, at(0): 3, at(15): 6, at(30): 4}


@pytest.mark.parametrize("slide_s", [0, 31])
def test_out_of_range_slide_duration_is_rejected(slide_s):
    with pytest.raises(ValueError):
        Windows(30, slide_s)


def test_only_numeric_non_key_columns_are_summed(spark):
    schema = "ts timestamp_ntz, site int, `a.b` bigint, price decimal(4,2), ok boolean, note string"
    df = spark.createDataFrame(
        [(at(1), 7, 2**63 - 1, Decimal("1.25"), True, "1")] * 2, schema
    )
    (row,) = sum_numeric_columns(df, "ts", keys=["site"]).collect()
    assert row.asDict() == {
        "site": 7,
        "window_start": at(0),
        "window_end": at(30),
        "sum_a.b": 2**64 - 2,
        "sum_price": Decimal("2.50"),
    }


def test_streamed_source_counts_match_exact_counts(spark, awkward_data):
    sources_by_window = defaultdict(list)
    slide = timedelta(seconds=15)
    for source_id, ts, _, _ in make_all_tables()["rate_ticks"]:
        if ts is not None:
            for slide_offset in (0, 1):
                sources_by_window[
                    ts - (ts - EPOCH) % slide - slide_offset * slide
                ].append(source_id)
    expected = Counter(
        (start, start + 2 * slide, len(ids), len(set(ids)))
        for start, ids in sources_by_window.items()
    )
    assert row_multiset(active_sources_approx(spark, awkward_data)) == expected


def test_approx_source_count_is_within_tolerance_and_ignores_duplicates(spark):
    ts = clock.time_literal(0).alias("ts")
    ticks_df = spark.range(200_000).select(F.col("id").alias("source_id"), ts)
    baseline = count_sources(ticks_df, TUMBLING).first()
    with_duplicates = count_sources(
        ticks_df.union(ticks_df).repartition(7), TUMBLING
    ).first()
    assert (
        baseline.n_sources
        == with_duplicates.n_sources
        == pytest.approx(200_000, rel=0.03)
    )
