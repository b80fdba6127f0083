import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from swayline.operators.throttle import deduplicate_impacts, throttle
from swayline.sources.tables import stream_table
from swayline.streaming.alerts import ImpactAlerts
from tests.helpers import row_multiset, delete_last_commit, table, write_table


def random_impacts(count: int, span_ms: int) -> list[tuple]:
    rng = random.Random(count)
    times = (rng.randrange(-span_ms, span_ms) for _ in range(count))
    return [
        (n, time_ms, rng.choice("PPQ"), 3.0, 0.0, 0.0)
        for n, time_ms in enumerate(times)
    ]


def reference_alerts(impacts: list[tuple], quiet_ms: int) -> Counter:
    """Return a multiset of (row_no, suppressed impact count) pairs, one per expected alert."""
    suppressed, last_alert = {}, {}
    for row_no, time_ms, pid, *_ in sorted(impacts, key=lambda row: (row[1], row[0])):
        if pid not in last_alert or time_ms >= last_alert[pid][0] + quiet_ms:
            last_alert[pid], suppressed[row_no] = (time_ms, row_no), 0
        else:
            suppressed[last_alert[pid][1]] += 1
    return Counter(suppressed.items())


@pytest.mark.parametrize("quiet_ms, slice_bits", [(30, 7), (30, 3), (1, 5), (5000, 21)])
def test_sliced_throttling_matches_single_pass_reference(spark, quiet_ms, slice_bits):
    impacts = random_impacts(1500, 3000)
    df = table(spark, "accel_readings", impacts).withColumns(
        {"mag": F.col("x"), "n": F.lit(1)}
    )
    alerts_df = throttle(deduplicate_impacts(df), quiet_ms, slice_bits)
    assert row_multiset(alerts_df.select("row_no", "n_suppressed")) == reference_alerts(
        impacts, quiet_ms
    )


def test_late_impacts_update_and_retract_alerts(spark, tmp_path, work):
    impacts = random_impacts(160, 1500)
    for start, end in [(0, 100), (100, 155), (155, 160)]:
        data_dir = write_table(tmp_path, "accel_readings", impacts[start:end])
        output = ImpactAlerts(
            stream_table(spark, data_dir, "accel_readings"), work, quiet_ms=100
        )
        expected = reference_alerts(impacts[:end], 100)
        assert (
            row_multiset(output.catch_up().select("row_no", "n_suppressed")) == expected
        )
    assert not output.table.current().filter(~F.col("stands")).isEmpty()

    delete_last_commit(output.checkpoint)
    assert row_multiset(output.catch_up().select("row_no", "n_suppressed")) == expected
