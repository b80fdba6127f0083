"""Tests for sensor line parsing. All malformed input is synthetic."""

import csv
import random
from datetime import datetime

from pyspark.sql import functions as F

from swayline.functions.clock import from_epoch_millis
from swayline.functions.sensor import format_time, magnitude, parse_axis, parse_time
from swayline.operators.lines import (
    SENSOR_SCHEMA,
    rejection_reason,
    sensor_lines,
    with_fields,
)


def evaluate(spark, parse_fn, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(df.select("text", parse_fn(F.col("text"))).collect())


def test_parse_time_accepts_only_supported_formats(spark):
    timestamp = datetime(2024, 5, 6, 0, 0, 28, 100_000)
    expected = {
        " 1714953628100 ": timestamp,
        "2024-05-06 00:00:28.1": timestamp,
        "2024-05-06T05:30:28.100+05:30": timestamp,
        "2024-05-06T00:00:28.100250Z": timestamp.replace(microsecond=100_250),
        "2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30),
        **dict.fromkeys(
            ["171495362810", "2024-05-06", "2024-02-30 00:00:00", "now", "", None]
        ),
    }
    assert evaluate(spark, parse_time, expected) == expected


def test_parse_axis_accepts_only_finite_ascii_decimals(spark):
    expected = {" -0.5 ": -0.5, "+.5": 0.5, "5.": 5.0, "1E-3": 0.001}
    expected |= dict.fromkeys(
        ["NaN", "inf", "1e999", "1d", "0x1p3", "\u22121", "0,25", "", None]
    )
    assert evaluate(spark, parse_axis, expected) == expected


def test_formatted_timestamps_round_trip(spark):
    millis = [0, -1, 999, 10**12 - 1, 10**12, 10**13, -(10**13), 253_402_300_799_999]
    df = spark.createDataFrame([(value,) for value in millis], "ms bigint")
    round_trips = parse_time(format_time(F.col("ms"))) == from_epoch_millis("ms")
    assert df.filter(round_trips).count() == len(millis)


def test_magnitude_ignores_signs_and_requires_three_finite_axes(spark):
    axes = [
        (1.0, -2.0, 2.0),
        (0.0, 0.0, -0.0),
        (None, 1.0, 1.0),
        (1.0, float("nan"), 1.0),
    ]
    df = spark.createDataFrame(axes, "x double, y double, z double")
    assert [mag for (mag,) in df.select(magnitude()).collect()] == [
        3.0,
        0.0,
        None,
        None,
    ]


def test_csv_writer_fields_round_trip(spark, tmp_path):
    rng = random.Random(5)
    records = [
        [
            "".join(rng.choices('a ,"\\\u00e9', k=rng.randrange(5)))
            for _ in range(field_count)
        ]
        for field_count in rng.choices(range(2, 8), k=2000)
    ]
    with open(tmp_path / "lines.csv", "w", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows(records)

    lines_df = spark.read.text(str(tmp_path / "lines.csv")).toDF("line")
    parsed_rows = with_fields(lines_df, SENSOR_SCHEMA).drop("line").collect()
    expected = [
        (*(text or None for text in (r + [""] * 5)[:5]), len(r)) for r in records
    ]
    assert [tuple(row) for row in parsed_rows] == expected


def test_each_malformed_line_yields_exactly_one_row(spark):
    rng = random.Random(6)
    malformed_lines = [
        "x" + "".join(rng.choices('",,1 .e\\\r\t\0', k=30)) for _ in range(3000)
    ]
    malformed_lines += [
        '"' + "," * 50_000,
        '"a"b' + "," * 50_000,
        '"' * 50_001,
        "1" * 50_000,
    ]
    files_df = spark.createDataFrame([("\n".join(malformed_lines),)], "body string")
    rows = (
        sensor_lines(files_df)
        .select("line_no", "time", "x", rejection_reason())
        .collect()
    )
    assert [row.line_no for row in rows] == list(range(1, len(malformed_lines) + 1))


def test_line_is_rejected_with_first_matching_reason(spark):
    expected = {
        "time,pid,x,y,z": "header",
        "never,,n/a,1": "field_count",
        "never,,n/a,1,1": "no_pid",
        "never,P,n/a,1,1": "bad_time",
        '1714953628100,P,"0,5",1,1': "bad_axis",
        '1714953628100,"P,Q",1,1,1': None,
    }
    files_df = spark.createDataFrame([("\r\n\r\n".join(expected),)], "body string")
    assert (
        dict(sensor_lines(files_df).select("line", rejection_reason()).collect())
        == expected
    )
