"""Parse file bodies into lines, CSV fields and typed sensor readings."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from swayline.functions import csv_text
from swayline.functions.sensor import AXES, parse_axis, parse_time

SENSOR_SCHEMA = csv_text.build_string_schema("time", "pid", *AXES)
RESULT_SCHEMA = csv_text.build_string_schema("time_text", "pid", "mag_text")


def split_lines(files: DataFrame) -> DataFrame:
    """Explode ``body`` into one row per non-blank ``line``. ``line_no`` counts blank lines too."""
    other_cols = files.drop("body").columns
    lines = files.select(
        *other_cols, F.posexplode(F.split("body", "\n")).alias("line_no", "line")
    )
    return clean_lines(lines.withColumn("line_no", F.col("line_no") + 1))


def clean_lines(lines: DataFrame) -> DataFrame:
    """Strip trailing carriage returns and drop lines that are empty or contain only spaces."""
    lines = lines.withColumn("line", csv_text.strip_trailing_cr(F.col("line")))
    return lines.filter(~csv_text.is_blank(F.col("line")))


def with_fields(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``line`` into the schema's string columns and add ``n_fields``, the raw field count.

    Missing and empty fields are null, and fields beyond the schema are ignored.
    """
    raw_fields = F.col("_written")
    values = (
        csv_text.field_value(F.get(raw_fields, i)).alias(name)
        for i, name in enumerate(schema.names)
    )
    fields = F.struct(*values, F.size(raw_fields).alias("n_fields"))
    tokenised = lines.withColumn("_written", csv_text.split_fields(F.col("line")))
    return tokenised.select(*lines.columns, _evaluate_once(fields))


def cast_sensor_fields(
    df: DataFrame, time_parser: Callable[[Column], Column] = parse_time
) -> DataFrame:
    """Cast the string columns time, x, y and z to their types. Unparseable values become null."""
    axes = (parse_axis(F.col(axis)).alias(axis) for axis in AXES)
    typed_fields = F.struct(time_parser(F.col("time")).alias("time"), *axes)
    other_cols = (name for name in df.columns if name not in ("time", *AXES))
    return df.select(*other_cols, _evaluate_once(typed_fields))


def sensor_lines(files: DataFrame) -> DataFrame:
    """Explode ``body`` into lines with typed time, pid, x, y and z columns."""
    return cast_sensor_fields(with_fields(split_lines(files), SENSOR_SCHEMA))


def is_complete() -> Column:
    """Check whether all five fields of a parsed line are non-null."""
    return F.col("time").isNotNull() & F.col("pid").isNotNull() & ~_has_missing_axis()


def rejection_reason() -> Column:
    """Return the first reason to reject a parsed line, or null if it is valid."""
    return (
        F.when(F.col("line") == ",".join(SENSOR_SCHEMA.names), "header")
        .when(F.col("n_fields") != len(SENSOR_SCHEMA), "field_count")
        .when(F.col("pid").isNull(), "no_pid")
        .when(F.col("time").isNull(), "bad_time")
        .when(_has_missing_axis(), "bad_axis")
    )


def _has_missing_axis() -> Column:
    x, y, z = (F.col(axis).isNull() for axis in AXES)
    return x | y | z


def _evaluate_once(struct_col: Column) -> Column:
    """Unpack an expensive struct through a one-row generator so it is evaluated once per row.

    With a plain projection, predicate pushdown would copy the expressions into every downstream
    filter that references them.
    """
    return F.inline(F.array(struct_col))
