"""Column expressions for text, and helpers for merging word spans."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the `text` column with nulls replaced by empty strings."""
    return F.coalesce("text", F.lit(""))


def valid_utf8_text() -> Column:
    """Return the `text` column with invalid UTF-8 bytes replaced, so that Python can decode it."""
    return F.make_valid_utf8("text").alias("text")


def words(text: Column, pattern: str = WORD_PATTERN) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def count_matches(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("long")


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and pass it to `body`.

    If it were used directly inside a lambda, Spark would re-evaluate it for every element.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def indices(stop: Column, step: int = 1) -> Column:
    """Return `range(0, stop, step)` as an array column."""
    sequence = F.sequence(F.lit(0), stop - 1, F.lit(step))
    return F.when(stop > 0, sequence).otherwise(F.array().cast("array<int>"))


def assign_span_groups(spans: DataFrame) -> DataFrame:
    """Assign the same `span_no` to adjacent or overlapping [start, end) spans per `row_key`."""
    window_spec = Window.partitionBy("row_key").orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_group = F.when(F.col("start") <= prev_max_end, 0).otherwise(1)
    cumulative = window_spec.rowsBetween(Window.unboundedPreceding, 0)
    return spans.withColumn("opens", starts_group).withColumn(
        "span_no", F.sum("opens").over(cumulative)
    )


def merge_spans(spans: DataFrame) -> DataFrame:
    """Return one row per `row_key`, with its merged spans in the sorted array `spans`."""
    merged_span = F.struct(F.min("start").alias("start"), F.max("end").alias("end"))
    merged = (
        assign_span_groups(spans)
        .groupBy("row_key", "span_no")
        .agg(merged_span.alias("span"))
    )
    return merged.groupBy("row_key").agg(
        F.sort_array(F.collect_list("span")).alias("spans")
    )
