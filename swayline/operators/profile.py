"""Basic data profiling: column statistics, row previews and distinct keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from swayline.folders import materialize
from swayline.operators.lookup import LookupTable
from swayline.operators.ordered import with_row_number


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's index, data type and count of present values, in a single scan.

    A value is present if it is neither null nor NaN.
    """
    profiles = []
    for index, field in enumerate(df.schema):
        value = df[index]
        if isinstance(field.dataType, (DoubleType, FloatType)):
            value = F.when(~F.isnan(value), value)
        profiles.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                F.lit(index).alias("column_no"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.count("*").alias("n_rows"),
                F.count(value).alias("n_present"),
            )
        )
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def first_rows(df: DataFrame, position: str, count: int = 5) -> DataFrame:
    """Return the first ``count`` rows by position, using a per-task top-N, not a global sort."""
    return df.orderBy(position).limit(count)


def number_keys_by_first_appearance(
    df: DataFrame, key: str, position: str
) -> DataFrame:
    """Return the distinct keys, including null, numbered in order of first appearance."""
    first_position = f"first_{position}"
    keys = materialize(df.groupBy(key).agg(F.min(position).alias(first_position)))
    return with_row_number(keys, [], first_position, "appearance_no").select(
        "appearance_no", key, first_position
    )


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep the rows whose key occurs in ``keys_df``, using a semi join for any number of keys."""
    key_lookup = LookupTable(keys_df.select(key).distinct(), [key])
    return key_lookup.join(df, "left_semi").select(*df.columns)
