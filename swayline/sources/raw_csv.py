"""Reader for raw accelerometer exports: CSV files that each start with a header row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swayline.folders import materialize
from swayline.functions.csv_text import (
    QUOTING,
    READ_OPTIONS,
    field_value,
    is_blank,
    split_fields,
    build_string_schema,
)
from swayline.functions.sensor import AXES, finite_or_null
from swayline.operators.lookup import LookupTable

_FIELDS = ("time", "pid", *AXES)
_SPLIT_COLUMNS = ["file_path", "file_block_start"]
_SPLIT_METADATA = [f"_metadata.{name}" for name in _SPLIT_COLUMNS]
# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROWS_PER_TASK = 1 << 33
_MAX_NAMED_FILES = 10_000


class RawExports:
    """CSV reader that resolves row_no, time, pid, x, y and z from each file's own header.

    Column names must match exactly but may appear in any order; extra columns are ignored. With
    ``number_rows``, row_no is not required and is generated in order of file name and position in
    the file. Large files are split across tasks unless ``quoted_line_breaks`` is set to allow
    multiline fields.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        number_rows: bool = False,
        quoted_line_breaks: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.number_rows = number_rows
        self.fields = list(_FIELDS) if number_rows else ["row_no", *_FIELDS]
        self.options = (
            {**READ_OPTIONS, "multiLine": True} if quoted_line_breaks else QUOTING
        )
        self.headers = LookupTable(self._headers(), ["file_path"])

    def require_all_columns(self) -> None:
        """Raise ValueError if a file is missing a required column, before loading any rows."""
        if (
            invalid_file := self.headers.table.filter(F.size("lacking") > 0)
            .orderBy("file_path")
            .first()
        ):
            raise ValueError(
                f"the CSV header of {invalid_file.file_path} lacks {invalid_file.lacking}"
            )

    def may_be_faulty(self) -> Column:
        """Return a file_path predicate that matches every file with missing columns.

        The paths are listed explicitly so Spark can prune files before opening them. If there are
        too many to list, the predicate matches all files.
        """
        invalid_files = self.headers.table.filter(F.size("lacking") > 0).select(
            "file_path"
        )
        paths = [row.file_path for row in invalid_files.take(_MAX_NAMED_FILES + 1)]
        return (
            F.col("file_path").isin(paths)
            if len(paths) <= _MAX_NAMED_FILES
            else F.lit(True)
        )

    def read(self) -> DataFrame:
        """Return the typed raw columns, plus file_path and its missing columns in ``lacking``.

        All files are read by column position in a single scan, even if their layouts differ.
        """
        n_columns = self.headers.table.agg(F.max("width")).first()[0] or 1
        schema = build_string_schema(
            *(f"cell_{position}" for position in range(n_columns))
        )
        raw_df = self.spark.read.options(**self.options).csv(
            self.path, schema, header=True
        )
        df = raw_df.select(F.array(*schema.names).alias("cells"), *_SPLIT_METADATA)
        if self.number_rows:
            df = _number_rows_in_file_order(df)
        field_cols = {
            name: F.get("cells", F.col("places")[i])
            for i, name in enumerate(self.fields)
        }
        return (
            self.headers.join(df)
            .withColumns(field_cols)
            .select(
                F.col("row_no").try_cast("bigint").alias("row_no"),
                F.col("time").try_cast("bigint").alias("time_ms"),
                F.nullif(F.col("pid"), F.lit("")).alias("pid"),
                *(
                    finite_or_null(F.col(axis).try_cast("double")).alias(axis)
                    for axis in AXES
                ),
                "file_path",
                "lacking",
            )
        )

    def _headers(self) -> DataFrame:
        """Parse each file's header.

        Returns the column count (``width``), the positions of the required fields (``places``)
        and any missing fields (``lacking``) for each file.
        """
        lines = self.spark.read.text(self.path).select("value", *_SPLIT_METADATA)
        first_split_lines = lines.filter(
            (F.col("file_block_start") == 0) & ~is_blank(F.col("value"))
        )
        indexed_df = first_split_lines.withColumn(
            "place", F.monotonically_increasing_id()
        )
        headers = indexed_df.groupBy("file_path").agg(
            F.min_by("value", "place").alias("header")
        )
        parsed_headers = headers.withColumn(
            "names", F.transform(split_fields(F.col("header")), field_value)
        )
        positions = (
            F.array_position("names", field).cast("int") - 1 for field in self.fields
        )
        return parsed_headers.select(
            "file_path",
            F.size("names").alias("width"),
            F.array(*positions).alias("places"),
            F.array_except(F.lit(self.fields), "names").alias("lacking"),
        )


def _number_rows_in_file_order(df: DataFrame) -> DataFrame:
    """Add an increasing, non-consecutive row_no. Only one row per input split is sorted."""
    indexed_df = materialize(
        df.withColumn("place", F.monotonically_increasing_id() % _ROWS_PER_TASK)
    )
    split_index = F.row_number().over(Window.orderBy(*_SPLIT_COLUMNS)) - 1
    split_offsets = (
        indexed_df.select(*_SPLIT_COLUMNS)
        .distinct()
        .withColumn("start", split_index * _ROWS_PER_TASK)
    )
    joined_df = indexed_df.join(materialize(split_offsets), _SPLIT_COLUMNS)
    return joined_df.select(
        (F.col("start") + F.col("place")).alias("row_no"), *df.columns
    )
