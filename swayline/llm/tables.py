"""Helpers for checkpointing an operator's steps and joining its results back to the documents."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from swayline.folders import Folder, create_scratch_folder, scratch_scope
from swayline.operators.lookup import LookupTable
from swayline.session import get_core_count, default_settings

# Rows can be megabytes in size, so the writer checks the row group size after every row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 * 1024 * 1024,
    "parquet.page.size.row.check.min": 1,
}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_SMALL_INPUT_BYTES = 64 * 1024 * 1024


def checkpoint_table(df: DataFrame) -> DataFrame:
    """Write an intermediate result to the shared checkpoint folder so it survives executor loss."""
    return _write_and_reload(df, create_scratch_folder(df.sparkSession, "step"))


def checkpoint_and_clean_up(
    spark: SparkSession, build: Callable[[], DataFrame]
) -> DataFrame:
    """Checkpoint the result of `build`, and delete its intermediate tables and shuffle files."""
    target = create_scratch_folder(spark, "result")
    with scratch_scope(), default_settings(spark, _SHUFFLE_CLEANUP_CONF):
        return _write_and_reload(build(), target)


def row_key(*extra_cols: str) -> Column:
    """Build a non-null row key from the id and a content hash, as ids may be null or duplicated."""
    content_hash = F.xxhash64("text", F.isnull("text"), *extra_cols)
    doc_id = F.col("doc_id").cast("long")
    return F.struct(doc_id.alias("doc_id"), content_hash.alias("content")).alias(
        "row_key"
    )


def pack_with_row_key(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select `row_key` and nest the input row in a `doc` struct to avoid column name collisions."""
    return docs.select(row_key(*extra_cols), F.struct("*").alias("doc"))


def join_on_row_key(df: DataFrame, results: DataFrame, how: str = "inner") -> DataFrame:
    """Join on `row_key`, broadcasting `results` if it is small to avoid shuffling the text."""
    return LookupTable(results, ["row_key"]).join_in_one_pass(df, how)


def literal_table(
    spark: SparkSession, rows: Sequence[Mapping], fields: str
) -> DataFrame:
    """Embed a parameter table in the query plan as a literal, so it needs no Python workers."""
    values = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{fields}>>")
    return spark.range(1, numPartitions=1).select(F.inline(values))


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<name>.parquet`.

    Small inputs with few files are repartitioned across all cores, as text processing is expensive.
    """
    folder = Folder(spark, f"{data_dir}/{name}.parquet")
    df = spark.read.parquet(folder.path)
    is_small = folder.size() <= _SMALL_INPUT_BYTES and len(
        df.inputFiles()
    ) < get_core_count(spark)
    return df.repartition(get_core_count(spark)) if is_small else df


def _write_and_reload(df: DataFrame, folder: Folder) -> DataFrame:
    path = (folder / "rows").path
    df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
