"""Readers for the CSV result files that magnitude streams write to their working directories."""

from __future__ import annotations

from collections.abc import Iterator
from posixpath import basename

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swayline.folders import Folder
from swayline.functions.names import parent_folder_name
from swayline.operators.lines import (
    RESULT_SCHEMA,
    clean_lines,
    split_lines,
    with_fields,
)


def parse_archived_result_rows(files_df: DataFrame) -> DataFrame:
    """Parse untyped result rows from a DataFrame of file_id, work_dir, rel_path and body.

    Only ``part-*.csv`` files at the top level of a working directory are parsed. This excludes
    checksums, incomplete files, commit logs and previously merged output.
    """
    path = F.col("rel_path")
    is_result = path.startswith("part-") & path.endswith(".csv") & ~path.contains("/")
    lines_df = split_lines(
        files_df.filter(is_result).select("file_id", "work_dir", "body")
    )
    return with_fields(lines_df, RESULT_SCHEMA).drop("line", "n_fields")


def read_result_rows(root: Folder) -> DataFrame:
    """Read untyped result rows from ``<root>/<work_dir>/part-*.csv``, with the path as ``file_id``.

    If a stream has a commit log, files missing from it are excluded because they were written by
    failed attempts.
    """
    path = F.col("_metadata.file_path")
    work_dir = F.url_decode(
        F.replace(parent_folder_name(path), F.lit("+"), F.lit("%2B"))
    )
    raw_df = root.spark.read.text(f"{root}/*/part-*.csv", lineSep="\n")
    if uncommitted := list(_list_uncommitted_files(root)):
        raw_df = raw_df.filter(
            ~F.concat_ws("/", work_dir, "_metadata.file_name").isin(uncommitted)
        )
    lines_df = raw_df.select(path, work_dir, "value").toDF(
        "file_id", "work_dir", "line"
    )
    return with_fields(clean_lines(lines_df), RESULT_SCHEMA).drop("line", "n_fields")


def _list_uncommitted_files(root: Folder) -> Iterator[str]:
    for commit_log in root.glob("*/_spark_metadata"):
        name = commit_log.split("/")[-2]
        committed = set(
            map(basename, root.spark.read.text((root / name).path).inputFiles())
        )
        yield from (
            f"{name}/{file}" for file in (root / name).names() if file not in committed
        )
