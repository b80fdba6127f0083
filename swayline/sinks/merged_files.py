"""Merge each group's rows into a single text file, with one folder per group."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql import functions as F

from swayline.folders import Folder
from swayline.functions.names import to_safe_folder_name, parent_folder_name
from swayline.session import small_file_settings, get_shuffle_partitions
from swayline.sinks.mounted_files import write_in_parts
from swayline.sinks.named_files import concat_lines

_RENAMING_THREADS = 8
# The folder name that Spark's built-in writers use for a null partition key.
_NULL_PARTITION_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def merge_groups(
    df: DataFrame,
    key: str,
    line: Column,
    target: Folder,
    suffix: str,
    expected: DataFrame | None = None,
) -> list[str]:
    """Write each row's ``line`` to ``<target>/<key>/merged.<suffix>``, regardless of group size.

    Lines are formatted before any shuffle. On a mounted file system, tasks write a large file in
    parallel; other stores use one writer per file, which only copies bytes. All files are staged
    first, then each replaces its previous version with a single rename. Keys in ``expected`` get a
    file even if they have no rows. Keys must not be null. Returns the group folder names.
    """
    file_name = f"merged.{suffix}"
    folder_col = _partition_folder(key)
    expected_folders = (
        []
        if expected is None
        else expected.select(folder_col).toArrow()["folder"].to_pylist()
    )
    use_direct_writes = _supports_direct_writes(target.create(), file_name)

    with target.staging() as draft:
        if use_direct_writes:
            lines = df.select(key, F.coalesce(line, F.lit(""))).toDF("key", "line")
            chunks = concat_lines(lines, ["key"], F.col("line")).select(
                _partition_folder("key"), "text"
            )
            staged_files = write_in_parts(
                chunks, draft.create().mounted_path, regroup=len(expected_folders) != 1
            )
        else:
            staged_files = _write_single_files(df.select(folder_col, line), draft)
        files = dict.fromkeys(expected_folders) | staged_files
        publish = _publish_mounted if use_direct_writes else _publish
        publish(files, draft, target, file_name)
    return sorted(files)


def read_merged(
    reader: DataFrameReader,
    target: Folder,
    suffix: str,
    folders: Sequence[str] | None = None,
) -> DataFrame:
    """Read the merged files in ``folders`` (all by default) and add a ``folder`` column."""
    reader = reader.options(recursiveFileLookup=True, pathGlobFilter=f"*.{suffix}")
    read_all = folders is None or _list_group_names(target) == list(folders)
    paths = [target.path] if read_all else [(target / name).path for name in folders]
    with small_file_settings(target.spark):
        df = reader.load(paths, format=suffix)
    return df.withColumn("folder", parent_folder_name(F.col("_metadata.file_path")))


def _partition_folder(key: str) -> Column:
    return F.coalesce(
        to_safe_folder_name(F.col(key).cast("string")), F.lit(_NULL_PARTITION_FOLDER)
    ).alias("folder")


def _supports_direct_writes(target: Folder, file_name: str) -> bool:
    """Return whether ``target`` is mounted and has no checksum files, which only Hadoop updates."""
    mounted_path = target.mounted_path
    return mounted_path is not None and not any(
        Path(mounted_path).glob(f"*/.{file_name}.crc")
    )


def _write_single_files(lines: DataFrame, draft: Folder) -> dict[str, str]:
    """Write each ``folder``'s lines from one task and return file paths relative to ``draft``."""
    partitioned_df = lines.repartition(get_shuffle_partitions(draft.spark), "folder")
    writer = partitioned_df.write.options(compression="none", maxRecordsPerFile=0)
    writer.partitionBy("folder").text(draft.path)
    part_files = (path.split("/")[-2:] for path in draft.glob("*/part-*"))
    return {
        group.removeprefix("folder="): f"{group}/{file}" for group, file in part_files
    }


def _publish(
    files: Mapping[str, str | None], draft: Folder, target: Folder, file_name: str
) -> None:
    """Move each group's staged file from ``draft`` to ``target``; None publishes an empty file."""
    existing_groups = set(target.names())

    def publish_group(name: str) -> None:
        group_dir = (draft / f"folder={name}").create()
        staged_file = (
            draft / files[name] if files[name] else (group_dir / "empty").touch()
        )
        if name in existing_groups:
            staged_file.replace(target / name / file_name)
        else:
            staged_file.replace(group_dir / file_name)
            group_dir.move_to(target / name)

    with ThreadPoolExecutor(_RENAMING_THREADS) as pool:
        list(pool.map(publish_group, files))


def _publish_mounted(
    files: Mapping[str, str | None], draft: Folder, target: Folder, file_name: str
) -> None:
    """Like :func:`_publish`, but for mounts. Avoids JVM calls, which cost more than a rename."""
    for name, file in files.items():
        staged_file = Path(draft.mounted_path, file or "empty")
        if file is None:
            staged_file.touch()
        group_dir = Path(target.mounted_path, name)
        group_dir.mkdir(exist_ok=True)
        staged_file.replace(group_dir / file_name)


def _list_group_names(target: Folder) -> list[str]:
    """List the entries in ``target``, avoiding several JVM calls per entry if it is mounted."""
    if target.mounted_path is None:
        return target.names()
    entries = os.listdir(target.mounted_path)
    return sorted(name for name in entries if not name.startswith(("_", ".")))
