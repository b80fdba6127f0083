"""Helpers for the cluster's shared file system, and scratch space that survives executor loss."""

from __future__ import annotations

import json
import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Object stores that rename a folder by copying its files one at a time.
_NON_ATOMIC_RENAME_SCHEMES = {
    "cos",
    "cosn",
    "gs",
    "oss",
    "s3",
    "s3a",
    "s3n",
    "swift",
    "wasb",
    "wasbs",
}
_JOB_METADATA_FILE = "_job"

_scoped_scratch_folders: ContextVar[list[Folder]] = ContextVar("made_in_scope")


class Folder:
    """A path on any file system that Spark can access. The path does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return self.path

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _fs(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, using the cluster's default scheme if the path has none."""
        return self._fs.makeQualified(self._hadoop_path).toUri().toASCIIString()

    @cached_property
    def mounted_path(self) -> str | None:
        """The local file system path, or None if the store is only accessible through Hadoop."""
        uri = self._fs.makeQualified(self._hadoop_path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    @property
    def parent(self) -> Folder:
        return Folder(
            self.spark, self._fs.makeQualified(self._hadoop_path).getParent().toString()
        )

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._hadoop_path)

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._fs.getContentSummary(self._hadoop_path).getLength()

    def create(self) -> Folder:
        self._fs.mkdirs(self._hadoop_path)
        return self

    def names(self) -> list[str]:
        """List entry names in sorted order, excluding hidden entries that Spark's readers skip."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._hadoop_path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def glob(self, pattern: str) -> list[str]:
        """Return the paths under the folder that match a glob pattern."""
        matches = self._fs.globStatus((self / pattern)._hadoop_path)
        return [entry.getPath().toString() for entry in matches or ()]

    def touch(self) -> Folder:
        """Create an empty file at this path."""
        self._fs.create(self._hadoop_path, False).close()
        return self

    def replace(self, target: Folder) -> None:
        """Atomically rename a file, overwriting the target if it exists."""
        if not self._fs.rename(self._hadoop_path, target._hadoop_path):
            hadoop = self.spark._jvm.org.apache.hadoop.fs
            options = self.spark.sparkContext._gateway.new_array(
                hadoop.Options.Rename, 1
            )
            options[0] = hadoop.Options.Rename.OVERWRITE
            context = hadoop.FileContext.getFileContext(
                self._fs.getUri(), self._fs.getConf()
            )
            context.rename(self._hadoop_path, target._hadoop_path, options)

    def move_to(self, target: Folder) -> None:
        """Atomically rename this path to ``target``, which must not exist yet."""
        if target.exists():
            raise FileExistsError(f"{target} already exists")
        if not self._fs.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"could not move {self} to {target}")

    def write_note(self, name: str, text: str) -> None:
        """Atomically write a small text file. Do nothing if it already exists."""
        if (self / name).exists():
            return
        temp_file = self / f".{name}.{uuid.uuid4().hex}"
        stream = self._fs.create(temp_file._hadoop_path)
        try:
            stream.write(f"{text}\n".encode())
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def read_note(self, name: str) -> str:
        stream = self._fs.open((self / name)._hadoop_path)
        try:
            return stream.readAllBytes().decode().strip()
        finally:
            stream.close()

    @contextmanager
    def staging(self) -> Iterator[Folder]:
        """Yield a new hidden staging subfolder and delete whatever remains of it on exit.

        Staged output is committed by renaming it, so this raises ``ValueError`` on stores without
        atomic rename.
        """
        scheme, has_scheme, _ = self.path.partition("://")
        if (
            scheme if has_scheme else self._fs.getUri().getScheme()
        ) in _NON_ATOMIC_RENAME_SCHEMES:
            raise ValueError(
                f"{self} lies on a store that can't rename folders atomically"
            )
        staging_folder = self / f"_staging-{uuid.uuid4().hex}"
        try:
            yield staging_folder
        finally:
            self._fs.delete(staging_folder._hadoop_path, True)

    @contextmanager
    def publishing(self) -> Iterator[Folder]:
        """Yield a staging folder and rename it to this path on success. Fail if the path exists."""
        if self.exists():
            raise FileExistsError(f"{self} already exists")
        with self.parent.staging() as staging_folder:
            yield staging_folder
            staging_folder.move_to(self)

    @contextmanager
    def emptied_on_success(self, populate: Callable[[Folder], None]) -> Iterator[None]:
        """Atomically create this folder with ``populate``; empty it only if the block succeeds."""
        with self.publishing() as staging_folder:
            populate(staging_folder)
        yield
        for name in self.names():
            self._fs.delete((self / name)._hadoop_path, True)


def create_scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Create a folder under the shared checkpoint root, deleted on scope or application exit."""
    folder = (_get_checkpoint_root(spark) / f"{purpose}-{uuid.uuid4().hex}").create()
    if (scoped_folders := _scoped_scratch_folders.get(None)) is None:
        folder._fs.deleteOnExit(folder._hadoop_path)
    else:
        scoped_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch folders on exit, so they don't accumulate in streaming jobs."""
    scoped_folders: list[Folder] = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scoped_folders:
            folder._fs.delete(folder._hadoop_path, True)


def resolve_working_folder(
    spark: SparkSession, work_dir: str | None, purpose: str
) -> Folder:
    """Return ``work_dir``, creating it if needed, or a new scratch folder if it is None."""
    return (
        create_scratch_folder(spark, purpose)
        if work_dir is None
        else Folder(spark, work_dir).create()
    )


def require_empty_working_folder(
    spark: SparkSession, work_dir: str | None, purpose: str
) -> Folder:
    """Return a working folder for a non-resumable job, raising if it is not empty."""
    folder = resolve_working_folder(spark, work_dir, purpose)
    if folder.names():
        raise FileExistsError(f"{folder} is not empty")
    return folder


def prepare_resumable_folder(
    spark: SparkSession, work_dir: str | None, purpose: str, *parameters: object
) -> Folder:
    """Return a working folder that is empty or from a run with the same job and parameters."""
    folder = resolve_working_folder(spark, work_dir, purpose)
    if work_dir is None:
        return folder
    metadata = json.dumps([purpose, *map(str, parameters)])
    if not folder.names():
        folder.write_note(_JOB_METADATA_FILE, metadata)
    if (
        not (folder / _JOB_METADATA_FILE).exists()
        or folder.read_note(_JOB_METADATA_FILE) != metadata
    ):
        raise FileExistsError(
            f"{folder} is not empty, and holds no earlier run of {metadata}"
        )
    return folder


def write_table_atomically(rows: DataFrame, target: Folder) -> DataFrame:
    """Atomically write rows to a new Parquet table and read them back."""
    with target.publishing() as staging_folder:
        rows.write.parquet(staging_folder.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(target.path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write rows to shared scratch space and read them back.

    This truncates lineage in a way that survives executor loss. It also gives Spark accurate size
    statistics, so a join broadcasts the result only if it is small.
    """
    target = create_scratch_folder(rows.sparkSession, "materialized") / "rows"
    rows.write.parquet(target.path)
    return rows.sparkSession.read.schema(rows.schema).parquet(target.path)


def _get_checkpoint_root(spark: SparkSession) -> Folder:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not root:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="swayline-"))
        root = sc.getCheckpointDir()
    return Folder(spark, root)
