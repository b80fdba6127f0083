"""Write text files whose names are derived from the data, such as ``<pid>/stream/17.csv``.

Spark's built-in writers choose their own file names. Here, tasks write each file under a hidden
temporary name and rename it on completion. Streaming readers therefore never see a partial file,
task retries are idempotent, and no single process has to handle every file.

Lines are formatted and concatenated into chunks within their input partitions. Only the chunks are
shuffled, and the task that writes a file just copies their bytes.
"""

from __future__ import annotations

import posixpath
import sys
import uuid
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Pickle this module by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_CHUNK_TYPES = {
    "line_no": "long",
    "n_rows": "long",
    "first_id": "long",
    "last_id": "long",
    "text": "binary",
}


def concat_lines(
    df: DataFrame,
    keys: Sequence[str],
    line: Column,
    line_no: str | None = None,
    row_id: str | None = None,
) -> DataFrame:
    """Concatenate lines with the same keys into text chunks, without a shuffle.

    If ``line_no`` is given, only consecutively numbered lines are concatenated. Each chunk has the
    keys, its first ``line_no``, ``n_rows``, its first and last ``row_id`` as ``first_id`` and
    ``last_id``, and ``text``. A chunk never spans more than one Arrow batch.
    """
    keys, is_numbered = list(keys), line_no is not None
    lines = df.select(
        *keys,
        (F.col(line_no) if is_numbered else F.lit(0)).cast("long").alias("line_no"),
        (F.col(row_id) if row_id else F.lit(0)).cast("long").alias("row_id"),
        F.concat(line, F.lit("\n")).cast("binary").alias("text"),
    )
    schema = StructType([lines.schema[key] for key in keys])
    for name, data_type in _CHUNK_TYPES.items():
        schema.add(name, data_type)
    return lines.mapInArrow(
        lambda batches: (_concat_batch_lines(b, keys, is_numbered) for b in batches),
        schema,
    )


def write_chunks(chunks: DataFrame, root_uri: str) -> DataFrame:
    """Write each chunk to the file given by its ``path`` column, relative to ``root_uri``.

    Chunks are written in ``line_no`` order, and existing files are overwritten. Returns the chunk
    metadata without the text. The write is lazy and happens when an action runs on the result.
    """
    scheme, rest = root_uri.split(":", 1)
    arrow_uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}"
    partitioned_df = chunks.repartition("path").sortWithinPartitions("path", "line_no")
    return partitioned_df.mapInArrow(
        lambda batches: _write_batches(batches, arrow_uri), chunks.drop("text").schema
    )


def _concat_batch_lines(
    lines: pa.RecordBatch, keys: list[str], is_numbered: bool
) -> pa.RecordBatch:
    if is_numbered:
        is_boundary = np.diff(lines["line_no"].to_numpy()) != 1
    else:
        lines = lines.sort_by([(key, "ascending") for key in keys])
        is_boundary = np.zeros(len(lines) - 1, dtype=bool)
    for key in keys:
        key_changed = pc.not_equal(lines[key][1:], lines[key][:-1]).fill_null(True)
        is_boundary |= key_changed.to_numpy(zero_copy_only=False)

    offsets = np.concatenate([[0], np.flatnonzero(is_boundary) + 1, [len(lines)]])
    first_rows = lines.take(offsets[:-1])
    grouped_text = pa.LargeListArray.from_arrays(offsets, lines["text"])
    return pa.record_batch(
        {
            **{name: first_rows[name] for name in (*keys, "line_no")},
            "n_rows": np.diff(offsets),
            "first_id": first_rows["row_id"],
            "last_id": lines["row_id"].take(offsets[1:] - 1),
            "text": pc.binary_join(grouped_text, pa.scalar(b"", lines["text"].type)),
        }
    )


def _write_batches(
    batches: Iterable[pa.RecordBatch], uri: str
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)
    metadata_batches = []

    def iter_chunks() -> Iterator[tuple[str, pa.Scalar]]:
        for batch in batches:
            # Copy the metadata, because a view would keep the whole batch's text in memory.
            metadata_batches.append(
                batch.drop_columns("text").take(np.arange(len(batch)))
            )
            yield from zip(batch["path"].to_pylist(), batch["text"])

    for path, file_chunks in groupby(iter_chunks(), key=itemgetter(0)):
        _write_file(
            fs,
            _resolve_under_root(root, path),
            (text.as_buffer() for _, text in file_chunks),
        )
    yield from metadata_batches


def _resolve_under_root(root: str, path: str) -> str:
    if not path or {"", ".", ".."} & set(path.split("/")):
        raise ValueError(f"{path!r} does not name a file inside {root}")
    return f"{root}/{path}"


def _write_file(fs: FileSystem, target: str, buffers: Iterable[pa.Buffer]) -> None:
    parent_dir = posixpath.dirname(target)
    fs.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid.uuid4().hex}.tmp"
    with fs.open_output_stream(temp_path, compression=None) as out:
        for buffer in buffers:
            out.write(buffer)
    fs.move(temp_path, target)
