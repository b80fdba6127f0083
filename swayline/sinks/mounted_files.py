"""Write one file per group in parallel, on a file system mounted on every node.

Each task writes its share of a group to a part file. The part sizes determine their offsets in the
merged file, and tasks then copy the parts to those offsets in parallel. Each task attempt uses
unique part paths and copies are idempotent, so any task can be safely retried.
"""

from __future__ import annotations

import math
import os
import shutil
import sys
import uuid
from collections.abc import Iterable, Iterator
from itertools import accumulate, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from swayline.session import get_core_count, default_settings, get_shuffle_partitions

# Pickle this module by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TASK_BYTES = 128 * 1024 * 1024
# AQE coalesces small partitions, whereas splitting a large one fragments all of its groups.
_MIN_PARTITIONS = 200
_PART_SCHEMA = pa.schema(
    {"folder": pa.string(), "path": pa.string(), "size": pa.int64()}
)


def write_in_parts(
    chunks: DataFrame, draft: str, regroup: bool = True
) -> dict[str, str]:
    """Write each ``folder``'s ``text`` to one file and return the paths relative to ``draft``.

    With ``regroup=False``, chunks are written without a shuffle, which suits a single group.
    """
    spark = chunks.sparkSession
    if regroup:
        n_partitions = max(get_shuffle_partitions(spark), _MIN_PARTITIONS)
        chunks = chunks.hint("rebalance", n_partitions, "folder").sortWithinPartitions(
            "folder"
        )
    parts_df = chunks.mapInArrow(
        lambda batches: _write_parts(batches, draft),
        "folder string, path string, size bigint",
    )
    with default_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": TASK_BYTES}
    ):
        parts = parts_df.toArrow().sort_by(
            [("folder", "ascending"), ("size", "descending")]
        )

    # Extend each group's largest part in place, so single-part groups need no copying.
    files, copies = {}, []
    for folder, group_parts in groupby(
        zip(*parts.to_pydict().values()), key=itemgetter(0)
    ):
        _, (files[folder], *other_parts), sizes = zip(*group_parts)
        *offsets, total = accumulate(sizes)
        copies += [
            (part, files[folder], offset, total)
            for part, offset in zip(other_parts, offsets)
        ]
    if copies:
        n_tasks = max(
            get_core_count(spark),
            math.ceil(sum(parts["size"].to_pylist()) / TASK_BYTES),
        )
        copies_rdd = spark.sparkContext.parallelize(copies, min(n_tasks, len(copies)))
        copies_rdd.foreach(lambda copy_args: _copy_part(draft, *copy_args))
    return files


def _write_parts(
    batches: Iterable[pa.RecordBatch], draft: str
) -> Iterator[pa.RecordBatch]:
    attempt_id = uuid.uuid4().hex
    os.mkdir(f"{draft}/{attempt_id}")
    chunks = (
        pair
        for batch in batches
        for pair in zip(batch["folder"].to_pylist(), batch["text"])
    )
    parts = []
    for folder, group_chunks in groupby(chunks, key=itemgetter(0)):
        path = f"{attempt_id}/{len(parts)}"
        with open(f"{draft}/{path}", "xb") as part_file:
            part_file.writelines(text.as_buffer() for _, text in group_chunks)
            parts.append({"folder": folder, "path": path, "size": part_file.tell()})
    yield pa.RecordBatch.from_pylist(parts, _PART_SCHEMA)


def _copy_part(draft: str, part: str, file: str, offset: int, total: int) -> None:
    with open(f"{draft}/{part}", "rb") as source, open(
        f"{draft}/{file}", "r+b"
    ) as target:
        # Set the size first: on a network mount, writing past EOF may zero another task's bytes.
        target.truncate(total)
        target.seek(offset)
        shutil.copyfileobj(source, target)
