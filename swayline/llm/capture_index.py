"""Build a web archive index ordered by URL and capture time, using an external merge sort.

Each archive's captures are sorted by the task that reads it and stored as a sorted run. The runs
are range-partitioned into partitions of bounded size, and a loser tree merges the run segments in
each one. A URL's captures can span partitions, so there is no limit on captures per URL.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from swayline.llm.batches import (
    Columns,
    ddl_to_arrow_schema,
    group_start_mask,
    map_batches,
)
from swayline.llm.tables import checkpoint_table, checkpoint_and_clean_up
from swayline.llm.warc import CAPTURE_SCHEMA, load_archive_files, parse_captures
from swayline.operators.lookup import LookupTable
from swayline.session import get_core_count

CAPTURES_PER_RANGE = 200_000

_SORT_COLUMNS = ("url_key", "captured_at", "page_id", "archive", "offset")
_RUN_SCHEMA = f"url_key string, {CAPTURE_SCHEMA}, run_place int"
_INDEX_SCHEMA = (
    f"part int, line long, url_key string, capture_no long, {CAPTURE_SCHEMA}"
)
_WEB_URL = re.compile(
    r"(?P<scheme>https?)://(?:[^/?#]*@)?(?:www\d*\.)?(?P<host>[^/?#:\[]+)(?P<port>:\d*)?"
    r"(?P<path>/[^?#]*)?(?:\?(?P<query>[^#]*))?(?:#.*)?"
)
_DEFAULT_PORTS = {"http": ":80", "https": ":443"}


def build_capture_index(
    spark: SparkSession, path: str, captures_per_range: int = CAPTURES_PER_RANGE
) -> DataFrame:
    """Index the archives in a folder: one row per response or revisit, with its storage location.

    (part, line) is a row's position when sorted by url_key and captured_at, and capture_no is its
    1-based row number within its url_key. Ties are broken by page_id (nulls first), then archive
    and offset. A folder with no records produces an empty result.
    """
    return checkpoint_and_clean_up(
        spark,
        lambda: _index_archive_files(
            load_archive_files(spark, path), captures_per_range
        ),
    )


def url_key(url: str) -> str:
    """A web address in the sort-friendly SURT form, such as `com,example)/a?x=1&y=2`.

    Case, scheme, user, `www`, a default port, a closing slash, the order of the arguments and the
    fragment make no difference. Anything but a web address is only lower-cased.
    """
    if not (parts := _WEB_URL.fullmatch(url.lower())):
        return url.lower()
    host = ",".join(reversed(parts["host"].strip(".").split(".")))
    port = (
        ""
        if parts["port"] in (None, ":", _DEFAULT_PORTS[parts["scheme"]])
        else parts["port"]
    )
    path = (parts["path"] or "").rstrip("/") or "/"
    query = "&".join(sorted(filter(None, (parts["query"] or "").split("&"))))
    return f"{host}{port}){path}?{query}" if query else f"{host}{port}){path}"


def merge_runs(runs: Sequence[Iterable[tuple]]) -> Iterator[tuple]:
    """Merge k sorted runs using a loser tree, with log2(k) comparisons per item.

    Each internal node stores the loser of its comparison, so the next item from the winning run
    only needs to be compared with the losers on its path to the root.
    """
    if not runs:
        return
    iterators = [iter(run) for run in runs]
    heads = [next(iterator, None) for iterator in iterators]

    def compare_heads(left: int, right: int) -> tuple[int, int]:
        left_wins = heads[right] is None or (
            heads[left] is not None and heads[left] <= heads[right]
        )
        return (left, right) if left_wins else (right, left)

    k = len(runs)
    losers = [0] * k
    winners = [0] * k + list(range(k))
    for node in range(k - 1, 0, -1):
        winners[node], losers[node] = compare_heads(
            winners[2 * node], winners[2 * node + 1]
        )
    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(iterators[winner], None)
        node = winner + k
        while node := node // 2:
            winner, losers[node] = compare_heads(winner, losers[node])


def _index_archive_files(files: DataFrame, captures_per_range: int) -> DataFrame:
    runs = checkpoint_table(map_batches(files, _build_sorted_runs, _RUN_SCHEMA))
    num_partitions = max(
        math.ceil(runs.count() / captures_per_range), get_core_count(files.sparkSession)
    )
    partitioned = runs.repartitionByRange(num_partitions, *_SORT_COLUMNS).withColumn(
        "part", F.spark_partition_id()
    )
    merge_partition = partial(_merge_range, types=ddl_to_arrow_schema(_INDEX_SCHEMA))
    merged = checkpoint_table(partitioned.mapInArrow(merge_partition, _INDEX_SCHEMA))

    # A partition's last URL may continue in the next one, so offset capture_no by its prior count.
    last_capture = F.max_by(F.struct("url_key", "capture_no"), "line").alias("last")
    boundary_counts = (
        merged.groupBy("part")
        .agg(last_capture)
        .select((F.col("part") + 1).alias("part"), "last.*")
    )
    running_total = F.sum("capture_no").over(
        Window.partitionBy("url_key").orderBy("part")
    )
    capture_offsets = LookupTable(
        boundary_counts.select("part", "url_key", running_total.alias("before")),
        ["part", "url_key"],
    )
    capture_no = F.col("capture_no") + F.coalesce("before", F.lit(0))
    return (
        capture_offsets.join(merged, "left")
        .withColumn("capture_no", capture_no)
        .select(merged.columns)
    )


def _sort_key(
    key: str, captured_at: object, page_id: int | None, *place: object
) -> tuple:
    return key, captured_at, -math.inf if page_id is None else page_id, *place


def _build_sorted_runs(files: pa.RecordBatch) -> Iterator[Columns]:
    for name, content in zip(files["archive"].to_pylist(), files["content"]):
        run = [
            capture | {"url_key": url_key(capture["url"]), "payload": None}
            for capture in parse_captures(name, content.as_buffer())
        ]
        if run:
            run.sort(key=lambda capture: _sort_key(*map(capture.get, _SORT_COLUMNS)))
            columns = {
                column: [capture[column] for capture in run] for column in run[0]
            }
            yield columns | {"run_place": range(len(run))}


def _merge_range(
    batches: Iterator[pa.RecordBatch], types: pa.Schema
) -> Iterator[pa.RecordBatch]:
    if not (input_batches := list(batches)):
        return
    # A shuffle doesn't preserve row order, so restore the order of each run segment first.
    segments = pa.Table.from_batches(input_batches).sort_by(
        [("archive", "ascending"), ("run_place", "ascending")]
    )
    keys = list(
        map(
            _sort_key,
            *segments.select(_SORT_COLUMNS).to_pydict().values(),
            range(len(segments)),
        )
    )
    bounds = [
        *np.flatnonzero(group_start_mask(segments["archive"].to_numpy())),
        len(segments),
    ]
    merged = segments.take(
        [
            key[-1]
            for key in merge_runs(
                [keys[start:stop] for start, stop in pairwise(bounds)]
            )
        ]
    )

    row_idx = np.arange(len(merged))
    url_start_idx = np.maximum.accumulate(
        row_idx * group_start_mask(merged["url_key"].to_numpy())
    )
    columns = dict(zip(merged.column_names, merged.columns))
    output_columns = columns | {
        "line": row_idx,
        "capture_no": row_idx - url_start_idx + 1,
    }
    yield from pa.table(output_columns, types).to_batches()
