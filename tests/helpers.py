"""Helpers for building small test inputs and inspecting results."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from swayline.folders import Folder

_LONG = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_REAL = pa.float64()
_TIME = pa.timestamp("us")
COLUMNS = {
    "accel_readings": dict(
        row_no=_LONG, time_ms=_LONG, pid=_TEXT, x=_REAL, y=_REAL, z=_REAL
    ),
    "activity_labels": dict(
        label_id=_LONG, pid=_TEXT, start_ms=_LONG, end_ms=_LONG, activity=_TEXT
    ),
    "events": dict(
        event_id=_LONG, ts=_TIME, user_id=_LONG, event_type=_TEXT, value=_REAL
    ),
    "landed_files": dict(
        file_id=_LONG, folder=_TEXT, file_no=_INT, landed_at=_TIME, body=_TEXT
    ),
    "lineitem": {
        **dict.fromkeys(["l_orderkey", "l_partkey", "l_suppkey"], _LONG),
        "l_linenumber": _INT,
        **dict.fromkeys(
            ["l_quantity", "l_extendedprice", "l_discount", "l_tax"], _REAL
        ),
        **dict(l_returnflag=_TEXT, l_linestatus=_TEXT, l_shipdate=_TIME),
    },
    "rate_ticks": dict(source_id=_LONG, ts=_TIME, tick_value=_LONG, delivery_no=_INT),
    "replay_runs": dict(
        run_id=_LONG,
        work_dir=_TEXT,
        pids=pa.list_(_TEXT),
        batch_size=_INT,
        max_batches=_INT,
        delay_s=_INT,
    ),
    "sink_files": dict(file_id=_LONG, work_dir=_TEXT, rel_path=_TEXT, body=_TEXT),
    "window_updates": dict(
        update_id=_LONG,
        query_name=_TEXT,
        win=pa.struct({"start_ts": _TIME, "end_ts": _TIME}),
        sum_value=_LONG,
    ),
}

EPOCH = datetime(1970, 1, 1)
# Start of New York's daylight saving gap, chosen to expose unintended time zone conversions.
START = datetime(2024, 3, 10, 2)
START_MS = (START - EPOCH) // timedelta(milliseconds=1)


def at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def arrow_table(name: str, rows: Sequence[tuple]) -> pa.Table:
    columns = COLUMNS[name]
    return pa.Table.from_pylist(
        [dict(zip(columns, row)) for row in rows], pa.schema(columns)
    )


def table(spark: SparkSession, name: str, rows: Sequence[tuple]) -> DataFrame:
    data = arrow_table(name, rows)
    return spark.createDataFrame(
        data, from_arrow_schema(data.schema, prefer_timestamp_ntz=True)
    )


def write_table(data_dir: Path, name: str, rows: Sequence[tuple]) -> str:
    """Append the rows to a table as a new Parquet file and return the data directory."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        arrow_table(name, rows), table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )
    return str(data_dir)


def row_multiset(df: DataFrame) -> Counter:
    """Collect the rows into a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, df.collect()))


def read_files(folder: Folder) -> dict[str, bytes]:
    """Recursively read all files except checksum files, keyed by relative path."""
    root = Path(folder.path)
    files = (
        file for file in root.rglob("*") if file.is_file() and file.suffix != ".crc"
    )
    return {str(file.relative_to(root)): file.read_bytes() for file in files}


def delete_last_commit(checkpoint: Folder) -> None:
    """Delete the last commit to simulate a crash between writing and committing a micro-batch."""
    commits_dir = Path(checkpoint.path) / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)
