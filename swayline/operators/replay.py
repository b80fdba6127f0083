"""Replay planning: assign readings to the numbered batches of each run.

A run replays several persons' streams in parallel, in equal-sized batches, until its shortest
stream has no full batch left or its batch limit is reached.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from swayline.folders import materialize
from swayline.functions.clock import floor_div
from swayline.operators.lookup import LookupTable
from swayline.operators.ordered import leading_rows, with_row_number

DEFAULT_BATCH_SIZE = 500
DEFAULT_DELAY_S = 10

# Each unit of fan-out work replicates a chunk of 2**12 readings for the runs in one salt bucket.
_RANGE_CHUNK_BITS = 12
_MIN_RUNS_PER_BUCKET = 32
_FEW_PERSONS = 1000


def get_run_streams(runs: DataFrame, readings: DataFrame) -> DataFrame:
    """Return one row per run and distinct listed pid, with that pid's reading count."""
    sizes = LookupTable(
        readings.groupBy("pid").agg(F.count("*").alias("n_rows")), ["pid"]
    )
    streams = runs.select("run_id", "work_dir", _explode_distinct_pids())
    return sizes.join(streams, "left").fillna({"n_rows": 0})


def build_stream_setup(streams: DataFrame) -> DataFrame:
    """Return each stream's requested input and checkpoint directories, and its row count."""
    return streams.select(
        "run_id",
        "pid",
        F.concat_ws("/", "work_dir", "pid", F.lit("stream")).alias("stream_dir"),
        F.concat_ws("/", "work_dir", "pid", F.lit("checkpoint")).alias(
            "checkpoint_dir"
        ),
        "n_rows",
    )


def compute_batch_counts(runs: DataFrame, streams: DataFrame) -> DataFrame:
    """Count the available and planned batches, and the replayed and remaining rows, per run."""
    sizes = streams.groupBy("run_id").agg(
        F.count("*").alias("n_streams"),
        F.min("n_rows").alias("shortest"),
        F.sum("n_rows").alias("n_rows"),
    )
    run_stats = runs.select("run_id", "batch_size", "max_batches").join(
        sizes, "run_id", "left"
    )
    run_stats = run_stats.fillna({"batch_size": DEFAULT_BATCH_SIZE})
    run_stats = run_stats.fillna(0, ["n_streams", "shortest", "n_rows"])

    size = F.col("batch_size")
    available_batches = F.when(size > 0, floor_div(F.col("shortest"), size)).otherwise(
        0
    )
    planned_batches = F.greatest(
        F.least(available_batches, F.col("max_batches")), F.lit(0)
    )
    rows_replayed = planned_batches * size * F.col("n_streams")
    return run_stats.select(
        "run_id",
        "n_streams",
        "batch_size",
        available_batches.alias("batches_max"),
        planned_batches.alias("batches"),
        rows_replayed.alias("rows_replayed"),
        (F.col("n_rows") - rows_replayed).alias("rows_left"),
    )


def assign_batches(
    runs: DataFrame,
    readings: DataFrame,
    streams: DataFrame,
    counts: DataFrame,
    to_stream: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return one row per run and replayed reading, adding run_id, batch_no, line_no and due_s.

    ``streams`` and ``counts`` come from :func:`get_run_streams` and :func:`compute_batch_counts`.
    Each person's readings are numbered once, up to the largest row limit of any run. They are then
    joined to the runs without repartitioning, except for hot pids (those listed by many runs). If
    ``to_stream`` converts them to a stream before the join, the result is also a stream.
    """
    row_limit = (F.col("batches") * F.col("batch_size")).alias("quota")
    run_limits = materialize(
        counts.filter(F.col("batches") > 0)
        .join(runs.select("run_id", "delay_s"), "run_id")
        .join(streams, "run_id")
        .select("run_id", "batch_size", "delay_s", row_limit, "pid", "n_rows")
        .fillna({"delay_s": DEFAULT_DELAY_S})
    )
    agg_exprs = F.max("quota").alias("count"), F.count("*").alias("n_runs")
    pid_stats = LookupTable(
        run_limits.groupBy("pid", "n_rows").agg(*agg_exprs), ["pid"]
    )
    run_limits = run_limits.drop("n_rows")
    is_hot = F.col("n_runs") > _MIN_RUNS_PER_BUCKET
    hot_pids = pid_stats.table.filter(is_hot)
    regular_pids = pid_stats.table.filter(~is_hot)

    def number_readings(persons: DataFrame) -> DataFrame:
        df = leading_rows(readings, ["pid"], "row_no", "place", persons, sizes=persons)
        return to_stream(df) if to_stream else df

    if to_stream:
        # to_stream materializes its input, so hot and regular pids can share the numbering scans.
        regular_df, hot_df = _split_by_persons(
            number_readings(pid_stats.table), hot_pids
        )
    else:
        regular_df = number_readings(regular_pids)
        hot_df = None if hot_pids.isEmpty() else number_readings(hot_pids)
    joined_dfs = [
        regular_df.join(run_limits, "pid").filter(F.col("place") <= F.col("quota"))
    ]
    if hot_df is not None:
        joined_dfs.append(
            _join_readings_to_runs(hot_df, pid_stats.join(run_limits).filter(is_hot))
        )
    batched_df = _with_batch_columns(
        reduce(DataFrame.unionByName, joined_dfs), F.col("batch_size")
    )
    due_s = ((F.col("batch_no") - 1) * F.col("delay_s")).alias("due_s")
    return batched_df.select("run_id", *readings.columns, "batch_no", "line_no", due_s)


def split_into_batches(
    df: DataFrame,
    batch_size: int = DEFAULT_BATCH_SIZE,
    num_batches: int | None = None,
    key: str = "pid",
    sizes: DataFrame | None = None,
    contiguous_blocks: DataFrame | None = None,
) -> DataFrame:
    """Add batch_no and line_no per key, keeping only the first ``num_batches`` batches if given.

    By default all rows are kept, including a final partial batch. If each key's n_rows was already
    counted to derive ``num_batches``, pass the counts as ``sizes``, along with any
    ``contiguous_blocks`` they were computed from.
    """
    if batch_size < 1:
        raise ValueError("a batch holds at least one reading")
    if num_batches is None:
        numbered_df = with_row_number(df, [key], "row_no", "place")
    else:
        row_limit = num_batches * batch_size
        numbered_df = leading_rows(
            df, [key], "row_no", "place", row_limit, sizes, contiguous_blocks
        )
    return _with_batch_columns(numbered_df, F.lit(batch_size))


def _explode_distinct_pids() -> Column:
    return F.explode(F.array_distinct(F.array_compact("pids"))).alias("pid")


def _with_batch_columns(numbered_df: DataFrame, size: Column) -> DataFrame:
    row_index = F.col("place") - 1
    batch_cols = {
        "batch_no": floor_div(row_index, size) + 1,
        "line_no": row_index % size + 1,
    }
    return numbered_df.withColumns(batch_cols).drop("place")


def _split_by_persons(
    df: DataFrame, persons: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Split rows by pid into (not in ``persons``, in ``persons``), or (df, None) if it is empty.

    A small set of pids is applied as an IN filter, so predicate pushdown can skip unneeded rows.
    """
    if not (pids := [person.pid for person in persons.take(_FEW_PERSONS + 1)]):
        return df, None
    if len(pids) <= _FEW_PERSONS:
        is_listed = F.col("pid").isin(pids)
        return df.filter(~is_listed), df.filter(is_listed)
    lookup = LookupTable(persons.select("pid"), ["pid"])
    return lookup.join_in_one_pass(df, "left_anti"), lookup.join_in_one_pass(
        df, "left_semi"
    )


def _join_readings_to_runs(numbered_df: DataFrame, run_limits: DataFrame) -> DataFrame:
    """Join each run to the first ``quota`` readings of its persons, using a salted range join.

    Joining on pid alone would compare all of a person's readings with every run that lists them in
    a single task. Instead, each run joins only the chunks of readings it needs, and a hot pid's
    runs are hashed into salt buckets that each get a copy of the chunk. The bucket count matches
    the runs per bucket, so neither step replicates a reading more than sqrt(n_runs) times.
    """
    runs_per_bucket = F.greatest(F.sqrt("n_runs"), F.lit(_MIN_RUNS_PER_BUCKET))
    salt = F.pmod(F.xxhash64("run_id"), F.ceil(F.col("n_runs") / runs_per_bucket))
    last_chunk = F.shiftright(F.col("quota") - 1, _RANGE_CHUNK_BITS)
    salted_runs = run_limits.select(
        "run_id", "batch_size", "delay_s", "quota", "pid", salt.alias("lane")
    )
    run_chunks = materialize(_explode_range(salted_runs, last_chunk, "stretch"))
    join_keys = ["pid", "stretch", "lane"]
    return (
        numbered_df.withColumn(
            "stretch", F.shiftright(F.col("place") - 1, _RANGE_CHUNK_BITS)
        )
        .join(run_chunks.select(*join_keys).distinct(), ["pid", "stretch"])
        .repartition(*join_keys)
        .join(run_chunks, join_keys)
        .filter(F.col("place") <= F.col("quota"))
        .drop("stretch", "lane")
    )


def _explode_range(df: DataFrame, end: Column, output_col: str) -> DataFrame:
    """Explode each row over 0 to ``end`` inclusive, in two steps to limit the array size."""
    step = 1 << 16
    starts_df = df.withColumn(
        "_from", F.explode(F.sequence(F.lit(0), end, F.lit(step)))
    )
    indices = F.sequence("_from", F.least(F.col("_from") + step - 1, end))
    return starts_df.withColumn(output_col, F.explode(indices)).drop("_from")
