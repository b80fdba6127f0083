"""Replay each person's recorded readings as a live stream and collect the magnitudes."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from swayline.folders import Folder, write_table_atomically
from swayline.functions.sensor import parse_replayed_time
from swayline.operators import replay
from swayline.operators.magnitudes import with_magnitude
from swayline.session import default_settings
from swayline.sinks.batch_files import format_sensor_line
from swayline.sinks.exports import merge_magnitudes, publish_magnitudes
from swayline.sinks.reports import write_report
from swayline.sources.sensor_files import Inbox
from swayline.sources.tables import stream_parquet
from swayline.streaming.batch_replay import Batching, new_attempt, replay_streams
from swayline.streaming.feed import STAGING_PARQUET_OPTIONS
from swayline.streaming.outputs import AppendFileOutput, StreamOutput
from swayline.streaming.sensors import build_magnitude_csv_output

log = logging.getLogger(__name__)

# Each reading takes only a few bytes on disk, so copying and formatting a default-sized input
# split takes minutes while cores without a split sit idle. Smaller splits improve parallelism.
_SMALL_PARTITION_CONF = {"spark.sql.files.maxPartitionBytes": 8 * 1024 * 1024}


def replay_persons(
    readings: DataFrame,
    pids: Sequence[str],
    work_dir: Folder,
    batching: Batching = Batching(),
) -> DataFrame:
    """Replay an equal number of batches per person and merge the resulting magnitudes.

    Each call creates a subfolder of ``work_dir`` for its watched folders, checkpoint and output,
    and overwrites ``<work_dir>/merged/magnitudes/merged.csv``. Returns the time, pid and mag
    columns of that file.
    """
    if any(not pid or "\n" in pid for pid in pids):
        raise ValueError(
            "a sensor line can't carry an empty pid or one with a line break"
        )

    def build_output(inbox: Inbox, attempt_dir: Folder) -> StreamOutput:
        return build_magnitude_csv_output(
            inbox.sensor_lines(parse_replayed_time), attempt_dir
        )

    selected_df = readings.filter(F.col("pid").isin(list(pids)))
    output_df = replay_streams(
        selected_df, "pid", pids, format_sensor_line(), build_output, work_dir, batching
    )
    return publish_magnitudes(output_df, work_dir)


def replay_runs(runs: DataFrame, readings: DataFrame, work_dir: Folder) -> DataFrame:
    """Replay all requested runs in a single stream and write one merged CSV file per run.

    Each reading is ingested once and fanned out to every run that replays it. Rows are tagged
    with run_id and written to ``<work_dir>/runs/<run_id>``, so runs stay isolated even if they
    share persons or a value in the work_dir column. The ``plan`` table in the attempt folder
    records how much each run replayed. Returns run_id, time, pid and mag from the merged files.
    """
    spark = work_dir.spark
    attempt_dir = new_attempt(work_dir)
    plan_dir = attempt_dir / "plan"
    streams = replay.get_run_streams(runs, readings)
    batch_counts = write_table_atomically(
        replay.compute_batch_counts(runs, streams), plan_dir
    )
    n_empty_runs = batch_counts.filter(F.col("batches") == 0).count()
    write_report(work_dir, plan=plan_dir.path, runs_without_batches=n_empty_runs)
    if n_empty_runs:
        log.warning(
            "%d runs replay nothing; they have 0 batches in %s", n_empty_runs, plan_dir
        )

    with default_settings(
        spark, _SMALL_PARTITION_CONF
    ), attempt_dir.staging() as staging_dir:

        def stage_as_stream(df: DataFrame) -> DataFrame:
            inbox = staging_dir / f"inbox-{len(staging_dir.names())}"
            df.write.options(**STAGING_PARQUET_OPTIONS).parquet(inbox.path)
            return stream_parquet(spark, inbox.path, df.schema)

        magnitudes = with_magnitude(
            replay.assign_batches(
                runs, readings, streams, batch_counts, stage_as_stream
            )
        )
        output_df = AppendFileOutput(
            magnitudes.select("run_id", "time", "pid", "mag"), attempt_dir
        ).catch_up()

    # Files from runs that are no longer requested remain on disk but are excluded from the result.
    has_line_breaks = not runs.filter(F.array_join("pids", "").contains("\n")).isEmpty()
    with default_settings(spark, _SMALL_PARTITION_CONF):
        merged_df = merge_magnitudes(
            output_df, batch_counts.select("run_id"), work_dir / "runs", has_line_breaks
        )
    run_id = F.col("folder").cast("bigint").alias("run_id")
    # Replayed readings never have a null pid, so an empty CSV field means an empty string.
    return merged_df.select(run_id, "time", "pid", "mag").fillna({"pid": ""})
