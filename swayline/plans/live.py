"""Long-running jobs on live input that resume when restarted with the same ``work_dir``."""

from __future__ import annotations

import math
import time

from pyspark.sql import DataFrame, SparkSession

from swayline.folders import Folder
from swayline.operators.updates import get_latest_sums
from swayline.operators.windows import Watermark, Windows
from swayline.session import get_core_count, small_file_settings
from swayline.sinks.exports import publish_magnitudes
from swayline.sources.counter import stream_live_counter, seconds_processed
from swayline.sources.sensor_files import Inbox
from swayline.streaming.control import LIVE, TriggerPolicy, run_until
from swayline.streaming.health import HealthMonitor, MonitoredStream
from swayline.streaming.sensors import FILES_PER_CORE, build_magnitude_csv_output
from swayline.streaming.tick_sums import export_named_sums, build_named_sums_output


def sum_live_counter(
    spark: SparkSession,
    work_dir: str,
    name: str = "counter_sums",
    length_s: int = 30,
    slide_s: int | None = None,
    rows_per_second: int = 1,
    trigger_s: float = LIVE.interval_s,
    run_s: float = math.inf,
    export_dir: str | None = None,
    state_partitions: int | None = None,
) -> DataFrame:
    """Write windowed sums of a live counter to the table ``name``, with a 5-second watermark.

    Windows overlap if ``slide_s`` is shorter than ``length_s``. The job runs until it has processed
    ``run_s`` seconds of the counter or is interrupted. If ``export_dir`` is given, it then exports
    the updates table as JSON to that new folder. Returns the latest sum for each window.
    """
    if export_dir is not None and Folder(spark, export_dir).exists():
        raise FileExistsError(f"{export_dir} already exists")
    windows = Windows(length_s, slide_s or length_s)
    ticks = stream_live_counter(spark, rows_per_second)
    work_folder = Folder(spark, work_dir)
    output = build_named_sums_output(
        ticks, windows, Watermark(), name, work_folder, state_partitions
    )
    with output.running(TriggerPolicy(trigger_s)) as query:
        run_until(query, lambda: seconds_processed(query) >= run_s)
    if export_dir is not None:
        export_named_sums(output, Folder(spark, export_dir))
    return get_latest_sums(output.read())


def watch_sensor_folders(
    spark: SparkSession,
    inbox: str,
    work_dir: str,
    trigger_s: float = 1,
    check_every_s: float = 60,
    run_s: float = math.inf,
    publish_every_s: float | None = None,
    archive_dir: str | None = None,
    max_age_days: int | None = None,
) -> DataFrame:
    """Stream CSV files under ``inbox`` and append their magnitudes to ``<work_dir>/output``.

    Producers should write each file under a dot-prefixed name and then rename it. Every health
    check is logged and appended to the table ``<work_dir>/health``. If ``publish_every_s`` is set,
    ``merged/magnitudes/merged.csv`` is overwritten with all committed rows at that interval and on
    shutdown. The job runs for ``run_s`` seconds or until it is interrupted, and returns time, pid
    and mag.

    To keep file listing cheap, processed files can be moved to ``archive_dir``, and their tracked
    names expired after ``max_age_days``. A file that is already that old on arrival is skipped.
    """
    source, work_folder = _build_inbox(spark, inbox, archive_dir, max_age_days), Folder(
        spark, work_dir
    )
    source.folder.create()
    output = build_magnitude_csv_output(source.sensor_lines(), work_folder)
    with small_file_settings(spark), output.running(TriggerPolicy(trigger_s)) as query:
        stream = MonitoredStream("sensors", query, source.folder, output.checkpoint)
        monitor = HealthMonitor([stream], work_folder / "health")
        started_at = last_published_at = time.monotonic()

        def poll_and_check_deadline() -> bool:
            nonlocal last_published_at
            monitor.check_if_due(check_every_s)
            if (
                publish_every_s is not None
                and time.monotonic() >= last_published_at + publish_every_s
            ):
                publish_magnitudes(output.read(), work_folder)
                last_published_at = time.monotonic()
            return time.monotonic() >= started_at + run_s

        run_until(query, poll_and_check_deadline)
    return (
        output.read()
        if publish_every_s is None
        else publish_magnitudes(output.read(), work_folder)
    )


def catch_up_sensor_folders(
    spark: SparkSession,
    inbox: str,
    work_dir: str,
    publish: bool = False,
    archive_dir: str | None = None,
    max_age_days: int | None = None,
) -> DataFrame:
    """Append the magnitudes of the files that have arrived since the last run, then stop.

    This is the variant of :func:`watch_sensor_folders` for scheduled runs; the two can alternate on
    the same ``work_dir``. Returns time, pid and mag for the full output. With ``publish``, also
    overwrites ``merged/magnitudes/merged.csv`` with those rows.
    """
    source = _build_inbox(spark, inbox, archive_dir, max_age_days)
    work_folder = Folder(spark, work_dir)
    with small_file_settings(spark):
        committed = build_magnitude_csv_output(
            source.sensor_lines(), work_folder
        ).catch_up()
    return publish_magnitudes(committed, work_folder) if publish else committed


def _build_inbox(
    spark: SparkSession, path: str, archive_dir: str | None, max_age_days: int | None
) -> Inbox:
    archive = None if archive_dir is None else Folder(spark, archive_dir)
    return Inbox(
        Folder(spark, path),
        FILES_PER_CORE * get_core_count(spark),
        archive,
        max_age_days,
    )
