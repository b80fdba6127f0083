"""Tests for resuming jobs after a mid-run failure."""

import pytest

from swayline.folders import Folder
from swayline.plans import counter_sums, landed_files, late_ticks
from swayline.streaming.feed import Feed
from tests.comparison import assert_matches_sql
from tests.helpers import read_files, delete_last_commit
from tests.job_sql import SQL_BY_JOB


class SimulatedFailure(Exception):
    pass


@pytest.mark.parametrize(
    "job, lands_first",
    [
        (counter_sums.window_sum_restart, False),
        (landed_files.magnitude_stream_restart, True),
        (landed_files.watched_folders_to_csv_job, True),
        (landed_files.corrected_window_refresh_job, False),
        (late_ticks.closed_windows_append, True),
    ],
)
def test_job_recovers_from_failure_and_rerun_is_idempotent(
    spark, monkeypatch, awkward_data, work, job, lands_first
):
    release = Feed.release

    def fail_on_second_delivery(feed, delivery):
        is_second_delivery = bool(feed.inbox.names())
        if lands_first or not is_second_delivery:
            release(feed, delivery)
        if is_second_delivery:
            raise SimulatedFailure

    with monkeypatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(Feed, "release", fail_on_second_delivery)
        job(spark, awkward_data, work.path)
    if not lands_first:
        delete_last_commit(work / "checkpoint")

    for _ in range(2):
        assert_matches_sql(
            job(spark, awkward_data, work.path), SQL_BY_JOB[job], awkward_data
        )


def test_completed_job_deletes_staged_input_and_work_dir_rejects_other_runs(
    spark, awkward_data, work
):
    job = late_ticks.closed_windows_append
    for _ in range(2):
        assert_matches_sql(
            job(spark, awkward_data, work.path), SQL_BY_JOB[job], awkward_data
        )
        assert read_files(work / "feed") == {}
    with pytest.raises(FileExistsError, match="no earlier run"):
        counter_sums.window_sum_restart(spark, awkward_data, work.path)
    with pytest.raises(FileExistsError, match="no earlier run"):
        job(spark, f"{awkward_data}/other", work.path)


def test_staging_rejects_storage_without_atomic_rename(spark):
    # The bucket name is a placeholder; no request is sent to it.
    s3_dir = Folder(spark, "s3a://bucket/work")
    with pytest.raises(ValueError, match="atomically"), s3_dir.staging():
        pass
