"""Tests comparing jobs with their DuckDB reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from tests.job_sql import SQL_BY_JOB


def compare(session, job, data_dir):
    assert_matches_sql(job(session, data_dir), SQL_BY_JOB[job], data_dir)
    assert session.streams.active == []


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected cases concurrently, since scheduling overhead dominates small jobs."""
    selected_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [
        (item.callspec.params["job"], item.callspec.params["data"])
        for item in selected_items
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (job, data): pool.submit(
            compare, spark.newSession(), job, request.getfixturevalue(data)
        )
        for job, data in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["small_data", "awkward_data", "empty_data"])
@pytest.mark.parametrize("job", SQL_BY_JOB)
def test_job_matches_reference_sql(comparisons, job, data):
    comparisons[job, data].result()
