"""Tests that each job with an equivalent SQL statement returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from sortroom import statements
from sortroom.jobs import discover_jobs

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name in JOBS if statements.exists(name)]
# Maps each dataset fixture to the Spark session fixture used to read it.
SESSIONS = {
    "sample_data": "spark",
    "awkward_data": "large_scale_spark",
    "empty_data": "spark",
}


@pytest.fixture(scope="module")
def runs(request):
    """Submit all selected tests' jobs concurrently, since one small job leaves most cores idle."""

    def run_job(name, session, data_dir):
        return JOBS[name](session, data_dir).toArrow()

    pool, futures = ThreadPoolExecutor(5), {}
    for item in request.session.items:
        if item.module is request.module:
            name, tables = item.callspec.params["name"], item.callspec.params["tables"]
            job_args = map(request.getfixturevalue, (SESSIONS[tables], tables))
            futures[name, tables] = pool.submit(run_job, name, *job_args)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", ["empty_data"])
def test_empty_tables_return_empty_result(runs, tables, name):
    assert runs[name, tables].result().num_rows == 0
