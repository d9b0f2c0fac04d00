"""Compare each job with its reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallyhouse.catalog import get_all_jobs, load_expected_sql
from tallyhouse.session import configured
from tests.comparison import assert_same_rows, run_sql

JOBS = get_all_jobs()

# The edge-case tables have a skewed customer key, so disabling broadcast joins exercises the salted and sliced paths.
SETTINGS = {"awkward_dir": {"spark.sql.autoBroadcastJoinThreshold": "-1"}}

EXACT_JOBS = [name for name, job in JOBS.items() if load_expected_sql(job)]
APPROXIMATE_JOBS = [name for name in JOBS if name not in EXACT_JOBS]
STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield a future for each selected test's job. Jobs run concurrently because planning dominates on small tables."""
    params_by_test = {
        item.name: item.callspec.params
        for item in request.session.items
        if item.module is request.module
    }
    data_dirs = {
        params["data"]: request.getfixturevalue(params["data"])
        for params in params_by_test.values()
    }

    def run_job(name, data, **options):
        session = spark.newSession()
        with configured(session, SETTINGS.get(data, {})):
            return JOBS[name](session, data_dirs[data], **options).toArrow()

    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        test_name: pool.submit(run_job, **params)
        for test_name, params in params_by_test.items()
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture
def result(request, results):
    return results[request.node.name].result()


@pytest.fixture
def expected(request, name, data):
    return run_sql(load_expected_sql(JOBS[name]), request.getfixturevalue(data))


@pytest.mark.parametrize("name", EXACT_JOBS)
@pytest.mark.parametrize("data", ["small_dir", "awkward_dir", "empty_dir"])
def test_job_matches_reference_sql(name, data, result, expected):
    assert_same_rows(result, expected)
