"""Check that every job with a reference SQL statement returns the same result as that statement."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from faremart.jobs import discover_jobs
from tests.comparing import assert_matches_sql

# Spark planning and scheduling dominate the runtime on data this small, so run jobs concurrently.
MAX_CONCURRENT_JOBS = 5


def _find_jobs_with_sql():
    for name, job in discover_jobs().items():
        sql_module_name = f"{job.__module__}_sql"
        if find_spec(sql_module_name) and (
            statement := getattr(import_module(sql_module_name), name.upper(), None)
        ):
            yield pytest.param(job, statement, id=name)


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir):
    """Submit a comparison for each selected test in this module and yield the futures, keyed by test name."""
    data_dirs = {"sample": sample_dir, "awkward": awkward_dir}

    def compare(folder, job, statement):
        assert_matches_sql(
            job(spark.newSession(), data_dirs[folder]), data_dirs[folder], statement
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(MAX_CONCURRENT_JOBS)
    yield {
        item.name: pool.submit(compare, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", ["sample", "awkward"])
@pytest.mark.parametrize(("job", "statement"), list(_find_jobs_with_sql()))
def test_job_matches_reference_sql(request, comparisons, folder, job, statement):
    comparisons[request.node.name].result()
