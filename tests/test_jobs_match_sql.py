"""Test that every job with a reference SQL query returns the same result as that query."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from meterflow.plans.catalog import all_jobs
from tests.support import assert_same_rows, run_sql

STATEMENTS = {
    name: statement
    for name, job in all_jobs().items()
    if find_spec(f"{job.__module__}_sql")
    and (
        statement := getattr(import_module(f"{job.__module__}_sql"), name.upper(), None)
    )
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield futures for the selected test cases. Jobs on such small data mostly wait, so they run concurrently."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def run_job(name, data_dir):
        return all_jobs()[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        (c["name"], c["fleet"]): pool.submit(
            run_job, c["name"], request.getfixturevalue(c["fleet"])
        )
        for c in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("fleet", ["odd_fleet", "sample_fleet"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_job_matches_reference_sql(results, request, name, fleet):
    expected = run_sql(STATEMENTS[name], request.getfixturevalue(fleet))
    assert expected.num_rows > 0
    assert_same_rows(results[name, fleet].result(), expected)
