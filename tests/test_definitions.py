"""Tests that every job with a SQL definition returns the same result as that definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from evenhand.plans import catalog
from tests.compare import assert_matches_definition

DATA_SETS = ["medium", "awkward", "one_sided", "empty"]


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected comparisons concurrently, since planning a small query uses one core."""

    def check_job(job, data_dir):
        assert_matches_definition(
            catalog.discover_jobs()[job](spark, data_dir), job, data_dir
        )

    selected = (item for item in request.session.items if item.module is request.module)
    cases = (
        (item.callspec.params["job"], item.callspec.params["data_set"])
        for item in selected
    )
    with ThreadPoolExecutor(6) as pool:
        yield {
            (job, data_set): pool.submit(
                check_job, job, request.getfixturevalue(data_set)
            )
            for job, data_set in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data_set", DATA_SETS)
@pytest.mark.parametrize("job", catalog.definitions())
def test_job_matches_sql_definition(checks, job, data_set):
    checks[job, data_set].result()
