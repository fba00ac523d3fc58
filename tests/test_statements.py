"""Test that every job with an equivalent SQL statement returns the same result as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfrank.catalog import JOBS
from shelfrank.statements import has_statement
from tests.helpers import assert_matches_sql

JOBS_WITH_SQL = [name for name in JOBS if has_statement(name)]
SHOP_FIXTURES = ["sample_dir", "dirty_dir", "flat_dir", "empty_dir"]


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Run the selected comparisons in a thread pool, since one job on such small data leaves most cores idle."""

    def compare_with_sql(job_name, data_dir):
        assert_matches_sql(JOBS[job_name](spark, data_dir), job_name, data_dir)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["shop"]): pool.submit(
            compare_with_sql, case["name"], request.getfixturevalue(case["shop"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("shop", SHOP_FIXTURES)
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_sql_statement(comparisons, name, shop):
    comparisons[name, shop].result()
