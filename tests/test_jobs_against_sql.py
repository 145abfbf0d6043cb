"""Check that each job with a reference SQL query matches that query's result in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, run_sql
from tillworks.plans import sql
from tillworks.plans.catalog import JOBS

SHOP_FIXTURES = ("small_shop", "odd_shop", "empty_shop")


@pytest.fixture(scope="module")
def results(spark, request):
    """Run selected cases four at a time, since one job on tiny tables leaves most cores idle."""
    selected = (item for item in request.session.items if item.module is request.module)
    cases = [
        (item.callspec.params["shop"], item.callspec.params["name"])
        for item in selected
    ]
    data_dirs = {shop: request.getfixturevalue(shop) for shop, _ in cases}

    def run_job(shop: str, name: str):
        return JOBS[name](spark, data_dirs[shop]).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {case: pool.submit(run_job, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sql.names())
@pytest.mark.parametrize("shop", SHOP_FIXTURES)
def test_job_matches_reference_sql(results, request, shop, name):
    expected = run_sql(request.getfixturevalue(shop), name)
    result = results[shop, name].result()
    assert result.column_names == expected.column_names
    assert_same_rows(result, expected)
