"""Check each plan with exact results against its SQL on realistic, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from muster.plans.registry import PLANS
from tests.support.results import SQL_STATEMENTS, assert_matches_sql


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run selected comparisons concurrently; serial runs on small tables leave most cores idle."""

    def compare_plan_to_sql(name, source):
        return assert_matches_sql(
            PLANS[name](spark, source), source, SQL_STATEMENTS[name]
        )

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["export"])
        for item in request.session.items
        if item.function is test_plan_matches_its_sql
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (name, export): pool.submit(
            compare_plan_to_sql, name, request.getfixturevalue(export)
        )
        for name, export in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
@pytest.mark.parametrize("export", ["sample", "messy", "empty"])
def test_plan_matches_its_sql(comparisons, name, export):
    row_count = comparisons[name, export].result()
    assert row_count > 0 or export == "empty"
