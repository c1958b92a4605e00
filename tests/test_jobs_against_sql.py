"""Verify that each job with a reference SQL statement returns exactly the same rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from supplyloom import statements
from supplyloom.cli import discover_jobs
from tests.comparing import assert_matches_sql, documented_columns
from tests.executed_plans import recorded_plans

JOBS = {
    name: job for name, job in discover_jobs().items() if name in statements.names()
}
# Other tests validate these jobs against brute-force results and on unseen data.
JOBS_WITHOUT_SQL = [
    "approx_delivery_lead_times",
    "approx_purchase_distincts",
    "approx_purchase_quartiles",
    "approx_supply_relation_changes",
    "learn_demand_quantiles",
    "learn_late_receipts",
    "score_open_purchases",
    "stock_policy_by_terms",
    "stock_policy_grid",
    "stock_policy_under_capacity",
]
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def compare(spark, name, folder):
    with recorded_plans(spark) as plans:
        result = JOBS[name](spark, folder)
        assert result.dtypes == documented_columns(name)
        assert_matches_sql(result, statements.load_statement(name), folder)
    assert plans and not [
        op for op in UNSCALABLE_OPERATORS for plan in plans if op in plan
    ]
    if hasattr(JOBS[name], "fails_where"):
        assert result.selectExpr(JOBS[name].fails_where).dtypes[0][1] == "boolean"


@pytest.fixture(scope="module")
def comparisons(spark, request):
    """Yield futures for the selected comparisons, run concurrently as each uses few cores."""
    tests = request.session.items
    selected = [
        test.callspec.params for test in tests if "comparisons" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            compare, spark, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITHOUT_SQL)
def test_jobs_without_sql_match_documented_schema(spark, empty_dir, name):
    result = discover_jobs()[name](spark, empty_dir)
    assert result.dtypes == documented_columns(name)
    assert result.collect() == (
        [("all", 0, 0, 0, 0)] if name == "approx_purchase_distincts" else []
    )
