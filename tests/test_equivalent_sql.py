"""Check that every job with an equivalent SQL query returns the same rows, columns and types as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ordermill.jobs import JOBS, load_equivalent_sql
from tests.support import assert_matches_sql, run_duckdb, collect_tuples

JOBS_WITH_SQL = [name for name, job in JOBS.items() if load_equivalent_sql(job)]

JOBS_WITH_SORTED_OUTPUT = [
    "accessories_scorecard",
    "approved_order_batch",
    "daily_web_order_total",
    "referral_orders",
    "sold_order_preview",
    "sold_orders_since",
    "sold_orders_with_customer",
    "style_entered_orders",
    "style_orders_combined",
    "typed_customers",
    "user_orders",
    "user_quotes",
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since a single job leaves most cores idle on tables this small."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    sources = {case["kind"]: request.getfixturevalue(case["kind"]) for case in cases}

    def run_job(name: str, kind: str):
        return JOBS[name](spark.newSession(), sources[kind]).toArrow()

    pool = ThreadPoolExecutor(6)
    yield {(case["name"], case["kind"]): pool.submit(run_job, **case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
@pytest.mark.parametrize("kind", ["typical", "awkward", "empty"])
def test_job_matches_equivalent_sql(request, results, name, kind):
    source = request.getfixturevalue(kind)
    result = results[name, kind].result()
    row_count = assert_matches_sql(result, JOBS[name], source)
    assert row_count > 0 or kind == "empty"
    if name in JOBS_WITH_SORTED_OUTPUT:
        assert collect_tuples(result) == collect_tuples(
            run_duckdb(source, load_equivalent_sql(JOBS[name]))
        )
