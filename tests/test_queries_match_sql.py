"""Check that every query with a reference SQL implementation returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from cartonledger.plans.catalog import get_all_queries, sql_files
from tests.support.duck import diff_against_sql, run_sql

QUERIES = {
    name: query for name, query in get_all_queries().items() if name in sql_files()
}


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Yield a future per selected comparison. They run concurrently because a small query leaves most cores idle."""

    def compare(name, data_dir):
        return diff_against_sql(QUERIES[name](spark, data_dir), data_dir, name)

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(5)
    yield {
        (case["name"], case["tables"]): pool.submit(
            compare, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["awkward_dir", "sample_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(comparisons, name, tables):
    assert comparisons[name, tables].result() == []


def test_every_reference_sql_returns_rows_for_edge_case_tables(awkward_dir):
    assert [name for name in QUERIES if not len(run_sql(name, awkward_dir))] == []
