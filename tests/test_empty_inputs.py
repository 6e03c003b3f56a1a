"""Test that every query handles empty input tables, which is how a new distributor starts."""

from concurrent.futures import ThreadPoolExecutor

from cartonledger.plans.catalog import get_all_queries


def test_all_queries_return_no_rows_on_empty_input(spark, empty_dir):
    def collect_rows(query):
        return query(spark, empty_dir).collect()

    with ThreadPoolExecutor(5) as pool:
        futures = {
            name: pool.submit(collect_rows, query)
            for name, query in get_all_queries().items()
        }
    assert {
        name: outcome
        for name, future in futures.items()
        if (outcome := future.exception() or future.result())
    } == {}
