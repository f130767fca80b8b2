"""Tests that every query with an exact result matches its equivalent DuckDB SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallybook.catalog import get_all_queries, load_equivalent_sql
from tests.comparing import assert_same_as_sql

QUERIES_WITH_SQL = {
    name: query
    for name, query in get_all_queries().items()
    if load_equivalent_sql(query)
}
QUERIES_WITHOUT_SQL = {
    name: query
    for name, query in get_all_queries().items()
    if name not in QUERIES_WITH_SQL
}
MAX_CONCURRENT_QUERIES = 5


def parametrize_queries(queries):
    return pytest.mark.parametrize("query", queries.values(), ids=list(queries))


@pytest.fixture(scope="module")
def outcomes():
    return {}


@pytest.fixture
def compare_on(spark, request, outcomes, query):
    """Compare the query with its equivalent SQL on a data directory and return the row count.

    These small jobs leave most cores idle, so the first parametrized case of a test runs all
    selected cases concurrently and caches the results.
    """

    def compare(query_fn, data_dir: str) -> int:
        return assert_same_as_sql(
            query_fn(spark, data_dir), load_equivalent_sql(query_fn), data_dir
        )

    def get_result(data_dir: str) -> int:
        if data_dir not in outcomes:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            queries = [case.callspec.params["query"] for case in cases]
            with ThreadPoolExecutor(MAX_CONCURRENT_QUERIES) as pool:
                outcomes[data_dir] = {
                    query_fn: pool.submit(compare, query_fn, data_dir)
                    for query_fn in queries
                }
        return outcomes[data_dir][query].result()

    return get_result


@parametrize_queries(QUERIES_WITH_SQL)
def test_matches_sql_on_typical_tables(compare_on, small_dir):
    compare_on(small_dir)


@parametrize_queries(QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables(compare_on, like_a_cluster, awkward_dir):
    assert compare_on(awkward_dir) > 0


@parametrize_queries(QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(compare_on, empty_dir):
    compare_on(empty_dir)


@parametrize_queries(QUERIES_WITHOUT_SQL)
def test_estimates_and_models_return_no_rows_on_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
