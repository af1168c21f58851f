"""Verify that each query with a reference SQL statement returns the same result as that statement."""

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from sirena.queries import available_queries
from tests.support import assert_matches_sql, get_data_dir

QUERIES = available_queries()
SQL_STATEMENTS = {
    name: getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}
WITHOUT_SQL = [name for name, statement in SQL_STATEMENTS.items() if statement is None]


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_dir, empty_dir):
    """Submit the selected comparisons to a thread pool and yield their futures, keyed by (query name, dataset).

    Comparisons run concurrently because a single query on small tables leaves most cores idle.
    """
    data_dirs = {
        "sample": get_data_dir("sf0.01"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }

    def run_comparison(name, tables):
        assert_matches_sql(
            QUERIES[name](spark, data_dirs[tables]),
            SQL_STATEMENTS[name],
            data_dirs[tables],
        )

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.function is test_query_matches_its_sql
    ]
    pool = ThreadPoolExecutor(8)
    yield {
        (case["name"], case["tables"]): pool.submit(run_comparison, **case)
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("name", [name for name in QUERIES if name not in WITHOUT_SQL])
def test_query_matches_its_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_query_without_sql_handles_empty_tables(spark, empty_dir, name):
    expected = [("total", 0, 0, 0, 0)] if name == "approx_distinct_profile" else []
    assert QUERIES[name](spark, empty_dir).collect() == expected
