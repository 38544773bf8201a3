"""Test that each query with equivalent SQL returns the same rows as that SQL run in DuckDB."""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from kerbside.catalogue import discover_queries
from kerbside.equivalent_sql import build_equivalent_sql, load_statements
from tests.comparison import assert_same_rows, run_sql

STATEMENTS = load_statements()
QUERIES = {
    name: query for name, query in discover_queries().items() if name in STATEMENTS
}


@pytest.fixture(scope="module")
def results(request, spark, awkward_dir) -> Iterator[dict[str, Future]]:
    """Run the selected queries concurrently, since each leaves most cores idle on small tables."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {
            name: pool.submit(
                lambda query: query(spark, awkward_dir).toArrow(), QUERIES[name]
            )
            for name in (item.callspec.params["name"] for item in selected_tests)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_equivalent_sql(name, results, awkward_dir):
    assert_same_rows(
        results[name].result(), run_sql(build_equivalent_sql(name), awkward_dir)
    )
