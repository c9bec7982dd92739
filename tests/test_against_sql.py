"""Compare every query that has an SQL equivalent against DuckDB's result."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.comparison import assert_matches_sql
from tillbook.catalog import discover_entry_points
from tillbook.plans.dashboard.saved import west_standard_festive_sales
from tillbook.sql_text import load_query_sql

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_entry_points().items()
    if load_query_sql(query)
}
QUERIES_WITH_SQL["saved_slice"] = west_standard_festive_sales


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def comparisons(spark, request) -> Iterator[dict[str, Future]]:
    """Yield futures for the selected comparisons on one dataset. They run concurrently, as each uses only one core."""
    source = request.getfixturevalue(request.param)
    selected_names = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def compare_with_sql(query) -> None:
        assert_matches_sql(query(spark, source), load_query_sql(query), source)

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(compare_with_sql, query)
            for name, query in QUERIES_WITH_SQL.items()
            if name in selected_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
