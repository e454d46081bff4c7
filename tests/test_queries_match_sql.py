"""Check that each built-in query with reference SQL returns exactly the same rows as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerloom.cli import discover_queries
from ledgerloom.plain_sql import has_plain_sql
from tests.support import assert_rows_equal, rows, run_reference_sql

QUERIES = {
    name: query for name, query in discover_queries().items() if has_plain_sql(query)
}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir"])
def results(request, spark):
    """Run the selected queries concurrently, since a single query leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    selected_names = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    )

    def run_query_and_reference(name):
        return rows(QUERIES[name](spark, data_dir)), run_reference_sql(
            data_dir, QUERIES[name]
        )

    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_query_and_reference, name) for name in selected_names
        }


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(results, name):
    assert_rows_equal(*results[name].result())
