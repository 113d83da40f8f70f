"""Test that each query with a reference SQL statement returns the same result as that statement.

The queries for each case run a few at a time because a single query leaves most cores idle.
"""

from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack

import pytest

from starloom.catalog import all_queries
from starloom.plain_sql import load_statements
from tests.conditions import large_data_routes, session_settings

QUERIES = all_queries()
NON_DEFAULT_SESSION_CONF = {
    "spark.sql.session.timeZone": "America/Sao_Paulo",
    "spark.sql.ansi.enabled": "false",
}


@pytest.fixture(scope="class", params=["sample", "odd", "odd_as_if_large", "empty"])
def case(request, spark, data_root, odd_dir, empty_dir):
    """Yield the data directory and a future for each selected query, keyed by query name."""
    data_dir = {"sample": str(data_root / "sf0.01"), "empty": empty_dir}.get(
        request.param, odd_dir
    )
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.cls is request.cls
    ]
    query_names = [
        params["name"] for params in selected_params if params["case"] == request.param
    ]

    def run_query(name: str):
        return QUERIES[name](spark, data_dir).toArrow()

    with ExitStack() as stack:
        if request.param == "odd_as_if_large":
            stack.enter_context(large_data_routes(spark))
            stack.enter_context(session_settings(spark, NON_DEFAULT_SESSION_CONF))
        pool = ThreadPoolExecutor(4)
        stack.callback(pool.shutdown, cancel_futures=True)
        yield data_dir, {name: pool.submit(run_query, name) for name in query_names}


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - load_statements().keys()))
def test_queries_without_reference_sql_return_no_rows_for_empty_tables(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).isEmpty()
