"""Compare every query that has an exact result with its reference SQL."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from tests.support import assert_tables_equal, run_sql

DATASETS = ("sample_data", "awkward_data", "empty_data")


def discover_queries_with_sql():
    for module_name in (
        "monitoring",
        "inputs",
        "loading",
        "network",
        "readings",
        "weather",
        "streams",
    ):
        query_module = import_module(f"ascentry.queries.{module_name}")
        sql_module = import_module(f"ascentry.queries.{module_name}_sql")
        for name, query in inspect.getmembers(query_module, inspect.isfunction):
            if query.__module__ == query_module.__name__ and hasattr(
                sql_module, name.upper()
            ):
                yield pytest.param(query, getattr(sql_module, name.upper()), id=name)


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected queries in a thread pool, since small queries leave most cores idle."""
    selected_items = [
        item for item in request.session.items if item.module is request.module
    ]
    cases = [item.callspec.params for item in selected_items]
    data_dirs = {case["data"]: request.getfixturevalue(case["data"]) for case in cases}

    def run_query(query, dataset):
        return query(spark, data_dirs[dataset]).toArrow()

    pool = ThreadPoolExecutor(5)
    yield {
        (c["query"], c["data"]): pool.submit(run_query, c["query"], c["data"])
        for c in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", DATASETS)
@pytest.mark.parametrize("query, statement", list(discover_queries_with_sql()))
def test_query_matches_reference_sql(request, results, query, statement, data):
    expected = run_sql(statement, request.getfixturevalue(data))
    assert expected.num_rows or data == "empty_data"
    assert_tables_equal(results[query, data].result(), expected)
