"""Test queries against their reference SQL, if any, on typical, edge-case, and empty tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from quoteloom.catalog import all_queries
from quoteloom.definitions import has_sql
from tests.compare import assert_same, run_reference_query

QUERIES = all_queries()

# The reference SQL for these queries omits the named column, whose value depends on JSON
# formatting or file counts.
QUERIES_WITH_PARTIAL_SQL = {
    "stocks_publish": ("published_stock_fields", "payload"),
    "crypto_publish": ("published_coin_fields", "payload"),
    "bronze_compaction": ("bronze_day_totals", "file_count"),
}
QUERIES_WITH_SQL = [name for name in QUERIES if has_sql(name)]
QUERIES_WITHOUT_SQL = [
    name
    for name in QUERIES
    if name not in QUERIES_WITH_SQL and name not in QUERIES_WITH_PARTIAL_SQL
]
DATA_DIR_FIXTURES = ["market_dir", "awkward_dir", "empty_dir"]


@pytest.fixture(scope="module")
def running(request, spark):
    """Submit this module's selected cases to a thread pool and yield futures by (name, folder)."""
    tests = [test for test in request.session.items if test.module is request.module]
    cases = [
        (test.callspec.params["name"], test.callspec.params["folder"]) for test in tests
    ]

    def run_query(name: str, data_dir: str):
        return QUERIES[name](spark, data_dir).toArrow()

    pool = ThreadPoolExecutor(4)
    yield {
        (name, folder): pool.submit(run_query, name, request.getfixturevalue(folder))
        for name, folder in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_query_matches_reference_sql(request, running, name, folder):
    result = running[name, folder].result()
    assert_same(result, run_reference_query(request.getfixturevalue(folder), name))
    assert result.num_rows or folder == "empty_dir"


@pytest.mark.parametrize("name", QUERIES_WITH_PARTIAL_SQL)
@pytest.mark.parametrize("folder", DATA_DIR_FIXTURES)
def test_query_matches_partial_reference_sql(request, running, name, folder):
    reference_name, excluded_column = QUERIES_WITH_PARTIAL_SQL[name]
    result = running[name, folder].result().drop_columns(excluded_column)
    assert_same(
        result, run_reference_query(request.getfixturevalue(folder), reference_name)
    )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
@pytest.mark.parametrize("folder", ["empty_dir"])
def test_estimates_and_models_return_no_rows_for_empty_input(running, name, folder):
    assert running[name, folder].result().num_rows == 0
