"""Check that each built-in query with a SQL equivalent matches that SQL's result in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgersync.cli import discover_queries
from ledgersync.sql import load_statement, find_sql_files
from tests.compare import assert_tables_equal, connect_duckdb, get_physical_plan

QUERIES = discover_queries()
QUERIES_WITH_SQL = sorted(QUERIES.keys() & find_sql_files().keys())
# Floating-point sums of logarithms vary in their last digits depending on row order.
TOLERANCES = {"price_elasticity": 1e-9}


def compare_with_sql(spark, name, folder):
    result = QUERIES[name](spark, folder)
    assert_tables_equal(
        result,
        connect_duckdb(folder).sql(load_statement(name)),
        TOLERANCES.get(name, 0),
    )
    return result


@pytest.fixture(scope="module", params=["odd", "sample"])
def comparisons(request, spark, odd_folder, sample_folder):
    """Return a future per selected query, run concurrently because one query leaves cores idle."""
    folder = {"odd": odd_folder, "sample": sample_folder}[request.param]
    tests = (item for item in request.session.items if item.module is request.module)
    selected_queries = sorted({test.callspec.params["name"] for test in tests})
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(compare_with_sql, spark, name, folder)
            for name in selected_queries
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    plan = get_physical_plan(comparisons[name].result())
    for slow_operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert slow_operator not in plan
