"""Run every catalog query on each test dataset and compare it with its reference SQL, where available."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from deedbook import limits
from deedbook.queries.catalog import all_queries, expected_sql
from tests.awkward import write_awkward_tables, write_empty_tables
from tests.support import (
    assert_same_rows,
    create_duckdb_connection,
    get_physical_plan,
    collect_sorted_rows,
)

QUERIES = all_queries()
STATEMENTS = expected_sql()

# Limits low enough to force the large-input plans, even on the small edge-case tables.
TINY_LIMITS = {
    limits.BROADCAST_ROWS: 10,
    limits.UNBANDED_BYTES: 0,
    limits.TASK_ROWS: 90,
    limits.TILE_ROWS: 4,
}


@pytest.fixture(
    scope="module", params=["sample", "awkward", "awkward_distributed", "empty"]
)
def run(request, spark, tmp_path_factory):
    """Yield the input directory and a future per selected query. Queries mostly wait on Spark, so run them in threads."""
    writer = write_empty_tables if request.param == "empty" else write_awkward_tables
    is_sample = request.param == "sample"
    input_dir = (
        request.getfixturevalue("sample_tables")
        if is_sample
        else writer(tmp_path_factory.mktemp(request.param))
    )
    limit_overrides = TINY_LIMITS if request.param == "awkward_distributed" else {}
    for limit, value in limit_overrides.items():
        spark.conf.set(limit.setting, value)

    def execute_query(name: str) -> tuple:
        result = QUERIES[name](spark, input_dir)
        return result.columns, get_physical_plan(result), collect_sorted_rows(result)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_query"
    ]
    query_names = [case["name"] for case in cases if case["run"] == request.param]
    with ThreadPoolExecutor(5) as pool:
        yield input_dir, {
            name: pool.submit(execute_query, name) for name in query_names
        }
        pool.shutdown(cancel_futures=True)
    for limit in limit_overrides:
        spark.conf.unset(limit.setting)


@pytest.mark.parametrize("name", QUERIES)
def test_query(run, name):
    input_dir, futures = run
    columns, plan, rows = futures[name].result()
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert forbidden not in plan
    if name in STATEMENTS:
        expected = create_duckdb_connection(input_dir).sql(STATEMENTS[name])
        assert columns == list(expected.columns)
        assert_same_rows(rows, expected.fetchall())


def test_every_sql_statement_has_a_documented_query():
    assert set(STATEMENTS) <= set(QUERIES)
    assert all(query.__doc__ for query in QUERIES.values())
