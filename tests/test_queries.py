"""Check that each built-in query with a DuckDB reference statement returns exactly the same result."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest
from pyspark.sql import DataFrameWriter

from orderloom.queries.catalogue import all_queries
from tests.comparison import assert_matches_sql

FORBIDDEN_PLAN_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")

QUERIES = all_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


def assert_no_forbidden_plan_nodes(df):
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert not [node for node in FORBIDDEN_PLAN_NODES if node in plan]


@pytest.fixture(scope="module")
def checked_writes():
    """Check the physical plan of every Parquet write a query makes, including intermediate tables."""
    original_parquet = DataFrameWriter.parquet

    def check_and_write(writer, *args, **kwargs):
        assert_no_forbidden_plan_nodes(writer._df)
        original_parquet(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


@pytest.fixture(scope="module")
def running(request, spark, data_dir, checked_writes):
    """Yield futures for the selected queries, run concurrently because one query leaves most cores idle."""
    selected_names = [
        item.callspec.id
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(3)
    yield {name: pool.submit(QUERIES[name], spark, data_dir) for name in selected_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(name, running, data_dir):
    result_df = running[name].result()
    assert_matches_sql(result_df, SQL_STATEMENTS[name], data_dir)
    assert_no_forbidden_plan_nodes(result_df)
