"""Compare each query with its DuckDB reference SQL and check its physical plan."""

import importlib
import re

import pytest

from sagwatch.queries.catalog import QUERIES
from sagwatch.session import session_settings
from tests.compare import assert_same_rows, get_query_plan
from tests.tables import run_duckdb_sql

SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_duckdb_on_sample_data(spark, small_dir, name):
    result_df = QUERIES[name](spark, small_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_query_plan(result_df)
    )
    assert_same_rows(
        result_df.toArrow(), run_duckdb_sql(small_dir, SQL_STATEMENTS[name])
    )


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_large_data_code_paths_match_duckdb_on_edge_cases(
    spark, awkward_dir, name, as_if_large
):
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert_same_rows(
            QUERIES[name](spark, awkward_dir).toArrow(),
            run_duckdb_sql(awkward_dir, SQL_STATEMENTS[name]),
        )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_input(spark, empty_dir, name):
    result = QUERIES[name](spark, empty_dir).toArrow()
    if name in SQL_STATEMENTS:
        assert_same_rows(result, run_duckdb_sql(empty_dir, SQL_STATEMENTS[name]))
    else:
        assert result.num_rows == 0
