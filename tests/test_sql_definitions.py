"""Test that every query with an SQL definition returns the same schema and rows as that definition."""

import pytest

from courtflow.plans.catalog import QUERIES
from courtflow.plans.definitions import list_sql_definitions, build_sql_query
from tests.support.compare import assert_same_rows, run_in_parallel, run_sql

DEFINED_QUERIES = [name for name in QUERIES if name in list_sql_definitions()]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the Spark queries for the cases selected in this test session and return their futures."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    cases = [
        (params["name"], request.getfixturevalue(params["tables"]))
        for params in selected_params
    ]
    return run_in_parallel(
        lambda name, data_dir: QUERIES[name](spark, data_dir).toArrow(), cases
    )


@pytest.mark.parametrize("tables", ["season_dir", "odd_dir"])
@pytest.mark.parametrize("name", DEFINED_QUERIES)
def test_query_matches_sql_definition(request, results, name, tables):
    data_dir = request.getfixturevalue(tables)
    actual = results[name, data_dir].result()
    expected = run_sql(data_dir, build_sql_query(name))
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)
