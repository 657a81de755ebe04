"""Test that every query runs on empty source tables, as on the first day of a season."""

import pytest

from courtflow.plans.catalog import QUERIES
from courtflow.schemas import PLAYS_SCHEMA
from courtflow.season import SEASON_SCAN
from tests.support.compare import run_queries

EMPTY_INPUT_ROW_COUNTS = {
    "daily_load_coverage": SEASON_SCAN.days,
    "profile_plays": len(PLAYS_SCHEMA),
    "margin_summary": 1,
    "approx_game_counts": 1,
}


@pytest.fixture(scope="module")
def result(spark, empty_dir):
    return run_queries(spark, QUERIES, empty_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_runs_on_empty_tables(result, name):
    assert len(result(name)) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
