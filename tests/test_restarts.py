"""Test that interrupted or rerun batch jobs produce the same tables as a single successful run."""

from datetime import date

import pytest

from courtflow.jobs.daily import run_daily_pipeline
from courtflow.jobs.load import merge_and_refresh, merge_files
from courtflow.jobs.warehouse import Warehouse
from courtflow.season import SEASON_SCAN, SEASON_START, ScanRange
from tests.support.compare import to_sorted_tuples
from tests.support.stops import stopped_while_writing
from tests.support.tables import (
    make_finished_game,
    make_df,
    make_invalid_game,
    make_landed_file,
    after_first_pull,
    make_scoreboard_page,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


def read_game_ids(table):
    return sorted({game_id for (game_id,) in to_sorted_tuples(table.read(), "game_id")})


def test_rebuild_overwrites_plays(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.rebuild_from(
        make_df(spark, make_finished_game(1) + make_finished_game(2))
    )
    warehouse.rebuild_from(make_df(spark, make_finished_game(2) * 2))
    assert to_sorted_tuples(warehouse.plays.read(), "game_id", "play_id") == [
        (2, 1),
        (2, 2),
        (2, 3),
    ]


def test_merge_and_refresh_recovers_from_failure_in_either_write(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path).import_plays(
        make_df(spark, make_finished_game(1) + make_finished_game(2))
    )
    landed_files = [
        make_landed_file("a", make_invalid_game(1), after_first_pull(hours=1)),
        make_landed_file("b", make_finished_game(3)),
    ]
    files_df = make_df(spark, landed_files, "landing_files")

    with stopped_while_writing(warehouse.plays, version=2):
        merge_and_refresh(files_df, warehouse)
    assert (
        read_game_ids(warehouse.plays) == read_game_ids(warehouse.possessions) == [1, 2]
    )
    with stopped_while_writing(warehouse.possessions, version=2):
        merge_and_refresh(files_df, warehouse)

    assert to_sorted_tuples(merge_files(files_df, warehouse), "action") == [
        ("skipped",),
        ("skipped",),
    ]
    warehouse.refresh_possessions()
    assert warehouse.plays.version == 2
    assert read_game_ids(warehouse.plays) == [1, 2, 3]
    assert read_game_ids(warehouse.possessions) == [2, 3]


def test_derived_tables_catch_up_with_new_plays_after_partial_refresh(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path).import_plays(
        make_df(spark, make_finished_game(1))
    )
    warehouse.refresh()
    warehouse.import_plays(make_df(spark, make_finished_game(2)))
    with stopped_while_writing(warehouse.copies, warehouse.possessions, version=2):
        warehouse.refresh()
    derived_tables = warehouse.copies, warehouse.possessions, warehouse.states
    assert [table.version for table in derived_tables] == [1, 1, 2]
    warehouse.import_plays(make_df(spark, make_finished_game(3))).refresh()
    assert [read_game_ids(table) for table in derived_tables] == [[1, 2, 3]] * 3


def test_daily_run_resumes_after_failures_and_retries_backlog_next_day(spark, tmp_path):
    # Game 2 is truncated, and its pull timestamp is later than the run date.
    play_log = (
        make_finished_game(1)
        + make_finished_game(2, pulled_at=after_first_pull(days=400))[:2]
    )
    warehouse = Warehouse(spark, tmp_path).import_plays(make_df(spark, play_log))
    scoreboards_df = make_df(
        spark, [make_scoreboard_page(1, 2, 3, 4, 5)], "scoreboards"
    )
    feed_plays = (
        make_invalid_game(1)
        + make_finished_game(2)
        + make_invalid_game(3)
        + make_finished_game(4)[:1]
    )
    feed_df = make_df(spark, feed_plays, "feed_plays")

    # Each retry commits one more table before failing.
    tables = warehouse.plays, warehouse.copies, warehouse.possessions, warehouse.states
    for num_committed in range(len(tables)):
        with stopped_while_writing(*tables[num_committed:], version=2):
            run_daily_pipeline(scoreboards_df, feed_df, warehouse, SEASON_SCAN)
    assert to_sorted_tuples(
        run_daily_pipeline(scoreboards_df, feed_df, warehouse, SEASON_SCAN).drop(
            "error"
        )
    ) == [
        (2, "completed", 2, 3, 2),
        (3, "invalid", 0, 3, 0),
        (4, "unfinished", 0, 1, 0),
        (5, "no_data", 0, 0, 0),
    ]
    assert warehouse.plays.version == 2
    assert read_game_ids(warehouse.possessions) == [1, 2]

    corrected_feed_df = make_df(spark, make_finished_game(3), "feed_plays")
    next_day_df = run_daily_pipeline(
        scoreboards_df,
        corrected_feed_df,
        warehouse,
        ScanRange(SEASON_START, date(2024, 3, 8)),
    )
    assert to_sorted_tuples(next_day_df, "game_id", "outcome") == [
        (3, "completed"),
        (4, "no_data"),
        (5, "no_data"),
    ]
    assert read_game_ids(warehouse.possessions) == [1, 2, 3]
