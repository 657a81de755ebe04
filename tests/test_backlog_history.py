"""Test backlog history against hand-computed results and the SQL definition run on point-in-time data."""

from datetime import UTC, date, datetime, timedelta

import pytest

from courtflow.plans.backlog import backlog_history
from courtflow.season import SEASON_START, ScanRange
from courtflow.sources.id_lists import snapshot_name
from tests.support.compare import run_sql_definition, to_rows, to_sorted_tuples
from tests.support.tables import (
    make_finished_game,
    make_invalid_game,
    make_scoreboard_page,
    read_rows,
    to_arrow,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("side_by_side")


def january(day, *time):
    return datetime(2024, 1, day, *time, tzinfo=UTC) if time else date(2024, 1, day)


def read_snapshot_ids(snapshot_dir):
    return sorted(
        int(line)
        for part_file in snapshot_dir.glob("part-*")
        for line in part_file.read_text().split()
    )


def test_invalidated_game_reenters_backlog_and_rerun_overwrites_only_its_dates(
    spark, tmp_path
):
    data_dir = write_tables(
        tmp_path / "data",
        scoreboards=[
            make_scoreboard_page(1, 3, fetched_at=january(9, 8)),
            make_scoreboard_page(2, fetched_at=january(14, 23, 59)),
        ],
        plays=make_invalid_game(1, pulled_at=january(12, 1))
        + make_finished_game(1, pulled_at=january(12, 23, 59))
        + make_finished_game(1, pulled_at=january(14, 0))[:1]
        + make_finished_game(1, pulled_at=january(15, 6))
        + make_finished_game(2, pulled_at=january(17, 0))
        + make_finished_game(3, pulled_at=january(2, 0)),
    )
    lists_dir = tmp_path / "lists"
    lists_dir.mkdir()
    for day in (1, 10, 11):
        (lists_dir / snapshot_name(january(day))).write_text("99\n")
    intervals_df = backlog_history(
        spark,
        data_dir,
        ScanRange(SEASON_START, january(16)),
        january(9),
        str(lists_dir),
    )
    assert to_sorted_tuples(intervals_df) == [
        (1, january(11), january(12), 1),
        (1, january(14), january(15), 1),
        (2, january(14), None, 3),
    ]
    snapshots = {
        path.name: read_snapshot_ids(path)
        for path in lists_dir.iterdir()
        if path.is_dir()
    }
    expected = {10: [1], 11: [], 13: [1, 2], 14: [2], 15: [2]}
    assert snapshots == {
        snapshot_name(january(day)): ids for day, ids in expected.items()
    }
    assert (lists_dir / snapshot_name(january(1))).read_text() == "99\n"


def test_history_matches_point_in_time_backlog(spark, season_dir, tmp_path):
    intervals = to_rows(backlog_history(spark, season_dir, folder=str(tmp_path)))
    plays = read_rows(season_dir, "plays")
    pages = read_rows(season_dir, "scoreboards")
    for run_date in (date(2023, 12, 1), date(2024, 1, 20), date(2024, 3, 7)):
        plays_as_of = [row for row in plays if row["pulled_at"].date() <= run_date]
        pages_as_of = [
            row
            for row in pages
            if row["fetched_at"].date() <= run_date and row["game_date"] < run_date
        ]
        tables_as_of = {
            "plays": to_arrow("plays", plays_as_of),
            "scoreboards": to_arrow("scoreboards", pages_as_of),
        }
        expected_ids = sorted(
            row["game_id"]
            for row in run_sql_definition(season_dir, "unloaded_games", **tables_as_of)
        )
        actual_ids = [
            interval["game_id"]
            for interval in intervals
            if 0 <= (run_date - interval["entered_on"]).days < interval["days"]
        ]
        assert (
            sorted(actual_ids)
            == read_snapshot_ids(tmp_path / snapshot_name(run_date - timedelta(days=1)))
            == expected_ids
        )
