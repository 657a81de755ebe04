"""Compare the load jobs with a file-by-file reference implementation on full tables."""

from datetime import UTC, datetime

import pytest

from courtflow.jobs.reports import read_report
from courtflow.jobs.warehouse import Warehouse
from courtflow.plans.catalog import QUERIES
from tests.support.brute_force import (
    flatten_plays,
    max_non_null,
    group_rows,
    judge_file,
    load_landed_games,
)
from tests.support.compare import (
    assert_same_rows,
    run_sql_definition,
    run_in_parallel,
    to_rows,
    to_sorted_tuples,
)
from tests.support.tables import read_rows, to_arrow

JOBS = (
    "shared_play_table",
    "daily_reports",
    "daily_refresh",
    "refresh_possessions",
    "merge_landed_games",
    "load_landed_files",
    "stream_landed_files",
    "check_landed_files",
)


@pytest.fixture(scope="module")
def ran(spark, data_dir, tmp_path_factory):
    """Run all jobs and return a function that looks up a job's result and warehouse by name."""
    root = tmp_path_factory.mktemp("jobs")
    futures = run_in_parallel(
        lambda name: to_rows(QUERIES[name](spark, data_dir, folder=str(root / name))),
        [(name,) for name in JOBS],
    )
    return lambda name: (futures[(name,)].result(), Warehouse(spark, root / name))


@pytest.fixture(scope="module")
def stored(data_dir):
    return dict(
        group_rows(
            row | {"file_name": None}
            for row in run_sql_definition(data_dir, "current_plays")
        )
    )


@pytest.fixture(scope="module")
def landed(data_dir):
    return load_landed_games(read_rows(data_dir, "landing_files"))


@pytest.fixture(scope="module")
def taken(stored, landed):
    """Return the landed games that a merge should upsert."""
    return {
        game_id: plays
        for game_id, plays in landed.items()
        if game_id not in stored
        or plays[0]["pulled_at"] > stored[game_id][0]["pulled_at"]
    }


def scores(plays):
    return {
        column: max_non_null(plays, column) for column in ("home_score", "away_score")
    }


def has_possession_ending_at_zero(possessions):
    return any(row["possession_end_time"] == 0 for row in possessions)


def test_validates_every_file_and_quarantines_failures(ran, data_dir):
    results, warehouse = ran("check_landed_files")
    expected = [judge_file(file)[0] for file in read_rows(data_dir, "landing_files")]
    assert to_sorted_tuples(results, *expected[0]) == to_sorted_tuples(
        expected, *expected[0]
    )
    assert all((row["error"] is None) == (row["status"] == "ok") for row in results)
    rejected = [row for row in results if row["status"] != "ok"]
    assert to_sorted_tuples(
        warehouse.quarantine.read(), "file_name", "error"
    ) == to_sorted_tuples(rejected, "file_name", "error")


def test_load_returns_latest_valid_copy_per_game(ran, landed):
    assert_same_rows(ran("load_landed_files")[0], flatten_plays(landed))


def test_streaming_load_matches_batch_load(ran, landed):
    copies, warehouse = ran("stream_landed_files")
    assert_same_rows(warehouse.plays.read().drop("source"), flatten_plays(landed))
    expected = [
        {name: plays[0][name] for name in ("game_id", "file_name", "pulled_at")}
        | {"play_count": len(plays), **scores(plays)}
        for plays in landed.values()
    ]
    assert_same_rows(copies, expected)


def test_merge_fully_replaces_only_stale_games(ran, stored, landed, taken):
    def get_expected_action(game_id):
        if game_id in taken:
            return "replaced" if game_id in stored else "inserted"
        return "skipped" if game_id in landed else "untouched"

    report, warehouse = ran("merge_landed_games")
    expected = [
        {
            "game_id": game_id,
            "action": get_expected_action(game_id),
            "plays_before": len(stored.get(game_id, [])),
            "plays_after": len(plays),
            "pulled_at": plays[0]["pulled_at"],
            **scores(plays),
        }
        for game_id, plays in (stored | taken).items()
    ]
    assert len({row["action"] for row in expected}) == 4
    assert_same_rows(report, expected)
    assert_same_rows(
        warehouse.plays.read().drop("source"), flatten_plays(stored | taken)
    )


def test_incremental_refresh_matches_full_rebuild(ran, data_dir, stored, taken):
    report, warehouse = ran("refresh_possessions")
    rebuilt = run_sql_definition(
        data_dir, "possessions", plays=to_arrow("plays", flatten_plays(stored | taken))
    )
    assert_same_rows(warehouse.possessions.read(), rebuilt)
    before = group_rows(run_sql_definition(data_dir, "possessions"))
    after = group_rows(rebuilt)
    expected = [
        {
            "game_id": game_id,
            "rows_before": len(before[game_id]),
            "rows_after": len(after[game_id]),
            "points_before": sum(row["possession_points"] for row in before[game_id]),
            "points_after": sum(row["possession_points"] for row in after[game_id]),
            "completed": has_possession_ending_at_zero(after[game_id]),
        }
        for game_id in taken
    ]
    assert_same_rows(report, expected)


def get_backlog_and_feed_copies(data_dir, current_games):
    """Return the backlog game IDs given the current games, and the feed's plays for those IDs, grouped by game."""
    plays = to_arrow("plays", flatten_plays(current_games))
    backlog = {
        row["game_id"]
        for row in run_sql_definition(data_dir, "unloaded_games", plays=plays)
    }
    feed_plays = {
        (row["game_id"], row["play_id"]): row
        for row in read_rows(data_dir, "feed_plays")
    }
    pull_metadata = {"pulled_at": datetime(2024, 3, 7, tzinfo=UTC)}
    return backlog, dict(
        group_rows(
            row | pull_metadata
            for row in feed_plays.values()
            if row["game_id"] in backlog
        )
    )


def test_daily_run_loads_backlog_and_clears_completed_games(ran, data_dir, stored):
    report, warehouse = ran("daily_refresh")
    backlog, feed_games = get_backlog_and_feed_copies(data_dir, stored)
    refreshed = to_arrow("plays", flatten_plays(stored | feed_games))
    possessions = group_rows(
        run_sql_definition(data_dir, "possessions", plays=refreshed)
    )
    invalid_ids = {
        row["game_id"]
        for row in run_sql_definition(data_dir, "invalid_games", plays=refreshed)
    }

    def get_expected_outcome(game_id):
        if game_id not in feed_games:
            return "no_data"
        if game_id in invalid_ids:
            return "invalid"
        return (
            "completed"
            if has_possession_ending_at_zero(possessions[game_id])
            else "unfinished"
        )

    expected = [
        {
            "game_id": game_id,
            "outcome": get_expected_outcome(game_id),
            "plays_before": len(stored.get(game_id, [])),
            "plays_after": len((stored | feed_games).get(game_id, [])),
            "possession_rows": len(possessions[game_id]),
        }
        for game_id in backlog
    ]
    assert_same_rows(report, expected)
    assert_same_rows(warehouse.possessions.read(), flatten_plays(possessions))
    pending = [row for row in report if row["outcome"] != "completed"]
    assert to_sorted_tuples(
        run_sql_definition(data_dir, "unloaded_games", plays=refreshed)
    ) == to_sorted_tuples(pending, "game_id")


def test_shared_table_has_latest_copy_per_game_across_sources(
    ran, data_dir, stored, taken
):
    feed_games = get_backlog_and_feed_copies(data_dir, stored | taken)[1]
    current_games = stored | taken | feed_games
    possessions = group_rows(
        run_sql_definition(
            data_dir,
            "possessions",
            plays=to_arrow("plays", flatten_plays(current_games)),
        )
    )
    expected = [
        {
            "game_id": game_id,
            "source": (
                "feed"
                if game_id in feed_games
                else "file" if game_id in taken else "log"
            ),
            "play_count": len(plays),
            **scores(plays),
            "possession_rows": len(possessions[game_id]),
            "completed": has_possession_ending_at_zero(possessions[game_id]),
        }
        for game_id, plays in current_games.items()
    ]
    assert len({row["source"] for row in expected}) == 3
    assert_same_rows(ran("shared_play_table")[0], expected)


@pytest.mark.parametrize(
    "name", ["game_results", "game_summary", "team_dim", "team_efficiency"]
)
def test_published_report_reflects_refreshed_plays(ran, data_dir, stored, name):
    refreshed = to_arrow(
        "plays",
        flatten_plays(stored | get_backlog_and_feed_copies(data_dir, stored)[1]),
    )
    published_df = read_report(ran("daily_reports")[1], name)
    assert_same_rows(published_df, run_sql_definition(data_dir, name, plays=refreshed))
