"""Test each possession-building rule on a minimal set of plays."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from courtflow.operators import possessions, scoring
from courtflow.operators.pulls import current_plays
from courtflow.plans import possession_view
from courtflow.schemas import POSSESSIONS_SCHEMA
from courtflow.sources.tables import read_play_log
from tests.support.brute_force import group_rows
from tests.support.compare import (
    assert_same_rows,
    run_sql_definition,
    run_in_parallel,
    to_rows,
    to_sorted_tuples,
)
from tests.support.tables import (
    make_finished_game,
    make_df,
    make_game,
    make_invalid_game,
    after_first_pull,
    make_play,
)

GAME_CASES = {
    "evidence": make_game(
        ("Ann Turnover, Bo STEAL", "away", 0, 0),
        ("Bo Steal.", "away", 0, 0),
        ("Amadeo Block.", "away", 0, 0),
        ("Ann Defensive Rebound.", None, 0, 0),
        ("Ann Defensive  Rebound.", "AWAY", 0, 0),
    ),
    "late entry": make_game(
        ("Tip", "home", 0, 0),
        ("Tip again", "home", None, 0),
        ("Bo made Layup.", "away", 2, 2),
        ("Ann made Layup.", "home", 2, 0),
    ),
    "repairs": make_game(
        ("Ann made Three Point Jumper.", "home", 0, 0),
        ("End of 1st half", None, 50, 0),
        ("End of game", None, 60, 0),
    ),
    "double score": make_game(("Bo missed Layup.", "away", 0, 0), (None, None, 2, 3)),
    "silence": make_game(
        ("Ann missed Layup.", "home", 0, 0),
        *[("Foul", "away", 0, 0)] * 4,
        ("Ann Turnover.", "home", 0, 0)
    ),
    "filter": [
        make_play(1, "Media Timeout", None),
        make_play(2, "", ""),
        make_play(3, "Deadball Team Rebound."),
        make_play(4, None),
        make_play(5, "Horn", None, secs_remaining=0),
    ],
    "free throws": make_game(
        ("Ann missed Three Point Jumper.", "home", 0, 0),
        ("Ann made Free Throw.", "home", 1, 0),
        ("Ann missed Free Throw.", "home", 1, 0),
    ),
    "lost home points": make_invalid_game(0),
    "lost away points": make_game(
        ("Tip", "home", 0, 0),
        ("Deadball", "away", 0, 1),
        ("Ann made Dunk.", "home", 2, 1),
    ),
    "no scores": make_game(
        ("Tip", None, None, None), ("Ann made Dunk.", "home", None, None)
    ),
    "two dates": make_finished_game(0)[:2]
    + make_finished_game(0, date=date(2024, 1, 11))[2:],
}

STAGES = {
    "events": scoring.flag_events,
    "scored": scoring.score_plays,
    "assigned": possessions.assign_possessions,
    "view": possessions.valid_possessions,
}


@pytest.fixture(scope="module")
def built(spark):
    """Return a function that selects columns from a stage's output for a given test case."""
    game_ids = {name: game_id for game_id, name in enumerate(GAME_CASES)}
    plays_df = make_df(
        spark,
        [
            row | {"game_id": game_ids[name]}
            for name, rows in GAME_CASES.items()
            for row in rows
        ],
    )
    futures = run_in_parallel(
        lambda stage: group_rows(to_rows(STAGES[stage](scoring.parse_log(plays_df)))),
        [(stage,) for stage in STAGES],
    )
    return lambda case, stage, *columns: to_sorted_tuples(
        futures[(stage,)].result()[game_ids[case]], *columns
    )


def test_highest_priority_substring_match_determines_possession(built):
    teams = [
        team for _, team in built("evidence", "events", "play_id", "poss_team_obvious")
    ]
    assert teams == ["Foxes", "Owls", "Foxes", "Foxes", None]


def test_orders_plays_by_total_score_with_nulls_last(built):
    assert built("late entry", "scored", "seq", "play_id") == [
        (1, 1),
        (2, 4),
        (3, 3),
        (4, 2),
    ]


def test_first_play_is_scored_from_description_and_end_rows_use_previous_raw_score(
    built,
):
    scores = built("repairs", "scored", "seq", "home_score", "home_points_play")
    assert scores == [(1, 3, 3), (2, 0, -3), (3, 50, 50)]


def test_play_where_both_teams_score_splits_into_two_rows_with_same_possession_id(
    built,
):
    rows = built("double score", "assigned", "seq", "side", "points", "possession_id")
    assert rows == [(1, "none", 0, 1), (2, "away", 3, 3), (2, "home", 2, 3)]


def test_forward_fills_possession_team_for_at_most_two_plays(built):
    rows = built("silence", "assigned", "seq", "poss_team", "def_team", "possession_id")
    assert [row[1:] for row in rows] == [
        *[("Owls", "Foxes", 1)] * 3,
        (None, "Foxes", 1),
        (None, "Foxes", 2),
        ("Owls", "Foxes", 3),
    ]


def test_excludes_neutral_plays_deadballs_and_non_scoring_null_descriptions(built):
    assert built("filter", "assigned", "play_id", "starting_secs") == [
        (2, None),
        (5, 2380),
    ]


def test_free_throws_are_not_counted_as_shots(built):
    count_columns = (
        "shot_attempt",
        "made_shot",
        "three_point_shot",
        "free_throw_attempt",
        "free_throw_made",
    )
    assert built("free throws", "view", *count_columns, "possession_points") == [
        (1, 0, 1, 2, 1, 1)
    ]


@pytest.mark.parametrize(
    ("case", "stays"),
    [
        ("lost home points", False),
        ("two dates", False),
        ("lost away points", True),
        ("no scores", True),
    ],
)
def test_drops_game_only_on_non_null_home_score_mismatch(built, case, stays):
    assert built(case, "assigned", "seq")
    assert bool(built(case, "view", "possession_id")) == stays


@pytest.mark.usefixtures("side_by_side")
def test_latest_pull_supersedes_longer_earlier_pull_even_when_filtered(spark):
    plays_df = make_df(
        spark,
        make_finished_game(1) * 3
        + [make_play(1, "Tip", pulled_at=after_first_pull(days=20))] * 2,
    )
    assert to_sorted_tuples(current_plays(plays_df), "play_id", "description") == [
        (1, "Tip")
    ]
    assert current_plays(plays_df, keep=F.col("description").contains("made")).isEmpty()


@pytest.mark.usefixtures("side_by_side")
def test_view_ignores_row_order_partitioning_duplicates_and_case(spark, odd_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "37")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    plays_df = read_play_log(session, odd_dir).withColumn(
        "description", F.upper("description")
    )
    shuffled_df = plays_df.unionByName(plays_df).repartition(5)
    assert_same_rows(
        possessions.build_possessions(shuffled_df),
        run_sql_definition(odd_dir, "possessions"),
    )


def test_view_is_materialized_and_queryable_with_sql(spark, odd_dir, tmp_path):
    view_df = possession_view.possessions(spark, odd_dir, str(tmp_path))
    assert view_df.schema == POSSESSIONS_SCHEMA
    assert all(str(tmp_path) in path for path in view_df.inputFiles())
    score_diff_sql = "SELECT sum(home_poss_score) - max(home_score) FROM possessions GROUP BY game_id, date, home, away"
    assert set(to_sorted_tuples(spark.sql(score_diff_sql))) - {(None,)} == {(0,)}
