"""Test shot clock reconstruction on a scripted game and against a play-by-play simulation of a season."""

import re

import pytest
from pyspark.sql import functions as F

from courtflow.operators.pulls import current_plays
from courtflow.operators.shot_clock import (
    summarize_outcomes_by_time_left,
    reconstruct_shot_clock,
)
from courtflow.plans.outcomes import shot_clock_reconstruction
from courtflow.sources.tables import read_play_log
from tests.support.brute_force import group_rows
from tests.support.compare import run_sql_definition, to_rows, to_sorted_tuples
from tests.support.tables import make_df, make_play

# Inputs (half, game clock, description, side), then expected values (shot clock, time to shoot, last reset).
SHOT_CLOCK_CASES = [
    (1, 2388, "Ann missed Jumper.", "home", 18, 18, "period_start"),
    (1, 2388, "Ann Offensive Rebound.", "home", 18, 18, "period_start"),
    (1, 2380, "Ann missed Layup.", "home", 12, 12, "offensive_rebound"),
    (1, 2380, "Bo Block.", "away", 12, 12, "offensive_rebound"),
    (1, 2380, "Ann OFFENSIVE\xa0 REBOUND.", "HOME", 12, 12, "offensive_rebound"),
    (1, 2375, "Foul on Bo.", "away", 7, 7, "offensive_rebound"),
    (1, 2372, "Blockley enters the game.", "away", 17, 17, "foul"),
    (1, 2370, "Ann made Three Point Jumper.", "home", 15, 15, "foul"),
    (1, 2366, "Foul on Ann.", "home", 26, 26, "basket"),
    (1, 2360, None, None, 20, 20, "basket"),
    (1, 2355, "Bo missed Layup.", "away", 15, 15, "basket"),
    (1, 2355, "Owls Deadball Team Rebound.", "home", 15, 15, "basket"),
    (1, 1210, "Ann Turnover.", "home", 0, 0, "defensive_rebound"),
    (1, 1204, "Bo made Dunk.", "away", 24, 4, "turnover"),
    (2, 1195, "Bo Turnover.", "away", 25, 25, "period_start"),
    (3, 291, "Amadeo Timeout", "home", 21, 21, "period_start"),
    (3, 280, None, None, 10, 10, "period_start"),
    (3, 265, "Foul on Ann.", "home", 15, 15, "change_of_possession"),
    (3, 264, "Timeout", None, 19, 19, "foul"),
]
# The play at this game clock has no description, so only the provider's columns show the possession change.
IMPLICIT_POSSESSION_CHANGES = {
    280: {"possession_before": "Owls", "possession_after": "Foxes"}
}


def build_shot_clock_game(spark):
    return make_df(
        spark,
        [
            make_play(
                play_id,
                text,
                side,
                half=half,
                secs_remaining=clock,
                **IMPLICIT_POSSESSION_CHANGES.get(clock, {})
            )
            for play_id, (half, clock, text, side, *_) in enumerate(
                SHOT_CLOCK_CASES, start=1
            )
        ],
    )


@pytest.mark.usefixtures("side_by_side")
def test_handles_all_reset_types(spark):
    rows = to_rows(reconstruct_shot_clock(build_shot_clock_game(spark)))
    actual = to_sorted_tuples(
        rows, "play_id", "shot_clock", "time_to_shoot", "last_reset"
    )
    assert [row[1:] for row in actual] == [case[4:] for case in SHOT_CLOCK_CASES]
    assert [row["play_id"] for row in rows if row["overrun"]] == [13]


@pytest.mark.usefixtures("side_by_side")
def test_outcomes_by_time_left_exclude_overruns(spark):
    assert to_sorted_tuples(
        summarize_outcomes_by_time_left(
            reconstruct_shot_clock(build_shot_clock_game(spark))
        )
    ) == [
        (4, 1, 0, 0.0, 1.0, 2.0),
        (12, 1, 0, 0.0, 0.0, 0.0),
        (15, 2, 0, 0.5, 0.5, 1.5),
        (18, 1, 0, 0.0, 0.0, 0.0),
        (25, 0, 1, None, None, None),
    ]


def is_possession_change(row):
    return len({row["possession_before"], row["possession_after"]} - {None}) == 2


def simulate_shot_clock(plays):
    """Yield (game_id, play_id, shot_clock) for each play by sequentially counting down and resetting the clock."""
    game_clock = {1: 2400, 2: 1200}.get(plays[0]["half"], 300)
    shot_clock, poss_team, blocked = 30, None, False
    for row in sorted(plays, key=lambda row: (-row["secs_remaining"], row["play_id"])):
        shot_clock = shot_clock - (game_clock - row["secs_remaining"])
        game_clock = row["secs_remaining"]
        yield row["game_id"], row["play_id"], min(max(shot_clock, 0), 30)
        text = re.sub(r"\s+", " ", (row["description"] or "").lower())
        side = (row["action_team"] or "").lower()
        team, opponent = {
            "home": (row["home"], row["away"]),
            "away": (row["away"], row["home"]),
        }.get(side, (None, None))
        has_possession = team is not None and team == poss_team
        was_blocked = blocked
        blocked = False
        next_poss_team = None
        if "offensive rebound" in text or "deadball" in text and has_possession:
            shot_clock = shot_clock if was_blocked else 20
            next_poss_team = team
        elif "defensive rebound" in text or "deadball" in text:
            shot_clock, next_poss_team = 30, team
        elif "foul on" in text:
            shot_clock = (
                max(shot_clock, 20)
                if None not in (team, poss_team) and not has_possession
                else shot_clock
            )
        elif (
            "turnover" in text
            or "turn over" in text
            or " made " in text
            and " missed " not in text
        ):
            shot_clock, next_poss_team = 30, opponent
        elif " missed " in text:
            next_poss_team = team
        elif re.search(r" steal\W*$", text):
            shot_clock, next_poss_team = 30, team
        elif re.search(r" block\W*$", text):
            blocked, next_poss_team = True, opponent
        else:
            blocked = was_blocked
        if is_possession_change(row):
            shot_clock = 30
            next_poss_team = row["possession_after"]
        poss_team = poss_team if next_poss_team is None else next_poss_team


def test_window_functions_match_sequential_simulation(spark, data_dir):
    periods = [
        period
        for game in group_rows(run_sql_definition(data_dir, "current_plays")).values()
        for period in group_rows(game, "half").values()
    ]
    expected = sorted(row for period in periods for row in simulate_shot_clock(period))
    assert (
        to_sorted_tuples(
            shot_clock_reconstruction(spark, data_dir),
            "game_id",
            "play_id",
            "shot_clock",
        )
        == expected
    )


@pytest.mark.usefixtures("side_by_side")
def test_overrun_rate_is_low_in_typical_season(spark, season_dir):
    overruns = [
        overrun
        for (overrun,) in to_sorted_tuples(
            shot_clock_reconstruction(spark, season_dir), "overrun"
        )
    ]
    assert sum(overruns) < 0.02 * len(overruns)


@pytest.mark.usefixtures("side_by_side")
def test_every_possession_change_resets_shot_clock(spark, large_season_dir):
    play_log_df = read_play_log(spark, large_season_dir)
    changes_df = current_plays(
        play_log_df, keep=F.expr("possession_before != possession_after")
    )
    shot_clock_df = shot_clock_reconstruction(spark, large_season_dir).join(
        changes_df, ["game_id", "play_id"], "left_semi"
    )
    assert to_sorted_tuples(shot_clock_df.select("resets_to").distinct()) == [(30,)]
