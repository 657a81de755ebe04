"""Compare ratings with reference implementations that use dense linear algebra and day-by-day loops."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import pairwise
from random import Random
from statistics import mean

import pytest

from courtflow.functions.text import OUTCOME_POINTS
from courtflow.models.elo import compute_elo_history
from courtflow.operators.games import get_finished_games
from tests.support import brute_force
from tests.support.compare import (
    assert_same_rows,
    run_sql_definition,
    to_rows,
    run_queries,
)
from tests.support.tables import GAME_DAY, make_finished_game, make_df

TOLERANCE = 1e-8


@pytest.fixture(scope="module")
def result(spark, data_dir):
    names = (
        "adjusted_efficiency",
        "adjusted_tempo",
        "margin_ratings",
        "elo_ratings",
        "outcome_chain_values",
    )
    return run_queries(spark, names, data_dir)


@pytest.fixture(scope="module")
def games(data_dir):
    return run_sql_definition(data_dir, "final_scores")


def group_games_by_team(games):
    return brute_force.group_rows(
        (game | {"team": game[side]} for game in games for side in ("home", "away")),
        "team",
    )


def test_adjusted_efficiency(result, data_dir):
    team_stats = run_sql_definition(data_dir, "team_game_stats")
    efficiencies = [100 * row["points"] / row["possessions"] for row in team_stats]
    league_mean = mean(efficiencies)
    terms = [
        [(("o", row["team"]), 1), (("d", row["opponent"]), 1)] for row in team_stats
    ]
    effects = brute_force.ridge(
        [(value - league_mean, pair) for value, pair in zip(efficiencies, terms)]
    )
    game_counts = Counter(row["team"] for row in team_stats)
    expected = [
        {
            "team": team,
            "games": game_counts[team],
            "adj_offence": league_mean + effects["o", team],
            "adj_defence": league_mean + effects["d", team],
        }
        for team in {team for _, team in effects}
    ]
    assert_same_rows(result("adjusted_efficiency"), expected, TOLERANCE)


def test_adjusted_tempo(result, data_dir, games):
    possession_counts = Counter(
        row["game_id"]
        for row in run_sql_definition(data_dir, "possessions")
        if row["poss_team"] is not None
    )
    games_with_pace = [
        game
        | {
            "pace": possession_counts[game["game_id"]]
            / 2
            * 40
            / (40 + 5 * game["overtimes"])
        }
        for game in games
        if game["game_id"] in possession_counts
    ]
    league_mean = mean(game["pace"] for game in games_with_pace)
    effects = brute_force.ridge(
        [
            (game["pace"] - league_mean, [(game["home"], 1), (game["away"], 1)])
            for game in games_with_pace
        ]
    )
    expected = [
        {
            "team": team,
            "games": len(team_games),
            "raw_tempo": mean(game["pace"] for game in team_games),
            "adj_tempo": league_mean + effects[team],
        }
        for team, team_games in group_games_by_team(games_with_pace).items()
    ]
    assert_same_rows(result("adjusted_tempo"), expected, TOLERANCE)


def test_margin_ratings(result, games):
    observations = [
        (game["home_margin"], [(None, 1), (game["home"], 1), (game["away"], -1)])
        for game in games
    ]
    effects = brute_force.ridge(observations, free=(None,))
    expected = [
        {
            "team": team,
            "games": len(team_games),
            "rating": 100 + effects[team],
            "home_rating": 100 + effects[team] + effects[None],
        }
        for team, team_games in group_games_by_team(games).items()
    ]
    assert_same_rows(result("margin_ratings"), expected, TOLERANCE)


def test_elo_ratings(result, games):
    assert_same_rows(result("elo_ratings"), brute_force.compute_elo(games))


@pytest.mark.usefixtures("side_by_side")
def test_elo_handles_catch_all_team_whose_rating_overshoots_daily(spark):
    rng = Random(7)
    plays = [
        row
        for game_id in range(600)
        for row in make_finished_game(
            game_id,
            rng.randint(1, 6),
            date=GAME_DAY + timedelta(days=game_id % 5),
            home=f"Team {rng.randrange(40)}",
            away="Catch-all",
        )
    ]
    finished_df = get_finished_games(make_df(spark, plays))
    assert_same_rows(
        compute_elo_history(finished_df), brute_force.compute_elo(to_rows(finished_df))
    )


def test_outcome_chain_values(result, data_dir):
    events = [
        event
        for event in run_sql_definition(data_dir, "outcome_events")
        if event["team"] is not None and event["outcome"] != "timeout"
    ]
    events.sort(key=lambda event: (event["game_id"], event["event_no"]))
    event_counts = Counter((event["team"], event["outcome"]) for event in events)
    transitions = defaultdict(Counter)
    for event, next_event in pairwise(events):
        if all(event[name] == next_event[name] for name in ("game_id", "half", "team")):
            transitions[event["team"], event["outcome"]][next_event["outcome"]] += 1
    values = dict.fromkeys(event_counts, 0.0)
    for _ in range(500):
        for team, outcome in event_counts:
            weighted_points = (
                n * (OUTCOME_POINTS[next_outcome] + values[team, next_outcome])
                for next_outcome, n in transitions[team, outcome].items()
            )
            values[team, outcome] = sum(weighted_points) / event_counts[team, outcome]
    expected = [
        {
            "team": team,
            "outcome": outcome,
            "events": count,
            "expected_points": values[team, outcome],
        }
        for (team, outcome), count in event_counts.items()
    ]
    actual = result("outcome_chain_values")
    assert_same_rows(actual, expected)
    assert all(
        (row["expected_points"] == 0) == (values[row["team"], row["outcome"]] == 0)
        for row in actual
    )
