"""Test that models beat their baselines on holdout games, avoid data leakage and always return valid predictions."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from courtflow.functions.text import OUTCOMES, SHOTS
from courtflow.models.styles import SHARE_FEATURES, cluster_styles
from courtflow.operators.outcomes import label_events
from courtflow.plans.catalog import QUERIES
from courtflow.season import HOLDOUT_START
from tests.support.compare import (
    assert_same_rows,
    run_sql_definition,
    run_in_parallel,
    to_rows,
    run_queries,
)
from tests.support.tables import (
    make_finished_game,
    make_df,
    make_play,
    read_rows,
    write_tables,
)

PROBABILITY_COLUMNS = [f"p_{name}" for name in OUTCOMES]
PREDICTION_COLUMNS = {
    "game_margin_forecast": ["predicted_margin"],
    "win_probability_model": ["home_win_probability"],
    "outcome_model": PROBABILITY_COLUMNS,
    "elapsed_time_model": ["predicted_seconds", "low_seconds", "high_seconds"],
}


@pytest.fixture(scope="module")
def predicted(spark, large_season_dir):
    get_result = run_queries(
        spark, [*PREDICTION_COLUMNS, "team_style_clusters"], large_season_dir
    )
    return lambda name: pd.DataFrame(get_result(name))


@pytest.fixture(scope="module")
def events(large_season_dir):
    return pd.DataFrame(run_sql_definition(large_season_dir, "outcome_events"))


@pytest.fixture(scope="module")
def games(large_season_dir):
    return pd.DataFrame(run_sql_definition(large_season_dir, "final_scores"))


def split(df):
    return df[df.date < HOLDOUT_START], df[df.date >= HOLDOUT_START]


def has_same_keys(actual, expected, *columns):
    return sorted(zip(*(actual[name] for name in columns))) == sorted(
        zip(*(expected[name] for name in columns))
    )


def mean_squared_error(errors):
    return float((errors**2).mean())


def test_outcome_model_beats_class_frequency_baseline(predicted, events):
    predictions, (training, holdout) = predicted("outcome_model"), split(events)
    assert has_same_keys(predictions, holdout, "game_id", "play_id", "outcome")
    class_priors = (training.outcome.value_counts() + 1) / (
        len(training) + len(OUTCOMES)
    )
    true_class_probs = predictions[PROBABILITY_COLUMNS].to_numpy()[
        np.arange(len(predictions)), predictions.outcome.map(OUTCOMES.index)
    ]
    assert (
        -np.log(true_class_probs).mean()
        <= 0.97 * -np.log(predictions.outcome.map(class_priors)).mean()
    )


def test_elapsed_model_beats_outcome_mean_baseline_with_calibrated_intervals(
    predicted, events
):
    predictions, (training, holdout) = predicted("elapsed_time_model"), split(
        events.dropna(subset="elapsed")
    )
    assert has_same_keys(
        predictions, holdout, "game_id", "play_id", "outcome", "elapsed"
    )
    baseline = predictions.outcome.map(training.groupby("outcome").elapsed.mean())
    assert mean_squared_error(
        predictions.elapsed - predictions.predicted_seconds
    ) <= 0.9**2 * mean_squared_error(predictions.elapsed - baseline)
    assert (
        0.75
        <= predictions.elapsed.between(
            predictions.low_seconds, predictions.high_seconds
        ).mean()
        <= 0.92
    )


def test_win_probability_beats_home_win_rate_baseline(
    predicted, games, large_season_dir
):
    predictions, (training, holdout) = predicted("win_probability_model"), split(
        games[games.home_margin != 0]
    )
    plays = pd.read_parquet(f"{large_season_dir}/plays.parquet")
    current_plays = plays[
        plays.pulled_at == plays.groupby("game_id").pulled_at.transform("max")
    ]
    play_keys = current_plays.dropna(subset=["home_score", "away_score"])[
        ["game_id", "play_id"]
    ].drop_duplicates()
    expected = play_keys.merge(
        holdout.assign(home_won=holdout.home_margin > 0), on="game_id"
    )
    assert has_same_keys(predictions, expected, "game_id", "play_id", "home_won")
    baseline = (training.home_margin > 0).mean()
    assert mean_squared_error(
        predictions.home_won - predictions.home_win_probability
    ) <= 0.8 * mean_squared_error(predictions.home_won - baseline)


def test_margin_forecast_beats_mean_margin_baseline(predicted, games):
    predictions, (training, holdout) = predicted("game_margin_forecast"), split(games)
    assert has_same_keys(predictions, holdout, "game_id", "home_margin")
    baseline_mse = mean_squared_error(
        predictions.home_margin - training.home_margin.mean()
    )
    assert (
        mean_squared_error(predictions.home_margin - predictions.predicted_margin)
        <= 0.95**2 * baseline_mse
    )


def test_style_clusters_use_observed_shares_and_have_low_inertia(predicted, events):
    teams = predicted("team_style_clusters").set_index("team").sort_index()
    style_events = events[events.outcome.isin([*SHOTS, "turnover"])]
    shares = pd.crosstab(
        style_events.team,
        style_events.outcome.str.split("_").str[0] + "_share",
        normalize="index",
    )
    vectors = teams[list(SHARE_FEATURES)].to_numpy()
    assert vectors == pytest.approx(shares[list(SHARE_FEATURES)].to_numpy())
    assert set(teams.cluster) == {0, 1, 2, 3}
    centroids = teams.groupby("cluster")[list(SHARE_FEATURES)].mean().to_numpy()
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert teams.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(teams)), teams.cluster]
    )
    assert (distances.argmin(axis=1) == teams.cluster).mean() >= 0.95
    assert (teams.distance**2).sum() <= 0.5 * (
        (vectors - vectors.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize(
    ("away_shot", "clusters"), [("Bo made Dunk.", {0}), ("Bo made Jumper.", {0, 1})]
)
def test_one_cluster_per_distinct_profile_when_fewer_than_k(spark, away_shot, clusters):
    plays_df = make_df(
        spark, [make_play(1, "Ann made Layup."), make_play(2, away_shot, "away")]
    )
    teams = to_rows(cluster_styles(label_events(plays_df)))
    assert {team["cluster"] for team in teams} == clusters
    assert [team["distance"] for team in teams] == [0, 0]


@pytest.fixture(scope="module")
def newcomers(spark, odd_dir, tmp_path_factory):
    """Return a prediction lookup for the edge-case season plus holdout game 999 between two unseen teams.

    The "won" and "lost" scenarios diverge at the game's third play. The "untrained" scenario has no training data.
    """
    game_fields = {
        "game_id": 999,
        "date": date(2024, 2, 20),
        "home": "New",
        "away": "Newer",
    }
    opening_plays = make_finished_game(**game_fields)[:2]
    final_play_fields = {"secs_remaining": 0, **game_fields}
    win_plays = [
        make_play(3, "Bo missed Jumper.", "away", home_score=2, **game_fields),
        make_play(4, "Ann made Layup.", home_score=40, **final_play_fields),
    ]
    loss_plays = [
        make_play(
            3,
            "Bo missed Jumper.",
            "away",
            home_score=2,
            secs_remaining=900,
            play_length=1480,
            **game_fields,
        ),
        make_play(
            4,
            "Bo Turnover.",
            "away",
            home_score=2,
            away_score=40,
            half=3,
            **final_play_fields,
        ),
    ]
    base_plays = read_rows(odd_dir, "plays") + opening_plays
    won_dir, lost_dir = (
        write_tables(tmp_path_factory.mktemp("new"), plays=base_plays + ending)
        for ending in (win_plays, loss_plays)
    )
    scenarios = {
        "won": (won_dir, HOLDOUT_START),
        "lost": (lost_dir, HOLDOUT_START),
        "untrained": (won_dir, date(2000, 1, 1)),
    }
    futures = run_in_parallel(
        lambda name, scenario: to_rows(QUERIES[name](spark, *scenarios[scenario])),
        [(name, scenario) for name in PREDICTION_COLUMNS for scenario in scenarios],
    )
    return lambda name, scenario: futures[name, scenario].result()


@pytest.mark.parametrize(
    ("name", "last_unaffected_play"),
    [
        ("outcome_model", 4),
        ("elapsed_time_model", 3),
        ("win_probability_model", 2),
        ("game_margin_forecast", 0),
    ],
)
def test_predictions_have_no_target_leakage(newcomers, name, last_unaffected_play):
    def get_early_predictions(scenario):
        return [
            {
                column: row.get(column)
                for column in ("play_id", *PREDICTION_COLUMNS[name])
            }
            for row in newcomers(name, scenario)
            if row["game_id"] == 999 and row.get("play_id", 0) <= last_unaffected_play
        ]

    assert get_early_predictions("won")
    assert_same_rows(
        get_early_predictions("won"), get_early_predictions("lost"), tolerance=1e-6
    )


@pytest.mark.parametrize("story", ["won", "untrained"])
def test_predictions_are_valid_for_edge_cases_unseen_teams_and_empty_training_set(
    newcomers, story
):
    margins, wins, outcomes, times = (
        pd.DataFrame(newcomers(name, story)) for name in PREDICTION_COLUMNS
    )
    assert np.isfinite(margins.predicted_margin).all()
    assert wins.home_win_probability.between(0, 1).all()
    assert (outcomes[PROBABILITY_COLUMNS] > 0).all(axis=None)
    assert outcomes[PROBABILITY_COLUMNS].sum(axis=1).to_numpy() == pytest.approx(
        1, abs=1e-9
    )
    assert (times[PREDICTION_COLUMNS["elapsed_time_model"]] >= 0).all(axis=None)
    assert (times.low_seconds <= times.high_seconds).all()
