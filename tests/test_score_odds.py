"""Compare game odds with exhaustive enumeration of a short game and with hand-computed values."""

from collections import Counter
from datetime import date

import numpy as np
import pytest

from courtflow.models.renewal import ModelledGame
from courtflow.models.score_odds import predict_scores
from tests.support.compare import to_sorted_tuples

HOLDOUT = date(2024, 2, 1)
EARLIER = date(2024, 1, 31)


def final_scores(histograms, seconds):
    """Return each final score's probability by expanding game states until the remaining mass is negligible."""
    active_states = Counter({(0, seconds, (0, 0)): 0.5, (1, seconds, (0, 0)): 0.5})
    final_probs = Counter()
    while active_states.total() > 1e-9:
        previous_states = active_states
        active_states = Counter()
        for (side, seconds_left, score), prob in previous_states.items():
            for (points, duration), transition_prob in np.ndenumerate(
                histograms[side] / histograms[side].sum()
            ):
                if duration > seconds_left:
                    final_probs[score] += prob * transition_prob
                elif transition_prob:
                    next_score = (
                        score[0] + points * (1 - side),
                        score[1] + points * side,
                    )
                    active_states[1 - side, seconds_left - duration, next_score] += (
                        prob * transition_prob
                    )
    return final_probs


def test_distributions_match_exhaustive_enumeration():
    histograms = np.random.default_rng(1).integers(0, 4, (2, 3, 7)).astype(float)
    model = ModelledGame(*histograms, seconds=5)
    score_probs = final_scores(histograms, 5)
    expected = [
        sum(prob * score[side] for score, prob in score_probs.items())
        for side in (0, 1)
    ]
    assert model.expected == pytest.approx(expected, abs=1e-5)
    for sign in (-1, 1):
        values, probs = model.distribution(sign)
        expected_probs = Counter()
        for (home, away), prob in score_probs.items():
            expected_probs[home + sign * away] += prob
        assert probs == pytest.approx(
            [expected_probs[value] for value in values], abs=1e-5
        )


def test_window_covers_tail_of_high_variance_distribution():
    histogram = np.zeros((3, 2402))
    histogram[2, 1], histogram[0, 2401] = 199, 1
    values, probs = ModelledGame(histogram, histogram, 2400).distribution(1)
    assert probs[values >= 400].sum() == pytest.approx(0.995**200, abs=1e-3)


@pytest.mark.usefixtures("side_by_side")
def test_predict_scores_handles_pooling_betting_lines_and_last_second_possessions(
    spark,
):
    rows = [
        (EARLIER, "home", "Owls", "Foxes", 1200, 2.0),
        (EARLIER, "home", "Owls", "Hares", 1200, 3.0),
        (EARLIER, "home", "Hares", "Foxes", 1200, 4.0),
        (EARLIER, "away", "Foxes", "Owls", 1200, 2.0),
        (EARLIER, "away", "Foxes", "Owls", 1200, 7.0),
        (EARLIER, "away", "Foxes", "Owls", None, 1.0),
        (HOLDOUT, "away", "Foxes", "Owls", 1200, 6.0),
    ]
    possessions_df = spark.createDataFrame(
        rows,
        "date date, poss_team_home_away string, poss_team string, def_team string, "
        "play_length long, possession_points double",
    )
    games_df = spark.createDataFrame(
        [
            (1, HOLDOUT, "Owls", "Foxes", 1.5, 5.0),
            (2, HOLDOUT, "Moles", "Voles", None, None),
            (3, EARLIER, "Owls", "Foxes", 0.0, 0.0),
        ],
        "game_id long, date date, home string, away string, home_favored_by double, total_line double",
    )
    known_matchup, unseen_matchup = to_sorted_tuples(
        predict_scores(games_df, possessions_df, HOLDOUT)
    )
    assert known_matchup == pytest.approx(
        (1, 1.5, 5, 3, 2, 5 / 6, 1 / 3, 0.5), abs=1e-4
    )
    assert unseen_matchup == pytest.approx(
        (2, None, None, 2.75, 2.75, 0.5, None, None), abs=1e-4
    )
    assert (
        to_sorted_tuples(
            predict_scores(games_df, possessions_df.limit(0), HOLDOUT),
            "home_points",
            "p_over",
        )
        == [(None, None)] * 2
    )
