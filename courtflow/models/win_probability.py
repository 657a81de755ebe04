"""Home team win probability at every play.

The remainder of a game is modelled as a random walk: its drift is proportional to the time remaining, and
its standard deviation to the square root of that time (Stern, 1994). Each feature is therefore a component
of the expected final margin divided by that square root, and a logistic regression learns the weights.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtflow.functions.numeric import flag
from courtflow.operators.games import get_finished_games
from courtflow.operators.pulls import current_plays
from courtflow.season import REGULATION_SECONDS
from courtflow.sources.scratch import materialize_with_metrics

# Fallback when the training data lacks a win or a loss: a random walk with a standard deviation of about 11 points.
_PRIOR_WEIGHTS = {
    "lead": 0.15,
    "line": 0.15,
    "ball": 0.08,
    "home_court": 0.0,
    "home_court_without_line": 0.45,
}

# Added to the time remaining to keep some uncertainty at the buzzer, since the game may go to overtime.
_BUZZER_SECONDS = 10

_REGULARISATION = 1e-5
_MAX_ITERATIONS = 1000

# The only play columns used as model inputs.
_STATE_COLUMNS = ("secs_remaining", "lead", "ball", "home_favored_by")


def _build_features() -> dict[str, Column]:
    fraction_remaining = F.greatest("secs_remaining", F.lit(0)) / REGULATION_SECONDS
    drifts = {
        "lead": F.col("lead"),
        "line": F.zeroifnull("home_favored_by") * fraction_remaining,
        "ball": F.col("ball"),
        "home_court": fraction_remaining,
        "home_court_without_line": flag(F.col("home_favored_by").isNull())
        * fraction_remaining,
    }
    scale = F.sqrt(fraction_remaining + _BUZZER_SECONDS / REGULATION_SECONDS)
    return {name: drift / scale for name, drift in drifts.items()}


def predict_home_wins(plays: DataFrame, holdout_start: date) -> DataFrame:
    """Predict ``home_win_probability`` for plays with both scores in decided games on or after ``holdout_start``."""
    game_labels = (
        get_finished_games(plays)
        .filter(F.col("home_margin") != 0)
        .select(
            "game_id",
            (F.col("home_margin") > 0).alias("home_won"),
            (F.col("date") < holdout_start).alias("trains"),
        )
    )
    possession_team = F.col("possession_after")
    plays_with_state = plays.withColumns(
        {
            "lead": F.col("home_score") - F.col("away_score"),
            "ball": flag(possession_team == F.col("home"))
            - flag(possession_team == F.col("away")),
        }
    )
    states, label_counts = materialize_with_metrics(
        current_plays(plays_with_state, keep=F.col("lead").isNotNull())
        .select("game_id", "play_id", *_STATE_COLUMNS)
        .join(game_labels, "game_id"),
        wins=F.count_if(F.col("trains") & F.col("home_won")),
        losses=F.count_if(F.col("trains") & ~F.col("home_won")),
    )
    weights = (
        _fit(states.filter("trains"))
        if label_counts["wins"] and label_counts["losses"]
        else _PRIOR_WEIGHTS
    )
    log_odds = sum(
        feature * weights[name] for name, feature in _build_features().items()
    )
    return states.filter(~F.col("trains")).select(
        "game_id",
        "play_id",
        "home_won",
        (1 / (1 + F.exp(-log_odds))).alias("home_win_probability"),
    )


def _fit(training: DataFrame) -> dict[str, float]:
    """Fit on distinct game states weighted by count, since their cardinality plateaus as the play log grows."""
    features = _build_features()
    examples = (
        training.groupBy(
            *_STATE_COLUMNS, F.col("home_won").cast("double").alias("label")
        )
        .count()
        .withColumn("features", array_to_vector(F.array(*features.values())))
    )
    regression = LogisticRegression(
        weightCol="count",
        fitIntercept=False,
        regParam=_REGULARISATION,
        maxIter=_MAX_ITERATIONS,
    )
    model = regression.fit(examples)
    if model.summary.totalIterations >= _MAX_ITERATIONS:
        raise RuntimeError(
            f"The win probabilities did not converge in {_MAX_ITERATIONS} steps."
        )
    return dict(zip(features, model.coefficients.toArray().tolist()))
