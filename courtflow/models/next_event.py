"""Predict the outcome and duration of a game's next event.

Both models are a league-wide lookup table over a few situations, scaled by a per-team factor. They are
fitted from counts in one pass, and every estimate is shrunk towards a coarser one, so unseen teams,
rare situations and empty training data still yield predictions. Predictions use only earlier events.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtflow.algorithms.joins import join_summary
from courtflow.functions.sides import opponent_of
from courtflow.functions.text import OUTCOMES
from courtflow.operators.outcomes import event_window
from courtflow.sources.scratch import materialize, materialize_with_metrics

# Prior strengths: the sample size at which the observed data and the coarser estimate get equal weight.
_SITUATION_PRIOR_EVENTS = 10
_TEAM_PRIOR_EVENTS = 30
_TEAM_PRIOR_SECONDS = 1000

# Situations with fewer events fall back to the outcome-level prediction interval.
_MIN_INTERVAL_EVENTS = 30

# The quantiles that bound the 80% prediction interval.
_INTERVAL_QUANTILES = (0.1, 0.9)


def _previous_outcome() -> Column:
    return F.lag("outcome", default="tip_off").over(event_window())


def predict_outcomes(events: DataFrame, holdout_start: date) -> DataFrame:
    """Predict each outcome's probability, ``p_<outcome>``, for events on or after ``holdout_start``.

    Predictions are conditioned on the previous outcome and the team expected to have possession.
    ``events`` must include the ``home`` and ``away`` columns.
    """
    team = F.col("team")
    next_possession_team = F.when(F.col("outcome") == "clock_reset", team).when(
        team.isNotNull() & (F.col("outcome") != "timeout"), opponent_of(team)
    )
    preceding_window = event_window().rowsBetween(Window.unboundedPreceding, -1)
    states = materialize(
        events.select(
            "game_id",
            "play_id",
            "date",
            "outcome",
            _previous_outcome().alias("previous"),
            F.last(next_possession_team, ignorenulls=True)
            .over(preceding_window)
            .alias("on_ball"),
        )
    )
    league_priors, by_previous, by_team = _fit_outcomes(
        states.filter(F.col("date") < holdout_start)
    )
    weights = {
        name: F.coalesce(f"chance_{name}", F.lit(league_priors[name]))
        * F.coalesce(f"factor_{name}", F.lit(1.0))
        for name in OUTCOMES
    }
    total = sum(F.col(name) for name in OUTCOMES)
    holdout = states.filter(F.col("date") >= holdout_start).join(
        by_previous, "previous", "left"
    )
    return (
        join_summary(holdout, by_team, "on_ball", "left")
        .withColumns(weights)
        .select(
            "game_id",
            "play_id",
            "outcome",
            *((F.col(name) / total).alias(f"p_{name}") for name in OUTCOMES),
        )
    )


def _fit_outcomes(training: DataFrame) -> tuple[dict[str, float], DataFrame, DataFrame]:
    """Estimate league-wide outcome priors, transition probabilities and per-team adjustment factors."""
    counts, totals = materialize_with_metrics(
        training.groupBy("previous", "on_ball").agg(
            F.count("*").alias("events"),
            *(F.count_if(F.col("outcome") == name).alias(name) for name in OUTCOMES),
        ),
        **{name: F.zeroifnull(F.sum(name)) + 1 for name in OUTCOMES},
    )
    league_priors = {
        name: count / sum(totals.values()) for name, count in totals.items()
    }

    def transition_probability(name: str) -> Column:
        return (F.sum(name) + _SITUATION_PRIOR_EVENTS * league_priors[name]) / (
            F.sum("events") + _SITUATION_PRIOR_EVENTS
        )

    def team_factor(name: str) -> Column:
        expected = F.sum(F.col("events") * F.col(f"chance_{name}"))
        return (F.sum(name) + _TEAM_PRIOR_EVENTS) / (expected + _TEAM_PRIOR_EVENTS)

    # Safe to broadcast: at most ten rows, one per outcome plus the tip-off.
    by_previous = F.broadcast(
        counts.groupBy("previous").agg(
            *(transition_probability(name).alias(f"chance_{name}") for name in OUTCOMES)
        )
    )
    by_team = (
        counts.join(by_previous, "previous")
        .groupBy("on_ball")
        .agg(*(team_factor(name).alias(f"factor_{name}") for name in OUTCOMES))
    )
    return league_priors, by_previous, by_team


def predict_elapsed(events: DataFrame, holdout_start: date) -> DataFrame:
    """Predict elapsed seconds, with an 80% interval, for timed events on or after ``holdout_start``.

    A situation is defined by the event's outcome, the previous outcome, and whether the same team had both.
    """
    same_team = F.coalesce(
        F.lag("team").over(event_window()) == F.col("team"), F.lit(False)
    )
    states = materialize(
        events.select(
            "game_id",
            "play_id",
            "date",
            "team",
            "outcome",
            "elapsed",
            _previous_outcome().alias("previous"),
            same_team.alias("same_team"),
        ).filter(F.col("elapsed").isNotNull())
    )
    training = states.filter(F.col("date") < holdout_start)
    duration_counts = materialize(
        training.groupBy("outcome", "previous", "same_team", "elapsed").count()
    )
    pace = (F.sum("elapsed") + _TEAM_PRIOR_SECONDS) / (
        F.sum("usual") + _TEAM_PRIOR_SECONDS
    )
    pace_by_team = (
        _with_baseline_duration(training, duration_counts)
        .groupBy("team")
        .agg(pace.alias("pace"))
    )
    team_pace = F.coalesce("pace", F.lit(1.0))
    holdout = _with_baseline_duration(
        states.filter(F.col("date") >= holdout_start), duration_counts
    )
    return join_summary(holdout, pace_by_team, "team", "left").select(
        "game_id",
        "play_id",
        "outcome",
        "elapsed",
        (F.col("usual") * team_pace).alias("predicted_seconds"),
        F.rint(F.col("range")[0] * team_pace).alias("low_seconds"),
        F.rint(F.col("range")[1] * team_pace).alias("high_seconds"),
    )


def _with_baseline_duration(states: DataFrame, duration_counts: DataFrame) -> DataFrame:
    """Add the league's baseline seconds (``usual``) and interval (``range``) for each event's situation.

    There are nine outcomes and at most 162 situations, so both lookup tables are broadcast.
    """

    def summarize_durations(name: str, *keys: str) -> DataFrame:
        stats = F.struct(
            F.sum("count").alias("events"),
            F.sum(F.col("count") * F.col("elapsed")).alias("seconds"),
            F.percentile("elapsed", _INTERVAL_QUANTILES, F.col("count")).alias("range"),
        )
        return F.broadcast(duration_counts.groupBy(*keys).agg(stats.alias(name)))

    situation_keys = ["outcome", "previous", "same_team"]
    outcome_mean = F.zeroifnull(F.col("coarse.seconds") / F.col("coarse.events"))
    baseline = (
        F.zeroifnull("fine.seconds") + _SITUATION_PRIOR_EVENTS * outcome_mean
    ) / (F.zeroifnull("fine.events") + _SITUATION_PRIOR_EVENTS)
    situation_interval = F.when(
        F.col("fine.events") >= _MIN_INTERVAL_EVENTS, F.col("fine.range")
    )
    return (
        states.join(
            summarize_durations("fine", *situation_keys), situation_keys, "left"
        )
        .join(summarize_durations("coarse", "outcome"), "outcome", "left")
        .withColumns(
            {
                "usual": baseline,
                "range": F.coalesce(
                    situation_interval, "coarse.range", F.lit([0.0, 0.0])
                ),
            }
        )
    )
