"""Ratings and predictions."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from courtflow.models import (
    chain,
    elo,
    next_event,
    ratings,
    score_odds,
    styles,
    win_probability,
)
from courtflow.operators.outcomes import label_events
from courtflow.plans.games import final_scores
from courtflow.plans.inputs import read_plays, read_possessions
from courtflow.plans.outcomes import outcome_events
from courtflow.plans.teams import team_game_stats
from courtflow.season import HOLDOUT_START


def adjusted_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's opponent-adjusted offensive and defensive efficiency."""
    return ratings.adjust_efficiency(team_game_stats(spark, data_dir))


def adjusted_tempo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's possessions per 40 minutes, adjusted for opponent pace."""
    return ratings.adjust_tempo(
        final_scores(spark, data_dir), read_possessions(spark, data_dir)
    )


def margin_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute power ratings from final margins, adjusted for home advantage."""
    return ratings.rate_by_margin(final_scores(spark, data_dir))


def elo_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's Elo rating before and after each of its game days."""
    return elo.compute_elo_history(final_scores(spark, data_dir))


def outcome_chain_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's expected points for the rest of the possession after each outcome."""
    return chain.compute_state_values(outcome_events(spark, data_dir))


def team_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster teams into four playing styles by their shot zones and turnovers."""
    return styles.cluster_styles(outcome_events(spark, data_dir))


def outcome_model(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Return each holdout event's predicted outcome distribution and actual outcome."""
    return next_event.predict_outcomes(
        label_events(read_plays(spark, data_dir), "home", "away"), holdout_start
    )


def elapsed_time_model(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Return each holdout event's predicted and actual elapsed seconds, with an 80% prediction interval."""
    return next_event.predict_elapsed(outcome_events(spark, data_dir), holdout_start)


def win_probability_model(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Predict the home team's win probability at every play of the holdout games."""
    return win_probability.predict_home_wins(read_plays(spark, data_dir), holdout_start)


def game_margin_forecast(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Return each holdout game's predicted home margin, actual margin and betting line."""
    return ratings.forecast_margins(final_scores(spark, data_dir), holdout_start)


def game_score_odds(
    spark: SparkSession, data_dir: str, holdout_start: date = HOLDOUT_START
) -> DataFrame:
    """Return each holdout game's expected score and its home win, cover and over probabilities."""
    return score_odds.predict_scores(
        final_scores(spark, data_dir), read_possessions(spark, data_dir), holdout_start
    )
