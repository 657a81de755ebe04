"""Play outcomes, outcome durations and shot clock analysis."""

from pyspark.sql import DataFrame, SparkSession

from courtflow.algorithms.distributions import kernel_density
from courtflow.operators import outcomes, shot_clock
from courtflow.plans.inputs import read_plays


def outcome_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plays that are a shot, turnover, timeout or offensive rebound, with the time each took."""
    return outcomes.label_events(read_plays(spark, data_dir))


def outcome_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's distribution over the nine outcomes, alongside the league distribution."""
    return outcomes.compute_team_outcome_shares(outcome_events(spark, data_dir))


def outcome_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, spread and exact percentiles of elapsed time per outcome."""
    return outcomes.summarize_durations(outcome_events(spark, data_dir))


def outcome_duration_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Gaussian kernel density of elapsed time for each outcome with nonzero variance."""
    return kernel_density(
        outcome_events(spark, data_dir), "elapsed", by="outcome"
    ).dropna(subset="density")


def outcome_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition counts and probabilities between consecutive outcomes."""
    return outcomes.summarize_transitions(outcome_events(spark, data_dir))


def shot_clock_reconstruction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the shot clock at every play from the plays that reset it."""
    return shot_clock.reconstruct_shot_clock(read_plays(spark, data_dir))


def shot_clock_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize shot selection, accuracy and turnovers by seconds left on the shot clock."""
    return shot_clock.summarize_outcomes_by_time_left(
        shot_clock_reconstruction(spark, data_dir)
    )
