"""Queries on game results and score distributions."""

from pyspark.sql import DataFrame, SparkSession

from courtflow.algorithms.distributions import histogram, kernel_density
from courtflow.operators import games, scoring
from courtflow.plans.inputs import read_parsed, read_plays


def _read_game_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return games.results(read_plays(spark, data_dir))


def game_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the score and home margin of every stored game, sorted by home team and date."""
    return _read_game_results(spark, data_dir).orderBy("home", "date")


def final_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned row per finished game, with score, betting lines, referees and venue."""
    return games.get_finished_games(read_plays(spark, data_dir))


def margin_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute league-wide home advantage as a mean margin and as a difference of median scores."""
    return games.compute_home_advantage(_read_game_results(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Count games in equal-width bins of the home score."""
    binned = histogram(_read_game_results(spark, data_dir), "home_score", bins)
    return binned.drop("density").withColumnRenamed("count", "games")


def score_density_histogram(
    spark: SparkSession, data_dir: str, bins: int = 30
) -> DataFrame:
    """Compute a histogram of home scores normalized to unit area, for comparison with their kernel density."""
    return histogram(_read_game_results(spark, data_dir), "home_score", bins).drop(
        "count"
    )


def score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the Gaussian kernel density of home scores at 1000 evenly spaced points."""
    return kernel_density(_read_game_results(spark, data_dir), "home_score")


def scoring_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all runs of eight or more unanswered points."""
    return games.find_scoring_runs(
        scoring.split_points(scoring.score_plays(read_parsed(spark, data_dir)))
    )


def game_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each game's lead changes, ties and largest leads."""
    return games.summarize_leads(scoring.score_plays(read_parsed(spark, data_dir)))


def referee_fouls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each referee's fouls per game and the home team's share of them."""
    return games.count_fouls_by_referee(read_plays(spark, data_dir))


def arena_home_advantage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate home wins and margins by venue, both raw and against the point spread."""
    return games.compute_venue_advantage(final_scores(spark, data_dir))
