"""Team and player tables."""

from pyspark.sql import DataFrame, SparkSession

from courtflow.operators import players, situations, teams
from courtflow.plans.games import final_scores
from courtflow.plans.inputs import read_plays, read_possessions


def team_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the team dimension from the possession view's home teams, numbered from 0 in name order."""
    return teams.build_team_dimension(read_possessions(spark, data_dir))


def team_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all teams in the possession view, including away-only teams, with home and away game counts."""
    return teams.team_list(read_possessions(spark, data_dir))


def team_game_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each team's offensive box score for each valid game."""
    return teams.build_team_box_scores(read_possessions(spark, data_dir))


def team_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's possession count, and points and seconds per possession, on offence and defence."""
    return teams.compute_efficiency(read_possessions(spark, data_dir))


def team_four_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shooting, turnover, rebounding and free throw rates for each team and its opponents."""
    return teams.compute_four_factors(team_game_stats(spark, data_dir))


def team_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's rolling efficiency over the 30 days before each game, and its rest days."""
    return teams.compute_rolling_efficiency(team_game_stats(spark, data_dir))


def approx_possession_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of possession length to profile each team's tempo."""
    return teams.estimate_length_quantiles(read_possessions(spark, data_dir))


def second_chance_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The points that each team scores after offensive rebounds."""
    return situations.compute_second_chance_points(read_plays(spark, data_dir))


def points_off_turnovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each team's scoring immediately after an opponent's turnover with its other possessions."""
    return situations.compute_points_off_turnovers(read_possessions(spark, data_dir))


def possession_endings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each team's possessions by ending type, with mean points and duration in seconds."""
    return situations.summarize_possession_endings(read_plays(spark, data_dir))


def team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's record, points and longest winning streak."""
    return teams.compute_standings(final_scores(spark, data_dir))


def betting_line_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's record against the point spread and the total line."""
    return teams.compute_betting_records(final_scores(spark, data_dir))


def schedule_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the schedule graph's connected components. Team ratings are comparable only within a component."""
    return teams.find_team_components(final_scores(spark, data_dir))


def player_rebounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's rebound count and rank within the team, using names parsed from play descriptions."""
    return players.rank_rebounders(read_plays(spark, data_dir))


def player_shooting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each player's shooting statistics."""
    return players.compute_shooting_stats(read_plays(spark, data_dir))


def player_box_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each player's box score for each game using only play descriptions."""
    return players.build_box_scores(read_plays(spark, data_dir))


def assist_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each team's three most productive passer-scorer pairs."""
    return players.get_top_assist_pairs(read_plays(spark, data_dir))
