"""Opponent-adjusted team ratings and the margin forecasts derived from them.

Each rating is fitted by ridge regression. The penalty shrinks teams with few games towards the league
mean, and makes the solution unique even when groups of teams never play each other.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtflow.algorithms.ridge import solve_ridge
from courtflow.season import OVERTIME_SECONDS, REGULATION_SECONDS
from courtflow.sources.scratch import materialize, materialize_with_metrics

PENALTY = 5.0
AVERAGE_RATING = 100

_HOME_COURT = "home court"


def _coefficient_name(role: str, team_col: str) -> Column:
    return F.concat(F.lit(f"{role}:"), team_col)


def _extract_team_effects(solution: DataFrame, role: str) -> DataFrame:
    """Return each ``team`` with its fitted coefficient in a column named after ``role``."""
    prefix = f"{role}:"
    return solution.filter(F.col("unknown").startswith(prefix)).select(
        F.substr("unknown", F.lit(len(prefix) + 1)).alias("team"),
        F.col("value").alias(role),
    )


def _aggregate_by_team(games: DataFrame, *aggregates: Column) -> DataFrame:
    team_games = games.withColumn("team", F.explode(F.array("home", "away")))
    return team_games.groupBy("team").agg(F.count("*").alias("games"), *aggregates)


def adjust_efficiency(
    team_game_stats: DataFrame, penalty: float = PENALTY
) -> DataFrame:
    """Estimate each team's points scored and allowed per 100 possessions against an average opponent."""
    efficiency = (100 * F.col("points") / F.col("possessions")).alias("efficiency")
    observations, league_stats = materialize_with_metrics(
        team_game_stats.select("team", "opponent", efficiency),
        mean=F.zeroifnull(F.avg("efficiency")),
    )
    terms = [
        (_coefficient_name("offence", "team"), 1),
        (_coefficient_name("defence", "opponent"), 1),
    ]
    solution = solve_ridge(
        observations, F.col("efficiency") - league_stats["mean"], terms, penalty
    )
    return (
        _extract_team_effects(solution, "offence")
        .join(observations.groupBy("team").agg(F.count("*").alias("games")), "team")
        .join(_extract_team_effects(solution, "defence"), "team", "full")
        .select(
            "team",
            F.zeroifnull("games").alias("games"),
            *(
                (F.zeroifnull(role) + league_stats["mean"]).alias(f"adj_{role}")
                for role in ("offence", "defence")
            ),
        )
    )


def adjust_tempo(
    finished_games: DataFrame, possessions: DataFrame, penalty: float = PENALTY
) -> DataFrame:
    """Compute each team's possessions per 40 minutes, both raw and adjusted to an average opponent."""
    possession_counts = (
        possessions.filter(F.col("poss_team").isNotNull()).groupBy("game_id").count()
    )
    seconds = REGULATION_SECONDS + OVERTIME_SECONDS * F.col("overtimes")
    pace = (F.col("count") / 2 * REGULATION_SECONDS / seconds).alias("pace")
    games, league_stats = materialize_with_metrics(
        finished_games.join(possession_counts, "game_id").select("home", "away", pace),
        mean=F.zeroifnull(F.avg("pace")),
    )
    terms = [
        (_coefficient_name("tempo", "home"), 1),
        (_coefficient_name("tempo", "away"), 1),
    ]
    solution = solve_ridge(games, F.col("pace") - league_stats["mean"], terms, penalty)
    return (
        _aggregate_by_team(games, F.avg("pace").alias("raw_tempo"))
        .join(_extract_team_effects(solution, "tempo"), "team")
        .select(
            "team",
            "games",
            "raw_tempo",
            (F.col("tempo") + league_stats["mean"]).alias("adj_tempo"),
        )
    )


def _fit_margins(games: DataFrame, penalty: float) -> tuple[DataFrame, float]:
    """Fit each team's ``strength`` in points and the league-wide home advantage."""
    terms = [
        (F.lit(_HOME_COURT), 1),
        (_coefficient_name("strength", "home"), 1),
        (_coefficient_name("strength", "away"), -1),
    ]
    solution = solve_ridge(games, F.col("home_margin"), terms, penalty, [_HOME_COURT])
    home_court = solution.filter(F.col("unknown") == _HOME_COURT).first()
    return _extract_team_effects(solution, "strength"), (
        home_court["value"] if home_court else 0.0
    )


def rate_by_margin(finished_games: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Compute neutral-court and home power ratings. The difference between two ratings is the expected margin."""
    games = materialize(finished_games.select("home", "away", "home_margin"))
    strengths, home_advantage = _fit_margins(games, penalty)
    rating = F.col("strength") + AVERAGE_RATING
    return (
        _aggregate_by_team(games)
        .join(strengths, "team")
        .select(
            "team",
            "games",
            rating.alias("rating"),
            (rating + home_advantage).alias("home_rating"),
        )
    )


def forecast_margins(
    finished_games: DataFrame, holdout_start: date, penalty: float = PENALTY
) -> DataFrame:
    """Predict margins on or after ``holdout_start`` from earlier games' ratings. Unseen teams are rated average."""
    games = materialize(
        finished_games.select(
            "game_id", "date", "home", "away", "home_margin", "home_favored_by"
        )
    )
    strengths, home_advantage = _fit_margins(
        games.filter(F.col("date") < holdout_start), penalty
    )
    predicted = (
        F.zeroifnull("home_strength") - F.zeroifnull("away_strength") + home_advantage
    )
    return (
        games.filter(F.col("date") >= holdout_start)
        .join(strengths.toDF("home", "home_strength"), "home", "left")
        .join(strengths.toDF("away", "away_strength"), "away", "left")
        .select(
            "game_id",
            "home_margin",
            "home_favored_by",
            predicted.alias("predicted_margin"),
        )
    )
