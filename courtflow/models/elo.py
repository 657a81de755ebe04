"""Daily Elo ratings.

Each day's ratings depend on the previous day's. To avoid one Spark job per day, all days are solved
together by fixed-point iteration. An iteration scores every game with the current estimates, then
recomputes each team's history from its last known rating, with a first-order correction for the effect
of its own rating on its updates. The true history is the only fixed point. At least one more day
converges per iteration, so there are never more iterations than days; a season usually takes about a dozen.
"""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtflow.operators.teams import to_team_games
from courtflow.sources.scratch import IterationCheckpoint, materialize

START_RATING = 1500.0
K_FACTOR = 20.0
# A rating difference of this size corresponds to 10:1 odds.
RATING_SCALE = 400.0

# A rating has converged once an iteration changes it by less than this.
_TOLERANCE = 1e-7

# The fraction of a correction that carries over to a team's next day becomes negative when the team plays
# dozens of games a day. Clamping it keeps early estimates finite without changing the fixed point.
_MIN_CARRYOVER = -0.5


def compute_elo_history(
    finished_games: DataFrame, k_factor: float = K_FACTOR
) -> DataFrame:
    """Return each team's rating before and after every day on which it plays.

    All games on a day use the start-of-day ratings, and a team's rating changes are summed.
    """
    matchups = materialize(
        to_team_games(finished_games)
        .groupBy("team", "opponent", "date")
        .agg(
            F.count("*").alias("games"),
            F.sum((F.signum("margin") + 1) / 2).alias("result"),
        )
    )
    checkpoint = IterationCheckpoint()

    def checkpoint_ratings(ratings: DataFrame) -> tuple[DataFrame, date | None]:
        checkpointed, metrics = checkpoint.advance(
            ratings, first_open=F.min(F.when(F.col("moved"), F.col("date")))
        )
        return checkpointed, metrics["first_open"]

    initial_ratings = matchups.select(
        "team", "date", F.lit(START_RATING).alias("rating_before")
    ).distinct()
    history, first_unconverged_date = checkpoint_ratings(
        _refine_ratings(matchups, initial_ratings, k_factor)
    )
    while first_unconverged_date is not None:
        needs_update = F.col("date") >= first_unconverged_date
        refined = _refine_ratings(
            matchups.filter(needs_update), history.filter(needs_update), k_factor
        )
        history, first_unconverged_date = checkpoint_ratings(
            refined.unionByName(history.filter(~needs_update))
        )
    return history.drop("moved")


def _refine_ratings(
    matchups: DataFrame, estimates: DataFrame, k_factor: float
) -> DataFrame:
    """Run one iteration over the same teams and days, holding each team's first estimate fixed."""
    team_ratings = estimates.select(
        "team", "date", F.col("rating_before").alias("estimate")
    )
    opponent_ratings = team_ratings.toDF("opponent", "date", "opposing")
    expected = 1 / (
        1 + F.pow(10, (F.col("opposing") - F.col("estimate")) / RATING_SCALE)
    )
    feedback = (
        k_factor
        * math.log(10)
        / RATING_SCALE
        * F.sum(F.col("games") * expected * (1 - expected))
    )
    # No step reuses the previous step's partitioning, so Spark can split skewed join partitions.
    team_days = (
        matchups.join(team_ratings, ["team", "date"])
        .join(opponent_ratings, ["opponent", "date"])
        .groupBy("team", "date", "estimate")
        .agg(
            F.sum("games").alias("games"),
            (k_factor * F.sum(F.col("result") - F.col("games") * expected)).alias(
                "gain"
            ),
            F.greatest(1 - feedback, F.lit(_MIN_CARRYOVER)).alias("carry"),
        )
    )
    return _accumulate_daily_ratings(team_days)


def _accumulate_daily_ratings(team_days: DataFrame) -> DataFrame:
    """Apply each team's updates in date order. Games are already aggregated by day, which bounds the array size."""
    days, rating_path = F.col("days"), F.col("path")

    def append_next_rating(ratings: Column, day: Column) -> Column:
        correction = F.element_at(ratings, -1) - day["estimate"]
        return F.array_append(
            ratings, day["estimate"] + day["gain"] + day["carry"] * correction
        )

    def build_history_row(day: Column, index: Column) -> Column:
        return F.struct(
            day["date"].alias("date"),
            day["games"].alias("games"),
            rating_path[index].alias("rating_before"),
            rating_path[index + 1].alias("rating_after"),
            (F.abs(rating_path[index] - day["estimate"]) > _TOLERANCE).alias("moved"),
        )

    return (
        team_days.groupBy("team")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("date", "games", "estimate", "gain", "carry"))
            ).alias("days")
        )
        .withColumn(
            "path", F.aggregate(days, F.array(days[0]["estimate"]), append_next_rating)
        )
        .select("team", F.inline(F.transform(days, build_history_row)))
    )
