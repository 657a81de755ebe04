"""Team scoring by situation: after offensive rebounds, after turnovers, and by how possessions end."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtflow.functions.events import has_any_phrase
from courtflow.functions.numeric import sum_where
from courtflow.functions.text import SHOTS, outcome
from courtflow.operators.possessions import (
    assign_possessions,
    drop_invalid_games,
    aggregate_possessions,
)
from courtflow.operators.scoring import parse_log

# The outcomes that can end a possession.
ENDING_OUTCOMES = (*SHOTS, "turnover")


def compute_second_chance_points(plays: DataFrame) -> DataFrame:
    """The points that each team scores in a possession after its first offensive rebound."""
    key = ("game_id", "possession_id", "poss_team")
    first_rebound = F.min(
        F.when(has_any_phrase("offensive rebound"), F.col("seq"))
    ).over(Window.partitionBy(*key))
    possessions = aggregate_possessions(
        assign_possessions(parse_log(plays)).withColumn("first_rebound", first_rebound),
        sum_where(F.col("seq") > F.col("first_rebound"), F.col("points")).alias(
            "later_points"
        ),
    )
    extended = F.count_if("extended")
    points = F.sum("later_points")
    return (
        drop_invalid_games(possessions)
        .filter(F.col("poss_team").isNotNull())
        .groupBy(*key)
        .agg(
            (F.sum("offensive_rebound") > 0).alias("extended"),
            F.sum("later_points").alias("later_points"),
        )
        .groupBy(F.col("poss_team").alias("team"))
        .agg(
            F.count("*").alias("possessions"),
            extended.alias("extended_possessions"),
            points.alias("second_chance_points"),
            F.try_divide(points, extended).alias("points_per_extended"),
        )
    )


def compute_points_off_turnovers(possessions: DataFrame) -> DataFrame:
    """Each team's scoring right after an opponent's turnover, beside its other possessions."""
    one_before = (
        Window.partitionBy("game_id").orderBy("possession_id").rangeBetween(-1, -1)
    )
    lost_the_ball = F.collect_list(
        F.when(F.col("turnover") > 0, F.col("poss_team"))
    ).over(one_before)
    follows = F.col("follows_turnover")
    points = F.col("possession_points")
    return (
        possessions.filter(F.col("poss_team").isNotNull())
        .withColumn(
            "follows_turnover", F.array_contains(lost_the_ball, F.col("def_team"))
        )
        .groupBy(F.col("poss_team").alias("team"))
        .agg(
            F.count_if(follows).alias("after_turnover"),
            sum_where(follows, points).alias("points_off_turnovers"),
            F.avg(F.when(follows, points)).alias("mean_after_turnover"),
            F.avg(F.when(~follows, points)).alias("mean_otherwise"),
        )
    )


def summarize_possession_endings(plays: DataFrame) -> DataFrame:
    """How each team's possessions end, with the points and time that go with each ending."""
    names = F.lit(list(ENDING_OUTCOMES))
    # Endings travel as numbers, which keeps the roll-up a hash aggregate.
    parsed = parse_log(
        plays,
        F.array_position(names, outcome(F.col("text"))).cast("int").alias("ending_no"),
    )
    last_ending = F.max_by("ending_no", F.when(F.col("ending_no") > 0, F.col("seq")))
    ending = (
        F.when(F.col("ending_no").isNotNull(), F.element_at(names, F.col("ending_no")))
        .when(F.col("free_throw_attempt") > 0, "free_throws")
        .otherwise("other")
    )
    return (
        drop_invalid_games(
            aggregate_possessions(
                assign_possessions(parsed), last_ending.alias("ending_no")
            )
        )
        .filter(F.col("poss_team").isNotNull())
        .groupBy(F.col("poss_team").alias("team"), ending.alias("ending"))
        .agg(
            F.count("*").alias("possessions"),
            (
                F.count("*") / F.sum(F.count("*")).over(Window.partitionBy("poss_team"))
            ).alias("share"),
            F.avg("possession_points").alias("mean_points"),
            F.avg("play_length").alias("mean_seconds"),
        )
    )
