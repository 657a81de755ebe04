"""Simplified segmentation: a possession is a run of consecutive nonzero-duration plays by the same acting team.

It does not use scores, so it serves as an independent check on the possession view.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtflow.functions.numeric import flag
from courtflow.functions.sides import acting_team
from courtflow.functions.text import contains_any
from courtflow.operators.plays import provider_possession_change
from courtflow.operators.possessions import assign_possessions
from courtflow.operators.pulls import current_plays, with_text
from courtflow.operators.scoring import parse_log
from courtflow.season import REGULATION_SECONDS
from courtflow.sources.scratch import materialize

# These plays are attributed to the defence, so including them would split the offence's possession.
INTERRUPTIONS = ("block", "steal", "foul")


def _is_not_interruption() -> Column:
    return flag(contains_any(F.col("text"), *INTERRUPTIONS)) == 0


def segment(plays: DataFrame) -> DataFrame:
    """Flag team changes in the current plays, keeping only those with a positive duration and no interruption."""
    return _mark_team_changes(
        current_plays(with_text(plays), keep=_is_not_interruption())
    ).select(
        "game_id",
        "play_id",
        "date",
        "description",
        "secs_remaining",
        "play_id2",
        "play_start_time",
        "play_length_2",
        "possession_team",
        "next_possession_team",
        "end_of_possession",
        "possession_start",
    )


def _mark_team_changes(plays: DataFrame) -> DataFrame:
    clock_window = Window.partitionBy("game_id").orderBy(
        F.desc("secs_remaining"), "play_id"
    )
    clock = F.col("secs_remaining")
    start_time = F.when(F.col("play_id2") == 1, REGULATION_SECONDS).otherwise(
        clock + F.col("play_length")
    )
    return (
        plays.withColumns(
            {
                "possession_team": acting_team(),
                "play_id2": F.row_number().over(clock_window),
            }
        )
        .withColumns(
            {"play_start_time": start_time, "play_length_2": start_time - clock}
        )
        .filter(F.col("play_length_2") > 0)
        .withColumn(
            "next_possession_team", F.lead("possession_team").over(clock_window)
        )
        .withColumn(
            "end_of_possession",
            1 - flag(F.col("possession_team") == F.col("next_possession_team")),
        )
        .withColumn("possession_start", F.lead("end_of_possession").over(clock_window))
    )


def summarize_runs(segments: DataFrame) -> DataFrame:
    """Aggregate consecutive :func:`segment` rows with the same team into one row per possession."""
    preceding_window = (
        Window.partitionBy("game_id")
        .orderBy("play_id2")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        segments.withColumn(
            "possession_no",
            F.zeroifnull(F.sum("end_of_possession").over(preceding_window)) + 1,
        )
        .groupBy("game_id", "possession_no", "possession_team")
        .agg(
            F.count("*").alias("play_count"),
            F.min_by("play_start_time", "play_id2").alias("start_time"),
            F.min("secs_remaining").alias("end_time"),
            F.sum("play_length_2").alias("seconds"),
        )
    )


def compare_methods(plays: DataFrame) -> DataFrame:
    """Compare per-game possession counts from the possession view, this segmentation and the provider's columns."""
    current_plays = materialize(
        parse_log(
            plays,
            _is_not_interruption().alias("in_flow"),
            provider_possession_change().alias("provider_change"),
        )
    )
    provider_counts = current_plays.groupBy("game_id").agg(
        F.sum("provider_change").alias("by_provider")
    )
    view_counts = (
        assign_possessions(current_plays)
        .groupBy("game_id")
        .agg(F.count_distinct("possession_id").alias("by_view"))
    )
    segment_counts = (
        _mark_team_changes(current_plays.filter("in_flow"))
        .groupBy("game_id")
        .agg(F.sum("end_of_possession").alias("by_segments"))
    )
    count_cols = ("by_view", "by_segments", "by_provider")
    return (
        provider_counts.join(view_counts, "game_id", "left")
        .join(segment_counts, "game_id", "left")
        .fillna(0, count_cols)
        .select(
            "game_id",
            *count_cols,
            (F.greatest(*count_cols) - F.least(*count_cols)).alias("widest_gap")
        )
    )
