"""The possession view and its intermediate stages."""

from pyspark.sql import DataFrame, SparkSession

from courtflow.operators import possessions as stages
from courtflow.operators import scoring
from courtflow.plans.inputs import read_parsed, read_possessions
from courtflow.schemas import POSSESSIONS_SCHEMA
from courtflow.sources.keyed_table import KeyedTable
from courtflow.sources.scratch import new_scratch_path


def play_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each play's ten event flags and the inferred team in possession."""
    return scoring.flag_events(read_parsed(spark, data_dir))


def play_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each play's sequence number within its game, corrected scores and points."""
    return scoring.score_plays(read_parsed(spark, data_dir)).select(
        "game_id",
        "play_id",
        "seq",
        "play_length",
        "home_score",
        "away_score",
        "home_points_play",
        "away_points_play",
    )


def point_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plays that count toward possessions, split into one row per scoring side."""
    split_df = scoring.split_points(scoring.score_plays(read_parsed(spark, data_dir)))
    return split_df.select(
        "game_id", "play_id", "side", "seq", "home_points_play", "away_points_play"
    )


def lost_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plays that change the score but count toward no possession, a common cause of invalid games."""
    return scoring.find_uncounted_points(
        scoring.score_plays(read_parsed(spark, data_dir))
    )


def possession_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each counted play's possessing and defending teams, starting clock and possession number."""
    return stages.assign_possessions(read_parsed(spark, data_dir)).select(
        "game_id",
        "play_id",
        "side",
        "seq",
        "points",
        "poss_team",
        "def_team",
        "change_in_possession",
        "starting_secs",
        "possession_id",
    )


def possessions_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build possessions for all games, including invalid ones."""
    return stages.build_all_possessions(read_parsed(spark, data_dir))


def invalid_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games whose possession points do not reconcile with the home score."""
    return stages.invalid_games(possessions_all(spark, data_dir))


def possessions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the possessions of valid games to ``folder``, register the ``possessions`` temp view and return them."""
    table = KeyedTable(
        spark, folder or new_scratch_path(spark, "possessions"), POSSESSIONS_SCHEMA
    )
    table.overwrite(read_possessions(spark, data_dir))
    stored_df = table.read()
    stored_df.createOrReplaceTempView("possessions")
    return stored_df


def score_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare cumulative possession points with the scoreboard to find where they diverge."""
    return stages.score_audit(possessions_all(spark, data_dir))


def game_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum possession points per valid game and side."""
    return stages.game_summary(read_possessions(spark, data_dir))
