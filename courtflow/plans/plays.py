"""Play-level listings, labels and segmentations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.operators import plays, segments
from courtflow.plans.inputs import read_plays


def play_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all plays with team names in place of home/away labels, ordered by date, game and clock."""
    return plays.list_plays(read_plays(spark, data_dir))


def top_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the first five plays, ordered by descending game id and clock."""
    return plays.preview_plays(read_plays(spark, data_dir))


def game_drilldown(
    spark: SparkSession, data_dir: str, game_id: int | None = None
) -> DataFrame:
    """Return one game's plays in clock order, defaulting to the game with the smallest id."""
    plays_df = read_plays(spark, data_dir)
    return plays.get_game_plays(
        plays_df,
        plays_df.agg(F.min("game_id")).first()[0] if game_id is None else game_id,
    )


def audit_game_sample(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 7
) -> DataFrame:
    """Return a reproducible random sample of whole games for manual review."""
    return plays.sample_games(read_plays(spark, data_dir), fraction, seed)


def play_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each play as a turnover, foul or neither, and flag attempts in the paint."""
    return plays.label_play_types(read_plays(spark, data_dir))


def offensive_rebound_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """All offensive rebounds."""
    return plays.filter_offensive_rebounds(read_plays(spark, data_dir))


def annotate_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add rebound flags, the rebounder, and a possession number derived from the provider's columns."""
    return plays.annotate(read_plays(spark, data_dir))


def segment_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return timed plays, excluding blocks, steals and fouls, flagged where the acting team changes."""
    return segments.segment(read_plays(spark, data_dir))


def segment_possessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate consecutive plays by the same acting team into possessions."""
    return segments.summarize_runs(segment_plays(spark, data_dir))


def possession_method_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each game's possession counts from all three methods and the discrepancy between them."""
    return segments.compare_methods(read_plays(spark, data_dir))
