"""Data quality reports on the play log."""

from pyspark.sql import DataFrame, SparkSession

from courtflow.operators import audits
from courtflow.plans.inputs import read_parsed, read_plays
from courtflow.sources.tables import read_play_log


def profile_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null rows, null rows and games for each column of the play log."""
    return audits.profile_columns(read_play_log(spark, data_dir))


def repeated_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each game's current, superseded and duplicate rows."""
    return audits.count_repeated_loads(read_play_log(spark, data_dir))


def pull_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each repeated pull of a game against the previous pull."""
    return audits.diff_pulls(read_play_log(spark, data_dir))


def play_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find plays with data quality issues that affect possession building, one row per rule violation."""
    return audits.find_rule_violations(read_plays(spark, data_dir))


def text_score_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each game's scores match the points parsed from its play text."""
    return audits.check_text_scores(read_parsed(spark, data_dir))


def approx_game_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of games, teams and shooters, per month and overall."""
    return audits.estimate_distinct_counts(read_play_log(spark, data_dir))


def approx_heavy_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find games whose repeated pulls skew the play log: those with at least 1.5% of its rows."""
    return audits.find_skewed_games(read_play_log(spark, data_dir))
