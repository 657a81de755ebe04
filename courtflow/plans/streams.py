"""Streaming jobs that process all available input in a data directory and then stop.

When rerun with the same ``folder``, a job resumes from its checkpoint and reads only new files.
"""

from pyspark.sql import DataFrame, SparkSession

from courtflow.season import SEASON_SCAN, ScanRange
from courtflow.streaming.games import (
    BacklogStream,
    PossessionStream,
    ScoreStream,
    TeamEfficiencyStream,
)
from courtflow.streaming.loads import LandingStream, LoadMonitorStream, RetryBurstStream


def stream_landed_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Ingest landed files as they arrive and report each game's current version."""
    return LandingStream(spark, folder).catch_up(data_dir)


def stream_possessions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Incrementally update the possession view as plays arrive."""
    return PossessionStream(spark, folder).catch_up(data_dir)


def stream_game_scores(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Track each game's latest score, clock and state as plays arrive."""
    return ScoreStream(spark, folder).catch_up(data_dir)


def stream_backlog(
    spark: SparkSession,
    data_dir: str,
    scan: ScanRange = SEASON_SCAN,
    folder: str | None = None,
) -> DataFrame:
    """Update the backlog as schedule pages and plays arrive."""
    return BacklogStream(spark, folder, scan).catch_up(data_dir)


def stream_team_efficiency(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Update team efficiency and tempo as games arrive, change or become invalid."""
    return TeamEfficiencyStream(spark, folder).catch_up(data_dir)


def stream_load_monitor(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Count rows, duplicates, pulls, games and missing descriptions per hour, including late-arriving rows."""
    return LoadMonitorStream(spark, folder).catch_up(data_dir)


def stream_retry_bursts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Detect retry bursts: consecutive pulls of the same game less than 30 minutes apart."""
    return RetryBurstStream(spark, folder).catch_up(data_dir)
