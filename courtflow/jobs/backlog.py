"""Write the lists of games that still have to be pulled."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from courtflow.operators.history import compute_backlog_intervals
from courtflow.operators.schedule import get_landed_games, find_missing_games
from courtflow.season import ScanRange
from courtflow.sources.id_lists import (
    PULL_LIST_NAME,
    read_id_list,
    snapshot_name,
    write_id_list,
    write_id_lists,
)
from courtflow.sources.scratch import materialize


def write_backlog(
    scoreboards: DataFrame, completed_games: DataFrame, scan: ScanRange, folder: str
) -> DataFrame:
    """Overwrite the pull list with the scheduled games not in ``completed_games``, and read it back."""
    write_id_list(
        find_missing_games(scoreboards, completed_games, scan), folder, PULL_LIST_NAME
    )
    return read_id_list(scoreboards.sparkSession, folder, PULL_LIST_NAME)


def write_snapshot(
    scoreboards: DataFrame, files: DataFrame, scan: ScanRange, folder: str
) -> DataFrame:
    """Write the scheduled games without a landed file as the snapshot for the scan range's last day.

    Only file names are checked, so a corrupt file still counts as landed. Other snapshots are unchanged.
    """
    name = snapshot_name(scan.last_day)
    observation = Observation()
    missing_games = find_missing_games(scoreboards, get_landed_games(files), scan)
    write_id_list(
        missing_games.observe(observation, F.count("*").alias("games")), folder, name
    )
    return read_id_list(scoreboards.sparkSession, folder, name).withColumns(
        {
            "snapshot_name": F.lit(name),
            "backlog_size": F.lit(observation.get["games"]).cast("bigint"),
        }
    )


def backfill_snapshots(
    scoreboards: DataFrame,
    plays: DataFrame,
    first_run: date,
    last_scan: ScanRange,
    folder: str,
) -> DataFrame:
    """Write each past run date's backlog as the previous day's snapshot, and return the backlog intervals.

    Existing snapshots for these days are overwritten. Other snapshots are unchanged.
    """
    intervals = materialize(
        compute_backlog_intervals(scoreboards, plays, first_run, last_scan)
    )
    num_runs = (last_scan.run_date - first_run).days + 1
    names = [
        snapshot_name(first_run + timedelta(days=run_index - 1))
        for run_index in range(num_runs)
    ]
    interval_snapshots = F.slice(
        F.lit(names).cast("array<string>"),
        F.datediff("entered_on", F.lit(first_run)) + 1,
        F.col("days"),
    )
    write_id_lists(
        intervals.select("game_id", F.explode(interval_snapshots).alias("name")),
        folder,
        names,
    )
    return intervals
