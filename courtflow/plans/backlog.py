"""Queries on scheduled games and the backlog of games still to be loaded."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.jobs.backlog import backfill_snapshots, write_backlog, write_snapshot
from courtflow.jobs.reports import write_reports
from courtflow.operators import schedule
from courtflow.plans.inputs import read_game_states, read_plays
from courtflow.season import REPORTED_RUNS, SEASON, SEASON_SCAN, ScanRange
from courtflow.sources import paths
from courtflow.sources.id_lists import read_list_lines
from courtflow.sources.scratch import materialize, new_scratch_path
from courtflow.sources.tables import read_play_log, read_table, table_path


def master_game_ids(
    spark: SparkSession, data_dir: str, scan: ScanRange = SEASON_SCAN
) -> DataFrame:
    """Return every game listed in the scan range, with its first and last listed date."""
    return schedule.get_scheduled_games(
        read_table(spark, data_dir, "scoreboards"), scan
    )


def completed_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games that need no further pull: valid games with a possession that ends at the buzzer."""
    return read_game_states(spark, data_dir).filter("completed").select("game_id")


def landed_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the games that have a file in the landing area, based on file names only."""
    return schedule.get_landed_games(read_table(spark, data_dir, "landing_files"))


def unloaded_games(
    spark: SparkSession,
    data_dir: str,
    scan: ScanRange = SEASON_SCAN,
    folder: str | None = None,
) -> DataFrame:
    """Return the backlog of scheduled games not yet completed, and write it to ``folder`` as the id list to pull."""
    scoreboards = read_table(spark, data_dir, "scoreboards")
    return write_backlog(
        scoreboards,
        completed_games(spark, data_dir),
        scan,
        folder or new_scratch_path(spark, "lists"),
    )


def unlanded_games(
    spark: SparkSession,
    data_dir: str,
    scan: ScanRange = SEASON_SCAN,
    folder: str | None = None,
) -> DataFrame:
    """Return the scheduled games with no landed file, and write them to ``folder`` as the daily snapshot."""
    scoreboards = read_table(spark, data_dir, "scoreboards")
    files = read_table(spark, data_dir, "landing_files")
    return write_snapshot(
        scoreboards, files, scan, folder or new_scratch_path(spark, "lists")
    )


def daily_load_coverage(
    spark: SparkSession, data_dir: str, scan: ScanRange = SEASON_SCAN
) -> DataFrame:
    """Count scheduled, stored, completed and missing games for each day in the scan range."""
    scoreboards = read_table(spark, data_dir, "scoreboards")
    states = read_game_states(spark, data_dir)
    return schedule.compute_load_coverage(
        scoreboards, read_plays(spark, data_dir), states, scan
    )


def backlog_reasons(
    spark: SparkSession, data_dir: str, scan: ScanRange = SEASON_SCAN
) -> DataFrame:
    """Report why each game is still in the backlog, and for how many days."""
    return schedule.explain_backlog(
        read_table(spark, data_dir, "scoreboards"),
        read_plays(spark, data_dir),
        read_game_states(spark, data_dir),
        read_table(spark, data_dir, "landing_files"),
        scan,
    )


def id_list_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff consecutive dated snapshots of the backlog."""
    return schedule.diff_snapshots(
        read_list_lines(spark, table_path(data_dir, "id_list_lines"))
    )


def schedule_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile game ids across scoreboards, team schedules and the play log."""
    return schedule.reconcile_sources(
        read_table(spark, data_dir, "scoreboards"),
        read_table(spark, data_dir, "team_schedules"),
        read_plays(spark, data_dir),
    )


def team_season_games(
    spark: SparkSession, data_dir: str, season: str = SEASON
) -> DataFrame:
    """Return each listed team's game ids for one season."""
    teams = read_table(spark, data_dir, "teams")
    return schedule.get_season_games(
        teams, read_table(spark, data_dir, "team_schedules"), season
    )


def backlog_history(
    spark: SparkSession,
    data_dir: str,
    scan: ScanRange = SEASON_SCAN,
    first_run: date | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Report when each game entered and left the backlog, and backfill a snapshot per run date in ``folder``."""
    scoreboards = read_table(spark, data_dir, "scoreboards")
    plays = read_play_log(spark, data_dir)
    first_run = first_run or scan.start + timedelta(days=1)
    return backfill_snapshots(
        scoreboards, plays, first_run, scan, folder or new_scratch_path(spark, "lists")
    )


def season_load_report(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[tuple[str, ScanRange]] = REPORTED_RUNS,
    folder: str | None = None,
) -> DataFrame:
    """Summarize each team's backlog per season and scan range, and write the load reports to ``folder``."""
    folder = folder or new_scratch_path(spark, "load-reports")
    scoreboards, files, teams, team_schedules = (
        read_table(spark, data_dir, name)
        for name in ("scoreboards", "landing_files", "teams", "team_schedules")
    )
    states = materialize(read_game_states(spark, data_dir))
    pulls = materialize(
        read_plays(spark, data_dir).select("game_id", "pulled_at").distinct()
    )

    def build_report(season: str, scan: ScanRange) -> DataFrame:
        reports = write_reports(
            paths.join(folder, season, f"{scan.start}_{scan.run_date}"),
            master_game_ids=schedule.get_scheduled_games(scoreboards, scan),
            daily_load_coverage=schedule.compute_load_coverage(
                scoreboards, pulls, states, scan
            ),
            backlog_reasons=schedule.explain_backlog(
                scoreboards, pulls, states, files, scan
            ),
        )
        team_games = schedule.get_season_games(teams, team_schedules, season)
        summary = schedule.summarize_team_backlogs(
            teams, team_games, reports["master_game_ids"], reports["backlog_reasons"]
        )
        return summary.select(
            F.lit(season).alias("season"), F.lit(scan.run_date).alias("run_date"), "*"
        )

    return reduce(DataFrame.unionByName, (build_report(*run) for run in runs))
