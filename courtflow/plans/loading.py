"""Queries that pull, validate and load games.

Each query writes under ``folder``, which defaults to a new path in the shared checkpoint
directory. Rerunning with the same ``folder`` resumes from its existing state.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.jobs import load
from courtflow.jobs.daily import run_daily_pipeline
from courtflow.jobs.pull import pull_games
from courtflow.jobs.reports import publish_reports, build_team_summary
from courtflow.jobs.warehouse import Warehouse
from courtflow.schemas import PLAYS_SCHEMA
from courtflow.season import SEASON_SCAN, ScanRange
from courtflow.sources.landing import VALIDATION_COLUMNS
from courtflow.sources.scratch import new_scratch_path
from courtflow.sources.tables import read_play_log, read_table, table_path

FIRST_IMPORT_BEFORE = datetime(2024, 2, 1, tzinfo=UTC)


def pull_listed_games(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Pull each game in the id list to the landing area as a Feather file, and report which ones failed."""
    feed = read_table(spark, data_dir, "feed_plays")
    id_lists_path = table_path(data_dir, "id_list_lines")
    return pull_games(
        feed, id_lists_path, folder or new_scratch_path(spark, "landing")
    ).drop("error")


def check_landed_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Validate every landed file against the play schema, and quarantine those that fail."""
    quarantine = Warehouse(spark, folder).quarantine
    return load.check_files(
        read_table(spark, data_dir, "landing_files"), quarantine
    ).select(*VALIDATION_COLUMNS)


def load_landed_files(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Append the latest valid version of each landed game to a play log, and return those plays."""
    warehouse = Warehouse(spark, folder)
    landing_path = table_path(data_dir, "landing_files")
    play_log_path = table_path(warehouse.root, "plays")
    return load.append_landed_games(
        spark, landing_path, play_log_path, warehouse.quarantine
    )


def current_plays(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compact the play log to each game's latest pull, and overwrite the stored plays with the result."""
    warehouse = Warehouse(spark, folder)
    warehouse.rebuild_from(read_play_log(spark, data_dir))
    return warehouse.plays.read().select(*PLAYS_SCHEMA.names)


def merge_landed_games(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the landed games into the stored plays, and report the merge result for each game."""
    warehouse = Warehouse(spark, folder).import_log(table_path(data_dir, "plays"))
    return load.merge_report(
        load.merge_files(read_table(spark, data_dir, "landing_files"), warehouse),
        warehouse,
    )


def refresh_possessions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge the landed games, and rebuild the stored possessions for changed games only."""
    warehouse = Warehouse(spark, folder).import_log(table_path(data_dir, "plays"))
    return load.merge_and_refresh(
        read_table(spark, data_dir, "landing_files"), warehouse
    )


def daily_refresh(
    spark: SparkSession,
    data_dir: str,
    scan: ScanRange = SEASON_SCAN,
    folder: str | None = None,
) -> DataFrame:
    """Run the daily pipeline from backlog to possessions, and return the outcome for each backlog game."""
    return run_daily_load(Warehouse(spark, folder), data_dir, scan).drop("error")


def daily_reports(
    spark: SparkSession,
    data_dir: str,
    scan: ScanRange = SEASON_SCAN,
    folder: str | None = None,
) -> DataFrame:
    """Run the daily pipeline, publish the recurring reports from its tables, and return one summary row per team."""
    warehouse = Warehouse(spark, folder)
    pulled_games = run_daily_load(warehouse, data_dir, scan).filter(
        F.col("error").isNull()
    )
    return build_team_summary(
        publish_reports(warehouse), warehouse.possessions.lookup(pulled_games)
    )


def shared_play_table(
    spark: SparkSession,
    data_dir: str,
    scan: ScanRange = SEASON_SCAN,
    first_import_before: datetime = FIRST_IMPORT_BEFORE,
    folder: str | None = None,
) -> DataFrame:
    """Populate one play table through an import, a merge, a daily run and a second import, and summarize its games."""
    warehouse = Warehouse(spark, folder)
    play_log = read_play_log(spark, data_dir)
    warehouse.import_plays(play_log.filter(F.col("pulled_at") < first_import_before))
    load.merge_files(read_table(spark, data_dir, "landing_files"), warehouse)
    run_daily_load(warehouse, data_dir, scan)
    games = (
        warehouse.import_plays(play_log)
        .read_games()
        .withColumnRenamed("rows", "possession_rows")
    )
    return games.select(
        "game_id",
        "source",
        "play_count",
        "home_score",
        "away_score",
        "possession_rows",
        "completed",
    )


def run_daily_load(warehouse: Warehouse, data_dir: str, scan: ScanRange) -> DataFrame:
    """Incrementally import the play log in ``data_dir``, then run the daily pipeline on its schedule and feed."""
    scoreboards, feed = (
        read_table(warehouse.spark, data_dir, name)
        for name in ("scoreboards", "feed_plays")
    )
    return run_daily_pipeline(
        scoreboards, feed, warehouse.import_log(table_path(data_dir, "plays")), scan
    )
