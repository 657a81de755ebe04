"""Daily pipeline: find the unfinished games, pull them, load them and refresh their possessions."""

from datetime import UTC, datetime, time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtflow.jobs.load import merge_files
from courtflow.jobs.pull import NOT_IN_FEED_ERROR, pull_games
from courtflow.jobs.warehouse import Warehouse
from courtflow.operators.schedule import find_missing_games
from courtflow.schemas import FROM_FEED
from courtflow.season import ScanRange
from courtflow.session import run_concurrently
from courtflow.sources import paths
from courtflow.sources.id_lists import PULL_LIST_NAME, write_id_list
from courtflow.sources.keyed_table import KeyedTable
from courtflow.sources.landing import with_landing_folder
from courtflow.sources.scratch import short_lived_tables

_BACKLOG_SCHEMA = "game_id bigint, plays_before bigint, pulled_at timestamp"
_REPORT_SCHEMA = "game_id bigint, outcome string, plays_before bigint, plays_after bigint, possession_rows bigint, error string"


def run_daily_pipeline(
    scoreboards: DataFrame, feed: DataFrame, warehouse: Warehouse, scan: ScanRange
) -> DataFrame:
    """Run the pipeline for ``scan.run_date`` and return the outcome of each backlog game.

    ``error`` gives the reason a pull failed. The day's backlogs, id list, landed files and reports are kept in
    the warehouse under ``runs/<run date>``. A run is complete once its report is written. Retrying an incomplete
    run resumes it and produces the same tables; calling again after completion starts a new run for that date.
    """
    run_folder = paths.join(warehouse.root, "runs", scan.run_date.isoformat())
    landing_folder = paths.join(run_folder, "landing")
    backlog_table = KeyedTable(
        warehouse.spark, paths.join(run_folder, "backlog"), _BACKLOG_SCHEMA
    )
    report_table = KeyedTable(
        warehouse.spark, paths.join(run_folder, "report"), _REPORT_SCHEMA
    )
    run_version = report_table.version + 1

    # A resumed run reuses its original backlog, since its own partial load would shrink a recomputed one.
    backlog_table.overwrite(_plan_pulls(scoreboards, warehouse, scan), run_version)
    backlog = backlog_table.read()
    write_id_list(backlog, run_folder, PULL_LIST_NAME)
    with short_lived_tables(warehouse.spark):
        pulls = pull_games(feed, run_folder, landing_folder).join(backlog, "game_id")
        landed_files = pulls.filter(F.col("status") == "landed").withColumnRenamed(
            "pulled_at", "modified_at"
        )
        merge_files(
            with_landing_folder(landed_files, landing_folder), warehouse, FROM_FEED
        )
        report_table.overwrite(_build_report(pulls, warehouse), run_version)
    return report_table.read()


def _plan_pulls(
    scoreboards: DataFrame, warehouse: Warehouse, scan: ScanRange
) -> DataFrame:
    """Return the backlog with each game's new ``pulled_at``, which must be later than that of its stored version."""
    stored_versions, states = run_concurrently(
        warehouse.spark, warehouse.read_copies, warehouse.read_states
    )
    backlog = find_missing_games(scoreboards, states.filter("completed"), scan)
    min_pulled_at = F.col("pulled_at") + F.expr("INTERVAL 1 MICROSECOND")
    return backlog.join(stored_versions, "game_id", "left").select(
        "game_id",
        F.zeroifnull("play_count").alias("plays_before"),
        F.greatest(
            min_pulled_at, F.lit(datetime.combine(scan.run_date, time(), UTC))
        ).alias("pulled_at"),
    )


def _build_report(pulls: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Report each game's status in the warehouse, including games that were in the feed but failed to land."""
    outcome = (
        F.when(F.col("error") == NOT_IN_FEED_ERROR, "no_data")
        .when(F.col("invalid"), "invalid")
        .when(F.col("completed"), "completed")
        .otherwise("unfinished")
    )
    stored_counts = {
        "plays_after": F.zeroifnull("play_count"),
        "possession_rows": F.zeroifnull("rows"),
    }
    return (
        pulls.select("game_id", "plays_before", "error")
        .join(warehouse.read_games(), "game_id", "left")
        .withColumns({"outcome": outcome} | stored_counts)
    )
