"""Point-in-time backlog history, reconstructed from the data ingested as of each run date."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtflow.functions.numeric import floor_time
from courtflow.operators.possessions import build_all_possessions, compute_game_states
from courtflow.operators.schedule import parse_listings
from courtflow.operators.scoring import parse_log
from courtflow.season import ScanRange

_SECONDS_PER_DAY = 24 * 3600


def compute_backlog_intervals(
    scoreboards: DataFrame, plays: DataFrame, first_run: date, last_scan: ScanRange
) -> DataFrame:
    """Return each contiguous interval a game spent in the backlog, from ``first_run`` to ``last_scan.run_date``.

    ``left_on`` is the exclusive end date, or null if the interval is still open.
    """
    day, left_on = F.col("day"), F.col("left_on")
    day_window = Window.partitionBy("game_id").orderBy("day")
    # A game is due once its date has passed and a scoreboard page listing it has been fetched.
    due_on = F.greatest(
        F.date_add("game_date", 1), _to_utc_date("fetched_at"), F.lit(first_run)
    )
    due_dates = (
        parse_listings(scoreboards, last_scan)
        .groupBy("game_id")
        .agg(F.min(due_on).alias("due_on"))
    )
    initial_states = due_dates.withColumns(
        {"day": F.lit(first_run - timedelta(days=1)), "completed": F.lit(False)}
    )
    end_date = F.coalesce(left_on, F.lit(last_scan.run_date + timedelta(days=1)))
    return (
        initial_states.unionByName(
            _compute_daily_states(plays, first_run, last_scan.run_date),
            allowMissingColumns=True,
        )
        .withColumns(
            {
                "due_on": F.max("due_on").over(day_window),
                "before": F.lag("completed", default=True).over(day_window),
            }
        )
        .filter("due_on IS NOT NULL AND completed != before")
        .withColumns(
            {
                "entered_on": F.greatest(day, "due_on"),
                "left_on": F.lead(day).over(day_window),
            }
        )
        .filter(~F.col("completed") & (F.col("entered_on") < end_date))
        .select(
            "game_id",
            "entered_on",
            left_on,
            F.datediff(end_date, "entered_on").alias("days"),
        )
    )


def _compute_daily_states(
    plays: DataFrame, first_run: date, last_run: date
) -> DataFrame:
    """Return each game's ``completed`` status as of the latest pull on each ``day`` it was pulled.

    Each daily snapshot goes through the possession logic as a separate game, so a window partition
    holds only one pull regardless of how often the game is pulled.
    """
    pulled_on = _to_utc_date("pulled_at")
    snapshot_key = F.struct(
        "game_id", F.greatest(pulled_on, F.lit(first_run)).alias("day")
    )
    snapshots = plays.filter(pulled_on <= last_run).withColumn("game_id", snapshot_key)
    return (
        snapshots.select("game_id")
        .distinct()
        .join(
            compute_game_states(build_all_possessions(parse_log(snapshots))),
            "game_id",
            "left",
        )
        .select("game_id.*", F.col("completed").eqNullSafe(True).alias("completed"))
    )


def _to_utc_date(timestamp_col: str) -> Column:
    midnight = F.unix_seconds(floor_time(F.col(timestamp_col), _SECONDS_PER_DAY))
    return F.date_from_unix_date((midnight / _SECONDS_PER_DAY).cast("int"))
