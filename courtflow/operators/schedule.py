"""List scheduled games and identify those that are still missing."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtflow.functions.ids import parse_file_game_id, parse_game_id
from courtflow.season import ScanRange
from courtflow.sources.id_lists import SNAPSHOT_PATTERN


def parse_listings(
    scoreboards: DataFrame, scan_range: ScanRange | None = None
) -> DataFrame:
    """Explode schedule pages to one row per valid game id, optionally within a date range. Supports streaming."""
    if scan_range is not None:
        scoreboards = scoreboards.filter(
            F.col("game_date").between(scan_range.start, scan_range.last_day)
        )
    return (
        scoreboards.select(
            "game_date", "fetched_at", F.explode("game_ids").alias("listed")
        )
        .select(
            "game_date", "fetched_at", parse_game_id(F.col("listed")).alias("game_id")
        )
        .filter(F.col("game_id").isNotNull())
    )


def get_scheduled_games(scoreboards: DataFrame, scan_range: ScanRange) -> DataFrame:
    """Return one row per scheduled game. A postponed game is listed on more than one day."""
    return (
        parse_listings(scoreboards, scan_range)
        .groupBy("game_id")
        .agg(
            F.min("game_date").alias("first_date"),
            F.max("game_date").alias("last_date"),
            F.count_distinct("game_date").alias("days_listed"),
        )
    )


def find_missing_games(
    scoreboards: DataFrame, existing: DataFrame, scan_range: ScanRange
) -> DataFrame:
    """Return the ids of scheduled games that are not in ``existing``."""
    return (
        parse_listings(scoreboards, scan_range)
        .select("game_id")
        .distinct()
        .join(existing, "game_id", "left_anti")
    )


def get_landed_games(files: DataFrame) -> DataFrame:
    """Parse game ids from landed file names and count the ``files`` per game."""
    game_ids = files.select(
        parse_file_game_id(F.col("file_name")).alias("game_id")
    ).dropna()
    return game_ids.groupBy("game_id").agg(F.count("*").alias("files"))


def generate_scan_dates(spark: SparkSession, scan_range: ScanRange) -> DataFrame:
    """Generate one ``game_date`` per day in the range, or no rows if the run date is not after the start."""
    day = F.date_add(F.lit(scan_range.start), F.col("id").cast("int"))
    return spark.range(0, scan_range.days, numPartitions=1).select(
        day.alias("game_date")
    )


def compute_load_coverage(
    scoreboards: DataFrame, plays: DataFrame, states: DataFrame, scan_range: ScanRange
) -> DataFrame:
    """Count scheduled, stored, completed and missing games per day, using each game's last listed date."""
    stored_games = plays.select("game_id", F.lit(True).alias("stored")).distinct()
    daily_counts = (
        get_scheduled_games(scoreboards, scan_range)
        .join(stored_games, "game_id", "left")
        .join(states, "game_id", "left")
        .groupBy(F.col("last_date").alias("game_date"))
        .agg(
            F.count("*").alias("scheduled"),
            F.count_if("stored").alias("stored"),
            F.count_if("completed").alias("completed"),
        )
    )
    # The unpartitioned window is safe: it has one row per calendar day, regardless of the number of games.
    return (
        generate_scan_dates(scoreboards.sparkSession, scan_range)
        .join(daily_counts, "game_date", "left")
        .fillna(0)
        .withColumn("missing", F.col("scheduled") - F.col("completed"))
        .withColumn(
            "missing_to_date", F.sum("missing").over(Window.orderBy("game_date"))
        )
    )


def explain_backlog(
    scoreboards: DataFrame,
    plays: DataFrame,
    states: DataFrame,
    files: DataFrame,
    scan_range: ScanRange,
) -> DataFrame:
    """Report why each backlog game is incomplete, with its pull count and days waiting."""
    pull_counts = plays.groupBy("game_id").agg(
        F.count_distinct("pulled_at").alias("pulls")
    )
    reason = (
        F.when(F.col("invalid"), "invalid")
        .when(F.col("pulls").isNotNull(), "unfinished")
        .when(F.col("files").isNotNull(), "landed")
        .otherwise("never_pulled")
    )
    return (
        get_scheduled_games(scoreboards, scan_range)
        .join(states, "game_id", "left")
        .filter(~F.col("completed").eqNullSafe(True))
        .join(pull_counts, "game_id", "left")
        .join(get_landed_games(files), "game_id", "left")
        .select(
            "game_id",
            reason.alias("reason"),
            F.zeroifnull("pulls").alias("pulls"),
            F.datediff(F.lit(scan_range.run_date), "last_date").alias("days_waiting"),
        )
    )


def diff_snapshots(lines: DataFrame) -> DataFrame:
    """Count the game ids added, removed and retained between consecutive dated backlog snapshots."""
    is_valid_id = F.col("game_id").isNotNull()
    last_seen = F.when(
        is_valid_id,
        F.lag("file_name").over(Window.partitionBy("game_id").orderBy("file_name")),
    )
    counts_by_last_seen = (
        lines.filter(F.col("file_name").rlike(SNAPSHOT_PATTERN))
        .groupBy("file_name", parse_game_id(F.col("line_text")).alias("game_id"))
        .agg(F.count("*").alias("lines"))
        .withColumn("last_seen", last_seen)
        .groupBy("file_name", "last_seen")
        .agg(
            F.count("game_id").alias("ids"),
            F.sum(F.when(is_valid_id, 0).otherwise(F.col("lines"))).alias("bad"),
        )
    )
    snapshots = counts_by_last_seen.groupBy("file_name").agg(
        F.sum("ids").alias("ids"),
        F.sum("bad").alias("bad_lines"),
        F.max(F.struct("last_seen", "ids")).alias("nearest"),
    )
    # Snapshots are named by date, so this unpartitioned window has at most one row per day.
    snapshot_window = Window.orderBy("file_name")
    is_consecutive = F.col("nearest.last_seen") == F.lag("file_name").over(
        snapshot_window
    )
    return snapshots.withColumn(
        "stayed", F.when(is_consecutive, F.col("nearest.ids")).otherwise(0)
    ).select(
        "file_name",
        "ids",
        "bad_lines",
        (F.col("ids") - F.col("stayed")).alias("entered"),
        (F.lag("ids", default=0).over(snapshot_window) - F.col("stayed")).alias(
            "departed"
        ),
        "stayed",
    )


def reconcile_sources(
    scoreboards: DataFrame, team_schedules: DataFrame, plays: DataFrame
) -> DataFrame:
    """Report whether each game id appears on a scoreboard, on team pages and in the play log, and if all agree."""
    source_records = (
        parse_listings(scoreboards)
        .select("game_id", F.lit("scoreboard").alias("source"))
        .unionByName(plays.select("game_id", F.lit("plays").alias("source")))
        .unionByName(
            team_schedules.select("game_id", "team_id"), allowMissingColumns=True
        )
    )
    return (
        source_records.filter(F.col("game_id").isNotNull())
        .groupBy("game_id")
        .agg(
            (F.count_if(F.col("source") == "scoreboard") > 0).alias("on_scoreboard"),
            F.count_distinct("team_id").alias("listing_teams"),
            (F.count_if(F.col("source") == "plays") > 0).alias("stored"),
        )
        .withColumn(
            "agreed",
            F.col("on_scoreboard") & F.col("stored") & (F.col("listing_teams") == 2),
        )
    )


def get_season_games(
    teams: DataFrame, team_schedules: DataFrame, season: str
) -> DataFrame:
    """Return the distinct game ids on each listed team's schedule page for a season."""
    entries = team_schedules.filter(
        (F.col("season") == season) & F.col("game_id").isNotNull()
    )
    distinct_entries = entries.select("team_id", "game_id").distinct()
    return distinct_entries.join(teams, "team_id").select("team_id", "team", "game_id")


def summarize_team_backlogs(
    teams: DataFrame, team_games: DataFrame, scheduled: DataFrame, reasons: DataFrame
) -> DataFrame:
    """Count each team's due games from :func:`get_season_games`, broken down by :func:`explain_backlog` reason."""
    reason = F.col("reason")
    is_due = F.col("last_date").isNotNull()
    counts = {
        "listed": F.count("*"),
        "due": F.count_if(is_due),
        "completed": F.count_if(is_due & reason.isNull()),
    }
    counts |= {
        name: F.count_if(reason == name)
        for name in ("invalid", "unfinished", "landed", "never_pulled")
    }
    team_counts = (
        team_games.join(scheduled, "game_id", "left")
        .join(reasons, "game_id", "left")
        .groupBy("team_id")
        .agg(
            *(count.alias(name) for name, count in counts.items()),
            F.max("days_waiting").alias("longest_wait")
        )
    )
    return teams.join(team_counts, "team_id", "left").fillna(0, list(counts))
