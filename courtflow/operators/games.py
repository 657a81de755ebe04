"""Game-level results: scores, margins, runs, lead changes, venues and referees."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtflow.functions.numeric import flag
from courtflow.operators.pulls import current_plays, filter_latest_pull
from courtflow.operators.scoring import split_play_window
from courtflow.schemas import GAME_HEADER_COLUMNS
from courtflow.season import REGULATION_HALVES

_LINE_AND_VENUE_COLUMNS = (
    "home_favored_by",
    "total_line",
    "referees",
    "arena",
    "arena_location",
)


def results(plays: DataFrame) -> DataFrame:
    """Return the stored score and home margin of every game in the log, including unfinished games.

    Duplicates cannot change a maximum, so each pull is aggregated map-side, and only those
    aggregates are shuffled to find the latest pull.
    """
    pulls = plays.groupBy(*GAME_HEADER_COLUMNS, "pulled_at").agg(
        F.max("home_score").alias("home_score"), F.max("away_score").alias("away_score")
    )
    return filter_latest_pull(pulls).select(
        *GAME_HEADER_COLUMNS,
        "home_score",
        "away_score",
        (F.col("home_score") - F.col("away_score")).alias("home_margin"),
        F.zeroifnull("home_score").alias("home_score_filled"),
    )


def get_finished_games(plays: DataFrame) -> DataFrame:
    """Return one row per game whose clock reached zero and that has both scores and two distinct teams.

    Header, betting lines and venue come from the first play. As in :func:`results`, only aggregates are shuffled.
    """
    metadata_cols = ("date", "home", "away", *_LINE_AND_VENUE_COLUMNS)
    aggregates = [
        F.min("play_id").alias("play_id"),
        F.max("home_score").alias("home_score"),
        F.max("away_score").alias("away_score"),
        F.max("half").alias("half"),
        F.bool_or("at_buzzer").alias("at_buzzer"),
    ]
    partial_summaries = (
        plays.withColumn("at_buzzer", F.col("secs_remaining") == 0)
        .groupBy("game_id", "pulled_at", *metadata_cols)
        .agg(*aggregates)
    )
    return (
        filter_latest_pull(partial_summaries)
        .groupBy("game_id")
        .agg(
            *(F.min_by(name, "play_id").alias(name) for name in metadata_cols),
            *aggregates,
        )
        .withColumn("home_margin", F.col("home_score") - F.col("away_score"))
        .filter(
            F.col("at_buzzer")
            & F.col("home_margin").isNotNull()
            & (F.col("home") != F.col("away"))
        )
        .select(
            *GAME_HEADER_COLUMNS,
            "home_score",
            "away_score",
            "home_margin",
            F.greatest(F.col("half") - REGULATION_HALVES, F.lit(0)).alias("overtimes"),
            *_LINE_AND_VENUE_COLUMNS,
        )
    )


def compute_home_advantage(game_results: DataFrame) -> DataFrame:
    """Compute the league's mean home margin and exact median scores. A median buffers one count per distinct score."""
    home_median = F.median("home_score")
    away_median = F.median("away_score")
    # Flag one row per game to avoid a distinct aggregate, which would keep a median buffer per game.
    is_first_row = (
        F.row_number().over(Window.partitionBy("game_id").orderBy("date")) == 1
    )
    return game_results.withColumn("first_of_game", is_first_row).agg(
        F.count_if("first_of_game").alias("games"),
        F.count("*").alias("result_rows"),
        F.avg("home_margin").alias("mean_margin"),
        home_median.alias("median_home_score"),
        away_median.alias("median_away_score"),
        (home_median - away_median).alias("median_difference"),
    )


def find_scoring_runs(split_plays: DataFrame, min_points: int = 8) -> DataFrame:
    """Find runs of at least ``min_points`` unanswered points. Score corrections do not end a run."""
    play_window = split_play_window()
    side_changed = flag(F.col("side") != F.lag("side").over(play_window))
    return (
        split_plays.filter(F.col("points") > 0)
        .withColumn("answers", side_changed)
        .withColumn(
            "run",
            F.sum("answers").over(
                play_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy("game_id", "run", "side")
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            F.count("*").alias("scoring_plays"),
            F.sum("points").alias("points"),
        )
        .filter(F.col("points") >= min_points)
        .drop("run")
    )


def summarize_leads(scored_plays: DataFrame) -> DataFrame:
    """Compute each game's lead changes, ties and largest leads from the repaired scores."""
    play_window = Window.partitionBy("game_id").orderBy("seq")
    lead = F.col("lead")
    preceding_window = play_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        scored_plays.select(
            "game_id", "seq", (F.col("home_score") - F.col("away_score")).alias("lead")
        )
        .filter(lead.isNotNull())
        .withColumns(
            {
                "led_just_before": F.lag(lead).over(play_window) != 0,
                "last_lead": F.last(F.when(lead != 0, lead), ignorenulls=True).over(
                    preceding_window
                ),
            }
        )
        .groupBy("game_id")
        .agg(
            F.count_if(lead * F.col("last_lead") < 0).alias("lead_changes"),
            F.count_if((lead == 0) & F.col("led_just_before")).alias("times_tied"),
            F.max(F.when(lead > 0, lead).otherwise(0.0)).alias("biggest_home_lead"),
            F.max(F.when(lead < 0, -lead).otherwise(0.0)).alias("biggest_away_lead"),
        )
    )


def compute_venue_advantage(finished_games: DataFrame) -> DataFrame:
    """Compute each venue's home win rate and its mean margin, both raw and against the point spread."""
    margin = F.col("home_margin")
    return finished_games.groupBy("arena", "arena_location").agg(
        F.count("*").alias("games"),
        F.avg(flag(margin > 0)).alias("home_win_rate"),
        F.avg(margin).alias("mean_margin"),
        F.avg(margin - F.col("home_favored_by")).alias("mean_over_line"),
    )


def count_fouls_by_referee(plays: DataFrame) -> DataFrame:
    """Count the fouls in each referee's finished games and compute the share called on the home team."""
    fouls = (
        current_plays(plays, keep=F.col("foul"))
        .groupBy("game_id")
        .agg(
            F.count("*").alias("fouls"),
            F.count_if(F.col("action_team") == "home").alias("home_fouls"),
        )
    )
    referees = F.array_remove(
        F.array_distinct(
            F.transform(F.split("referees", "/"), lambda name: F.trim(name))
        ),
        "",
    )
    total_fouls = F.zeroifnull(F.sum("fouls"))
    return (
        get_finished_games(plays)
        .join(fouls, "game_id", "left")
        .withColumn("referee", F.explode(referees))
        .groupBy("referee")
        .agg(
            F.count("*").alias("games"),
            total_fouls.alias("fouls"),
            (total_fouls / F.count("*")).alias("fouls_per_game"),
            F.try_divide(F.sum("home_fouls"), total_fouls).alias("home_foul_share"),
        )
    )
