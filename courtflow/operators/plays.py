"""Play-level views of the log: listings, lookups, labels and rebound annotation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtflow.functions.numeric import flag
from courtflow.functions.sides import acting_team
from courtflow.functions.text import (
    PAINT_PHRASES,
    contains_any,
    play_type,
    extract_rebounder,
)
from courtflow.operators.pulls import (
    get_clustered_current_plays,
    current_plays,
    with_text,
)
from courtflow.schemas import GAME_HEADER_COLUMNS

# Columns needed to inspect a play manually.
DISPLAY_COLUMNS = (
    *GAME_HEADER_COLUMNS,
    "play_id",
    "half",
    "secs_remaining",
    "description",
    "action_team",
    "home_score",
    "away_score",
)


def list_plays(plays: DataFrame) -> DataFrame:
    """Return the current plays with sides resolved to team names, sorted by date, game and clock."""
    return (
        get_clustered_current_plays(plays)
        .select(
            "game_id",
            "play_id",
            "date",
            F.col("home").alias("home_team"),
            F.col("away").alias("away_team"),
            "home_favored_by",
            "total_line",
            "referees",
            "arena_location",
            "arena",
            acting_team().alias("action_team"),
            "description",
            "secs_remaining",
            "play_length",
            "away_score",
            "home_score",
            "foul",
            F.when(F.col("shot_team").isNotNull(), acting_team()).alias("shot_team"),
            "shot_outcome",
            "shooter",
            "assist",
            "three_pt",
            "free_throw",
        )
        .orderBy("date", "game_id", F.desc("secs_remaining"), "play_id")
    )


def preview_plays(plays: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return the first ``num_rows`` current plays, ordered by descending game id and clock.

    Every game has at least one current play, so only the ``num_rows`` highest game ids are needed.
    """
    top_game_ids = (
        plays.select("game_id").distinct().orderBy(F.desc("game_id")).limit(num_rows)
    )
    sort_cols = (F.desc("game_id"), F.desc("secs_remaining"), "play_id")
    return (
        current_plays(plays.join(F.broadcast(top_game_ids), "game_id", "left_semi"))
        .orderBy(*sort_cols)
        .limit(num_rows)
        .select(
            F.row_number().over(Window.orderBy(*sort_cols)).alias("row_no"),
            *GAME_HEADER_COLUMNS,
            "play_id",
            "secs_remaining",
            "description",
            "home_score",
            "away_score",
        )
    )


def get_game_plays(plays: DataFrame, game_id: int | None) -> DataFrame:
    """Return one game's current plays, numbered by start time. The id filter is pushed down to the scan."""
    start_time_window = Window.partitionBy("game_id").orderBy(
        F.desc_nulls_last("play_start_time"), "play_id"
    )
    return (
        current_plays(plays.filter(F.col("game_id") == F.lit(game_id)))
        .withColumn("play_start_time", F.col("secs_remaining") + F.col("play_length"))
        .select(
            "game_id",
            "play_id",
            F.row_number().over(start_time_window).alias("row_no"),
            "half",
            "play_start_time",
            "secs_remaining",
            "description",
            "action_team",
            "home_score",
            "away_score",
        )
    )


def sample_games(plays: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Return the current plays for a random sample of games. Selection depends only on the game id and seed."""
    scaled_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed).cast("bigint"), "game_id"), 11)
        / 2**53
    )
    return current_plays(plays.filter(scaled_hash < fraction)).select(*DISPLAY_COLUMNS)


def label_play_types(plays: DataFrame) -> DataFrame:
    """Label turnovers and fouls in the current plays, and flag layups both with and without dunks."""
    text = F.col("text")
    labels = {
        "play_type": play_type(text),
        "paint_attempt": flag(text.contains("layup")),
        "paint_or_dunk": flag(contains_any(text, *PAINT_PHRASES)),
    }
    return current_plays(with_text(plays).withColumns(labels)).select(
        "game_id", "play_id", *labels
    )


def filter_offensive_rebounds(plays: DataFrame) -> DataFrame:
    """The current plays that are offensive rebounds, team rebounds included."""
    is_rebound = F.lower("description").contains("offensive rebound")
    return current_plays(plays, keep=is_rebound).select(*DISPLAY_COLUMNS)


def with_rebounds(plays: DataFrame) -> DataFrame:
    """Add the two rebound flags and the lower-cased ``rebounder``, which is null on other plays."""
    text = F.col("text")
    return with_text(plays).withColumns(
        {
            "offensive_rebound": flag(text.contains("offensive rebound")),
            "defensive_rebound": flag(text.contains("defensive rebound")),
            "rebounder": extract_rebounder(text),
        }
    )


def provider_possession_change() -> Column:
    """Return 0 if the provider reports the same team in possession before and after the play, otherwise 1."""
    return 1 - flag(F.col("possession_before") == F.col("possession_after"))


def annotate(plays: DataFrame) -> DataFrame:
    """Add rebound flags, rebounder names and possession ids derived from the provider's possession columns."""
    running_window = (
        Window.partitionBy("game_id")
        .orderBy("play_id")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    rebound_cols = ("offensive_rebound", "defensive_rebound")
    return current_plays(with_rebounds(plays)).select(
        *GAME_HEADER_COLUMNS,
        "play_id",
        "secs_remaining_absolute",
        "possession_before",
        "possession_after",
        provider_possession_change().alias("possession_change"),
        F.sum(provider_possession_change()).over(running_window).alias("possession_id"),
        *rebound_cols,
        *(
            F.when(F.col(name) == 1, F.col("rebounder"))
            .otherwise("")
            .alias(f"{name}_player")
            for name in rebound_cols
        ),
    )
