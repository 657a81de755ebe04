"""Derive points from raw plays: flag events, order plays, repair scores and split plays where both sides score."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from courtflow.functions.events import (
    EVENT_PHRASES,
    event_flag,
    infer_possession_team,
    phrase_bitmask,
    has_any_phrase,
    points_from_text,
)
from courtflow.functions.sides import SIDES
from courtflow.operators.pulls import current_plays, with_text
from courtflow.schemas import GAME_HEADER_COLUMNS
from courtflow.season import REGULATION_SECONDS

# Play columns needed to build possessions, in addition to those derived from the play text.
PLAY_FACT_COLUMNS = (
    *GAME_HEADER_COLUMNS,
    "play_id",
    "half",
    "secs_remaining",
    "play_length",
    "action_team",
    "home_score",
    "away_score",
    "pulled_at",
)


def parse_plays(plays: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Project each play to :data:`PLAY_FACT_COLUMNS`, ``phrases`` and ``has_text``. Supports streaming.

    ``extra_cols`` may reference the lower-cased ``text`` and are passed through all downstream stages.
    """
    return with_text(plays).select(
        *PLAY_FACT_COLUMNS,
        phrase_bitmask(F.col("text")).alias("phrases"),
        F.col("description").isNotNull().alias("has_text"),
        *extra_cols,
    )


def parse_log(plays: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Apply :func:`parse_plays` to the play log, keeping each game's latest pull and dropping duplicates."""
    return current_plays(parse_plays(plays, *extra_cols))


def flag_events(parsed: DataFrame) -> DataFrame:
    """Return one row per play with the ten event flags and the inferred team in possession."""
    return parsed.select(
        "game_id",
        "play_id",
        infer_possession_team().alias("poss_team_obvious"),
        *(event_flag(event).alias(event) for event in EVENT_PHRASES),
    )


def score_plays(parsed: DataFrame) -> DataFrame:
    """Number each game's plays (``seq``), repair their scores and add each side's points.

    Plays are sorted by total score before ``play_id`` to correct out-of-order entries.
    Points are the deltas between repaired scores, so a score correction appears as negative points.
    """
    play_window = Window.partitionBy("game_id").orderBy(
        "half", F.asc_nulls_last("total_score"), "play_id"
    )
    first_play_length = F.when(
        F.col("play_id") == 1, REGULATION_SECONDS - F.col("secs_remaining")
    )

    def previous_score(side: str) -> Column:
        return F.lag(f"{side}_score").over(play_window)

    return (
        parsed.withColumns(
            {
                "total_score": F.col("home_score") + F.col("away_score"),
                "play_length": first_play_length.otherwise(F.col("play_length")),
            }
        )
        .select(
            "*",
            F.row_number().over(play_window).alias("seq"),
            *(previous_score(side).alias(f"{side}_before") for side in SIDES),
        )
        .withColumns({f"{side}_score": _repaired_score(side) for side in SIDES})
        .withColumns(
            {
                f"{side}_points_play": F.col(f"{side}_score")
                - F.coalesce(previous_score(side), F.lit(0))
                for side in SIDES
            }
        )
        .drop("total_score", "home_before", "away_before")
    )


def _repaired_score(side: str) -> Column:
    """Correct the score where it is unreliable: on "End of" rows and for the acting side of a game's first play."""
    is_opening_action = (F.col("seq") == 1) & (F.col("action_team") == side)
    return (
        F.when(has_any_phrase("end of"), F.col(f"{side}_before"))
        .when(is_opening_action, points_from_text().cast("double"))
        .otherwise(F.col(f"{side}_score"))
    )


def is_possession_play() -> Column:
    """Return whether a scored play is a live-ball team or buzzer play, or adds points without a description."""
    is_team_play_or_buzzer = F.col("action_team").isNotNull() | (
        F.col("secs_remaining") == 0
    )
    has_points = F.col("home_points_play") + F.col("away_points_play") > 0
    return (
        F.when(F.col("has_text"), is_team_play_or_buzzer & ~has_any_phrase("deadball"))
        .when(has_points, True)
        .otherwise(False)
    )


def split_points(scored_plays: DataFrame) -> DataFrame:
    """Explode possession plays to one row per scoring ``side`` (``none`` if neither), with its ``points``.

    Both scores can increase at once when the provider's feed is missing plays; such a play yields two rows.
    """
    home_scored, away_scored = (F.col(f"{side}_points_play") != 0 for side in SIDES)
    scoring_sides = (
        F.when(home_scored & away_scored, F.lit(["home", "away"]))
        .when(home_scored, F.lit(["home"]))
        .when(away_scored, F.lit(["away"]))
        .otherwise(F.lit(["none"]))
    )
    side_points = {
        f"{side}_points_play": F.when(
            F.col("side") == side, F.col(f"{side}_points_play")
        ).otherwise(0.0)
        for side in SIDES
    }
    return (
        scored_plays.filter(is_possession_play())
        .withColumn("side", F.explode(scoring_sides))
        .withColumns(side_points)
        .withColumn("points", F.col("home_points_play") + F.col("away_points_play"))
    )


def find_uncounted_points(scored_plays: DataFrame) -> DataFrame:
    """Return the plays with nonzero points that :func:`split_points` filters out, with the ``reason`` for each."""
    has_score_change = (F.col("home_points_play") != 0) | (
        F.col("away_points_play") != 0
    )
    reason = (
        F.when(~F.col("has_text"), "no_text")
        .when(has_any_phrase("deadball"), "deadball")
        .otherwise("no_side")
    )
    return scored_plays.filter(has_score_change & ~is_possession_play()).select(
        "game_id",
        "play_id",
        "seq",
        reason.alias("reason"),
        "home_points_play",
        "away_points_play",
    )


def split_play_window() -> WindowSpec:
    """Return a per-game window over :func:`split_points` rows in play order, with a split play's home row first."""
    return Window.partitionBy("game_id").orderBy("seq", F.desc("side"))
