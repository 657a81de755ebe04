"""Group plays into possessions and drop the games that fail score reconciliation.

Every window and aggregation here includes ``game_id`` in its keys, so the whole pipeline runs in a
single stage after the shuffle by game.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtflow.functions.events import event_flag, infer_possession_team
from courtflow.functions.numeric import flag, sum_where
from courtflow.functions.sides import SIDES, opponent_of
from courtflow.operators.scoring import (
    parse_log,
    score_plays,
    split_play_window,
    split_points,
)
from courtflow.schemas import GAME_HEADER_COLUMNS
from courtflow.season import REGULATION_SECONDS

# A possession id can be shared by two teams, or by a team and an unknown one, so the team is part of the key.
POSSESSION_KEY = (*GAME_HEADER_COLUMNS, "possession_id", "poss_team")

POINTS_COLUMN_BY_SIDE = {"home": "home_poss_score", "away": "away_poss_points"}


def build_possessions(plays: DataFrame) -> DataFrame:
    """Build the possession view from the play log, keeping only games whose scores reconcile."""
    return valid_possessions(parse_log(plays))


def valid_possessions(parsed: DataFrame) -> DataFrame:
    """Build the possession view from parsed plays already deduplicated to one copy of each game."""
    return drop_invalid_games(build_all_possessions(parsed))


def build_all_possessions(parsed: DataFrame) -> DataFrame:
    """Build possessions from parsed plays, including games that fail score reconciliation."""
    return aggregate_possessions(assign_possessions(parsed))


def assign_possessions(parsed: DataFrame) -> DataFrame:
    """Add the offensive and defensive teams, start time and possession id to each possession play.

    Possession goes to the scoring side, falling back to the team inferred from the text of this row or
    the previous two. The lookback is deliberately short: after a longer gap the team stays null.
    """
    play_window = split_play_window()
    # Use a range frame so that both rows of a split play get the same possession id.
    running_window = (
        Window.partitionBy("game_id")
        .orderBy("seq")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    team = F.col("poss_team")
    previous_team = F.col("team_before")
    scoring_teams = (F.when(F.col("side") == side, F.col(side)) for side in SIDES)
    lagged_teams = (
        F.lag("evident_team", offset).over(play_window) for offset in (1, 2)
    )
    previous_clock = F.lag("secs_remaining").over(play_window)
    return (
        split_points(score_plays(parsed))
        .withColumn("evident_team", infer_possession_team())
        .withColumns(
            {
                "poss_team": F.coalesce(*scoring_teams, "evident_team", *lagged_teams),
                "starting_secs": F.when(
                    F.col("seq") == 1, REGULATION_SECONDS
                ).otherwise(previous_clock),
            }
        )
        .withColumns(
            {
                "def_team": opponent_of(team),
                "team_before": F.lag(team).over(play_window),
            }
        )
        .withColumn(
            "change_in_possession",
            flag(previous_team.isNull() | (previous_team != team)),
        )
        .withColumn("possession_id", F.sum("change_in_possession").over(running_window))
        .drop("evident_team", "team_before")
    )


def aggregate_possessions(assigned_plays: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate plays to one row per possession, with timing, points, event counts and any ``extra_aggs``."""
    has_possession = {side: F.col("poss_team") == F.col(side) for side in SIDES}
    return assigned_plays.groupBy(*POSSESSION_KEY).agg(
        opponent_of(F.col("poss_team")).alias("def_team"),
        F.when(has_possession["away"], "away")
        .otherwise("home")
        .alias("poss_team_home_away"),
        F.max("starting_secs").alias("possession_start_time"),
        F.min("secs_remaining").alias("possession_end_time"),
        F.max("home_score").alias("home_score"),
        F.max("away_score").alias("away_score"),
        F.sum("play_length").alias("play_length"),
        F.sum("points").alias("possession_points"),
        *(
            F.when(has_possession[side], F.sum("points")).otherwise(0.0).alias(name)
            for side, name in POINTS_COLUMN_BY_SIDE.items()
        ),
        *(F.sum(count).alias(name) for name, count in _box_score_counts().items()),
        *extra_aggs,
    )


def _box_score_counts() -> dict[str, Column]:
    """Return the per-play counts to sum per possession. Unlike the event flags, shot counts exclude free throws."""
    return {
        "turnover": event_flag("turnover"),
        "steal": event_flag("steal"),
        "shot_attempt": event_flag("shot_attempt") - event_flag("free_throw_attempt"),
        "made_shot": event_flag("made_shot") - event_flag("made_free_throw"),
        "three_point_shot": event_flag("shot_3pt_flag"),
        "free_throw_attempt": event_flag("free_throw_attempt"),
        "free_throw_made": event_flag("made_free_throw"),
        "block": event_flag("block"),
        "offensive_rebound": event_flag("offensive_rebound"),
        "defensive_rebound": event_flag("defensive_rebound"),
    }


def mark_invalid_games(possessions: DataFrame) -> DataFrame:
    """Flag the games that :func:`invalid_games` reports as ``invalid``, without computing possessions twice."""
    header_window = Window.partitionBy(*GAME_HEADER_COLUMNS)
    is_mismatch = F.sum("home_poss_score").over(header_window) != F.max(
        "home_score"
    ).over(header_window)
    return (
        possessions.withColumn("mismatch", flag(is_mismatch))
        .withColumn(
            "invalid", F.max("mismatch").over(Window.partitionBy("game_id")) == 1
        )
        .drop("mismatch")
    )


def drop_invalid_games(possessions: DataFrame) -> DataFrame:
    return mark_invalid_games(possessions).filter(~F.col("invalid")).drop("invalid")


def _reconcile_scores(possessions: DataFrame) -> DataFrame:
    """Compare total possession points with the scoreboard per game header. Only the home score is validated."""
    agg_exprs = []
    for side in SIDES:
        has_possession = F.col("poss_team") == F.col(side)
        agg_exprs += [
            sum_where(has_possession, F.col("possession_points")).alias(
                f"calc_{side}_score"
            ),
            F.count_if(has_possession).alias(f"calc_{side}_poss"),
            F.max(f"{side}_score").alias(f"actual_{side}_score"),
        ]
    return (
        possessions.groupBy(*GAME_HEADER_COLUMNS)
        .agg(
            *agg_exprs,
            F.count("*").alias("rows"),
            F.bool_or(_reaches_buzzer()).alias("reaches_buzzer"),
        )
        .withColumn(
            "mismatch", flag(F.col("calc_home_score") != F.col("actual_home_score"))
        )
    )


def _reaches_buzzer() -> Column:
    return F.col("possession_end_time") == 0


def invalid_games(possessions: DataFrame) -> DataFrame:
    """Return the games from :func:`build_all_possessions` whose home points differ from a non-null home score."""
    return (
        _reconcile_scores(possessions)
        .filter("mismatch = 1")
        .drop("mismatch", "rows", "reaches_buzzer")
    )


def compute_game_states(possessions: DataFrame) -> DataFrame:
    """Compute each game's row count and ``invalid`` and ``completed`` flags from :func:`build_all_possessions`."""
    is_invalid = F.max("mismatch") == 1
    return (
        _reconcile_scores(possessions)
        .groupBy("game_id")
        .agg(
            F.sum("rows").alias("rows"),
            is_invalid.alias("invalid"),
            (F.bool_or("reaches_buzzer") & ~is_invalid).alias("completed"),
        )
    )


def game_totals(marked: DataFrame) -> DataFrame:
    """Aggregate :func:`mark_invalid_games` output to each game's state and its ``rows`` and ``points`` in the view."""
    is_valid = ~F.col("invalid")
    return marked.groupBy("game_id", "invalid").agg(
        F.count_if(is_valid).alias("rows"),
        sum_where(is_valid, F.col("possession_points")).alias("points"),
        F.bool_or(is_valid & _reaches_buzzer()).alias("completed"),
    )


def game_summary(possessions: DataFrame) -> DataFrame:
    """Sum possession points per game and side."""
    return possessions.groupBy(*GAME_HEADER_COLUMNS).agg(
        *(F.sum(name).alias(name) for name in POINTS_COLUMN_BY_SIDE.values())
    )


def score_audit(possessions: DataFrame) -> DataFrame:
    """Compare running possession points with the scoreboard. The first nonzero gap shows where they diverge."""
    running_window = (
        Window.partitionBy("game_id")
        .orderBy("possession_id")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    totals = {
        f"{side}_score_calc": F.sum(name).over(running_window)
        for side, name in POINTS_COLUMN_BY_SIDE.items()
    }
    audit_cols = []
    for side in SIDES:
        score = F.col(f"{side}_score")
        calculated = F.col(f"{side}_score_calc")
        audit_cols += [score, calculated, (score - calculated).alias(f"{side}_gap")]
    return possessions.withColumns(totals).select(*POSSESSION_KEY, *audit_cols)
