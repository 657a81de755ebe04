"""Reconstruct the shot clock, which the provider does not report, from the plays that reset it.

Under college rules, the clock resets to 30 seconds at the start of a period and on a change of
possession, to 20 after an offensive rebound, and to at least 20 after a defensive foul. A blocked shot
recovered by the offence never touched the rim, so it does not reset the clock. Play text does not give
foul locations, so all fouls are assumed to be in the front court. When the text is missing or omits a
change of possession, the change is detected from the provider's possession columns.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtflow.functions.sides import opponent_of, acting_team_or_null
from courtflow.functions.text import MADE_SHOTS, SHOTS, outcome, outcome_points
from courtflow.operators.pulls import current_plays, with_text
from courtflow.season import HALF_SECONDS, OVERTIME_SECONDS, REGULATION_HALVES

FULL_CLOCK = 30
SHORT_CLOCK = 20

# Maps each action to (keyword, regex); the first match classifies the play. Unlike the event flags,
# these match whole words in context, so a player named Blockley is not parsed as a block. The keyword
# is a cheap substring prefilter: the regex only runs on text that contains it.
_ACTION_PATTERNS = {
    "offensive_rebound": ("offensive", r"\boffensive\s+rebound\b"),
    "defensive_rebound": ("defensive", r"\bdefensive\s+rebound\b"),
    "team_rebound": ("deadball", r"\bdeadball\b"),
    "foul": ("foul", r"\bfoul\s+on\b"),
    "turnover": ("turn", r"\bturn\s*over\b"),
    "miss": ("missed", r"\smissed\s"),
    "free_throw": ("throw", r"\smade\s+free\s+throw\b"),
    "basket": ("made", r"\smade\s"),
    "steal": ("steal", r"\ssteal\W*\z"),
    "block": ("block", r"\sblock\W*\z"),
}
_OFFENSIVE_ACTIONS = ("basket", "free_throw", "miss", "turnover", "offensive_rebound")
_DEFENSIVE_ACTIONS = ("defensive_rebound", "steal", "block")
_ACTOR_HAS_BALL_AFTER = (
    "miss",
    "offensive_rebound",
    "defensive_rebound",
    "team_rebound",
    "steal",
)
_OPPONENT_HAS_BALL_AFTER = ("basket", "free_throw", "turnover", "block")
_FULL_RESETS = (
    "basket",
    "free_throw",
    "turnover",
    "steal",
    "defensive_rebound",
    "change_of_possession",
)


def reconstruct_shot_clock(plays: DataFrame) -> DataFrame:
    """Return one row per current play with the shot clock at the time of the play.

    ``offence`` is the team in possession and ``last_reset`` is the event that last reset the clock.
    ``time_to_shoot`` is the minimum of ``shot_clock`` and the time left in the period. ``overrun``
    flags an already expired clock, which suggests missing plays. ``resets_to`` is the new clock
    value if the play itself resets it.
    """
    period_left = F.col("period_left")
    new_clock = F.col("new_clock")
    period_length = F.when(F.col("half") <= REGULATION_HALVES, HALF_SECONDS).otherwise(
        OVERTIME_SECONDS
    )
    # Track the clock as a deadline: the time left in the period when the shot clock expires.
    deadlines = {
        "deadline": F.coalesce(
            _previous_non_null(period_left - new_clock), period_length - FULL_CLOCK
        ),
        "foul_deadline": _previous_non_null(
            F.when(F.col("defensive_foul"), period_left - SHORT_CLOCK)
        ),
        "set_by": F.coalesce(
            _previous_non_null(F.when(new_clock.isNotNull(), F.col("action"))),
            F.lit("period_start"),
        ),
    }
    raw_clock = period_left - F.least("deadline", "foul_deadline")
    shot_clock = F.least(F.greatest(raw_clock, F.lit(0)), F.lit(FULL_CLOCK))
    foul_reset = F.when(
        F.col("defensive_foul") & (raw_clock < SHORT_CLOCK), SHORT_CLOCK
    )
    return (
        _mark_resets(current_plays(_parse_actions(plays)))
        .withColumns(deadlines)
        .select(
            "game_id",
            "play_id",
            "half",
            "secs_remaining",
            "offence",
            "outcome",
            F.when(F.col("foul_deadline") < F.col("deadline"), "foul")
            .otherwise(F.col("set_by"))
            .alias("last_reset"),
            shot_clock.alias("shot_clock"),
            F.greatest(F.least(shot_clock, period_left), F.lit(0)).alias(
                "time_to_shoot"
            ),
            (raw_clock < 0).alias("overrun"),
            F.coalesce(new_clock, foul_reset).alias("resets_to"),
        )
    )


def _previous_non_null(value: Column) -> Column:
    """Return the last non-null value among the period's earlier plays, in clock order to handle late entries."""
    period_window = Window.partitionBy("game_id", "half").orderBy(
        F.desc("secs_remaining"), "play_id"
    )
    return F.last(value, ignorenulls=True).over(
        period_window.rowsBetween(Window.unboundedPreceding, -1)
    )


def _mark_resets(plays: DataFrame) -> DataFrame:
    """Track possession to add the ``offence``, ``new_clock`` and ``defensive_foul`` columns."""
    action = F.col("action")
    actor = F.col("actor")
    holder = F.col("holder")

    def resolve_team(
        actor_actions: tuple[str, ...], opponent_actions: tuple[str, ...]
    ) -> Column:
        return F.when(action.isin(*actor_actions), actor).when(
            action.isin(*opponent_actions) & actor.isNotNull(), opponent_of(actor)
        )

    team_rebound_type = F.when(actor == holder, "offensive_rebound").otherwise(
        "defensive_rebound"
    )
    is_short_reset = (action == "offensive_rebound") & ~F.col(
        "action_before"
    ).eqNullSafe("block")
    next_holder = F.coalesce(
        "handed_to", resolve_team(_ACTOR_HAS_BALL_AFTER, _OPPONENT_HAS_BALL_AFTER)
    )
    is_implicit_change = F.col("handed_to").isNotNull() & ~action.isin(
        *_FULL_RESETS
    ).eqNullSafe(True)
    return (
        plays.withColumns(
            {
                "holder": _previous_non_null(next_holder),
                "action_before": _previous_non_null(action),
            }
        )
        .withColumns(
            {
                "offence": F.coalesce(
                    resolve_team(_OFFENSIVE_ACTIONS, _DEFENSIVE_ACTIONS), holder
                ),
                "defensive_foul": (action == "foul") & (actor != holder),
                "action": F.when(action == "team_rebound", team_rebound_type).otherwise(
                    action
                ),
            }
        )
        .withColumn(
            "action",
            F.when(is_implicit_change, "change_of_possession").otherwise(action),
        )
        .withColumn(
            "new_clock",
            F.when(action.isin(*_FULL_RESETS), FULL_CLOCK).when(
                is_short_reset, SHORT_CLOCK
            ),
        )
    )


def _parse_actions(plays: DataFrame) -> DataFrame:
    text = F.col("text")
    action_exprs = (
        F.when(text.contains(keyword) & text.rlike(f"(?U){pattern}"), action)
        for action, (keyword, pattern) in _ACTION_PATTERNS.items()
    )
    second_half_offset = F.when(
        F.col("half") < REGULATION_HALVES, HALF_SECONDS
    ).otherwise(0)
    return (
        with_text(plays)
        .withColumn("action_team", F.lower("action_team"))
        .withColumns(
            {
                "action": F.coalesce(*action_exprs),
                "outcome": outcome(text),
                "actor": acting_team_or_null(),
                "handed_to": F.when(
                    F.col("possession_before") != F.col("possession_after"),
                    F.col("possession_after"),
                ),
                "period_left": F.col("secs_remaining") - second_half_offset,
            }
        )
    )


def summarize_outcomes_by_time_left(plays_with_clock: DataFrame) -> DataFrame:
    """Aggregate shot selection, accuracy and turnovers by ``time_to_shoot``, excluding clock overruns."""
    label = F.col("outcome")
    shot_count = F.count_if(label != "turnover")
    return (
        plays_with_clock.filter(label.isin(*SHOTS, "turnover") & ~F.col("overrun"))
        .groupBy("time_to_shoot")
        .agg(
            shot_count.alias("shots"),
            F.count_if(label == "turnover").alias("turnovers"),
            F.try_divide(F.count_if(label.startswith("three")), shot_count).alias(
                "three_share"
            ),
            F.try_divide(F.count_if(label.isin(*MADE_SHOTS)), shot_count).alias(
                "made_share"
            ),
            F.try_divide(F.sum(outcome_points(label)), shot_count).alias(
                "points_per_shot"
            ),
        )
    )
