"""Events parsed from play text for building possessions.

The text is searched once, right after the scan, and encoded as an integer bitmask column ``phrases`` with
one bit per phrase. The other expressions here read that bitmask, so descriptions are never shuffled.
"""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtflow.functions.sides import acting_team, opposing_team

# Scorekeeper phrases, matched as substrings of the lower-cased text, even inside a name.
PHRASES = (
    "turnover",
    "steal",
    "made",
    "missed",
    "three point",
    "free throw",
    "made free throw",
    "block",
    "offensive rebound",
    "defensive rebound",
    "end of",
    "deadball",
)

# Maps each event flag to the phrases that set it.
EVENT_PHRASES = {
    "turnover": ("turnover",),
    "steal": ("steal",),
    "shot_attempt": ("made", "missed"),
    "made_shot": ("made",),
    "shot_3pt_flag": ("three point",),
    "free_throw_attempt": ("free throw",),
    "made_free_throw": ("made free throw",),
    "block": ("block",),
    "offensive_rebound": ("offensive rebound",),
    "defensive_rebound": ("defensive rebound",),
}

# Phrases that indicate possession, in priority order, mapped to whether the acting team had the ball.
ACTOR_HAS_BALL = {
    "turnover": True,
    "steal": False,
    "made": True,
    "missed": True,
    "offensive rebound": True,
    "defensive rebound": False,
    "block": False,
}

_PHRASE_BITS = {phrase: 1 << position for position, phrase in enumerate(PHRASES)}


def phrase_bitmask(text: Column) -> Column:
    """Return the ``phrases`` bitmask for lower-cased text, or 0 for null text."""
    bits = (
        text.contains(phrase).cast("int") * bit for phrase, bit in _PHRASE_BITS.items()
    )
    return F.coalesce(reduce(operator.add, bits), F.lit(0))


def has_any_phrase(*phrases: str) -> Column:
    """Check whether the play's bitmask includes any of the given phrases."""
    return F.expr(f"(phrases & {sum(_PHRASE_BITS[phrase] for phrase in phrases)}) != 0")


def event_flag(event: str) -> Column:
    """Return 1 if the play matches the given :data:`EVENT_PHRASES` event, otherwise 0."""
    return has_any_phrase(*EVENT_PHRASES[event]).cast("int")


def infer_possession_team() -> Column:
    """Infer the team in possession from the play text; null if it cannot be determined."""
    actor_has_ball = F.coalesce(
        *(
            F.when(has_any_phrase(phrase), has_ball)
            for phrase, has_ball in ACTOR_HAS_BALL.items()
        )
    )
    return F.when(
        has_any_phrase(*ACTOR_HAS_BALL),
        F.when(actor_has_ball, acting_team()).otherwise(opposing_team()),
    )


def points_from_text() -> Column:
    """Derive the points scored from the play text, ignoring the scoreboard."""
    return (
        F.when(~has_any_phrase("made"), 0)
        .when(has_any_phrase("three point"), 3)
        .when(has_any_phrase("made free throw"), 1)
        .otherwise(2)
    )
