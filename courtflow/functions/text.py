"""Labels and names parsed from a play's text. Parsing functions take the lower-cased description."""

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scorekeeper phrases for turnovers and for shot attempts in the paint.
TURNOVER_PHRASES = ("turnover", "turn over")
PAINT_PHRASES = ("layup", "dunk")

ZONE_POINTS = {"two": 2, "paint": 2, "three": 3}
MADE_SHOTS = tuple(f"{zone}_made" for zone in ZONE_POINTS)
SHOTS = tuple(
    f"{zone}_{result}" for zone in ZONE_POINTS for result in ("made", "missed")
)
OUTCOMES = (*SHOTS, "turnover", "timeout", "clock_reset")
OUTCOME_POINTS = dict.fromkeys(OUTCOMES, 0) | dict(
    zip(MADE_SHOTS, ZONE_POINTS.values())
)

# Matches leading and trailing Unicode whitespace, including tabs and non-breaking spaces.
_TRIM_PATTERN = r"(?U)\A\s+|(?<!\s)\s+\z"


def normalise_text(text: Column) -> Column:
    """Lower-case the text, collapse runs of Unicode whitespace to single spaces and trim it."""
    return F.trim(F.regexp_replace(F.lower(text), r"(?U)\s+", " "))


def contains_any(text: Column, *phrases: str) -> Column:
    """Check whether the text contains any of the phrases; null for null text."""
    return reduce(operator.or_, (text.contains(phrase) for phrase in phrases))


def play_type(text: Column) -> Column:
    """Classify the play as ``Turnover`` or ``Foul``; null if it is neither."""
    return F.when(contains_any(text, *TURNOVER_PHRASES), "Turnover").when(
        text.contains("foul"), "Foul"
    )


def extract_rebounder(text: Column) -> Column:
    """Extract the name before the rebound phrase, preferring offensive over defensive; null if neither occurs."""
    names = (
        F.when(text.contains(phrase), F.substring_index(text, phrase, 1))
        for phrase in ("offensive rebound", "defensive rebound")
    )
    return F.regexp_replace(F.coalesce(*names), _TRIM_PATTERN, "")


def outcome(text: Column) -> Column:
    """Classify the play as one of :data:`OUTCOMES`; null for other plays, such as fouls and free throws."""
    zone = (
        F.when(text.contains("three point"), "three")
        .when(contains_any(text, *PAINT_PHRASES), "paint")
        .otherwise("two")
    )
    return (
        F.when(contains_any(text, *TURNOVER_PHRASES), "turnover")
        .when(text.contains("timeout"), "timeout")
        .when(text.contains("offensive rebound"), "clock_reset")
        .when(text.contains("free throw"), None)
        .when(text.contains(" made "), F.concat(zone, F.lit("_made")))
        .when(text.contains(" missed "), F.concat(zone, F.lit("_missed")))
    )


def outcome_points(label: Column) -> Column:
    """Return the field goal points for an outcome."""
    return F.coalesce(
        *(F.when(label == shot, OUTCOME_POINTS[shot]) for shot in MADE_SHOTS), F.lit(0)
    )
