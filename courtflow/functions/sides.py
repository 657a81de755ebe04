"""Map the sides ``home`` and ``away`` to team names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SIDES = ("home", "away")


def acting_team() -> Column:
    """Return the team that made the play. Any side other than exactly ``away``, including null, means home."""
    return F.when(F.col("action_team") == "away", F.col("away")).otherwise(
        F.col("home")
    )


def opposing_team() -> Column:
    """Return the opponent of :func:`acting_team`."""
    return F.when(F.col("action_team") == "away", F.col("home")).otherwise(
        F.col("away")
    )


def acting_team_or_null() -> Column:
    """Like :func:`acting_team`, but null unless the side is exactly ``home`` or ``away``."""
    return F.when(F.col("action_team").isin(*SIDES), acting_team())


def opponent_of(team: Column) -> Column:
    """Return the home team if ``team`` is the away team, otherwise the away team (including for null)."""
    return F.when(team == F.col("away"), F.col("home")).otherwise(F.col("away"))
