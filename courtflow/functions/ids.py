"""Parse and format the game ids used in schedule pages, hand-edited lists and file names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Up to 18 digits always fit a bigint.
_ID_PATTERN = "([0-9]{1,18})"


def parse_game_id(text: Column) -> Column:
    """Parse a digits-only game id, ignoring surrounding ASCII whitespace; null if invalid."""
    return F.regexp_extract(text, rf"\A\s*{_ID_PATTERN}\s*\z", 1).try_cast("bigint")


def parse_file_game_id(file_name: Column) -> Column:
    """Parse the game id from the second token of a file name split on ``.`` and ``_``; null if invalid."""
    return F.regexp_extract(
        file_name, rf"\A[^._]*[._]{_ID_PATTERN}(?:[._]|\z)", 1
    ).try_cast("bigint")


def landed_file_name(game_id: Column) -> Column:
    """Return the landing file name for a game."""
    return F.format_string("pbp_%s.arrow", game_id)
