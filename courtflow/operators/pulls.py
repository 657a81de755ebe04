"""Deduplicate the append-only play log to the current plays: one copy of each game's latest pull.

The log has no bound on rows per game: a retry loop can pull a game indefinitely, and a pull can be
loaded any number of times. :func:`current_plays` reduces each game to a few hundred rows, which
makes the per-game windows in the other operators safe.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Games with more rows than this (about 30 pulls) are deduplicated before being shuffled to a single task.
_SKEW_THRESHOLD_ROWS = 10_000


def with_text(plays: DataFrame) -> DataFrame:
    """Add ``text``, the lower-cased description, so that it is computed once per play."""
    return plays.withColumn("text", F.lower("description"))


def filter_latest_pull(df: DataFrame) -> DataFrame:
    """Keep the rows with each game's latest ``pulled_at``. The result is partitioned by game.

    Spark applies the rank filter both before and after the shuffle, so each map task emits only its
    latest pull of each game.
    """
    recency_window = Window.partitionBy("game_id").orderBy(F.desc("pulled_at"))
    return (
        df.withColumn("_pull_no", F.rank().over(recency_window))
        .filter("_pull_no = 1")
        .drop("_pull_no")
    )


def current_plays(plays: DataFrame, keep: Column | None = None) -> DataFrame:
    """Return one row per play from each game's latest pull, partitioned by game.

    Duplicate and retried plays are deduplicated map-side and then shuffled by game and play, so
    neither a hot game nor a heavily duplicated row causes skew. No join is needed.

    ``keep`` is equivalent to filtering the result, but cheaper. Non-matching plays are only needed to
    identify the latest pull, so they share a null deduplication key and only one per game is shuffled.
    """
    if keep is None:
        return filter_latest_pull(_deduplicate_by_slot(plays, "play_id"))
    keyed_plays = plays.withColumn("_slot", F.when(keep, F.col("play_id")))
    return (
        filter_latest_pull(_deduplicate_by_slot(keyed_plays, "_slot"))
        .filter(F.col("_slot").isNotNull())
        .drop("_slot")
    )


def get_clustered_current_plays(plays: DataFrame) -> DataFrame:
    """Variant of :func:`current_plays` for wide rows, range-partitioned and sorted by game for storage.

    A game's rows are shuffled once and stay adjacent, so repeated names compress well. Only skewed games,
    which are necessarily few, are first deduplicated by play. The input is scanned multiple times.
    """
    skewed_games = F.broadcast(
        plays.groupBy("game_id")
        .count()
        .filter(F.col("count") > _SKEW_THRESHOLD_ROWS)
        .select("game_id")
    )
    deduplicated = _deduplicate_by_slot(
        plays.join(skewed_games, "game_id", "left_semi"), "play_id"
    )
    window = Window.partitionBy("game_id").orderBy(F.desc("pulled_at"), "play_id")
    latest_pulled_at = F.first("pulled_at").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    is_duplicate = (F.row_number().over(window) > 1) & F.lag("play_id").over(
        window
    ).eqNullSafe(F.col("play_id"))
    return (
        plays.join(skewed_games, "game_id", "left_anti")
        .unionByName(deduplicated)
        .repartitionByRange("game_id")
        .withColumn(
            "_stands", latest_pulled_at.eqNullSafe(F.col("pulled_at")) & ~is_duplicate
        )
        .filter("_stands")
        .select(*plays.columns)
    )


def play_bitmap_index() -> Column:
    """Return the index of the 64-bit word that holds a play's bit in a deduplication bitmap."""
    return F.shiftright("play_id", 6)


def play_bitmask() -> Column:
    return F.expr("shiftleft(1L, play_id & 63)")


def pull_contents(plays: DataFrame) -> DataFrame:
    """Build a bitmap of each pull's play ids: one row per pull and ``word``, with the bits in ``plays``."""
    return plays.groupBy("game_id", "pulled_at", play_bitmap_index().alias("word")).agg(
        F.bit_or(play_bitmask()).alias("plays")
    )


def _deduplicate_by_slot(plays: DataFrame, key_col: str) -> DataFrame:
    """Keep the most recently pulled row for each game and ``key_col`` value."""
    recency_window = Window.partitionBy("game_id", key_col).orderBy(F.desc("pulled_at"))
    return (
        plays.withColumn("_copy_no", F.row_number().over(recency_window))
        .filter("_copy_no = 1")
        .drop("_copy_no")
    )
