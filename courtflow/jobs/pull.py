"""Fetch the requested games from the provider's feed and write them to the landing folder."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtflow.sources.id_lists import PULL_LIST_NAME, read_id_list
from courtflow.sources.landing import write_game_files, record_arrivals
from courtflow.sources.scratch import materialize

NOT_IN_FEED_ERROR = "the feed has no plays of this game"


def pull_games(
    feed: DataFrame,
    lists_path: str,
    landing_folder: str,
    list_name: str = PULL_LIST_NAME,
) -> DataFrame:
    """Land every game in the id list, overwriting earlier copies, and return one status row per id.

    A game that is missing from the feed, or whose file cannot be written, is reported as ``failed``
    with an ``error``. It produces no file and does not block other games.
    """
    requested_ids = read_id_list(feed.sparkSession, lists_path, list_name)
    is_landed = F.col("play_count").isNotNull() & F.col("error").isNull()
    report = requested_ids.join(
        write_game_files(get_requested_plays(feed, requested_ids), landing_folder),
        "game_id",
        "left",
    ).select(
        "game_id",
        F.when(is_landed, "landed").otherwise("failed").alias("status"),
        F.when(is_landed, F.col("play_count")).otherwise(0).alias("play_count"),
        F.when(is_landed, F.col("last_play_id")).alias("last_play_id"),
        F.when(is_landed, F.col("file_name")).alias("file_name"),
        F.when(~is_landed, F.coalesce("error", F.lit(NOT_IN_FEED_ERROR))).alias(
            "error"
        ),
        "modified_at",
    )
    report = materialize(report)
    record_arrivals(report.filter("status = 'landed'"), landing_folder)
    return report.drop("modified_at")


def get_requested_plays(feed: DataFrame, requested_ids: DataFrame) -> DataFrame:
    """Return the feed's deduplicated plays for the requested games.

    Whether or not the id list is broadcast, plays are shuffled once, by game, and later steps reuse that partitioning.
    """
    row_number = F.row_number().over(
        Window.partitionBy("game_id", "play_id").orderBy("play_id")
    )
    requested_plays = feed.join(requested_ids, "game_id", "left_semi").repartition(
        "game_id"
    )
    return (
        requested_plays.withColumn("_copy_no", row_number)
        .filter("_copy_no = 1")
        .drop("_copy_no")
    )
