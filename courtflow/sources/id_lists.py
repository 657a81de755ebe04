"""Game id lists: headerless single-column CSVs that specify which games the pull job fetches."""

import uuid
from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.functions.ids import parse_game_id
from courtflow.schemas import ID_LIST_LINES_SCHEMA
from courtflow.sources import paths
from courtflow.sources.tables import is_table_path

# The pull job's input list, and the file name pattern for dated snapshots.
PULL_LIST_NAME = "game_ids_prod.csv"
SNAPSHOT_PATTERN = r"\Agame_ids_[0-9]{4}-[0-9]{2}-[0-9]{2}\.csv\z"


def snapshot_name(snapshot_date: date) -> str:
    return f"game_ids_{snapshot_date.isoformat()}.csv"


def write_id_list(games_df: DataFrame, folder: str, name: str) -> None:
    """Write the ``game_id`` column to the named list as CSV part files, overwriting any existing list."""
    games_df.select("game_id").write.mode("overwrite").csv(
        paths.join(folder, name), header=False
    )


def write_id_lists(games_df: DataFrame, folder: str, names: Iterable[str]) -> None:
    """Write multiple ``game_id`` lists in one pass, partitioned by the ``name`` column.

    A name with no rows creates no new list, but an existing list with that name is truncated.
    """
    spark = games_df.sparkSession
    staging_dir = paths.join(folder, f"unfinished-{uuid.uuid4().hex}")
    games_df.select("game_id", "name").hint("rebalance", "name").write.partitionBy(
        "name"
    ).csv(staging_dir, header=False)
    existing_names = set(paths.list_names(spark, folder))
    staged_names = set(paths.list_names(spark, staging_dir))
    for name in names:
        partition_paths = [
            paths.join(staging_dir, partition)
            for partition in staged_names & {f"name={name}"}
        ]
        if name in existing_names:
            write_id_list(
                spark.read.schema("game_id bigint").csv(partition_paths), folder, name
            )
        elif partition_paths:
            paths.move(spark, partition_paths[0], paths.join(folder, name))
    paths.remove_own(spark, staging_dir)


def read_id_list(spark: SparkSession, lists_path: str, name: str) -> DataFrame:
    """Read the distinct game ids in a list. Lists are edited by hand, so malformed lines are skipped."""
    lines_df = read_list_lines(spark, lists_path, name)
    return (
        lines_df.select(parse_game_id(F.col("line_text")).alias("game_id"))
        .dropna()
        .distinct()
    )


def read_list_lines(
    spark: SparkSession, lists_path: str, name: str | None = None
) -> DataFrame:
    """Return ``file_name`` and ``line_text`` for every line of the named list, or of all lists by default.

    ``lists_path`` is a folder of lists (each a file or a folder of part files) or a Parquet table of their
    lines. Lines are read as raw text, since a CSV parser would accept ``12,`` and ``12,34`` as id 12.
    """
    if is_table_path(lists_path):
        lines_df = spark.read.schema(ID_LIST_LINES_SCHEMA).parquet(lists_path)
        return lines_df if name is None else lines_df.filter(F.col("file_name") == name)
    list_name = F.regexp_extract("_metadata.file_path", r"([^/]+)(?:/part-[^/]*)?\z", 1)
    return spark.read.text(paths.join(lists_path, name or "*.csv")).select(
        list_name.alias("file_name"), F.col("value").alias("line_text")
    )
