"""Load landed files: append them to the play log, or merge them into the current plays table.

Both paths read each file once to validate and decode it, then select each game's copy using only the keys.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.jobs.warehouse import Warehouse
from courtflow.schemas import FROM_FILE, PLAYS_SCHEMA
from courtflow.session import run_concurrently, temporary_setting
from courtflow.sources import paths
from courtflow.sources.keyed_table import KeyedTable
from courtflow.sources.landing import validate_files, extract_plays, read_landing
from courtflow.sources.scratch import materialize_with_metrics

# Each row of a packed landing table is a whole file, so the default batch size of 4096 would exhaust task memory.
_FILES_PER_READ = "256"


def check_files(
    files: DataFrame, quarantine: KeyedTable, with_plays: bool = False
) -> DataFrame:
    """Materialize and return the result of ``validate_files``, upserting rejected files into the quarantine table."""
    is_rejected = F.col("status") != "ok"
    with temporary_setting(
        files.sparkSession, "spark.sql.parquet.columnarReaderBatchSize", _FILES_PER_READ
    ):
        validated, metrics = materialize_with_metrics(
            validate_files(files, with_plays), refused=F.count_if(is_rejected)
        )
    if metrics["refused"]:
        quarantine.replace(validated.filter(is_rejected))
    return validated


def select_latest_files(validated: DataFrame) -> DataFrame:
    """Return the latest valid file for each game, breaking ties by the greatest file name."""
    sort_key = F.struct(F.col("modified_at").alias("pulled_at"), "file_name")
    return (
        validated.select(F.explode("game_ids").alias("game_id"), sort_key.alias("copy"))
        .groupBy("game_id")
        .agg(F.max("copy").alias("copy"))
        .select("game_id", "copy.*")
    )


def append_landed_games(
    spark: SparkSession, landing_path: str, play_log_path: str, quarantine: KeyedTable
) -> DataFrame:
    """Append the latest copy of each landed game to the play log and return its deduplicated plays.

    The append is idempotent: already logged plays are skipped individually, so a rerun completes
    a partial write without adding duplicates.
    """
    validated = check_files(
        read_landing(spark, landing_path), quarantine, with_plays=True
    )
    latest_files, metrics = materialize_with_metrics(
        select_latest_files(validated), oldest=F.min(F.unix_micros("pulled_at"))
    )
    plays = new_plays = extract_plays(validated, latest_files)
    if paths.exists(spark, play_log_path):
        join_keys = ["game_id", "pulled_at", "play_id"]
        since_oldest = F.col("pulled_at") >= F.timestamp_micros(
            F.lit(metrics["oldest"]).cast("bigint")
        )
        logged_keys = (
            spark.read.schema(PLAYS_SCHEMA)
            .parquet(play_log_path)
            .filter(since_oldest)
            .select(*join_keys)
            .distinct()
        )
        new_plays = plays.join(logged_keys, join_keys, "left_anti")
    new_plays.select(*PLAYS_SCHEMA.names).write.mode("append").parquet(play_log_path)
    return plays


def merge_files(
    files: DataFrame,
    warehouse: Warehouse,
    source: str = FROM_FILE,
    names_break_ties: bool = False,
) -> DataFrame:
    """Upsert landed games into the plays table without scanning it, and return the action taken for each game.

    ``action`` is ``inserted``, ``replaced`` or ``skipped``. A strictly newer copy replaces the entire stored
    game in one atomic write. With ``names_break_ties``, so does a copy with the same timestamp and a greater
    file name, which makes the result independent of how files are batched across merges.
    """
    validate = partial(check_files, files, warehouse.quarantine, with_plays=True)
    validated, copies = run_concurrently(
        warehouse.spark, validate, warehouse.read_copies
    )
    stored_copies = copies.withColumnsRenamed(
        {"pulled_at": "stored_at", "file_name": "stored_name"}
    )
    is_newer = F.col("pulled_at") > F.col("stored_at")
    if names_break_ties:
        is_newer |= (F.col("pulled_at") == F.col("stored_at")) & (
            F.col("file_name") > F.col("stored_name")
        )
    action = (
        F.when(F.col("stored_at").isNull(), "inserted")
        .when(is_newer, "replaced")
        .otherwise("skipped")
    )
    should_upsert = F.col("action") != "skipped"
    merge_actions, metrics = materialize_with_metrics(
        select_latest_files(validated)
        .join(stored_copies, "game_id", "left")
        .select(
            "game_id",
            "file_name",
            action.alias("action"),
            F.zeroifnull("play_count").alias("plays_before"),
        ),
        taken=F.count_if(should_upsert),
    )
    if metrics["taken"]:
        warehouse.plays.replace(
            extract_plays(validated, merge_actions.filter(should_upsert)).withColumn(
                "source", F.lit(source)
            )
        )
    return merge_actions.drop("file_name")


def merge_report(merge_actions: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Return one row per stored game after :func:`merge_files`; games with no landed copy are ``untouched``."""
    return (
        warehouse.read_copies()
        .join(merge_actions, "game_id", "left")
        .select(
            "game_id",
            F.coalesce("action", F.lit("untouched")).alias("action"),
            F.coalesce("plays_before", "play_count").alias("plays_before"),
            F.col("play_count").alias("plays_after"),
            "pulled_at",
            "home_score",
            "away_score",
        )
    )


def merge_and_refresh(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Merge the files, recompute possessions for the changed games, and return a before/after comparison."""
    states_before = warehouse.read_states().alias("before")
    changed_games = (
        merge_files(files, warehouse)
        .filter(F.col("action") != "skipped")
        .select("game_id")
    )
    return (
        changed_games.join(states_before, "game_id", "left")
        .join(warehouse.read_states().alias("after"), "game_id", "left")
        .select(
            "game_id",
            *(
                F.zeroifnull(f"{snapshot}.{metric}").alias(f"{metric}_{snapshot}")
                for metric in ("rows", "points")
                for snapshot in ("before", "after")
            ),
            F.coalesce("after.completed", F.lit(False)).alias("completed"),
        )
    )
