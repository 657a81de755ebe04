"""The landing zone: one Feather file per pulled game.

A landing path is either a folder of these files or a Parquet table with one row per file. Both are
read as ``file_name`` and ``modified_at``, plus either the file's ``content`` or its parent ``folder``.
Use the Parquet format at volumes where file listing becomes the bottleneck.
"""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from courtflow.functions.ids import landed_file_name
from courtflow.schemas import (
    FEED_PLAYS_SCHEMA,
    LANDED_PLAYS_SCHEMA,
    LANDING_FILES_SCHEMA,
    REQUIRED_PLAY_COLUMNS,
)
from courtflow.sources import feather, paths
from courtflow.sources.scratch import materialize_with_metrics, short_lived_tables
from courtflow.sources.tables import is_table_path, build_rate_limited_reader

VALIDATION_COLUMNS = (
    "file_name",
    "status",
    "row_count",
    "missing_columns",
    "extra_columns",
    "error",
)

# The arrival log: a landing subfolder that records the name and modification time of every landed file.
ARRIVALS_DIR = "arrivals"

_ARRIVAL_SCHEMA = "file_name string, modified_at timestamp"
_VALIDATION_SCHEMA = (
    "file_name string, modified_at timestamp, status string, row_count bigint, "
    "missing_columns int, extra_columns int, error string, game_ids array<bigint>"
)
_WRITE_REPORT_SCHEMA = "game_id bigint, play_id int, file_name string, play_count bigint, millis bigint, error string"


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per landed file, as input for :func:`validate_files`."""
    if is_table_path(path):
        return spark.read.schema(LANDING_FILES_SCHEMA).parquet(path)
    return with_landing_folder(_list_folder(spark, path), path)


def with_landing_folder(files: DataFrame, folder: str) -> DataFrame:
    """Select ``file_name`` and ``modified_at``, and add the qualified ``folder`` that tasks will read from."""
    qualified_path = paths.qualify_path(files.sparkSession, folder)
    return files.select(
        "file_name", "modified_at", F.lit(qualified_path).alias("folder")
    )


def _list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List files in a task, because Spark's file sources keep all names in memory and skip empty and hidden files."""
    folders = spark.range(1, numPartitions=1).select(
        F.lit(paths.qualify_path(spark, folder)).alias("folder")
    )
    listing = folders.mapInArrow(feather.list_files, "file_name string, millis bigint")
    return listing.select(
        "file_name", F.timestamp_millis("millis").alias("modified_at")
    )


def record_arrivals(files: DataFrame, folder: str) -> None:
    """Append files to the folder's arrival log so that streams pick them up. Safe for concurrent writers."""
    files.select("file_name", "modified_at").write.parquet(
        paths.join(folder, ARRIVALS_DIR, uuid.uuid4().hex)
    )


def record_external_arrivals(spark: SparkSession, folder: str) -> None:
    """Record files that were added to the folder or overwritten outside of a pull."""
    files = _list_folder(spark, folder)
    arrivals_path = paths.join(folder, ARRIVALS_DIR)
    if not paths.exists(spark, arrivals_path):
        record_arrivals(files, folder)
        return
    with short_lived_tables(spark):
        recorded = spark.read.schema(_ARRIVAL_SCHEMA).parquet(
            arrivals_path, recursiveFileLookup=True
        )
        unrecorded, metrics = materialize_with_metrics(
            files.join(recorded, files.columns, "left_anti"), files=F.count("*")
        )
        if metrics["files"]:
            record_arrivals(unrecorded, folder)


def stream_landing_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a folder's existing files and any that are later added to its arrival log.

    A plain file stream would process each name only once, but a re-pulled game lands under the same name.
    """
    record_external_arrivals(spark, folder)
    reader = build_rate_limited_reader(spark, files_per_batch).schema(_ARRIVAL_SCHEMA)
    return with_landing_folder(
        reader.parquet(paths.join(folder, ARRIVALS_DIR), recursiveFileLookup=True),
        folder,
    )


def validate_files(files: DataFrame, with_plays: bool = False) -> DataFrame:
    """Validate each file against the play schema, and list the ``game_ids`` of valid files.

    ``status`` is the first applicable value of ``unreadable``, ``bad_schema``, ``no_rows``, ``bad_rows``
    and ``ok``. Extra columns and missing optional columns are counted but do not fail validation.
    ``with_plays`` also returns the plays from valid files, as rows with a null ``status``.
    """
    schema = StructType(
        [
            *StructType.fromDDL(_VALIDATION_SCHEMA),
            *(FEED_PLAYS_SCHEMA if with_plays else ()),
        ]
    )
    validate = partial(
        feather.inspect,
        to_arrow_schema(FEED_PLAYS_SCHEMA),
        REQUIRED_PLAY_COLUMNS,
        to_arrow_schema(schema),
    )
    return _repartition_files(files).mapInArrow(validate, schema)


def extract_plays(validated: DataFrame, copies: DataFrame) -> DataFrame:
    """Extract the plays of the given ``copies`` (``game_id``, ``file_name``) from :func:`validate_files` output."""
    plays = validated.join(copies, ["game_id", "file_name"], "left_semi")
    return plays.withColumnRenamed("modified_at", "pulled_at").select(
        *LANDED_PLAYS_SCHEMA.names
    )


def _repartition_files(files: DataFrame) -> DataFrame:
    """Repartition rows without ``content``: Spark sizes tasks by bytes, so one task would otherwise read every file."""
    if "content" in files.columns:
        return files
    return files.repartition(files.sparkSession.sparkContext.defaultParallelism)


def write_game_files(plays: DataFrame, folder: str) -> DataFrame:
    """Build a lazy plan that writes deduplicated feed plays to one file per game and returns one row per game.

    A file's name and content depend only on its game, so task retries and reruns are idempotent.
    """
    file_system, root = feather.locate(paths.qualify_path(plays.sparkSession, folder))
    file_system.create_dir(paths.join(root, feather.INCOMING_DIR))
    write_game = partial(
        feather.write_game, file_system, root, to_arrow_schema(FEED_PLAYS_SCHEMA)
    )
    return (
        plays.select(*FEED_PLAYS_SCHEMA.names)
        .withColumn("file_name", landed_file_name(F.col("game_id")))
        .groupBy("game_id")
        .applyInArrow(lambda game: write_game(game), _WRITE_REPORT_SCHEMA)
        .withColumns(
            {
                "last_play_id": F.col("play_id"),
                "modified_at": F.timestamp_millis("millis"),
            }
        )
        .drop("play_id", "millis")
    )
