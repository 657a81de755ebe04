"""Readers for the source tables in a data folder. Each table is a file or folder named ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from courtflow.schemas import SOURCE_SCHEMAS
from courtflow.session import tune_partitions_for_plays
from courtflow.sources import paths

BYTES_PER_BATCH = 64 * 2**30

_PLAY_TABLES = ("plays", "feed_plays")


def table_path(data_dir: str, name: str) -> str:
    return paths.join(data_dir, f"{name}.parquet")


def is_table_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema, without schema inference."""
    _tune_partitions(spark, data_dir, name)
    return spark.read.schema(SOURCE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_play_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw, append-only play log."""
    return read_table(spark, data_dir, "plays")


def build_rate_limited_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Build a stream reader that caps micro-batch size, so that a long backfill has checkpoints to resume from."""
    if files_per_batch is None:
        return spark.readStream.option("maxBytesPerTrigger", BYTES_PER_BATCH)
    return spark.readStream.option("maxFilesPerTrigger", files_per_batch)


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a source table as a stream of its existing and newly added files."""
    if not paths.exists(spark, table_path(data_dir, name)):
        raise FileNotFoundError(table_path(data_dir, name))
    _tune_partitions(spark, data_dir, name)
    reader = build_rate_limited_reader(spark, files_per_batch).schema(
        SOURCE_SCHEMAS[name]
    )
    # The file stream source rejects a single-file path but accepts a glob that matches it.
    return reader.parquet(table_path(data_dir, "{" + name + "}"))


def _tune_partitions(spark: SparkSession, data_dir: str, name: str) -> None:
    if name in _PLAY_TABLES:
        tune_partitions_for_plays(
            spark, paths.get_size_bytes(spark, table_path(data_dir, name))
        )
