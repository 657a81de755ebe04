"""Corpus table schemas, and row keys for joining per-document results back to their source rows."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.sources.tables import table_path

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int",
}
_KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"
ROW_KEY_FIELD = f"row_key {_KEY_TYPE}"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``TOKENIZER_DIR``.

    Only the driver reads the file; its contents are shipped to the tasks.
    """
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return str(Path(folder) / name)


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. Null ids match no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def row_key() -> Column:
    """Build a key that distinguishes rows despite null or duplicate ids. Rows with the same id and text share it."""
    # Match the stored key's type exactly; otherwise joins need a cast, which adds a shuffle.
    return F.struct("doc_id", F.xxhash64("text")).cast(_KEY_TYPE)


def keep_and_deduplicate(docs: DataFrame, keys_to_keep: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is in ``keys_to_keep``, deterministically deduplicated by key."""
    tiebreaker = F.col("row").dropFields("text").cast("string")
    deduplicated = (
        _wrap_with_row_key(docs)
        .groupBy("row_key")
        .agg(F.max_by("row", tiebreaker).alias("row"))
    )
    return deduplicated.join(keys_to_keep, "row_key", "left_semi").select("row.*")


def drop_by_row_key(docs: DataFrame, keys_to_drop: DataFrame) -> DataFrame:
    """Return the documents whose ``row_key`` is not in ``keys_to_drop``."""
    return (
        _wrap_with_row_key(docs)
        .join(keys_to_drop, "row_key", "left_anti")
        .select("row.*")
    )


def _wrap_with_row_key(docs: DataFrame) -> DataFrame:
    """Add ``row_key`` and nest the original columns in a struct to avoid column name collisions."""
    return docs.select(row_key().alias("row_key"), F.struct("*").alias("row"))
