"""Staging of corpus-sized intermediate tables in the shared checkpoint directory."""

import uuid
from contextlib import ExitStack
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from courtflow.session import temporary_setting
from courtflow.sources import paths
from courtflow.sources.scratch import new_scratch_path

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 7 * 2**20

# Write one file per task regardless of the session config. Check row group sizes from the
# first row, because a single row can be several megabytes.
_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "maxRecordsPerFile": "0",
    "parquet.page.size.row.check.min": "1",
}


class Staged(NamedTuple):
    rows: DataFrame
    path: str
    measured: dict


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets a limit.

    Several copies of each batch are held off-heap, in buffers rounded up to a power of two. The setting is
    not restored, because lazy DataFrames read it only at execution time. It does not affect results.
    """
    if spark.conf.get(_ARROW_BATCH_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_CONF, str(_ARROW_BATCH_BYTES))


class Workspace(ExitStack):
    """A temporary directory for one operator's intermediate tables, deleted on exit.

    Each step is materialized as a table that survives executor loss. Its shuffle files are then no longer
    needed, so they are cleaned up immediately instead of at the next garbage collection.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        super().__init__()
        self._spark = spark
        self._root = new_scratch_path(spark, purpose)

    def __enter__(self) -> "Workspace":
        limit_arrow_batch_size(self._spark)
        self.callback(paths.remove_own, self._spark, self._root)
        self.enter_context(
            temporary_setting(self._spark, _SHUFFLE_CLEANUP_CONF, "true")
        )
        return self

    def stage(self, df: DataFrame, **aggregates: Column) -> Staged:
        """Materialize ``df`` as Parquet, collecting ``aggregates`` as observed metrics during the write."""
        path = paths.join(self._root, uuid.uuid4().hex)
        observation = Observation()
        metrics = [expr.alias(name) for name, expr in aggregates.items()]
        observed = df.observe(observation, *metrics) if metrics else df
        observed.write.options(**_WRITE_OPTIONS).parquet(path)
        return Staged(
            self._spark.read.schema(df.schema).parquet(path),
            path,
            observation.get if metrics else {},
        )


def materialize_bucketed(df: DataFrame, key: str) -> DataFrame:
    """Materialize ``df`` bucketed by ``key``, so that aggregations and joins on that key avoid a shuffle.

    Bucketing requires a catalog table. The table is dropped immediately, but its files remain.
    """
    spark = df.sparkSession
    table_name = f"courtflow_{uuid.uuid4().hex}"
    # Each bucket is read by one task, so use extra buckets to spread large rows across tasks.
    target_buckets = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    num_buckets = min(
        target_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    path = paths.qualify_path(spark, new_scratch_path(spark, "buckets"))
    df.write.bucketBy(num_buckets, key).saveAsTable(
        table_name, "parquet", path=path, **_WRITE_OPTIONS
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")
