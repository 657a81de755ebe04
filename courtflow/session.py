"""Spark session setup and tuning. Job results do not depend on these settings."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Joins on team can be skewed; splitting skewed partitions is worth an extra shuffle.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default, this type has Parquet statistics, enabling data skipping for filters on pull time.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the call site of every column expression doubles the JVM calls needed to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# A play takes about 13 bytes on disk but up to 450 during a sort, so Spark's default partition sizes
# (128 MiB for file scans, 64 MiB for shuffles) would make a single task sort gigabytes.
_PARTITION_SIZE_CONF = {
    "spark.sql.files.maxPartitionBytes": 16 * 2**20,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 8 * 2**20,
}
_STORED_BYTES_PER_PARTITION = 4 * 2**20
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def get_local_conf(cores: int) -> dict[str, str]:
    """Return local-mode settings, tuned to use every core even on small tables."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "8g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        # Compiling generated code dominates small jobs; these two settings let jobs share the codegen cache.
        "spark.sql.codegen.cache.maxEntries": "2000",
        "spark.sql.artifact.isolation.enabled": "false",
    }


def build_session(
    local_cores: int | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session, in local mode if ``local_cores`` is set, otherwise on the ``spark-submit`` master."""
    local_conf = get_local_conf(local_cores) if local_cores else {}
    return (
        SparkSession.builder.appName("courtflow")
        .config(map=SPARK_CONF | local_conf | (settings or {}))
        .getOrCreate()
    )


def tune_partitions_for_plays(spark: SparkSession, stored_bytes: int) -> None:
    """Cap partition sizes and scale the partition count with the play table's size, keeping finer-grained settings.

    The settings are not restored, because lazy DataFrames read them only at execution time. Using
    ``repartition`` instead would prevent Spark from deduplicating rows before the shuffle.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    for name, max_bytes in _PARTITION_SIZE_CONF.items():
        if parse_bytes(spark.conf.get(name)) > max_bytes:
            spark.conf.set(name, str(max_bytes))
    num_partitions = stored_bytes // _STORED_BYTES_PER_PARTITION + 1
    if num_partitions > int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    ):
        spark.conf.set(_INITIAL_PARTITIONS_KEY, str(num_partitions))


@contextmanager
def temporary_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a session setting within the context and restore it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value != value:
            spark.conf.set(name, previous_value)


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent Spark jobs concurrently so that a small job does not leave the cluster idle.

    Returns results in submission order. All steps finish before the first failure is raised. Steps
    inherit the caller's job group and tags, so they can be cancelled by group or tag.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
