"""Intermediate tables in the cluster's shared checkpoint folder.

A materialized table truncates lineage and survives executor loss. It also has accurate size
statistics, so Spark broadcasts it in a join only if it is actually small.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from courtflow.sources import paths

_temp_table_paths: ContextVar[list[str]] = ContextVar("short_lived_tables")


def get_checkpoint_root(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. A local session without one gets its own until exit."""
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if context.master.split("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    temp_dir = tempfile.mkdtemp(prefix="courtflow-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    context.setCheckpointDir(temp_dir)
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared checkpoint folder."""
    return paths.join(
        get_checkpoint_root(spark), "courtflow", f"{prefix}-{uuid.uuid4().hex}"
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Write the rows to a scratch table so that a plan can reuse them without recomputation."""
    return _write_scratch_table(rows)[0]


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict]:
    """Like :func:`materialize`, but also return whole-table aggregates observed during the write."""
    return IterationCheckpoint().advance(rows, **aggregates)


class IterationCheckpoint:
    """Checkpoints an iterative job's state at every iteration, retaining only the latest checkpoint."""

    def __init__(self):
        self._last_step: str | None = None

    def advance(self, state: DataFrame, **aggregates: Column) -> tuple[DataFrame, dict]:
        """Checkpoint the next state and return it with its metrics. The previous state becomes unreadable."""
        observation = Observation()
        checkpointed, path = _write_scratch_table(
            state.observe(
                observation, *(expr.alias(name) for name, expr in aggregates.items())
            )
        )
        if self._last_step:
            paths.remove_own(state.sparkSession, self._last_step)
        self._last_step = path
        return checkpointed, observation.get


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """Track the scratch tables written within this context and delete them on exit."""
    table_paths = []
    token = _temp_table_paths.set(table_paths)
    try:
        yield
    finally:
        _temp_table_paths.reset(token)
        for path in table_paths:
            paths.remove_own(spark, path)


def _write_scratch_table(rows: DataFrame) -> tuple[DataFrame, str]:
    path = new_scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    _temp_table_paths.get([]).append(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), path
