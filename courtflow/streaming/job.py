"""Base class and helpers for streaming jobs: state storage, checkpointing and exactly-once micro-batches."""

from abc import ABC, abstractmethod
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from courtflow.operators.pulls import get_clustered_current_plays
from courtflow.sources import paths
from courtflow.sources.keyed_table import ChangeSet, KeyedTable
from courtflow.sources.scratch import materialize, new_scratch_path, short_lived_tables
from courtflow.sources.tables import stream_table


class StreamJob(ABC):
    """A job that applies micro-batches to the tables in ``folder``, which also holds its checkpoint.

    Each batch uses its batch number as the table version, and tables skip versions already committed.
    Replay after a restart is therefore idempotent: it completes missing writes without repeating any.
    """

    # The source tables to stream, in the order they are passed to ``prepare``.
    sources: tuple[str, ...] = ("plays",)

    # Every batch adds a folder to each table. These are compacted after this many batches and
    # deleted one interval later, by which time no reader should need them.
    compact_every = 200

    # Whether :meth:`apply` reads its batch more than once, in which case the batch is cached.
    rereads_batch = True

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = str(folder or new_scratch_path(spark, "stream"))
        self.tables: list[KeyedTable] = []

    @abstractmethod
    def prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the single input stream for :meth:`apply` from the sources, using stateless transformations."""

    @abstractmethod
    def apply(self, batch: DataFrame, version: int) -> None:
        """Apply a micro-batch to the tables. ``version`` is the 1-based batch number."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's result for the batches processed so far."""

    def open_sources(
        self, data_dir: str, files_per_batch: int | None = None
    ) -> list[DataFrame]:
        return [
            stream_table(self.spark, data_dir, name, files_per_batch)
            for name in self.sources
        ]

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume with trigger interval ``every``, such as ``1 minute``. If unset, stop once caught up."""
        writer = self.prepare(*streams).writeStream
        writer = (
            writer.trigger(processingTime=every)
            if every
            else writer.trigger(availableNow=True)
        )
        checkpoint = paths.join(self.folder, "checkpoint")
        return (
            writer.option("checkpointLocation", checkpoint)
            .foreachBatch(self._on_batch)
            .start()
        )

    def catch_up(self, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
        """Process all available data in the source tables and return the result."""
        self.start(*self.open_sources(data_dir, files_per_batch)).awaitTermination()
        return self.result()

    def table(
        self, name: str, schema: StructType | str, key: tuple[str, ...] = ("game_id",)
    ) -> KeyedTable:
        """Register and return a keyed table for this job."""
        self.tables.append(
            KeyedTable(self.spark, paths.join(self.folder, name), schema, key)
        )
        return self.tables[-1]

    def _on_batch(self, batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        with short_lived_tables(self.spark), ExitStack() as stack:
            for table in self.tables:
                stack.enter_context(table.listed_once())
            if self.rereads_batch:
                stack.callback(batch.persist().unpersist)
            self.apply(batch, version)
            if version % self.compact_every == 0:
                for table in self.tables:
                    table.expire()
                    table.fold()


def upsert_plays(table: KeyedTable, batch: DataFrame, version: int) -> ChangeSet:
    """Upsert a batch of the play log and return the affected games' keys and current plays.

    The batch may contain any part of any pull: a newer pull replaces the stored one, rows from the
    same pull are merged into it, and an older pull is ignored.
    """
    table.replace(
        get_clustered_current_plays(table.lookup(batch).unionByName(batch)),
        version=version,
    )
    return table.changes_since(version - 1)


def update_totals(
    totals: KeyedTable,
    added: DataFrame,
    retracted: DataFrame,
    count_column: str,
    version: int,
) -> None:
    """Apply additions and retractions to the running totals, deleting keys whose ``count_column`` reaches 0."""
    measures = [name for name in totals.schema.names if name not in totals.key]

    def sum_by_key(left: DataFrame, right: DataFrame) -> DataFrame:
        return (
            left.unionByName(right)
            .groupBy(*totals.key)
            .agg(*(F.sum(name).alias(name) for name in measures))
        )

    deltas = materialize(
        sum_by_key(
            added, retracted.withColumns({name: -F.col(name) for name in measures})
        )
    )
    totals.replace(
        sum_by_key(totals.lookup(deltas), deltas).filter(F.col(count_column) > 0),
        deltas,
        version,
    )
