"""Streaming jobs for ingestion: continuous loading, hourly volume metrics and retry burst detection."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtflow.functions.numeric import flag, floor_time
from courtflow.jobs.load import merge_files
from courtflow.jobs.warehouse import Warehouse
from courtflow.operators.pulls import play_bitmask, play_bitmap_index
from courtflow.streaming.job import StreamJob, update_totals

# Session gap: pulls of the same game less than this far apart belong to the same burst.
BURST_GAP_SECONDS = 30 * 60

_SEEN_PLAYS_SCHEMA = (
    "game_id bigint, window_start timestamp, pulled_at timestamp, word int, "
    "plays bigint, null_texts bigint, stored_rows bigint"
)
_HOURLY_METRICS_SCHEMA = (
    "window_start timestamp, stored_rows bigint, distinct_rows bigint, "
    "pulls bigint, games bigint, null_text_rows bigint"
)


class LandingStream(StreamJob):
    """Continuously loads files into the warehouse at ``folder``. The merge is idempotent, so replays are safe."""

    sources = ("landing_files",)
    rereads_batch = False

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.warehouse = Warehouse(spark, self.folder)
        self.tables += [
            self.warehouse.plays,
            self.warehouse.copies,
            self.warehouse.quarantine,
        ]

    def prepare(self, files: DataFrame) -> DataFrame:
        return files

    def apply(self, batch: DataFrame, version: int) -> None:
        merge_files(batch, self.warehouse, names_break_ties=True)
        self.warehouse.refresh_copies()

    def result(self) -> DataFrame:
        return self.warehouse.copies.read().drop("source")


class LoadMonitorStream(StreamJob):
    """Maintains exact counts of rows, distinct rows, pulls, games and null descriptions per UTC hour of ``pulled_at``.

    To detect duplicates across batches, the job stores a bitmap of play ids in 64-bit words.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.seen = self.table(
            "seen", _SEEN_PLAYS_SCHEMA, key=("game_id", "window_start")
        )
        self.hours = self.table("hours", _HOURLY_METRICS_SCHEMA, key=("window_start",))

    def prepare(self, plays: DataFrame) -> DataFrame:
        bitmask = play_bitmask()
        return plays.select(
            "game_id",
            floor_time(F.col("pulled_at"), 3600).alias("window_start"),
            "pulled_at",
            play_bitmap_index().alias("word"),
            bitmask.alias("plays"),
            F.when(F.col("description").isNull(), bitmask)
            .otherwise(0)
            .alias("null_texts"),
            F.lit(1).cast("bigint").alias("stored_rows"),
        )

    def apply(self, batch: DataFrame, version: int) -> None:
        previous_state = self.seen.lookup(batch, as_of=version - 1)
        updated_state = (
            previous_state.unionByName(batch)
            .groupBy("game_id", "window_start", "pulled_at", "word")
            .agg(
                F.bit_or("plays").alias("plays"),
                F.bit_or("null_texts").alias("null_texts"),
                F.sum("stored_rows").alias("stored_rows"),
            )
        )
        self.seen.replace(updated_state, version=version)
        added = self.seen.changes_since(version - 1).rows
        update_totals(
            self.hours,
            _aggregate_by_game_hour(added),
            _aggregate_by_game_hour(previous_state),
            "games",
            version,
        )

    def result(self) -> DataFrame:
        return self.hours.read()


def _aggregate_by_game_hour(seen_plays: DataFrame) -> DataFrame:
    """Aggregate load metrics by game and hour."""
    return seen_plays.groupBy("game_id", "window_start").agg(
        F.sum("stored_rows").alias("stored_rows"),
        F.sum(F.bit_count("plays")).alias("distinct_rows"),
        F.count_distinct("pulled_at").alias("pulls"),
        F.lit(1).cast("bigint").alias("games"),
        F.sum(F.bit_count("null_texts")).alias("null_text_rows"),
    )


class RetryBurstStream(StreamJob):
    """Detects bursts of two or more closely spaced pulls of a game. A late-arriving pull can merge two bursts."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.pulls = self.table(
            "pulls", "game_id bigint, pulled_at timestamp", key=("game_id", "pulled_at")
        )
        self.bursts = self.table(
            "bursts",
            "game_id bigint, first_pull timestamp, last_pull timestamp, pulls bigint",
        )

    def prepare(self, plays: DataFrame) -> DataFrame:
        return plays.select(*self.pulls.key)

    def apply(self, batch: DataFrame, version: int) -> None:
        unseen_pulls = batch.distinct().join(
            self.pulls.lookup(batch), self.pulls.key, "left_anti"
        )
        self.pulls.replace(unseen_pulls, version=version)
        new_pulls = self.pulls.changes_since(version - 1).rows
        # Pulls in one gap-sized tumbling window share a burst, so pre-aggregate to at most 48 intervals per game per day.
        intervals = (
            new_pulls.groupBy(
                "game_id",
                floor_time(F.col("pulled_at"), BURST_GAP_SECONDS).alias("slot"),
            )
            .agg(
                F.min("pulled_at").alias("first_pull"),
                F.max("pulled_at").alias("last_pull"),
                F.count("*").alias("pulls"),
            )
            .drop("slot")
        )
        self.bursts.replace(
            _merge_pull_intervals(self.bursts.lookup(new_pulls).unionByName(intervals)),
            version=version,
        )

    def result(self) -> DataFrame:
        return self.bursts.read().filter(F.col("pulls") >= 2)


def _merge_pull_intervals(intervals: DataFrame) -> DataFrame:
    """Merge each game's pull intervals that overlap or are less than ``BURST_GAP_SECONDS`` apart."""
    game_window = Window.partitionBy("game_id").orderBy("first_pull")
    previous_max_end = F.max("last_pull").over(
        game_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    gap_micros = F.unix_micros("first_pull") - F.unix_micros(previous_max_end)
    return (
        intervals.withColumn(
            "starts_burst", flag(gap_micros >= BURST_GAP_SECONDS * 1_000_000)
        )
        .withColumn("burst", F.sum("starts_burst").over(game_window))
        .groupBy("game_id", "burst")
        .agg(
            F.min("first_pull").alias("first_pull"),
            F.max("last_pull").alias("last_pull"),
            F.sum("pulls").alias("pulls"),
        )
    )
