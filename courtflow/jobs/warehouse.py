"""The warehouse tables that the jobs maintain."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtflow.operators.possessions import (
    build_all_possessions,
    game_totals,
    mark_invalid_games,
)
from courtflow.operators.pulls import (
    get_clustered_current_plays,
    filter_latest_pull,
    pull_contents,
)
from courtflow.operators.scoring import parse_plays
from courtflow.schemas import (
    FROM_FEED,
    FROM_LOG,
    GAME_COPIES_SCHEMA,
    GAME_STATES_SCHEMA,
    PLAYS_SCHEMA,
    POSSESSIONS_SCHEMA,
    QUARANTINE_SCHEMA,
    STORED_PLAYS_SCHEMA,
)
from courtflow.session import run_concurrently, tune_partitions_for_plays
from courtflow.sources import paths
from courtflow.sources.keyed_table import KeyedTable
from courtflow.sources.scratch import (
    materialize,
    materialize_with_metrics,
    new_scratch_path,
    short_lived_tables,
)

_LOG_FILES_SCHEMA = "path string, length bigint, modificationTime timestamp"


class Warehouse:
    """Tables stored under one root, which defaults to a new, empty directory in the shared checkpoint folder.

    All loaders write to ``plays``, which holds the current copy of each game. ``possessions`` is derived from
    it, as are ``copies`` and ``states``, which have one row per game and drive the jobs' decisions.
    Each derived table records the version of ``plays`` it was built from, so a refresh detects pending work,
    including any left by an interrupted run, and recomputes only the games that changed.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(root or new_scratch_path(spark, "warehouse"))
        self.plays = KeyedTable(
            spark, paths.join(self.root, "current_plays"), STORED_PLAYS_SCHEMA
        )
        self.possessions = KeyedTable(
            spark, paths.join(self.root, "possessions"), POSSESSIONS_SCHEMA
        )
        self.copies = KeyedTable(
            spark, paths.join(self.root, "game_copies"), GAME_COPIES_SCHEMA
        )
        self.states = KeyedTable(
            spark, paths.join(self.root, "game_states"), GAME_STATES_SCHEMA
        )
        self.quarantine = KeyedTable(
            spark,
            paths.join(self.root, "quarantine"),
            QUARANTINE_SCHEMA,
            ("file_name",),
        )
        self.log_files = KeyedTable(
            spark, paths.join(self.root, "log_files"), _LOG_FILES_SCHEMA, ("path",)
        )

    def tables(self) -> dict[str, KeyedTable]:
        """Return the tables keyed by SQL view name."""
        all_tables = (
            self.plays,
            self.possessions,
            self.copies,
            self.states,
            self.quarantine,
            self.log_files,
        )
        return {table.path.rpartition("/")[2]: table for table in all_tables}

    def publish(self, *names: str) -> None:
        """Register current snapshots of the named tables (all by default) as temporary views."""
        tables = self.tables()
        for name in names or tables:
            tables[name].read().createOrReplaceTempView(name)

    def rebuild_from(self, plays: DataFrame) -> None:
        """Overwrite all stored plays, regardless of source, with the compacted play log."""
        self.plays.overwrite(_with_log_source(get_clustered_current_plays(plays)))

    def import_plays(self, plays: DataFrame) -> "Warehouse":
        """Upsert any subset of the play log without losing data written by other loaders.

        A pull replaces the stored copy if it is newer, or if it has the same timestamp as a landed file.
        Additional rows of the stored pull are merged into it. Rows that change nothing are not written.
        """
        if self.plays.version == 0:
            self.rebuild_from(plays)
            return self
        with short_lived_tables(self.spark):
            pulls, metrics = materialize_with_metrics(
                self._pulls_to_import(plays),
                pulls=F.count("*"),
                continued=F.count_if("continued"),
            )
            if metrics["pulls"]:
                updates = _with_log_source(
                    plays.join(pulls, ["game_id", "pulled_at"], "left_semi")
                )
                if metrics["continued"]:
                    updates = updates.unionByName(
                        self.plays.lookup(pulls.filter("continued"))
                    )
                self.plays.replace(get_clustered_current_plays(updates))
        return self

    def import_log(self, play_log_path: str) -> "Warehouse":
        """Import the play log files that no earlier import has processed."""
        columns = self.log_files.schema.names
        files = (
            self.spark.read.format("binaryFile").load(play_log_path).select(*columns)
        )
        new_files = files.join(self.log_files.read(), columns, "left_anti").toArrow()
        if new_paths := new_files["path"].to_pylist():
            tune_partitions_for_plays(self.spark, sum(new_files["length"].to_pylist()))
            # Spark needs basePath to discover partition columns when reading files of a partitioned directory.
            read_options = (
                {}
                if new_paths == [paths.qualify_path(self.spark, play_log_path)]
                else {"basePath": play_log_path}
            )
            self.import_plays(
                self.spark.read.schema(PLAYS_SCHEMA)
                .options(**read_options)
                .parquet(*new_paths)
            )
            self.log_files.replace(self.spark.createDataFrame(new_files))
        return self

    def read_copies(self) -> DataFrame:
        """Run :meth:`refresh_copies` and return each stored game's source, play count and score."""
        self.refresh_copies()
        return self.copies.read()

    def read_states(self) -> DataFrame:
        """Run :meth:`refresh_possessions` and return the state of each stored game with at least one possession."""
        self.refresh_possessions()
        return self.states.read()

    def read_games(self) -> DataFrame:
        """Return every stored game with its copy metadata and state."""
        copies, states = run_concurrently(
            self.spark, self.read_copies, self.read_states
        )
        games = copies.join(states, "game_id", "left")
        return games.fillna(
            {"rows": 0, "points": 0.0, "invalid": False, "completed": False}
        )

    def refresh(self) -> None:
        """Refresh all tables derived from the stored plays."""
        run_concurrently(self.spark, self.refresh_copies, self.refresh_possessions)

    def refresh_copies(self) -> None:
        """Incrementally refresh each game's copy metadata from the stored plays."""
        self._follow_plays(describe_copies, {self.copies: lambda copies: copies})

    def refresh_possessions(self) -> None:
        """Incrementally refresh possessions and states from the stored plays. The result equals a full rebuild."""
        self._follow_plays(
            lambda plays: mark_invalid_games(build_all_possessions(parse_plays(plays))),
            {
                self.possessions: lambda df: df.filter(~F.col("invalid")),
                self.states: game_totals,
            },
        )

    def _pulls_to_import(self, plays: DataFrame) -> DataFrame:
        """Find the pulls that would change their game, using only keys. A ``continued`` pull is partially stored."""
        pulled_at = F.col("pulled_at")
        stored_at = F.col("stored_at")
        is_from_log = F.col("source") == FROM_LOG
        wins_tie = (pulled_at == stored_at) & (F.col("source") != FROM_FEED)
        candidates = materialize(
            filter_latest_pull(pull_contents(plays))
            .join(
                self.read_copies().select(
                    "game_id", "source", pulled_at.alias("stored_at")
                ),
                "game_id",
                "left",
            )
            .filter(stored_at.isNull() | (pulled_at > stored_at) | wins_tie)
            .select(
                "game_id",
                "pulled_at",
                "word",
                "plays",
                ((pulled_at == stored_at) & is_from_log).alias("continued"),
            )
        )
        stored_pulls = self.plays.lookup(
            candidates.filter("continued"), per_key=pull_contents
        )
        return (
            candidates.join(
                stored_pulls.withColumnRenamed("plays", "stored"),
                ["game_id", "pulled_at", "word"],
                "left",
            )
            .filter("stored IS NULL OR (plays & ~stored) != 0")
            .select("game_id", "pulled_at", "continued")
            .distinct()
        )

    def _follow_plays(
        self,
        transform: Callable[[DataFrame], DataFrame],
        views: dict[KeyedTable, Callable[[DataFrame], DataFrame]],
    ) -> None:
        """Apply the per-game ``transform`` once to the changed games and write each table's view of the result."""
        version = self.plays.version
        base_version = min(table.version for table in views)
        if base_version >= version:
            return
        tune_partitions_for_plays(self.spark, self.plays.bytes_since(base_version))
        changes = self.plays.changes_since(base_version)
        transformed = (
            self.plays.summarize(transform)
            if changes is None
            else transform(changes.rows)
        )

        def write_table(table: KeyedTable) -> None:
            if changes is None:
                table.overwrite(views[table](transformed), version)
            else:
                table.replace(views[table](transformed), changes.keys, version)

        if len(views) > 1:
            transformed.persist()
        try:
            run_concurrently(
                self.spark, *(partial(write_table, table) for table in views)
            )
        finally:
            transformed.unpersist()


def describe_copies(plays: DataFrame) -> DataFrame:
    """Aggregate landed or stored plays into one row per game with its source, play count and score."""
    lineage_columns = [
        name for name in ("source", "file_name", "pulled_at") if name in plays.columns
    ]
    return plays.groupBy("game_id", *lineage_columns).agg(
        F.count("*").alias("play_count"),
        F.max("home_score").alias("home_score"),
        F.max("away_score").alias("away_score"),
    )


def _with_log_source(plays: DataFrame) -> DataFrame:
    return plays.select(
        *PLAYS_SCHEMA.names,
        F.lit(None).cast("string").alias("file_name"),
        F.lit(FROM_LOG).alias("source"),
    )
