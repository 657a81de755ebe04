"""Streaming jobs based on each game's latest pull: possessions, team efficiency, scores and the backlog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtflow.operators.possessions import (
    build_all_possessions,
    compute_game_states,
    valid_possessions,
)
from courtflow.operators.pulls import (
    filter_latest_pull,
    play_bitmask,
    play_bitmap_index,
)
from courtflow.operators.schedule import parse_listings
from courtflow.operators.scoring import PLAY_FACT_COLUMNS, parse_plays
from courtflow.operators.teams import compute_efficiency_rates, compute_efficiency_sums
from courtflow.schemas import PLAYS_SCHEMA, POSSESSIONS_SCHEMA
from courtflow.season import SEASON_SCAN, ScanRange
from courtflow.streaming.job import StreamJob, upsert_plays, update_totals

_PARSED_PLAYS_SCHEMA = (
    StructType([PLAYS_SCHEMA[name] for name in PLAY_FACT_COLUMNS])
    .add("phrases", "integer")
    .add("has_text", "boolean")
)

_EFFICIENCY_SUMS_SCHEMA = (
    "team string, games bigint, "
    "off_possessions bigint, off_points double, off_timed bigint, off_seconds bigint, "
    "def_possessions bigint, def_points double, def_timed bigint, def_seconds bigint"
)

_PLAY_BLOCKS_SCHEMA = (
    "game_id bigint, pulled_at timestamp, word int, home string, away string, plays bigint, "
    "play_id int, half int, secs_remaining int, home_score double, away_score double, finished boolean"
)
_SCORES_SCHEMA = (
    "game_id bigint, pulled_at timestamp, home string, away string, play_count bigint, "
    "half int, secs_remaining int, home_score double, away_score double, finished boolean"
)


class PossessionStream(StreamJob):
    """Maintains possessions. Each changed game is fully recomputed, and its rows are deleted if it becomes invalid."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.plays = self.table("plays", _PARSED_PLAYS_SCHEMA)
        self.possessions = self.table("possessions", POSSESSIONS_SCHEMA)

    def prepare(self, plays: DataFrame) -> DataFrame:
        return parse_plays(plays)

    def apply(self, batch: DataFrame, version: int) -> None:
        changed_keys, plays = upsert_plays(self.plays, batch, version)
        self.possessions.replace(valid_possessions(plays), changed_keys, version)

    def result(self) -> DataFrame:
        return self.possessions.read()


class TeamEfficiencyStream(StreamJob):
    """Maintains team efficiency. Retracts a changed game's old contribution to avoid reading a team's other games."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.plays = self.table("plays", _PARSED_PLAYS_SCHEMA)
        self.game_shares = self.table(
            "game_shares", f"game_id bigint, {_EFFICIENCY_SUMS_SCHEMA}"
        )
        self.teams = self.table("teams", _EFFICIENCY_SUMS_SCHEMA, key=("team",))

    def prepare(self, plays: DataFrame) -> DataFrame:
        return parse_plays(plays)

    def apply(self, batch: DataFrame, version: int) -> None:
        changed_keys, plays = upsert_plays(self.plays, batch, version)
        self.game_shares.replace(
            compute_efficiency_sums(valid_possessions(plays)), changed_keys, version
        )
        added = self.game_shares.changes_since(version - 1).rows
        retracted = self.game_shares.lookup(changed_keys, as_of=version - 1)
        update_totals(self.teams, added, retracted, "games", version)

    def result(self) -> DataFrame:
        return compute_efficiency_rates(self.teams.read())


class ScoreStream(StreamJob):
    """Maintains the live scoreboard: each game's score, clock and state as of its latest pull.

    The job stores a summary of each block of 64 play ids instead of individual plays.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.stretches = self.table("stretches", _PLAY_BLOCKS_SCHEMA)
        self.scores = self.table("scores", _SCORES_SCHEMA)

    def prepare(self, plays: DataFrame) -> DataFrame:
        block_columns = {
            "word": play_bitmap_index(),
            "plays": play_bitmask(),
            "finished": F.col("secs_remaining") == 0,
        }
        return plays.withColumns(block_columns).select(*self.stretches.schema.names)

    def apply(self, batch: DataFrame, version: int) -> None:
        game_state_aggs = [
            *(
                F.max_by(name, "play_id").alias(name)
                for name in ("half", "secs_remaining")
            ),
            *(
                F.max(name).alias(name)
                for name in ("play_id", "home_score", "away_score", "finished")
            ),
        ]
        play_blocks = (
            self.stretches.lookup(batch)
            .unionByName(batch)
            .groupBy("game_id", "pulled_at", "word", "home", "away")
            .agg(F.bit_or("plays").alias("plays"), *game_state_aggs)
        )
        self.stretches.replace(filter_latest_pull(play_blocks), version=version)
        scores = (
            self.stretches.changes_since(version - 1)
            .rows.groupBy("game_id", "pulled_at")
            .agg(
                *(F.max_by(side, "play_id").alias(side) for side in ("home", "away")),
                F.sum(F.bit_count("plays")).alias("play_count"),
                *game_state_aggs,
            )
        )
        self.scores.replace(scores, version=version)

    def result(self) -> DataFrame:
        return self.scores.read()


class BacklogStream(StreamJob):
    """Maintains the backlog. A game is added once it is listed, and excluded while its plays are complete."""

    sources = ("scoreboards", "plays")

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        scan: ScanRange = SEASON_SCAN,
    ):
        super().__init__(spark, folder)
        self.scan = scan
        self.plays = self.table("plays", _PARSED_PLAYS_SCHEMA)
        self.games = self.table(
            "games", "game_id bigint, first_seen_at timestamp, completed boolean"
        )
        self.backlog = self.table("backlog", "game_id bigint, first_seen_at timestamp")

    def prepare(self, scoreboards: DataFrame, plays: DataFrame) -> DataFrame:
        """Union plays and listings into one stream. Listings are the rows with a non-null ``first_seen_at``."""
        listings = parse_listings(scoreboards, self.scan).select(
            "game_id", F.col("fetched_at").alias("first_seen_at")
        )
        return parse_plays(plays).unionByName(listings, allowMissingColumns=True)

    def apply(self, batch: DataFrame, version: int) -> None:
        is_listed = F.col("first_seen_at").isNotNull()
        changed_keys, plays = upsert_plays(
            self.plays, batch.filter(~is_listed).drop("first_seen_at"), version
        )
        completion_flags = changed_keys.join(
            compute_game_states(build_all_possessions(plays)), "game_id", "left"
        ).select("game_id", F.col("completed").eqNullSafe(True).alias("now_completed"))
        listings = batch.filter(is_listed).select("game_id", "first_seen_at")
        games = (
            self.games.lookup(changed_keys.unionByName(listings.select("game_id")))
            .unionByName(listings, allowMissingColumns=True)
            .unionByName(completion_flags, allowMissingColumns=True)
            .groupBy("game_id")
            .agg(
                F.min("first_seen_at").alias("first_seen_at"),
                F.coalesce(
                    F.max("now_completed"), F.max("completed"), F.lit(False)
                ).alias("completed"),
            )
        )
        self.games.replace(games, version=version)
        game_changes = self.games.changes_since(version - 1)
        self.backlog.replace(
            game_changes.rows.filter(is_listed & ~F.col("completed")),
            game_changes.keys,
            version,
        )

    def result(self) -> DataFrame:
        return self.backlog.read()
