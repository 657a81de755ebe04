"""Read plays and possessions for the predefined reports from either the raw play log or a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from courtflow.jobs.warehouse import Warehouse
from courtflow.operators.possessions import (
    build_all_possessions,
    build_possessions,
    compute_game_states,
)
from courtflow.operators.scoring import parse_log
from courtflow.schemas import PLAYS_SCHEMA
from courtflow.session import tune_partitions_for_plays
from courtflow.sources.tables import read_play_log


class WarehousedData(str):
    """A data directory path that makes reports read from a warehouse instead of the directory's play log."""

    warehouse: Warehouse

    def __new__(cls, data_dir: str, warehouse: Warehouse):
        instance = super().__new__(cls, data_dir)
        instance.warehouse = warehouse
        return instance


def read_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read plays, which may include superseded pulls. Each game's latest pull is its current version."""
    if isinstance(data_dir, WarehousedData):
        tune_partitions_for_plays(spark, data_dir.warehouse.plays.bytes_since())
        return data_dir.warehouse.plays.read().select(*PLAYS_SCHEMA.names)
    return read_play_log(spark, data_dir)


def read_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the current plays and parse their text."""
    return parse_log(read_plays(spark, data_dir))


def read_possessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored possession view if up to date, or build it lazily so a query can continue in the same stage."""
    if _is_refreshed(data_dir):
        return data_dir.warehouse.possessions.read()
    return build_possessions(read_plays(spark, data_dir))


def read_game_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``invalid`` and ``completed`` flags for each game with at least one possession."""
    if _is_refreshed(data_dir):
        return data_dir.warehouse.states.read()
    return compute_game_states(build_all_possessions(read_parsed(spark, data_dir)))


def _is_refreshed(data_dir: str) -> bool:
    """Return whether ``data_dir`` is backed by a warehouse whose possessions are up to date with its plays.

    Reports never write to a warehouse, so they cannot refresh stale possessions.
    """
    if not isinstance(data_dir, WarehousedData):
        return False
    return data_dir.warehouse.states.version == data_dir.warehouse.plays.version
