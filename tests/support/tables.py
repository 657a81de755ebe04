"""Build small source tables. All games, teams and players are synthetic test data."""

import uuid
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from courtflow.schemas import SOURCE_SCHEMAS

GAME_DAY = date(2024, 1, 10)
FIRST_PULL = datetime(2024, 1, 11, 6, tzinfo=UTC)


def after_first_pull(**offset: float) -> datetime:
    return FIRST_PULL + timedelta(**offset)


def make_play(
    play_id: int,
    description: str | None = "Timeout",
    action_team: str | None = "home",
    **overrides,
) -> dict:
    """Build a play row. Defaults to game 1, Owls vs. Foxes, with plays ten seconds apart."""
    secs_remaining = overrides.get("secs_remaining", 2400 - 10 * play_id)
    return {
        "game_id": 1,
        "date": GAME_DAY,
        "home": "Owls",
        "away": "Foxes",
        "play_id": play_id,
        "half": 1,
        "secs_remaining": secs_remaining,
        "secs_remaining_absolute": secs_remaining,
        "play_length": 10,
        "description": description,
        "action_team": action_team,
        "home_score": 0.0,
        "away_score": 0.0,
        "pulled_at": FIRST_PULL,
    } | overrides


def make_game(*play_specs: tuple, **overrides) -> list[dict]:
    """Build plays from ``(description, side, home_score, away_score)`` tuples, with IDs starting at 1."""
    return [
        make_play(
            play_id,
            description,
            side,
            home_score=home_score,
            away_score=away_score,
            **overrides,
        )
        for play_id, (description, side, home_score, away_score) in enumerate(
            play_specs, start=1
        )
    ]


def make_finished_game(
    game_id: int, home_score: int = 2, away_score: int = 3, **overrides
) -> list[dict]:
    """Build a valid three-play game that ends with no time remaining."""
    plays = make_game(
        ("Opening tip", None, 0, 0),
        ("Ann made Layup.", "home", home_score, 0),
        ("Bo made Jumper.", "away", home_score, away_score),
        game_id=game_id,
        **overrides,
    )
    plays[-1] |= {"half": 2, "secs_remaining": 0, "secs_remaining_absolute": 0}
    return plays


def make_invalid_game(game_id: int, **overrides) -> list[dict]:
    """Build a finished game whose home points are recorded on a play that belongs to no possession."""
    plays = make_finished_game(game_id, **overrides)
    plays[1]["description"] = "Owls Deadball Team Rebound."
    return plays


def to_arrow(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(SOURCE_SCHEMAS[table_name]))


def make_df(
    spark: SparkSession, rows: list[dict], table_name: str = "plays"
) -> DataFrame:
    return spark.createDataFrame(to_arrow(table_name, rows), SOURCE_SCHEMAS[table_name])


def to_feather_bytes(table: pa.Table, compression: str | None = None) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(
        sink, table.schema, options=pa.ipc.IpcWriteOptions(compression=compression)
    ) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def make_landed_file(
    file_name: str,
    content: list[dict] | pa.Table | bytes | None,
    modified_at: datetime = FIRST_PULL,
) -> dict:
    if isinstance(content, list):
        content = to_arrow("feed_plays", content)
    if isinstance(content, pa.Table):
        content = to_feather_bytes(content)
    return {"file_name": file_name, "modified_at": modified_at, "content": content}


def make_scoreboard_page(
    *game_ids: int | str | None, day: date = GAME_DAY, fetched_at: datetime = FIRST_PULL
) -> dict:
    id_strings = [None if game_id is None else str(game_id) for game_id in game_ids]
    return {"game_date": day, "fetched_at": fetched_at, "game_ids": id_strings}


def append_rows(data_dir: Path | str, table_name: str, rows: list[dict]) -> None:
    """Append the rows to a source table as a new Parquet file."""
    pq.write_table(
        to_arrow(table_name, rows),
        Path(data_dir) / f"{table_name}.parquet" / f"{uuid.uuid4().hex}.parquet",
    )


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write the given tables to ``data_dir`` and return its path. The other source tables are left empty."""
    for table_name in SOURCE_SCHEMAS:
        (data_dir / f"{table_name}.parquet").mkdir(parents=True)
        if table_name in tables:
            append_rows(data_dir, table_name, tables[table_name])
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
