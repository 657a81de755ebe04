"""Explicit schemas for the source tables and job output tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(*base_fields: StructField, **columns: DataType) -> StructType:
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in columns.items()),
        ]
    )


# One version of a game, as served by the provider.
FEED_PLAYS_SCHEMA = _build_schema(
    game_id=LongType(),
    date=DateType(),
    home=StringType(),
    away=StringType(),
    play_id=IntegerType(),
    half=IntegerType(),
    secs_remaining=IntegerType(),
    secs_remaining_absolute=IntegerType(),
    play_length=IntegerType(),
    description=StringType(),
    action_team=StringType(),
    home_score=DoubleType(),
    away_score=DoubleType(),
    possession_before=StringType(),
    possession_after=StringType(),
    foul=BooleanType(),
    shot_team=StringType(),
    shot_outcome=StringType(),
    shooter=StringType(),
    assist=StringType(),
    three_pt=BooleanType(),
    free_throw=BooleanType(),
    home_favored_by=DoubleType(),
    total_line=DoubleType(),
    referees=StringType(),
    arena_location=StringType(),
    arena=StringType(),
)

# A game can be recorded under two dates, so results are keyed by all four columns.
GAME_HEADER_COLUMNS = ("game_id", "date", "home", "away")

REQUIRED_PLAY_COLUMNS = (
    *GAME_HEADER_COLUMNS,
    "play_id",
    "half",
    "secs_remaining",
    "secs_remaining_absolute",
)

# The append-only play log: every pull of every game, possibly including duplicate loads.
PLAYS_SCHEMA = _build_schema(*FEED_PLAYS_SCHEMA, pulled_at=TimestampType())

# Plays with their source file name.
LANDED_PLAYS_SCHEMA = _build_schema(*PLAYS_SCHEMA, file_name=StringType())

# Each game's current version. Its source is the ``log`` (no file name), a landed ``file`` or the ``feed``.
STORED_PLAYS_SCHEMA = _build_schema(*LANDED_PLAYS_SCHEMA, source=StringType())
FROM_LOG = "log"
FROM_FILE = "file"
FROM_FEED = "feed"

# One row per stored game: version metadata and possession totals, respectively.
GAME_COPIES_SCHEMA = _build_schema(
    *(
        STORED_PLAYS_SCHEMA[name]
        for name in ("game_id", "source", "file_name", "pulled_at")
    ),
    play_count=LongType(),
    home_score=DoubleType(),
    away_score=DoubleType(),
)
GAME_STATES_SCHEMA = _build_schema(
    game_id=LongType(),
    rows=LongType(),
    points=DoubleType(),
    invalid=BooleanType(),
    completed=BooleanType(),
)

POSSESSIONS_SCHEMA = _build_schema(
    *(FEED_PLAYS_SCHEMA[name] for name in GAME_HEADER_COLUMNS),
    possession_id=LongType(),
    poss_team=StringType(),
    def_team=StringType(),
    poss_team_home_away=StringType(),
    possession_start_time=IntegerType(),
    possession_end_time=IntegerType(),
    home_score=DoubleType(),
    away_score=DoubleType(),
    play_length=LongType(),
    possession_points=DoubleType(),
    home_poss_score=DoubleType(),
    away_poss_points=DoubleType(),
    turnover=LongType(),
    steal=LongType(),
    shot_attempt=LongType(),
    made_shot=LongType(),
    three_point_shot=LongType(),
    free_throw_attempt=LongType(),
    free_throw_made=LongType(),
    block=LongType(),
    offensive_rebound=LongType(),
    defensive_rebound=LongType(),
)

LANDING_FILES_SCHEMA = _build_schema(
    file_name=StringType(), modified_at=TimestampType(), content=BinaryType()
)

QUARANTINE_SCHEMA = _build_schema(
    file_name=StringType(),
    modified_at=TimestampType(),
    status=StringType(),
    error=StringType(),
)

SCOREBOARDS_SCHEMA = _build_schema(
    game_date=DateType(), fetched_at=TimestampType(), game_ids=ArrayType(StringType())
)

ID_LIST_LINES_SCHEMA = _build_schema(file_name=StringType(), line_text=StringType())

TEAMS_SCHEMA = _build_schema(team_id=LongType(), team=StringType())

TEAM_SCHEDULES_SCHEMA = _build_schema(
    team_id=LongType(), season=StringType(), game_id=LongType()
)

SOURCE_SCHEMAS = {
    "plays": PLAYS_SCHEMA,
    "feed_plays": FEED_PLAYS_SCHEMA,
    "landing_files": LANDING_FILES_SCHEMA,
    "scoreboards": SCOREBOARDS_SCHEMA,
    "id_list_lines": ID_LIST_LINES_SCHEMA,
    "teams": TEAMS_SCHEMA,
    "team_schedules": TEAM_SCHEDULES_SCHEMA,
}
