"""Schemas of the season tables. Readers resolve columns by name, and all columns are nullable."""

from collections.abc import Sequence

from pyspark.sql.types import (
    DataType,
    DateType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _build_schema(**columns: type[DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type()) for name, data_type in columns.items()]
    )


def select_fields(schema: StructType, names: Sequence[str]) -> StructType:
    """Return a schema with only the named fields, in the given order."""
    return StructType([schema[name] for name in names])


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return a schema without the named fields."""
    return StructType([field for field in schema if field.name not in names])


MOMENTS = _build_schema(
    game_id=LongType,
    event_id=LongType,
    quarter=IntegerType,
    frame_seq=LongType,
    team_id=LongType,
    player_id=LongType,
    x_loc=FloatType,
    y_loc=FloatType,
    radius=FloatType,
    game_clock=FloatType,
    shot_clock=FloatType,
    captured_at=TimestampType,
    received_at=TimestampType,
)

PLAY_BY_PLAY = _build_schema(
    game_id=LongType,
    eventnum=LongType,
    eventmsgtype=IntegerType,
    quarter=IntegerType,
    pctimestring=StringType,
    homedescription=StringType,
    visitordescription=StringType,
    player1_id=LongType,
    player1_team_id=LongType,
    received_at=TimestampType,
)

MINUTES_PLAYED = _build_schema(
    game_id=LongType, player_id=LongType, sec=FloatType, received_at=TimestampType
)

CSV_FILES = _build_schema(
    file_id=LongType,
    feed=StringType,
    file_name=StringType,
    body=StringType,
    received_at=TimestampType,
)

GAMES = _build_schema(
    game_id=LongType,
    game_date=DateType,
    home_team_id=LongType,
    visitor_team_id=LongType,
)

PLAYERS = _build_schema(
    player_id=LongType,
    player_name=StringType,
    listed_role=StringType,
    height_cm=IntegerType,
)

TEAMS = _build_schema(team_id=LongType, team_name=StringType, conference=StringType)

TABLES = {
    "moments": MOMENTS,
    "play_by_play": PLAY_BY_PLAY,
    "minutes_played": MINUTES_PLAYED,
    "csv_files": CSV_FILES,
    "games": GAMES,
    "players": PLAYERS,
    "teams": TEAMS,
}

# Expected schema of each feed's delivered CSV files.
FEEDS = {
    "moments": drop_fields(MOMENTS, "frame_seq", "captured_at", "received_at"),
    "events": drop_fields(PLAY_BY_PLAY, "received_at"),
    "minutes": drop_fields(MINUTES_PLAYED, "received_at"),
}
