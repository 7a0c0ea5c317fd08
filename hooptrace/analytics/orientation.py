"""Infer each team's attack direction and normalize tracks so all teams attack the same basket.

Court ends are encoded as 1 for the right basket and -1 for the left. Teams attack opposite ends and
switch at half time, so the home team's starting end determines the directions for the whole game.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, signum, when

from hooptrace import court
from hooptrace.analytics.shots import detect_shot_releases
from hooptrace.functions.geometry import (
    POSITION,
    distance,
    find_player,
    rotate_180,
    in_far_half,
)
from hooptrace.operators.tracking import Tracking
from hooptrace.storage import stage

_GAME_TEAM_COLUMNS = ("game_id", "home_team_id", "visitor_team_id")


def _sign(condition: Column) -> Column:
    return when(condition, 1).otherwise(-1)


def _relative_end(quarter: Column) -> Column:
    """Return 1 if the team attacks the home team's starting end, else -1; null if not in the game."""
    team_id = col("team_id")
    team_sign = when(team_id == col("home_team_id"), 1).when(
        team_id == col("visitor_team_id"), -1
    )
    return team_sign * _sign(quarter <= court.QUARTERS_PER_HALF)


def infer_starting_ends(
    events: DataFrame, moments: DataFrame, tracking: Tracking, games: DataFrame
) -> DataFrame:
    """Return each game's team ids and ``home_end``, the end that the home team attacks first.

    The end is inferred by majority vote over the court half where each tracked shot was released.
    Games with a tied vote, no votes, or identical home and visitor teams are excluded.
    """
    tracking_with_quarter = tracking.with_player_fields("quarter")
    shots = detect_shot_releases(
        events, moments, tracking_with_quarter, shooters_first=True
    )
    valid_games = games.filter(col("home_team_id") != col("visitor_team_id"))
    quarter = find_player("players", "player_id")["quarter"]
    vote = _sign(in_far_half(POSITION)) * _relative_end(col("quarter"))
    return (
        shots.withColumn("quarter", quarter)
        .join(valid_games, "game_id")
        .groupBy(*_GAME_TEAM_COLUMNS)
        .agg(signum(F.sum(vote)).cast("int").alias("home_end"))
        .filter(col("home_end") != 0)
    )


def normalize_attack_direction(
    tracking: Tracking, starting_ends: DataFrame
) -> DataFrame:
    """Rotate player positions 180 degrees about centre court when their team attacks to the right.

    ``starting_ends`` comes from :func:`infer_starting_ends`. ``attacks`` is the target basket before
    rotation, and ``target_m`` is the distance to it. Rows with an unknown direction are kept with
    null coordinates.
    """
    attack_end = col("home_end") * _relative_end(col("quarter"))
    x_m, y_m = (
        when(attack_end.isNotNull(), axis)
        for axis in rotate_180(POSITION, attack_end == 1)
    )
    positions = tracking.of_players().positions_with(stage(starting_ends))
    return positions.select(
        "game_id",
        "frame_seq",
        "player_id",
        "team_id",
        "quarter",
        when(attack_end == 1, "right").when(attack_end == -1, "left").alias("attacks"),
        x_m.alias("x_m"),
        y_m.alias("y_m"),
    ).withColumn("target_m", distance(POSITION, court.BASKETS_M[0]))
