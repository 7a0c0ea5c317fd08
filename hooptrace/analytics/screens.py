"""Detect on-ball screens and classify the defensive response.

A screen is a nearly stationary teammate right next to the ball handler's defender. The response is
classified from player positions one second after the screen is set:

* ``trap``: the handler's defender and the screener's defender both guard the handler.
* ``switch``: the screener's defender has taken over guarding the handler.
* ``under``: the defender stayed with the handler, passing on the basket side of the screener.
* ``over``: the defender stayed with the handler, on the far side of the screener.
* ``unknown``: one of the players is no longer tracked.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

from hooptrace import court
from hooptrace.analytics.possession import build_possession_frames
from hooptrace.functions.columns import pushdown_barrier
from hooptrace.functions.geometry import (
    basket_distance,
    distance,
    find_player,
    nearest_player,
    filter_opponents,
    position_of,
    filter_team_players,
)
from hooptrace.operators.blocks import (
    value_at_frame_offset,
    consecutive_spans,
    frame_window,
)
from hooptrace.operators.tracking import Tracking

# Maximum distances in metres for guarding the handler, screen contact and a trap.
GUARDING_DISTANCE_M = 2.5
CONTACT_DISTANCE_M = 1.2
TRAP_DISTANCE_M = 1.5

# Players are normally close together under the basket, so a screen must be at least this far out.
MIN_BASKET_DISTANCE_M = 3.0

# A screener must average less than this speed (m/s) over this many frames, and screen for as long.
MAX_SCREENER_SPEED = 1.5
MIN_SCREEN_FRAMES = 5

DEFENSIVE_RESPONSE_FRAMES = court.FRAMES_PER_SECOND


def _exclude_player(players: Column, player_column: str) -> Column:
    return F.filter(
        players, lambda player: player["player_id"] != col(player_column)["player_id"]
    )


def _classify_defensive_response() -> Column:
    handler, screener, defender, screener_defender = (
        position_of(find_player("later", col(role)["player_id"]))
        for role in ("holder", "screener", "defender", "helper")
    )
    defender_m = distance(defender, handler)
    screener_defender_m = distance(screener_defender, handler)
    return (
        when(defender_m.isNull() | screener[0].isNull(), "unknown")
        .when(
            (defender_m <= TRAP_DISTANCE_M) & (screener_defender_m <= TRAP_DISTANCE_M),
            "trap",
        )
        .when(screener_defender_m < defender_m, "switch")
        .when(basket_distance(defender) < basket_distance(screener), "under")
        .otherwise("over")
    )


def _find_screen_frames(tracking: Tracking) -> DataFrame:
    """Return frames with an active screen, and the defensive response relative to each frame."""
    window = frame_window()
    defenders = filter_opponents("players", "holder.team_id")
    teammates = _exclude_player(
        filter_team_players("players", "holder.team_id"), "holder"
    )
    screener = position_of("screener")
    displacement_m = distance(
        screener, position_of(find_player("soon", "screener.player_id"))
    )
    is_screen = (
        (col("defender.gap_m") <= GUARDING_DISTANCE_M)
        & (col("screener.gap_m") <= CONTACT_DISTANCE_M)
        & (basket_distance(screener) >= MIN_BASKET_DISTANCE_M)
        & (
            displacement_m
            < MAX_SCREENER_SPEED * MIN_SCREEN_FRAMES / court.FRAMES_PER_SECOND
        )
    )
    screen_details = struct(
        "frame_seq",
        col("holder.team_id").alias("team_id"),
        col("helper.player_id").alias("screener_defender_id"),
        col("screener.x_m").alias("x_m"),
        col("screener.y_m").alias("y_m"),
        _classify_defensive_response().alias("answer"),
    )
    return (
        build_possession_frames(tracking, after=DEFENSIVE_RESPONSE_FRAMES)
        .withColumns(
            {
                "soon": value_at_frame_offset("players", MIN_SCREEN_FRAMES, window),
                "later": value_at_frame_offset(
                    "players", DEFENSIVE_RESPONSE_FRAMES, window
                ),
            }
        )
        .filter(col("is_own") & col("holder").isNotNull())
        .withColumn("defender", nearest_player(defenders, position_of("holder")))
        .withColumn("screener", nearest_player(teammates, position_of("defender")))
        .withColumn(
            "helper", nearest_player(_exclude_player(defenders, "defender"), screener)
        )
        .select(
            "game_id",
            "block",
            "frame_seq",
            col("holder.player_id").alias("handler_id"),
            col("screener.player_id").alias("screener_id"),
            col("defender.player_id").alias("defender_id"),
            pushdown_barrier(screen_details, where=is_screen).alias("setting"),
        )
    )


def detect_screens(tracking: Tracking) -> DataFrame:
    """Return each screen's players, frame range, location and defensive response (``answer``)."""
    participant_columns = ["handler_id", "screener_id", "defender_id"]
    return (
        consecutive_spans(
            _find_screen_frames(tracking), participant_columns, {"setting": F.min}
        )
        .filter(col("last_frame") - col("first_frame") + 1 >= MIN_SCREEN_FRAMES)
        .select(
            "game_id", "first_frame", "last_frame", *participant_columns, "setting.*"
        )
        .drop("frame_seq")
    )
