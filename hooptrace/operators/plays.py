"""Joins between play-by-play events and the tracking rows of their clips.

A play track is all tracking rows for one player in one event's clip, including duplicates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    desc,
    explode,
    lag,
    lead,
    lit,
    struct,
    when,
    xxhash64,
)

from hooptrace import court
from hooptrace.functions.columns import null_as_false, nulls_last
from hooptrace.functions.geometry import null_safe_distance, position_of
from hooptrace.functions.text import coalesce_descriptions
from hooptrace.functions.units import LOCATION_FT, point_to_metres, metre_columns
from hooptrace.operators.nearest import nearest_point
from hooptrace.operators.ranking import Order, first_per_key
from hooptrace.operators.sequences import SequenceSpec, transform_sequences
from hooptrace.operators.sieve import matching, bloom_prefilter
from hooptrace.operators.tracks import filter_players, is_ball

PLAY_TRACK = ("game_id", "event_id", "player_id")

# The tracking feed columns needed to build play tracks.
CLIP_COLUMNS = (*PLAY_TRACK, "frame_seq", "game_clock", "shot_clock", "x_loc", "y_loc")

# A tick is one game clock value in one clip. During a stoppage, hundreds of frames share a tick.
TICK = ("game_id", "event_id", "game_clock")


def filter_event_type(events: DataFrame, *event_types: court.EventType) -> DataFrame:
    """Return the events of the given types."""
    return events.filter(
        col("eventmsgtype").isin([int(event_type) for event_type in event_types])
    )


def filter_described_events(events: DataFrame) -> DataFrame:
    """Return the events with a description for either team, coalesced into ``description``."""
    described = events.withColumn("description", coalesce_descriptions())
    return described.filter(col("description").isNotNull())


def as_play_tracks(events: DataFrame) -> DataFrame:
    """Rename the event number and actor columns to match the tracking feed's join keys."""
    return events.withColumnsRenamed(
        {"eventnum": "event_id", "player1_id": "player_id"}
    )


def filter_shot_clock_present(moments: DataFrame) -> DataFrame:
    """Return the tracking rows with a non-null shot clock."""
    return moments.filter(col("shot_clock").isNotNull())


def play_rows(moments: DataFrame) -> DataFrame:
    """Select the play track columns, in metres, from tracking rows with a non-null shot clock."""
    return filter_shot_clock_present(moments).select(
        *PLAY_TRACK, "frame_seq", "game_clock", "shot_clock", *metre_columns()
    )


def select_ball(rows: DataFrame) -> DataFrame:
    """Select the ball positions at each tick from :func:`play_rows`, including duplicates."""
    return rows.filter(is_ball()).select(*TICK, "x_m", "y_m")


def prefilter_by_ticks(ball: DataFrame, ticks: DataFrame) -> DataFrame:
    """Bloom-filter the ball rows to ``ticks`` without shuffling them. May keep false positives."""
    clock_hash = xxhash64(col("game_clock").cast("double"))
    ball, ticks = (df.withColumn("_reading", clock_hash) for df in (ball, ticks))
    return bloom_prefilter(ball, ticks, ["game_id", "event_id", "_reading"]).drop(
        "_reading"
    )


def join_event_actor(rows: DataFrame, events: DataFrame) -> DataFrame:
    """Keep the actor's rows in each event's clip. Multiple event versions do not duplicate rows."""
    actors = as_play_tracks(events).select(*PLAY_TRACK).distinct()
    return matching(rows, actors, PLAY_TRACK)


def join_actor_and_ball(rows: DataFrame, events: DataFrame) -> DataFrame:
    """Return :func:`join_event_actor` rows, flagged ``is_actor``, plus those clips' ball rows."""
    track_keys = (
        events.withColumn("player_id", explode(array("player1_id", lit(court.BALL_ID))))
        .groupBy("game_id", col("eventnum").alias("event_id"), "player_id")
        .agg(
            F.max(null_as_false(col("player_id") == col("player1_id"))).alias(
                "is_actor"
            )
        )
    )
    return bloom_prefilter(rows, track_keys, PLAY_TRACK).join(
        track_keys, list(PLAY_TRACK)
    )


def count_ball_rows(rows: DataFrame, ball: DataFrame) -> DataFrame:
    """Add each tick's ball row count as ``ball_rows``, dropping rows whose tick has no ball.

    Counting avoids joining each row to every ball row, which is quadratic in the length of a
    stoppage.
    """
    return rows.join(ball.groupBy(*TICK).agg(count("*").alias("ball_rows")), list(TICK))


def join_ball_position(rows: DataFrame, ball: DataFrame) -> DataFrame:
    """Add the tick's nearest ball position (``ball_x_m``, ``ball_y_m``) and distance (``ball_m``).

    All three are null if the tick has no ball. A null coordinate contributes zero to the distance.
    """
    point = array("x_m", "y_m")
    joined = nearest_point(
        rows.withColumn("point", point), ball.withColumn("point", point), TICK
    )
    return joined.select(
        *rows.columns,
        col("nearest.point")[0].alias("ball_x_m"),
        col("nearest.point")[1].alias("ball_y_m"),
        col("nearest.distance").alias("ball_m"),
    )


def frame_ball_distance(moments: DataFrame) -> DataFrame:
    """Compute ``ball_m``, each player row's distance to the latest ball row received for its frame.

    A null coordinate contributes zero. The distance is null only if the frame has no ball row.
    """
    frame_keys = ["game_id", "frame_seq"]
    order = [desc("received_at"), *nulls_last(*LOCATION_FT)]
    ball = first_per_key(moments.filter(is_ball()), frame_keys, order).select(
        *frame_keys, struct(*metre_columns()).alias("ball")
    )
    distance = when(
        col("ball").isNotNull(),
        null_safe_distance(point_to_metres(), position_of("ball")),
    )
    players = filter_players(moments).join(ball, frame_keys, "left")
    return players.select(
        *frame_keys, "event_id", "player_id", distance.alias("ball_m")
    )


def flag_reset_candidates(rows: DataFrame, ball: DataFrame) -> DataFrame:
    """Flag shot-clock resets as ``is_candidate``, dropping rows whose tick has no ball.

    A reset is a full shot clock or a strict local maximum within the play track. Each row counts
    once per ball row in its tick, so with multiple ball rows it is adjacent to itself and cannot
    be a local maximum.
    """
    shot_clock = col("shot_clock")

    def build_candidate_flag(window: WindowSpec) -> dict[str, Column]:
        is_peak = (
            (col("ball_rows") == 1)
            & (shot_clock > lag(shot_clock).over(window))
            & (shot_clock > lead(shot_clock).over(window))
        )
        return {
            "is_candidate": (shot_clock == court.FULL_SHOT_CLOCK)
            | null_as_false(is_peak)
        }

    def flag_candidates(df: DataFrame, spec: SequenceSpec) -> DataFrame:
        return spec.nearby(
            count_ball_rows(df, ball), build_candidate_flag, before=1, after=1
        )

    return transform_sequences(
        rows,
        PLAY_TRACK,
        [desc("game_clock"), "frame_seq", "shot_clock"],
        flag_candidates,
    )


def mask_non_candidates(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Null out ``columns`` unless ``is_candidate``, so plays with no candidate still have a row."""
    return rows.withColumns(
        {name: when(col("is_candidate"), col(name)) for name in columns}
    )


def min_ball_distance(rows: DataFrame) -> DataFrame:
    """Return the minimum ``ball_m`` per play track, or null if all its values are null."""
    return rows.groupBy(*PLAY_TRACK).agg(F.min("ball_m").alias("min_ball_m"))


def closest_approach(rows: DataFrame, tie_breakers: Order) -> DataFrame:
    """Return each play track's row with the lowest ``ball_m``, using ``tie_breakers`` on ties."""
    return first_per_key(rows, PLAY_TRACK, [asc_nulls_last("ball_m"), *tie_breakers])
