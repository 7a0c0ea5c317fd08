"""Expected possession value (EPV): the points expected from the rest of a possession."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnull, lit, size, when

from hooptrace import court
from hooptrace.analytics.box_scores import event_points
from hooptrace.analytics.possession import (
    assign_possession_numbers,
    build_possession_frames,
    aggregate_touches,
)
from hooptrace.analytics.shots import select_release_frames, join_shots_to_clip_frames
from hooptrace.functions.columns import clamp, null_as_false
from hooptrace.functions.geometry import (
    basket_distance,
    nearest_player,
    filter_opponents,
    position_of,
)
from hooptrace.models.fitting import is_held_out, ridge_prediction
from hooptrace.operators.blocks import (
    BLOCK,
    value_at_frame_offset,
    frame_window,
    explode_spans,
)
from hooptrace.operators.plays import filter_event_type
from hooptrace.operators.sequences import SequenceSpec
from hooptrace.operators.tracking import BALL, Tracking
from hooptrace.storage import stage

# The ball's speed towards the basket is measured over this many frames.
_LOOKBACK_FRAMES = 4

# Spline knots per feature. Each effect is linear between knots and constant beyond the outer ones.
_KNOTS = {
    "basket_m": (0, 1.5, 3, 5, 7, 9),
    "approach_speed": (-3, 0, 3),
    "defender_m": (0.5, 2, 4),
    "defenders_ahead": (0, court.TEAM_SIZE),
    "shot_clock": (8, 16, 23, court.FULL_SHOT_CLOCK),
    "clock_stands": (0, 1),
    "held_seconds": (0, 1.5, 3),
}
_NULLABLE_FEATURES = ("approach_speed", "defender_m", "shot_clock")


def possession_states(
    events: DataFrame, moments: DataFrame, tracking: Tracking
) -> DataFrame:
    """Return each touch frame with its features and the remaining ``points`` in its possession.

    ``points`` sums the team's made shots released in or after the frame, excluding free throws.
    Frames are built once and reused to derive the features, touches and shot releases.
    """
    frames = stage(_frame_features(tracking))
    touches = _with_remaining_points(
        aggregate_touches(frames), _points_per_touch(events, moments, frames)
    )
    held_seconds = (col("frame_seq") - col("first_frame")) / court.FRAMES_PER_SECOND
    return (
        explode_spans(touches)
        .join(frames, ["game_id", "frame_seq"])
        .withColumn("held_seconds", held_seconds)
        .select("game_id", "frame_seq", "possession_no", "player_id", "points", *_KNOTS)
    )


def possession_value_model(states: DataFrame, reg_param: float = 0.2) -> DataFrame:
    """Add ``held_out`` and non-negative ``expected_points`` to the :func:`possession_states` rows.

    An additive model is trained on the games that are not held out, and predicts 0 if there are
    none. Frames in a possession share one outcome, so the effective sample size is far below the
    row count and strong regularisation (``reg_param``) is needed.
    """
    states = stage(states).select("*", is_held_out("game_id"))
    prediction = ridge_prediction(
        states.filter("not held_out"), _features(), "points", reg_param
    )
    return states.withColumn("expected_points", greatest(prediction, lit(0.0))).drop(
        *_KNOTS
    )


def _features() -> list[Column]:
    """Build a 0-to-1 ramp per pair of adjacent knots and a null indicator per nullable feature."""
    ramps = [
        clamp((coalesce(name, lit(low)) - low) / (high - low), 0.0, 1.0)
        for name, knots in _KNOTS.items()
        for low, high in pairwise(knots)
    ]
    return [*ramps, *(isnull(name).cast("double") for name in _NULLABLE_FEATURES)]


def _frame_features(tracking: Tracking) -> DataFrame:
    """Compute features for each touch frame from that frame and a short lookback window."""
    window = frame_window()
    holder_position = position_of("holder")
    opponents = filter_opponents("players", "holder.team_id")
    defenders_ahead = F.filter(
        opponents, lambda player: basket_distance(position_of(player)) < col("basket_m")
    )
    ball_distance_m = when(col("ball_x_m").isNotNull(), basket_distance(BALL))
    approach_m = (
        value_at_frame_offset(ball_distance_m, -_LOOKBACK_FRAMES, window)
        - ball_distance_m
    )
    is_clock_stopped = value_at_frame_offset("ball_game_clock", -1, window) == col(
        "ball_game_clock"
    )
    lookback_features = {
        "approach_speed": approach_m * court.FRAMES_PER_SECOND / _LOOKBACK_FRAMES,
        "clock_stands": null_as_false(is_clock_stopped).cast("int"),
    }
    return (
        build_possession_frames(tracking, before=_LOOKBACK_FRAMES)
        .withColumns(lookback_features)
        .filter(col("is_own") & col("holder").isNotNull())
        .withColumn("basket_m", basket_distance(holder_position))
        .select(
            *BLOCK,
            "frame_seq",
            "holder",
            "opens_touch",
            "closes_touch",
            "carry_m",
            "basket_m",
            *lookback_features,
            nearest_player(opponents, holder_position)["gap_m"].alias("defender_m"),
            size(defenders_ahead).alias("defenders_ahead"),
            col("ball_shot_clock").alias("shot_clock"),
        )
    )


def _points_per_touch(
    events: DataFrame, moments: DataFrame, frames: DataFrame
) -> DataFrame:
    """Sum the points a team ``scored`` from shots released in the ``last_frame`` of each touch."""
    made_shots = filter_event_type(events, court.EventType.MADE_SHOT)
    touch_ends = frames.filter("closes_touch").select(
        "game_id", "frame_seq", "holder.*"
    )
    return (
        select_release_frames(
            join_shots_to_clip_frames(
                made_shots, moments, event_points().alias("worth")
            ),
            touch_ends,
        )
        .groupBy("game_id", "team_id", col("frame_seq").alias("last_frame"))
        .agg(F.sum("worth").alias("scored"))
    )


def _with_remaining_points(touches: DataFrame, touch_points: DataFrame) -> DataFrame:
    """Return each touch with its possession number and the possession's ``points`` from then on."""
    points_df = stage(
        assign_possession_numbers(touches)
        .join(touch_points, ["game_id", "team_id", "last_frame"], "left")
        .withColumn("backwards", -col("first_frame"))
    )
    reverse_spec = SequenceSpec.numbered_by(
        points_df, ["game_id", "possession_no"], "backwards"
    )
    return reverse_spec.running_totals(
        points_df, points=coalesce("scored", lit(0))
    ).select(
        "game_id",
        "first_frame",
        "last_frame",
        col("possession_no").cast("int"),
        "player_id",
        "points",
    )
