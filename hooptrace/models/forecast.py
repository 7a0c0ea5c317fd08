"""Forecast player positions one second ahead."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, hypot, inline, lit, struct, when

from hooptrace import court
from hooptrace.functions.columns import sum_columns
from hooptrace.functions.geometry import POSITION, distance, position_of
from hooptrace.models.fitting import is_held_out, least_squares
from hooptrace.operators.blocks import value_at_frame_offset, frame_window
from hooptrace.operators.tracking import Tracking

HORIZON_FRAMES = court.FRAMES_PER_SECOND

# Lookback spans, in frames, for measuring velocity. Every example must have the middle one.
_SPANS = (2, 5, 10)
_REQUIRED_SPAN = 5


def _build_examples(tracking: Tracking) -> DataFrame:
    """Return positions with their future ``outcome`` and ``<axis>_over_<span>`` past velocities.

    A missing or implausible velocity falls back to that of the required span, then to zero.
    """
    player_window = frame_window("player_id")
    position = struct(*POSITION)

    def compute_velocity(axis: str, span: int) -> Column:
        per_second = court.FRAMES_PER_SECOND / span
        lagged = col(f"back_{span}")
        speed = distance(POSITION, position_of(lagged)) * per_second
        return when(
            speed < court.MAX_PLAUSIBLE_SPEED, (col(axis) - lagged[axis]) * per_second
        )

    velocities = {
        f"{axis}_over_{span}": coalesce(
            compute_velocity(axis, span),
            compute_velocity(axis, _REQUIRED_SPAN),
            lit(0.0),
        )
        for axis in POSITION
        for span in _SPANS
    }
    lag_cols = {
        f"back_{span}": value_at_frame_offset(position, -span, player_window)
        for span in _SPANS
    }
    return (
        tracking.of_players()
        .tracks(before=max(_SPANS), after=HORIZON_FRAMES)
        .withColumns(
            {
                **lag_cols,
                "outcome": value_at_frame_offset(
                    position, HORIZON_FRAMES, player_window
                ),
            }
        )
        .filter(
            col("is_own")
            & col("outcome").isNotNull()
            & col(f"back_{_REQUIRED_SPAN}").isNotNull()
        )
        .withColumns({**velocities, "held_out": is_held_out("game_id")})
    )


def _features(axis: str) -> list[Column]:
    """Return recent velocities along one axis, plus a drag term to model slowing after a sprint."""
    speed = hypot(*(f"{dim}_over_{_REQUIRED_SPAN}" for dim in POSITION))
    velocities = [col(f"{axis}_over_{span}") for span in _SPANS]
    return [*velocities, col(f"{axis}_over_{_REQUIRED_SPAN}") * speed]


def position_forecast(tracking: Tracking) -> DataFrame:
    """Return each player's predicted and actual position one second ahead, for frames with both.

    Both axes share a single linear model of displacement. It is trained on the games that are not
    held out, excluding implausible displacements caused by tracking errors.
    """
    examples = _build_examples(tracking)
    axis_structs = [
        struct(
            array(*_features(axis)).alias("features"),
            (col("outcome")[axis] - col(axis)).alias("shift"),
        )
        for axis in POSITION
    ]
    max_displacement_m = (
        court.MAX_PLAUSIBLE_SPEED * HORIZON_FRAMES / court.FRAMES_PER_SECOND
    )
    is_plausible = distance(POSITION, position_of("outcome")) < max_displacement_m
    train_df = examples.filter(~col("held_out") & is_plausible).select(
        inline(array(*axis_structs))
    )
    feature_cols = [col("features")[i] for i in range(len(_SPANS) + 1)]
    weights = least_squares(train_df, feature_cols, col("shift"))

    def predict_position(axis: str) -> Column:
        return col(axis) + sum_columns(
            weight * feature for weight, feature in zip(weights, _features(axis))
        )

    return examples.select(
        "game_id",
        "player_id",
        "frame_seq",
        "held_out",
        *(col("outcome")[axis].alias(f"actual_{axis}") for axis in POSITION),
        *(predict_position(axis).alias(f"predicted_{axis}") for axis in POSITION),
    )
