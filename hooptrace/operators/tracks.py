"""Step distance, speed and speed zone operators for raw player tracks.

A track is all tracking rows for one player in one quarter, including duplicates, ordered by game
clock. Operators that take ``tracks`` are meant to be chained inside :func:`transform_tracks`.
Order matters, because each filter changes which row downstream operators see as the next row.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc_nulls_last,
    inline,
    lead,
    lit,
    struct,
    when,
)

from hooptrace import court
from hooptrace.functions.columns import null_as_false, nulls_last
from hooptrace.functions.geometry import null_safe_distance, shift_point
from hooptrace.functions.units import LOCATION_FT, point_to_metres
from hooptrace.functions.zones import classify_speed_zone
from hooptrace.operators.sequences import (
    SequenceSpec,
    SequenceTransform,
    transform_sequences,
)

# player_id comes first because sorting is fastest with a high-cardinality leading key.
TRACK = ("player_id", "game_id", "quarter")
TRACK_COLUMNS = (*TRACK, "frame_seq", "game_clock", "x_loc", "y_loc")

_TIE_BREAKS = ("frame_seq", "x_loc", "y_loc")


def is_player() -> Column:
    """Return a predicate matching player rows, excluding the ball and unknown IDs."""
    return col("player_id") > court.BALL_ID


def is_ball() -> Column:
    """Return a predicate matching ball rows."""
    return col("player_id") == court.BALL_ID


def filter_players(moments: DataFrame) -> DataFrame:
    """Filter the tracking feed to player rows."""
    return moments.filter(is_player())


def track_rows(moments: DataFrame) -> DataFrame:
    """Filter the tracking feed to player rows and select the track columns."""
    return filter_players(moments).select(*TRACK_COLUMNS)


def _track_order() -> list[Column]:
    """Return the track sort order. Frame number and location break clock ties during stoppages."""
    return [desc_nulls_last("game_clock"), *nulls_last(*_TIE_BREAKS)]


def transform_tracks(moments: DataFrame, transform: SequenceTransform) -> DataFrame:
    """Apply ``transform`` to all rows of each player track."""
    return transform_sequences(track_rows(moments), TRACK, _track_order(), transform)


def transform_live_tracks(
    moments: DataFrame, transform: SequenceTransform
) -> DataFrame:
    """Like :func:`transform_tracks`, for a ``transform`` that ignores stopped-clock rows.

    Skewed tracks may have those rows pruned up front. ``n_rows`` is the number of input rows that
    each remaining row represents.
    """
    rows = track_rows(moments).withColumn("n_rows", lit(1).cast("long"))
    return transform_sequences(
        rows, TRACK, _track_order(), transform, thin=_keep_clock_boundary_rows
    )


def _keep_clock_boundary_rows(rows: DataFrame) -> DataFrame:
    """Keep the first and last row per track and game clock. Null-clock rows pass through."""
    sort_key = struct(
        *(
            field
            for col_name in _TIE_BREAKS
            for field in (col(col_name).isNull(), col(col_name))
        )
    )
    first = struct(F.min(sort_key).alias("place"), (count("*") - 1).alias("n_rows"))
    last = struct(F.max(sort_key).alias("place"), lit(1).cast("long").alias("n_rows"))
    has_clock = col("game_clock").isNotNull()
    return (
        rows.filter(has_clock)
        .groupBy(*TRACK, "game_clock")
        .agg(array(first, last).alias("ends"))
        .select(*TRACK, "game_clock", inline("ends"))
        .filter(col("n_rows") > 0)
        .select(
            *TRACK,
            "game_clock",
            "n_rows",
            *(f"place.{col_name}" for col_name in _TIE_BREAKS),
        )
        .unionByName(rows.filter(~has_clock))
    )


def step_distance(rows: DataFrame, tracks: SequenceSpec) -> DataFrame:
    """Add ``step_m``, the distance in metres to the next row.

    An axis with a null coordinate contributes 0, and the last row of a track gets 0.
    """

    def next_position(window: WindowSpec) -> dict[str, Column]:
        next_point = shift_point(LOCATION_FT, 1, window)
        return {"_next_x": next_point[0], "_next_y": next_point[1]}

    distance = null_safe_distance(
        point_to_metres(), point_to_metres(("_next_x", "_next_y"))
    )
    return (
        tracks.nearby(rows, next_position, after=1)
        .withColumn("step_m", distance)
        .drop("_next_x", "_next_y")
    )


def gate_stopped_clock(
    rows: DataFrame, tracks: SequenceSpec, mode: Literal["zero", "drop"]
) -> DataFrame:
    """Drop rows whose game clock equals the next row's, or zero their ``step_m``, per ``mode``."""

    def stopped_flag(window: WindowSpec) -> dict[str, Column]:
        return {
            "_stopped": null_as_false(
                col("game_clock") == lead("game_clock").over(window)
            )
        }

    flagged = tracks.nearby(rows, stopped_flag, after=1)
    if mode == "drop":
        return flagged.filter(~col("_stopped")).drop("_stopped")
    if mode == "zero":
        masked_step = when(col("_stopped"), 0.0).otherwise(col("step_m"))
        return flagged.withColumn("step_m", masked_step).drop("_stopped")
    raise ValueError(f"mode must be 'zero' or 'drop', not {mode!r}")


def instant_speed(
    rows: DataFrame,
    tracks: SequenceSpec,
    frames_per_second: float = court.FRAMES_PER_SECOND,
) -> DataFrame:
    """Add ``step_m`` and ``speed``, assuming each step lasts one single-precision frame period."""
    if frames_per_second <= 0:
        raise ValueError(f"the frame rate must be positive, not {frames_per_second}")
    frame_period = lit(1 / frames_per_second).cast("float").cast("double")
    return step_distance(rows, tracks).withColumn("speed", col("step_m") / frame_period)


def forward_moving_average(
    rows: DataFrame, tracks: SequenceSpec, input_col: str, width: int, output_col: str
) -> DataFrame:
    """Add the moving average of ``input_col`` over ``width`` rows, starting at the current row.

    The result is null unless the window contains ``width`` non-null values.
    """
    if width < 1:
        raise ValueError(f"width must be positive, not {width}")

    def moving_average(window: WindowSpec) -> dict[str, Column]:
        lookahead = window.rowsBetween(0, width - 1)
        return {
            output_col: when(
                count(input_col).over(lookahead) == width,
                avg(input_col).over(lookahead),
            )
        }

    return tracks.nearby(rows, moving_average, after=width - 1)


def filter_speed_outliers(
    rows: DataFrame, max_speed: float = court.MAX_PLAUSIBLE_SPEED
) -> DataFrame:
    """Keep rows with a non-null ``smoothed_speed`` below ``max_speed``."""
    return rows.filter(col("smoothed_speed") < max_speed)


def run_end_flags(
    rows: DataFrame, tracks: SequenceSpec, label_col: str = "speed_zone"
) -> DataFrame:
    """Add ``run_end``, true when a next row exists and has a different ``label_col`` value."""

    def run_end_flag(window: WindowSpec) -> dict[str, Column]:
        return {
            "run_end": null_as_false(lead(label_col).over(window) != col(label_col))
        }

    return tracks.nearby(rows, run_end_flag, after=1)


def live_steps(rows: DataFrame, tracks: SequenceSpec) -> DataFrame:
    """Add ``step_m``, set to 0 while the game clock is stopped."""
    return gate_stopped_clock(step_distance(rows, tracks), tracks, "zero")


def live_speeds(
    rows: DataFrame,
    tracks: SequenceSpec,
    frames_per_second: float = court.FRAMES_PER_SECOND,
) -> DataFrame:
    """Add ``speed`` and drop stopped-clock rows."""
    return gate_stopped_clock(
        instant_speed(rows, tracks, frames_per_second), tracks, "drop"
    )


def assign_zones(rows: DataFrame, tracks: SequenceSpec) -> DataFrame:
    """Drop smoothed speed outliers, add ``speed_zone`` and ``run_end``, and recompute ``step_m``.

    ``step_m`` is measured to the next remaining row, so it spans any dropped rows.
    """
    zone = classify_speed_zone("smoothed_speed")
    valid_rows = (
        filter_speed_outliers(rows).withColumn("speed_zone", zone).drop("step_m")
    )
    return run_end_flags(step_distance(valid_rows, tracks), tracks)
