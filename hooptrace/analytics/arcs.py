"""Shot trajectory analysis from release to the rim."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    col,
    degrees,
    explode,
    hypot,
    regr_intercept,
    regr_slope,
    sequence,
    sqrt,
    when,
)

from hooptrace import court
from hooptrace.analytics.events import EVENT_KEY
from hooptrace.functions.geometry import POSITION
from hooptrace.operators.blocks import BLOCK, consecutive_spans, explode_spans
from hooptrace.operators.ranking import first_per_key
from hooptrace.operators.tracking import Tracking
from hooptrace.storage import stage

# Minimum frames a flight spends above the rim, and maximum frames from release to rim height.
MIN_FLIGHT_FRAMES = 5
MAX_RISE_FRAMES = 25

# Upper bound on a valid arc's quadratic coefficient, in m/s^2. Gravity alone gives -4.9.
MAX_ARC_CURVATURE = -1.0

_FLIGHT_KEY = ["game_id", "first_frame", "last_frame"]


def compute_shot_arcs(shots: DataFrame, tracking: Tracking) -> DataFrame:
    """Compute the flight, ``apex_m`` and ``entry_degrees`` of each ``detect_shot_releases`` row.

    A flight is a run of consecutive frames with the ball above the rim. Each shot is matched to the
    first flight starting within ``MAX_RISE_FRAMES`` of release. Unmatched shots are kept with nulls.
    """
    shots = stage(shots.select(*EVENT_KEY, "player_id", "made", "frame_seq"))
    ball_above_rim = stage(
        tracking.of_ball()
        .tracks()
        .filter(col("height_m") > court.RIM_HEIGHT_M)
        .select(*BLOCK, "frame_seq", *POSITION, "height_m")
    )
    flights = consecutive_spans(ball_above_rim, []).filter(
        col("last_frame") - col("first_frame") + 1 >= MIN_FLIGHT_FRAMES
    )
    release_frame = col("frame_seq")
    start_frames = explode(
        sequence(release_frame + 1, release_frame + MAX_RISE_FRAMES)
    ).alias("first_frame")
    candidates = shots.select(*EVENT_KEY, start_frames).join(
        flights, ["game_id", "first_frame"]
    )
    matched_flights = first_per_key(candidates, EVENT_KEY, ["first_frame"])
    arcs = _fit_arcs(
        explode_spans(matched_flights).join(ball_above_rim, ["game_id", "frame_seq"])
    )
    return shots.drop("frame_seq").join(arcs, EVENT_KEY, "left")


def _fit_arcs(points: DataFrame) -> DataFrame:
    """Fit each shot's height as quadratic in time and its horizontal position as linear.

    Time is centred on the flight's midpoint. Because frames are evenly spaced, time and its square
    are then uncorrelated, so the least-squares fit decomposes into simple linear regressions.
    """
    midpoint = (col("last_frame") - col("first_frame")) / 2
    time = (col("frame_seq") - col("first_frame") - midpoint) / court.FRAMES_PER_SECOND
    fits = points.groupBy("eventnum", *_FLIGHT_KEY).agg(
        regr_slope("height_m", time * time).alias("bend"),
        regr_slope("height_m", time).alias("climb"),
        regr_intercept("height_m", time * time).alias("middle_m"),
        hypot(*(regr_slope(axis, time) for axis in POSITION)).alias("floor_speed"),
    )
    curvature = when(col("bend") < MAX_ARC_CURVATURE, col("bend"))
    apex = col("middle_m") - F.pow("climb", 2) / (4 * curvature)
    descent_speed = 2 * sqrt(curvature * (court.RIM_HEIGHT_M - apex))
    return fits.select(
        "eventnum",
        *_FLIGHT_KEY,
        apex.alias("apex_m"),
        degrees(atan2(descent_speed, "floor_speed")).alias("entry_degrees"),
    )
