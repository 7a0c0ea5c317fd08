"""Ball possession, passes and defender matchups derived from tracking data only."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    lag,
    lead,
    struct,
    when,
)

from hooptrace import court
from hooptrace.functions.columns import null_as_false
from hooptrace.functions.geometry import (
    POSITION,
    distance,
    nearest_player,
    filter_opponents,
    position_of,
)
from hooptrace.operators.blocks import consecutive_spans, frame_window, is_contiguous
from hooptrace.operators.graphs import page_rank
from hooptrace.operators.sequences import SequenceSpec
from hooptrace.operators.tracking import BALL, Tracking
from hooptrace.storage import stage

# A touch requires the ball to stay within this distance and below this height for this many frames.
MAX_HOLD_DISTANCE_M = 1.0
MAX_HOLD_HEIGHT_M = 2.5
MIN_TOUCH_FRAMES = 5

# A pass must arrive within this many frames. A ball that reaches this height counts as a shot.
MAX_PASS_FRAMES = 50
SHOT_HEIGHT_M = 3.0

# Maximum time the ball can be loose without ending the team's possession.
MAX_LOOSE_BALL_SECONDS = 5.0


def build_possession_frames(
    tracking: Tracking, before: int = 0, after: int = 0
) -> DataFrame:
    """Return :meth:`Tracking.frames` with the ball ``holder``, which is null outside a touch.

    ``opens_touch`` and ``closes_touch`` flag a touch's first and last frames, and ``carry_m`` is
    the distance the holder moves to the next frame of the touch. Touch detection depends only on a
    few adjacent frames, so no join back to the positions is needed.
    """
    window = frame_window()
    padding = MIN_TOUCH_FRAMES - 1
    nearest = col("nearest")
    candidate_id = when(
        (nearest["gap_m"] <= MAX_HOLD_DISTANCE_M)
        & (col("ball_height_m") < MAX_HOLD_HEIGHT_M),
        nearest["player_id"],
    )

    def has_same_candidate(offset: int) -> Column:
        same_player = lead("at_ball", offset).over(window) == col("at_ball")
        return null_as_false(same_player) & is_contiguous(offset, window)

    meets_min_duration = has_same_candidate(1)
    for offset in range(2, padding + 1):
        meets_min_duration &= has_same_candidate(offset)
    carry_m = distance(position_of(nearest), position_of(lead(nearest).over(window)))
    in_touch = col("in_touch")
    return (
        tracking.frames(before + padding, after + padding)
        .withColumn("nearest", nearest_player("players", BALL))
        .withColumn("at_ball", candidate_id)
        .withColumns(
            {
                "lasts": meets_min_duration,
                "arrives": ~has_same_candidate(-1),
                "leaves": ~has_same_candidate(1),
                "carry_m": when(has_same_candidate(1), carry_m).otherwise(0.0),
            }
        )
        .withColumn("in_touch", F.max("lasts").over(window.rowsBetween(-padding, 0)))
        .withColumns(
            {
                "holder": when(in_touch, nearest),
                "opens_touch": in_touch & col("arrives"),
                "closes_touch": in_touch & col("leaves"),
            }
        )
        .drop("nearest", "at_ball", "lasts", "arrives", "leaves", "in_touch")
    )


def held_frames(tracking: Tracking) -> DataFrame:
    """Filter :func:`build_possession_frames` to the frames that belong to a touch."""
    return build_possession_frames(tracking).filter(
        col("is_own") & col("holder").isNotNull()
    )


def ball_touches(tracking: Tracking) -> DataFrame:
    """Return each span in which one player holds the ball, with its origin and distance carried."""
    return aggregate_touches(held_frames(tracking))


def aggregate_touches(touch_frames: DataFrame) -> DataFrame:
    """Aggregate :func:`held_frames` into touches, taking each touch's team from its first frame."""
    start_columns = ("team_id", "x_m", "y_m")
    frames = touch_frames.select(
        "game_id",
        "block",
        "frame_seq",
        "holder.player_id",
        *(
            when(col("opens_touch"), col("holder")[name]).alias(name)
            for name in start_columns
        ),
        col("carry_m").alias("carried_m"),
    )
    aggregations = {**dict.fromkeys(start_columns, F.max), "carried_m": F.sum}
    return consecutive_spans(frames, ["player_id"], aggregations).select(
        "game_id", "first_frame", "last_frame", "player_id", *aggregations
    )


def assign_possession_numbers(
    touches: DataFrame, max_loose_seconds: float = MAX_LOOSE_BALL_SECONDS
) -> DataFrame:
    """Add ``possession_no`` to :func:`ball_touches` rows, starting at 1 in each game.

    A possession ends on an opponent's touch, or when the ball is loose or untracked for too long.
    """

    def continues_possession(window: WindowSpec) -> Column:
        loose_frames = col("first_frame") - lag("last_frame").over(window)
        same_team = col("team_id") == lag("team_id").over(window)
        return same_team & (loose_frames <= max_loose_seconds * court.FRAMES_PER_SECOND)

    touches = stage(touches)
    sequence_spec = SequenceSpec.numbered_by(touches, ["game_id"], "first_frame")
    return sequence_spec.number_runs(touches, continues_possession, "possession_no")


def team_possessions(
    touches: DataFrame, max_loose_seconds: float = MAX_LOOSE_BALL_SECONDS
) -> DataFrame:
    """Aggregate touches into team possessions, as defined by :func:`assign_possession_numbers`."""
    frames_held = F.sum(col("last_frame") - col("first_frame") + 1)
    return (
        assign_possession_numbers(touches, max_loose_seconds)
        .groupBy("game_id", "possession_no", "team_id")
        .agg(
            F.min("first_frame").alias("first_frame"),
            F.max("last_frame").alias("last_frame"),
            count("*").alias("touches"),
            count_distinct("player_id").alias("handlers"),
            (frames_held / court.FRAMES_PER_SECOND).alias("held_seconds"),
            F.sum("carried_m").alias("carried_m"),
        )
    )


def detect_passes(tracking: Tracking) -> DataFrame:
    """Detect passes: touches soon followed by a teammate's, with the ball below shot height."""
    is_at_shot_height = col("ball_height_m") >= SHOT_HEIGHT_M
    key_frames = (
        build_possession_frames(tracking)
        .filter(
            col("is_own")
            & (col("opens_touch") | col("closes_touch") | is_at_shot_height)
        )
        .select("game_id", "frame_seq", "holder", "closes_touch")
    )

    def get_adjacent_values(window: WindowSpec) -> dict[str, Column]:
        """For a touch end, get the team at its start and the next touch or shot-height frame."""
        return {
            "team_id": lag("holder.team_id").over(window),
            "next": lead(struct("frame_seq", "holder")).over(window),
        }

    passer = col("holder")
    receiver = col("next.holder")
    flight_frames = col("next.frame_seq") - col("frame_seq")
    return (
        SequenceSpec.numbered_by(key_frames, ["game_id"], "frame_seq")
        .nearby(key_frames, get_adjacent_values, before=1, after=1)
        .filter(
            col("closes_touch")
            & (flight_frames <= MAX_PASS_FRAMES)
            & (receiver["team_id"] == col("team_id"))
            & (receiver["player_id"] != passer["player_id"])
        )
        .select(
            "game_id",
            "frame_seq",
            "team_id",
            passer["player_id"].alias("passer_id"),
            receiver["player_id"].alias("receiver_id"),
            (flight_frames / court.FRAMES_PER_SECOND).alias("flight_sec"),
            distance(position_of(passer), position_of(receiver)).alias("length_m"),
        )
    )


def pass_network(tracking: Tracking) -> DataFrame:
    """Aggregate the season's pass count, mean flight time and mean length by passer and receiver."""
    return (
        detect_passes(tracking)
        .groupBy("team_id", "passer_id", "receiver_id")
        .agg(
            count("*").alias("passes"),
            count_distinct("game_id").alias("n_games"),
            avg("flight_sec").alias("mean_flight_sec"),
            avg("length_m").alias("mean_length_m"),
        )
    )


def compute_pass_network_pagerank(network: DataFrame) -> DataFrame:
    """Compute each player's PageRank centrality within their team's :func:`pass_network`."""
    edges = stage(
        network.select(
            "team_id",
            col("passer_id").alias("source"),
            col("receiver_id").alias("target"),
            col("passes").alias("weight"),
        )
    )

    def sum_weights(node_column: str, alias: str) -> DataFrame:
        return edges.groupBy("team_id", col(node_column).alias("node")).agg(
            F.sum("weight").alias(alias)
        )

    return (
        page_rank(edges, ["team_id"])
        .join(sum_weights("source", "passes_made"), ["team_id", "node"], "left")
        .join(sum_weights("target", "passes_received"), ["team_id", "node"], "left")
        .fillna(0, ["passes_made", "passes_received"])
        .withColumnRenamed("node", "player_id")
    )


def defender_matchups(tracking: Tracking) -> DataFrame:
    """Aggregate frame counts and distances for each ball handler and nearest defender."""
    defender = nearest_player(
        filter_opponents("players", "holder.team_id"), position_of("holder")
    )
    guarded_frames = F.sum("frames").over(Window.partitionBy("holder_id"))
    return (
        held_frames(tracking)
        .withColumn("defender", defender)
        .groupBy(
            col("holder.player_id").alias("holder_id"),
            col("defender.player_id").alias("defender_id"),
        )
        .agg(
            count("defender").alias("frames"),
            count_distinct("game_id").alias("n_games"),
            avg("defender.gap_m").alias("mean_gap_m"),
            F.min("defender.gap_m").alias("min_gap_m"),
        )
        .filter(col("frames") > 0)
        .withColumn("share", col("frames") / guarded_frames)
    )


def shot_clock_resets(tracking: Tracking) -> DataFrame:
    """Return frames where the shot clock increases, with the player nearest the ball, if any."""
    window = frame_window()
    has_previous_frame = is_contiguous(-1, window) & (
        lag("ball_quarter").over(window) == col("ball_quarter")
    )
    clock_before = when(has_previous_frame, lag("ball_shot_clock").over(window))
    return (
        tracking.frames(before=1)
        .withColumn("clock_before", clock_before)
        .filter(col("is_own") & (col("ball_shot_clock") > col("clock_before")))
        .withColumn("nearest", nearest_player("players", BALL))
        .select(
            "game_id",
            "frame_seq",
            col("ball_quarter").alias("quarter"),
            col("ball_game_clock").alias("game_clock"),
            "clock_before",
            col("ball_shot_clock").alias("clock_after"),
            "nearest.player_id",
            "nearest.team_id",
            col("nearest.gap_m").alias("ball_m"),
        )
    )


def compute_min_ball_distance_per_play(tracking: Tracking) -> DataFrame:
    """Compute each player's minimum distance to the ball per play, and the frame it occurs in."""
    return (
        tracking.players_with_ball()
        .dropna(subset=["event_id", "ball_x_m"])
        .withColumn("ball_m", distance(POSITION, BALL))
        .groupBy("game_id", "event_id", "player_id")
        .agg(
            count("*").alias("frames"),
            F.min("ball_m").alias("min_ball_m"),
            avg("ball_m").alias("mean_ball_m"),
            F.min(struct("ball_m", "frame_seq"))["frame_seq"].alias("closest_frame"),
        )
    )
