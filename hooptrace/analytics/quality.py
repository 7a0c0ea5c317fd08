"""Data quality checks for missing, late or implausible tracking data and reported playing time."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode_outer,
    lag,
    lead,
    lit,
    struct,
    try_divide,
    when,
)

from hooptrace import court
from hooptrace.analytics.distance import PLAYER_GAME_KEY, get_latest_reported_minutes
from hooptrace.functions.columns import null_as_false, sum_where
from hooptrace.functions.geometry import POSITION, distance, position_of, shift_point
from hooptrace.functions.units import seconds_between
from hooptrace.operators.blocks import (
    BLOCK,
    assign_blocks,
    consecutive_spans,
    frame_window,
    explode_spans,
    is_contiguous,
)
from hooptrace.operators.sequences import SequenceSpec
from hooptrace.operators.skew import split_skewed_groups
from hooptrace.operators.tasks import repartition_by_keys, estimate_partition_count
from hooptrace.operators.tracking import Tracking
from hooptrace.operators.tracks import filter_players, is_ball, is_player
from hooptrace.storage import stage

LATE_THRESHOLD_SECONDS = 60


def arrival_delay_seconds() -> Column:
    """Return the seconds between a tracking row's capture and its arrival."""
    return seconds_between("captured_at", "received_at")


def row_quality_checks() -> dict[str, Column]:
    """Return the failure condition of each row-level quality check, keyed by name."""
    x, y = col("x_loc"), col("y_loc")
    return {
        "no_position": x.isNull() | y.isNull(),
        "off_court": ~x.between(0, court.LENGTH_FT) | ~y.between(0, court.WIDTH_FT),
        "no_shot_clock": col("shot_clock").isNull(),
        "late_rows": arrival_delay_seconds() > LATE_THRESHOLD_SECONDS,
    }


def frame_completeness(moments: DataFrame, games: DataFrame) -> DataFrame:
    """Compute completeness metrics per game. Scheduled games without tracking data get zeros."""
    row_counts = {
        "n_rows": F.sum("copies"),
        "repeated_rows": F.sum(col("copies") - 1),
        **{
            name: sum_where(condition, "copies")
            for name, condition in row_quality_checks().items()
        },
    }
    player_count = count_distinct(when(is_player(), col("player_id")))
    frame_flags = {
        "frames": lit(True),
        "no_ball_frames": count_if(is_ball()) == 0,
        "short_frames": player_count < 2 * court.TEAM_SIZE,
        "shared_frames": F.min("event_id") != F.max("event_id"),
    }

    def aggregate_by_frame(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(df.columns)
            .agg(count("*").alias("copies"))
            .groupBy(*BLOCK, "frame_seq")
            .agg(
                *(expr.alias(name) for name, expr in (row_counts | frame_flags).items())
            )
        )

    # Non-skewed blocks need only one shuffle. Skewed blocks are pre-aggregated before each shuffle.
    non_skewed, skewed = split_skewed_groups(assign_blocks(moments), BLOCK)
    frames = aggregate_by_frame(
        repartition_by_keys(non_skewed, BLOCK, estimate_partition_count(moments))
    )
    if skewed is not None:
        frames = frames.unionByName(aggregate_by_frame(skewed))
    game_metrics = frames.groupBy("game_id").agg(
        *(F.sum(name).alias(name) for name in row_counts),
        *(count_if(name).alias(name) for name in frame_flags),
    )
    schedule = games.select("game_id", lit(True).alias("scheduled"))
    return schedule.join(game_metrics, "game_id", "full").fillna(False).fillna(0)


def frame_rate_audit(moments: DataFrame, tolerance: float = 0.1) -> DataFrame:
    """Measure each game's frame rate from capture timestamps and from the running game clock.

    Speeds assume the nominal frame rate, so any other rate scales them by the same factor.
    ``irregular_steps`` counts frame intervals whose relative error exceeds ``tolerance``.
    """
    frames = moments.groupBy("game_id", "frame_seq").agg(
        F.min("captured_at").alias("captured_at"),
        F.min("game_clock").cast("double").alias("game_clock"),
    )
    window = frame_window()
    clock_elapsed = lag("game_clock").over(window) - col("game_clock")
    step_columns = {
        "is_step": is_contiguous(-1, window),
        "camera_sec": seconds_between(lag("captured_at").over(window), "captured_at"),
        "clock_sec": when(clock_elapsed > 0, clock_elapsed),
    }
    is_irregular = F.abs(col("camera_sec") * court.FRAMES_PER_SECOND - 1) > tolerance
    # A block's single overlap frame sorts first, so it has no predecessor and is not double-counted.
    return (
        assign_blocks(frames, before=1)
        .withColumns(step_columns)
        .filter("is_step")
        .groupBy("game_id")
        .agg(
            count("*").alias("steps"),
            try_divide(lit(1), avg("camera_sec")).alias("camera_fps"),
            try_divide(lit(1), avg("clock_sec")).alias("clock_fps"),
            count_if(is_irregular).alias("irregular_steps"),
        )
    )


def tracking_gaps(tracking: Tracking) -> DataFrame:
    """Find gaps in each track within a quarter, and the spurious distance that bridging them adds.

    ``frames_seen`` counts the frames in which anyone else was tracked during the gap. It is 0 for
    a full feed outage and large when the player was on the bench.
    """
    track_window = frame_window("player_id")

    def is_boundary(offset: int) -> Column:
        same_quarter = lead("quarter", offset).over(track_window) == col("quarter")
        return ~null_as_false(is_contiguous(offset, track_window) & same_quarter)

    frames = tracking.frame_numbers()
    frame_ranks = SequenceSpec.numbered_by(frames, ["game_id"], "frame_seq").ranked(
        frames
    )
    segment_boundaries = (
        tracking.tracks(before=1, after=1)
        .withColumns({"opens": is_boundary(-1), "closes": is_boundary(1)})
        .filter(col("is_own") & (col("opens") | col("closes")))
        .join(frame_ranks, ["game_id", "frame_seq"])
    )

    def get_next_boundary(window: WindowSpec) -> dict[str, Column]:
        return {
            "next": lead(struct("frame_seq", "row_no", "game_clock", *POSITION)).over(
                window
            )
        }

    return (
        SequenceSpec.numbered_by(
            segment_boundaries, ["game_id", "quarter", "player_id"], "frame_seq"
        )
        .nearby(segment_boundaries, get_next_boundary, after=1)
        .filter(col("closes") & col("next").isNotNull())
        .select(
            *PLAYER_GAME_KEY,
            col("frame_seq").alias("frame_before"),
            "quarter",
            col("next.frame_seq").alias("frame_after"),
            (col("game_clock").cast("double") - col("next.game_clock")).alias(
                "clock_lost"
            ),
            distance(POSITION, position_of("next")).alias("jump_m"),
            (col("next.row_no") - col("row_no") - 1).alias("frames_seen"),
        )
    )


def position_jumps(tracking: Tracking) -> DataFrame:
    """Find implausibly fast player movements between consecutive frames.

    A ``spike`` is a single-frame outlier, after which the player is back within plausible range.
    """
    track_window = frame_window("player_id")

    def displacement(offset: int) -> Column:
        return when(
            is_contiguous(offset, track_window),
            distance(POSITION, shift_point(POSITION, offset, track_window)),
        )

    two_frame_speed = displacement(2) * (court.FRAMES_PER_SECOND / 2)
    return (
        tracking.of_players()
        .tracks(after=2)
        .withColumns(
            {
                "jump_m": displacement(1),
                "spike": null_as_false(two_frame_speed < court.MAX_PLAUSIBLE_SPEED),
            }
        )
        .withColumn("speed", col("jump_m") * court.FRAMES_PER_SECOND)
        .filter(col("is_own") & (col("speed") >= court.MAX_PLAUSIBLE_SPEED))
        .select(*PLAYER_GAME_KEY, "frame_seq", "jump_m", "speed", "spike")
    )


def clock_stoppages(moments: DataFrame) -> DataFrame:
    """Find spans of consecutive frames in which the game clock is stopped.

    More than ten players in one span indicates a substitution.
    """
    frame_key = ["frame_seq", "game_id", "quarter"]
    clips = stage(
        moments.dropna(subset=["quarter", "game_clock"])
        .groupBy(*frame_key, "event_id")
        .agg(
            F.min("game_clock").alias("game_clock"),
            collect_set(when(is_player(), col("player_id"))).alias("player_ids"),
        )
    )
    frame_clocks = clips.groupBy(frame_key).agg(F.min("game_clock").alias("game_clock"))
    duration = (col("last_frame") - col("first_frame")) / court.FRAMES_PER_SECOND
    stoppages = (
        consecutive_spans(assign_blocks(frame_clocks), ["quarter", "game_clock"])
        .withColumn("seconds", duration)
        .filter(col("seconds") > 0)
    )
    return (
        explode_spans(stoppages)
        .join(clips.drop("game_clock"), frame_key)
        .withColumn("player_id", explode_outer("player_ids"))
        .groupBy(
            "game_id", "quarter", "first_frame", "last_frame", "game_clock", "seconds"
        )
        .agg(
            count_distinct("event_id").alias("n_events"),
            count_distinct("player_id").alias("n_players"),
        )
    )


def minutes_reconciliation(
    moments: DataFrame, minutes: DataFrame, tolerance_seconds: float = 1.0
) -> DataFrame:
    """Compare reported and tracked playing time for every player and game in either source."""
    tick_counts = (
        filter_players(moments)
        .groupBy(PLAYER_GAME_KEY)
        .agg(count_distinct("quarter", "game_clock").alias("clock_ticks"))
    )
    is_tracked = col("clock_ticks") > 0
    is_reported = null_as_false(col("sec") > 0)
    tick_diff = F.abs(
        col("clock_ticks") - court.FRAMES_PER_SECOND * col("sec").cast("double")
    )
    status = (
        when(~is_tracked & ~is_reported, "unused")
        .when(~is_tracked, "untracked")
        .when(~is_reported, "no_minutes")
        .when(tick_diff <= court.FRAMES_PER_SECOND * tolerance_seconds, "match")
        .otherwise("differs")
    )
    return (
        tick_counts.join(get_latest_reported_minutes(minutes), PLAYER_GAME_KEY, "full")
        .fillna(0, ["clock_ticks", "statements"])
        .select(
            *PLAYER_GAME_KEY,
            "clock_ticks",
            (col("clock_ticks") / court.FRAMES_PER_SECOND).alias("tracked_sec"),
            col("sec").alias("stated_sec"),
            "statements",
            status.alias("status"),
        )
    )
