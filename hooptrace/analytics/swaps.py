"""Detect and repair intervals in which the tracking system swapped two team-mates' IDs.

An ID swap appears as a crossing: between consecutive frames, two tracks each jump to the other's
previous position. A passage is a continuous period with at least one tracked player. Within a
passage, each crossing toggles the pair between correct and swapped IDs, regardless of the time
between crossings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    lag,
    lead,
    least,
    sort_array,
    struct,
    when,
)

from hooptrace import court
from hooptrace.functions.columns import null_as_false
from hooptrace.functions.geometry import POSITION, distance, nearest_player, position_of
from hooptrace.operators.blocks import frame_window, explode_spans
from hooptrace.operators.sequences import SequenceSpec
from hooptrace.operators.tracking import Tracking
from hooptrace.storage import stage

# A track continues across a dropout if its next row is at most this many frames later.
_MAX_STEP_FRAMES = 5

_FRAME_KEY = ["game_id", "frame_seq"]
_PAIR_KEY = ["game_id", "player_id", "other_id"]


def _find_track_breakpoints(tracking: Tracking) -> DataFrame:
    """Return the few rows where a track starts (``opens``), ends (``closes``) or jumps (``leaps``).

    The ``was`` struct holds the previous row's frame and position.
    """
    track_window = frame_window("player_id")
    frame = col("frame_seq")
    step_frames = frame - col("was.frame_seq")
    return (
        tracking.of_players()
        .tracks(before=_MAX_STEP_FRAMES, after=_MAX_STEP_FRAMES)
        .select(
            *_FRAME_KEY,
            *POSITION,
            "block",
            "is_own",
            "player_id",
            "team_id",
            lag(struct(frame, *POSITION)).over(track_window).alias("was"),
            (
                ~null_as_false(
                    lead(frame).over(track_window) - frame <= _MAX_STEP_FRAMES
                )
            ).alias("closes"),
        )
        .withColumn("opens", ~null_as_false(step_frames <= _MAX_STEP_FRAMES))
        .withColumn(
            "reach_m",
            step_frames * (court.MAX_PLAUSIBLE_SPEED / court.FRAMES_PER_SECOND),
        )
        .withColumn(
            "leaps",
            ~col("opens") & (distance(POSITION, position_of("was")) >= col("reach_m")),
        )
        .filter(col("is_own") & (col("opens") | col("closes") | col("leaps")))
    )


def _get_jumps_with_track_bounds(breakpoints: DataFrame) -> DataFrame:
    """Return each jump with its continuous track segment's bounds, ``seen_from``/``seen_until``."""
    segment_key = ["game_id", "player_id", "stretch_no"]
    tracks = SequenceSpec.numbered_by(breakpoints, segment_key[:2], "frame_seq")
    numbered = stage(
        tracks.running_totals(breakpoints, stretch_no=col("opens").cast("long"))
    )
    segment_bounds = numbered.groupBy(segment_key).agg(
        F.min("frame_seq").alias("seen_from"), F.max("frame_seq").alias("seen_until")
    )
    return numbered.filter("leaps").join(segment_bounds, segment_key)


def _assign_passage_numbers(breakpoints: DataFrame) -> DataFrame:
    """Assign a ``passage_no`` to each breakpoint frame. A passage ends when no track is open."""
    open_tracks_delta = F.sum(col("opens").cast("long") - col("closes").cast("long"))
    frames = breakpoints.groupBy(_FRAME_KEY).agg(open_tracks_delta.alias("change"))
    games = SequenceSpec.numbered_by(frames, ["game_id"], "frame_seq")
    open_track_counts = stage(games.running_totals(frames, open_tracks=col("change")))
    is_passage_start = col("open_tracks") == col("change")
    numbered = games.running_totals(
        open_track_counts, passage_no=is_passage_start.cast("long")
    )
    return numbered.select(*_FRAME_KEY, "passage_no")


def detect_crossings(tracking: Tracking) -> DataFrame:
    """Find frames where two team-mates jump within plausible reach of each other's old position."""
    breakpoints = stage(_find_track_breakpoints(tracking))
    origin = struct("player_id", "team_id", "was.x_m", "was.y_m")
    team_frame_window = frame_window("team_id").rangeBetween(0, 0)
    teammate_origins = F.filter(
        "origins", lambda other: other["player_id"] != col("player_id")
    )
    return (
        _get_jumps_with_track_bounds(breakpoints)
        .withColumn("origins", collect_list(origin).over(team_frame_window))
        .withColumn("source", nearest_player(teammate_origins, POSITION))
        .filter(col("source.gap_m") < col("reach_m"))
        .groupBy(
            *_FRAME_KEY,
            "team_id",
            least("player_id", "source.player_id").alias("player_id"),
            greatest("player_id", "source.player_id").alias("other_id"),
        )
        .agg(
            count("*").alias("sides"),
            F.min("seen_from").alias("seen_from"),
            F.max("seen_until").alias("seen_until"),
        )
        .filter(col("sides") == 2)
        .drop("sides")
        .join(_assign_passage_numbers(breakpoints), _FRAME_KEY)
    )


def detect_swap_intervals(tracking: Tracking) -> DataFrame:
    """Return the frame intervals in which two players' IDs were swapped.

    With an even number of crossings, the IDs are assumed to start correct, which implies the fewest
    swaps. With an odd number, a swap was active at either the start or the end of tracking,
    whichever changes fewer frames. ``is_closed`` is true if both ends of the swap were observed.
    """
    crossings = stage(detect_crossings(tracking))
    sequence_key = [*_PAIR_KEY, "passage_no"]
    numbered = stage(
        SequenceSpec.numbered_by(crossings, sequence_key, "frame_seq").ranked(crossings)
    )

    frame = col("frame_seq")
    row_no = col("row_no")
    start = F.min("seen_from")
    stop = F.max("seen_until") + 1
    swapped_frames_if_correct_start = stop + F.sum(
        when(row_no % 2 == 0, frame).otherwise(-frame)
    )
    starts_swapped = (count("*") % 2 == 1) & (
        2 * swapped_frames_if_correct_start > stop - start
    )
    initial_states = numbered.groupBy(sequence_key).agg(
        starts_swapped.cast("int").alias("unseen")
    )

    first_crossing = F.min(frame)
    last_crossing = F.max(frame)
    bounds = (
        when(last_crossing > first_crossing, array(first_crossing, last_crossing - 1))
        .when(F.max("unseen") == 1, array(start, first_crossing - 1))
        .otherwise(array(first_crossing, stop - 1))
    )
    return (
        numbered.join(initial_states, sequence_key)
        .groupBy(*sequence_key, ceil((row_no + col("unseen")) / 2).alias("spell_no"))
        .agg(
            F.min("team_id").alias("team_id"),
            bounds[0].alias("first_frame"),
            bounds[1].alias("last_frame"),
            (last_crossing > first_crossing).alias("is_closed"),
        )
        .drop("passage_no", "spell_no")
    )


def repair_identities(tracking: Tracking, swap_intervals: DataFrame) -> DataFrame:
    """Return positions with the corrected ``player_id`` and the original ID in ``recorded_as``.

    Where intervals overlap, the latest swap is reverted first.
    """
    swap = struct("first_frame", "player_id", "other_id")
    swaps_by_frame = (
        explode_spans(swap_intervals)
        .groupBy("game_id", "frame_seq")
        .agg(sort_array(collect_list(swap), asc=False).alias("swaps"))
    )

    def revert_swap(player_id: Column, pair: Column) -> Column:
        id_a, id_b = pair["player_id"], pair["other_id"]
        return (
            when(player_id == id_a, id_b)
            .when(player_id == id_b, id_a)
            .otherwise(player_id)
        )

    corrected_id = coalesce(
        aggregate("swaps", col("player_id"), revert_swap), col("player_id")
    )
    return (
        tracking.positions()
        .join(stage(swaps_by_frame), ["game_id", "frame_seq"], "left")
        .withColumns({"player_id": corrected_id, "recorded_as": col("player_id")})
        .drop("swaps")
    )


def get_reassigned_positions(tracking: Tracking) -> DataFrame:
    """Return only the positions that :func:`repair_identities` reassigns to another player."""
    swap_intervals = stage(detect_swap_intervals(tracking))
    affected = tracking.at_frames(stage(explode_spans(swap_intervals)))
    return repair_identities(affected, swap_intervals).filter(
        col("player_id") != col("recorded_as")
    )
