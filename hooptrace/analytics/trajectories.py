"""Gap filling, resampling and compression of tracks for downstream use.

A piece is a contiguous sequence of one player's or the ball's positions with no missing frames.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    bool_or,
    call_function,
    col,
    collect_list,
    count,
    element_at,
    explode,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from hooptrace import court, settings
from hooptrace.functions.geometry import POSITION, distance, position_of
from hooptrace.operators.blocks import (
    ColumnArrays,
    frame_window,
    map_track_blocks,
    is_contiguous,
)
from hooptrace.operators.sequences import SequenceSpec
from hooptrace.operators.tracking import Tracking
from hooptrace.storage import stage

# Compression has to reprocess every block boundary, so it uses longer blocks.
_COMPRESSION_BLOCK_FACTOR = 16

_TRACK_KEY = ["game_id", "player_id"]
_POINT_COLUMNS = ("game_id", "player_id", "frame_seq", "x_m", "y_m")
_POINT_SCHEMA = "game_id long, player_id long, frame_seq long, x_m double, y_m double"


def _interpolate_position(fraction: Column) -> list[Column]:
    """Linearly interpolate by ``fraction`` between this row's position and the ``next`` struct."""
    return [
        when(fraction > 0, col(axis) + (col("next")[axis] - col(axis)) * fraction)
        .otherwise(col(axis))
        .alias(axis)
        for axis in POSITION
    ]


def repair_tracks(tracking: Tracking, max_gap: int = 10) -> DataFrame:
    """Return all positions, filling gaps of up to ``max_gap`` frames by linear interpolation.

    ``is_filled`` marks the added rows, and ``gap_frames`` is the length of the gap they fill.
    """
    next_point = lead(struct("frame_seq", *POSITION)).over(
        frame_window("player_id", "quarter")
    )
    missing_frames = col("next.frame_seq") - col("frame_seq") - 1
    step, gap = col("step"), col("gap")
    return (
        tracking.tracks(after=max_gap + 1)
        .withColumn("next", next_point)
        .filter("is_own")
        .withColumn(
            "gap",
            when(missing_frames <= max_gap, missing_frames).otherwise(0).cast("int"),
        )
        .withColumn("step", explode(sequence(lit(0), gap)))
        .select(
            "game_id",
            "quarter",
            "player_id",
            (col("frame_seq") + step).alias("frame_seq"),
            *_interpolate_position(step / (gap + 1)),
            when(step > 0, gap).alias("gap_frames"),
            (step > 0).alias("is_filled"),
        )
    )


def resample_tracks(tracking: Tracking, samples_per_second: int = 4) -> DataFrame:
    """Downsample tracks onto a time grid shared by all tracks in a game.

    A sample between two frames is interpolated, or dropped if either frame is missing.
    """
    if not 0 < samples_per_second <= court.FRAMES_PER_SECOND:
        raise ValueError(f"cannot take {samples_per_second} samples a second")
    track_window = frame_window("player_id")
    # Measure time in integer ticks that evenly divide both the frame and sample periods.
    frame_tick = col("frame_seq") * samples_per_second
    offset = pmod(-frame_tick, lit(court.FRAMES_PER_SECOND))
    sample_no = call_function("div", frame_tick + offset, lit(court.FRAMES_PER_SECOND))
    return (
        tracking.only_frames(
            (offset < samples_per_second)
            | (offset > court.FRAMES_PER_SECOND - samples_per_second)
        )
        .tracks(after=1)
        .withColumn(
            "next",
            when(
                is_contiguous(1, track_window),
                lead(struct(*POSITION)).over(track_window),
            ),
        )
        .filter(
            col("is_own")
            & (
                (offset == 0)
                | ((offset < samples_per_second) & col("next").isNotNull())
            )
        )
        .select(
            "game_id",
            "player_id",
            sample_no.alias("sample_no"),
            *_interpolate_position(offset / samples_per_second),
        )
    )


def _to_point_array(batch: ColumnArrays) -> np.ndarray:
    return np.column_stack([batch[axis] for axis in POSITION])


def _simplify(
    points: np.ndarray, is_piece_start: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the retained points and the maximum error from each to the next.

    Uses Douglas-Peucker with synchronized Euclidean distance (the error at equal timestamps),
    splitting the segments of all pieces at once.
    """
    indices = np.arange(len(points))
    keep_mask = is_piece_start | np.r_[is_piece_start[1:], True]
    while True:
        keep_idx = np.flatnonzero(keep_mask)
        interpolated = np.column_stack(
            [np.interp(indices, keep_idx, axis[keep_idx]) for axis in points.T]
        )
        errors = np.hypot(*(points - interpolated).T)
        max_errors = np.maximum.reduceat(errors, keep_idx)
        segment_ids = np.cumsum(keep_mask) - 1
        split_idx = np.flatnonzero(
            (errors > tolerance) & (errors == max_errors[segment_ids])
        )
        if not len(split_idx):
            return keep_idx, max_errors
        keep_mask[
            split_idx[np.unique(segment_ids[split_idx], return_index=True)[1]]
        ] = True


def compress_tracks(tracking: Tracking, tolerance_m: float = 0.1) -> DataFrame:
    """Simplify tracks so linear interpolation reconstructs every position within ``tolerance_m``.

    A point flagged ``opens_piece`` is not connected to the previous point. ``error_m`` is the
    maximum error up to the next point. Blocks are simplified independently, then their boundary
    points are dropped unless needed to stay within the tolerance.
    """
    block_length = _COMPRESSION_BLOCK_FACTOR * settings.BLOCK_LENGTH.of(
        tracking.rows.sparkSession
    )

    def simplify_batch(batch: ColumnArrays) -> dict:
        is_piece_start = batch["opens_piece"]
        is_boundary = batch["frame_seq"] == batch["block"]
        has_next = np.r_[~is_piece_start[1:], False]
        keep_idx, errors = _simplify(
            _to_point_array(batch), is_piece_start | is_boundary, tolerance_m
        )
        is_own = batch["is_own"][keep_idx]
        starts = keep_idx[is_own]
        ends = np.roll(keep_idx, -1)[is_own]
        is_forced = (is_boundary & ~is_piece_start & has_next)[starts]
        is_merge_candidate = is_forced | (has_next[starts] & ~batch["is_own"][ends])

        path_sizes = np.where(is_merge_candidate, ends - starts + 1, 0)
        offsets = np.r_[0, np.cumsum(path_sizes)]
        path_idx = np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], path_sizes)
        positions = pa.StructArray.from_arrays(
            [batch[axis][path_idx] for axis in POSITION], POSITION
        )
        return {
            name: batch[name][starts] for name in (*_POINT_COLUMNS, "opens_piece")
        } | {
            "error_m": errors[is_own],
            "is_forced": is_forced,
            "path": pa.ListArray.from_arrays(offsets, positions),
        }

    rows = tracking.tracks(before=1, after=1, length=block_length)
    schema = f"""
        {_POINT_SCHEMA}, opens_piece boolean, error_m double, is_forced boolean,
        path array<struct<x_m: double, y_m: double>>
    """
    points = stage(
        map_track_blocks(
            rows.select(*_POINT_COLUMNS, "block", "is_own"), simplify_batch, schema
        )
    )
    finalized = [points.filter(size("path") == 0)]
    pending = points.filter(size("path") > 0)
    while not pending.isEmpty():
        merge_results = stage(_merge_boundary_segments(pending, tolerance_m))
        finalized.append(merge_results.filter("fits AND NOT is_forced").drop("fits"))
        pending = merge_results.filter("NOT fits").drop("fits")
    return reduce(DataFrame.unionByName, finalized).drop("is_forced", "path")


def _merge_boundary_segments(segments: DataFrame, tolerance_m: float) -> DataFrame:
    """Try to merge each group of segments split only by block boundaries into one straight line.

    Each segment's ``path`` holds the positions from its point to the next. If the merged line is
    within tolerance (``fits``), ``error_m`` is set to that line's error. Otherwise ``is_forced`` is
    cleared on the boundary point of the segment with the largest error, so that point is retained.
    """
    frame = col("frame_seq")
    is_forced = col("is_forced")
    group_key = [*_TRACK_KEY, "stretch_no"]
    tracks = SequenceSpec.numbered_by(segments, _TRACK_KEY, "frame_seq")
    numbered = stage(
        tracks.running_totals(segments, stretch_no=(~is_forced).cast("long"))
    )
    end_frame = frame + size("path") - 1
    merged_lines = numbered.groupBy(group_key).agg(
        F.min(frame).alias("first_frame"),
        F.max(end_frame).alias("last_frame"),
        min_by(element_at("path", 1), frame).alias("start"),
        max_by(element_at("path", -1), frame).alias("end"),
    )

    def compute_error(position: Column, offset: Column) -> Column:
        first, last, start, end = map(
            col, ("first_frame", "last_frame", "start", "end")
        )
        fraction = (frame + offset - first) / (last - first)
        x, y = (start[axis] + (end[axis] - start[axis]) * fraction for axis in POSITION)
        return distance(position_of(position), (x, y))

    boundary = when(is_forced, frame).otherwise(end_frame).alias("border")
    max_error = F.max(
        struct(array_max(transform("path", compute_error)).alias("miss_m"), boundary)
    )
    group_errors = (
        numbered.join(merged_lines, group_key)
        .groupBy(group_key)
        .agg(max_error.alias("worst"), bool_or(is_forced).alias("bridges"))
    )
    error = when(col("bridges"), col("worst.miss_m")).otherwise(col("error_m"))
    within_tolerance = error <= tolerance_m
    column_updates = {
        "fits": within_tolerance,
        "error_m": when(within_tolerance, error).otherwise(col("error_m")),
        "is_forced": is_forced & (within_tolerance | (frame != col("worst.border"))),
    }
    return (
        numbered.join(group_errors, group_key)
        .withColumns(column_updates)
        .select(*segments.columns, "fits")
    )


def summarize_compressed_tracks(points: DataFrame) -> DataFrame:
    """Return the retained frames and maximum error for each piece from :func:`compress_tracks`."""
    return (
        SequenceSpec.numbered_by(points, _TRACK_KEY, "frame_seq")
        .running_totals(points, piece_no=col("opens_piece").cast("long"))
        .groupBy(*_TRACK_KEY, "piece_no")
        .agg(
            F.min("frame_seq").alias("first_frame"),
            F.max("frame_seq").alias("last_frame"),
            sort_array(collect_list("frame_seq")).alias("kept_frames"),
            count("*").alias("kept"),
            F.max("error_m").alias("max_error_m"),
        )
        .drop("piece_no")
    )
