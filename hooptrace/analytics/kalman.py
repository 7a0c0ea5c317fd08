"""Estimate positions and speeds with a constant-velocity Kalman filter on tracks of any length.

A segment (``piece`` in column names) is a run of consecutive frames for one player, and a chunk is
the portion of a segment within one block. Each chunk is summarized as a small transfer map from its
initial state to its final state (Särkkä and García-Fernández, "Temporal Parallelization of Bayesian
Smoothers", 2021). Composing the maps gives each chunk its exact initial state, so the result does
not depend on block boundaries.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from hooptrace import court
from hooptrace.functions.geometry import POSITION
from hooptrace.operators.blocks import ColumnArrays, map_track_blocks
from hooptrace.operators.tracking import Tracking
from hooptrace.storage import stage

# Variances of the acceleration noise, position measurements and initial velocity.
_ACCELERATION_VARIANCE = 25.0
_MEASUREMENT_VARIANCE = 0.01
_INITIAL_VELOCITY_VARIANCE = 25.0

_TIME_STEP_SECONDS = 1 / court.FRAMES_PER_SECOND
_TRANSITION_MATRIX = np.array([[1, _TIME_STEP_SECONDS], [0, 1]])
_NOISE_GAIN = np.array([_TIME_STEP_SECONDS**2 / 2, _TIME_STEP_SECONDS])
_PROCESS_NOISE_COVARIANCE = _ACCELERATION_VARIANCE * np.outer(_NOISE_GAIN, _NOISE_GAIN)

_CHUNK_KEY = ["game_id", "player_id", "frame_seq"]
_CHUNK_KEY_SCHEMA = "game_id long, player_id long, frame_seq long"


class _FilterResult(NamedTuple):
    """Filter output: ``estimates`` per row, and final ``covariance`` and ``evidence`` per chunk."""

    estimates: np.ndarray
    covariance: np.ndarray
    evidence: np.ndarray


def apply_kalman_filter(tracking: Tracking) -> DataFrame:
    """Estimate each player's position and speed per frame from the current and earlier frames."""
    blocks = tracking.of_players().tracks(before=1, after=1)
    positions = blocks.select(*_CHUNK_KEY, *POSITION, "block", "is_own")
    schema = f"{_CHUNK_KEY_SCHEMA}, opens_piece boolean, path binary, map binary"
    chunks = stage(map_track_blocks(positions, _pack_chunks, schema))
    initial_states = (
        chunks.filter(col("map").isNotNull())
        .select(*_CHUNK_KEY, "map")
        .groupBy("game_id", "player_id")
        .applyInArrow(_propagate_chunk_states, f"{_CHUNK_KEY_SCHEMA}, start binary")
    )
    paths = chunks.drop("map")
    initialized_chunks = paths.filter("opens_piece").unionByName(
        paths.filter("NOT opens_piece").join(initial_states, _CHUNK_KEY),
        allowMissingColumns=True,
    )
    return initialized_chunks.mapInArrow(
        _estimate_states, f"{_CHUNK_KEY_SCHEMA}, x_m double, y_m double, speed double"
    )


def _filter_chunks(
    paths: list[np.ndarray],
    starts_segment: np.ndarray,
    state: np.ndarray,
    covariance: np.ndarray,
) -> _FilterResult:
    """Run the Kalman filter, vectorized across chunks. Each state has position and velocity rows.

    Chunks flagged in ``starts_segment`` are initialized at their first position. ``evidence``
    accumulates the outer product of the innovations divided by the innovation variance.
    """
    lengths = np.array([len(path) for path in paths])
    measurements = np.concatenate(paths)
    longest_first = np.argsort(-lengths)
    offsets, starts_segment, state, covariance = (
        values[longest_first]
        for values in (np.cumsum(lengths) - lengths, starts_segment, state, covariance)
    )
    estimates = np.empty((len(measurements), *state.shape[1:]))
    evidence = np.zeros((len(paths), measurements.shape[1], measurements.shape[1]))
    active_counts = np.searchsorted(-lengths[longest_first], -np.arange(lengths.max()))
    for step, count in enumerate(active_counts):
        row_indices = offsets[:count] + step
        predicted_state = _TRANSITION_MATRIX @ state[:count]
        predicted_cov = (
            _TRANSITION_MATRIX @ covariance[:count] @ _TRANSITION_MATRIX.T
            + _PROCESS_NOISE_COVARIANCE
        )
        innovation_variance = predicted_cov[:, :1, :1] + _MEASUREMENT_VARIANCE
        gain = predicted_cov[:, :, :1] / innovation_variance
        innovation = measurements[row_indices, None] - predicted_state[:, :1]
        state[:count] = predicted_state + gain * innovation
        covariance[:count] = predicted_cov - gain * predicted_cov[:, :1]
        evidence[:count] += innovation * innovation.swapaxes(1, 2) / innovation_variance
        if step == 0:
            state[starts_segment, 0], state[starts_segment, 1] = (
                measurements[row_indices[starts_segment]],
                0,
            )
            covariance[starts_segment] = np.diag(
                [_MEASUREMENT_VARIANCE, _INITIAL_VELOCITY_VARIANCE]
            )
        estimates[row_indices] = state[:count]
    original_order = np.argsort(longest_first)
    return _FilterResult(
        estimates, covariance[original_order], evidence[original_order]
    )


def _pack_chunks(rows: ColumnArrays) -> dict:
    """Serialize each chunk as a row with its ``path`` and, if its segment continues, its ``map``."""
    is_own = rows["is_own"]
    starts_segment = rows["opens_piece"]
    ends_segment = np.r_[starts_segment[1:], True]
    first_indices = np.flatnonzero(is_own & (starts_segment | ~np.roll(is_own, 1)))
    last_indices = np.flatnonzero(is_own & (ends_segment | ~np.roll(is_own, -1)))
    points = np.column_stack([rows[axis] for axis in POSITION])
    paths = [
        points[first : last + 1] for first, last in zip(first_indices, last_indices)
    ]

    non_final_chunks = np.flatnonzero(~ends_segment[last_indices])
    transfer_maps = dict(
        zip(
            non_final_chunks,
            _compute_transfer_maps(
                [paths[i] for i in non_final_chunks],
                starts_segment[first_indices[non_final_chunks]],
            ),
        )
    )
    return {
        name: rows[name][first_indices] for name in (*_CHUNK_KEY, "opens_piece")
    } | {
        "path": pa.array([path.tobytes() for path in paths], pa.binary()),
        "map": pa.array([transfer_maps.get(i) for i in range(len(paths))], pa.binary()),
    }


def _compute_transfer_maps(
    paths: list[np.ndarray], starts_segment: np.ndarray
) -> list[bytes]:
    """Filter each chunk from an unknown, zero-covariance state tracked in two extra columns."""
    if not paths:
        return []
    augmented_state = np.tile(np.eye(2, 4, 2), (len(paths), 1, 1))
    padded_paths = [np.pad(path, [(0, 0), (0, 2)]) for path in paths]
    result = _filter_chunks(
        padded_paths, starts_segment, augmented_state, np.zeros((len(paths), 2, 2))
    )
    lengths = [len(path) for path in paths]
    transfer_maps = np.dstack(
        [
            result.estimates[np.cumsum(lengths) - 1],
            result.covariance,
            result.evidence[:, 2:],
        ]
    )
    return [
        np.append(values, length).tobytes()
        for values, length in zip(transfer_maps, lengths)
    ]


def _propagate_chunk_states(parts: pa.Table) -> pa.Table:
    """Chain one player-game's transfer maps to get each next chunk's initial state and covariance."""
    parts = parts.sort_by("frame_seq")
    state = np.zeros((2, 2))
    covariance = np.zeros((2, 2))
    start_frames = []
    initial_states = []
    for first_frame, serialized_map in zip(
        parts["frame_seq"].to_pylist(), parts["map"].to_pylist()
    ):
        values = np.frombuffer(serialized_map)
        offset, transition, noise_cov, neg_info_vector, info_matrix = np.hsplit(
            values[:-1].reshape(2, -1), 5
        )
        # Condition the initial state on the chunk's measurements, then propagate it forward.
        posterior_cov = np.linalg.solve(
            np.eye(2) + covariance @ info_matrix, covariance
        )
        state = offset + transition @ (
            state - posterior_cov @ (neg_info_vector + info_matrix @ state)
        )
        covariance = noise_cov + transition @ posterior_cov @ transition.T
        start_frames.append(first_frame + int(values[-1]))
        initial_states.append(np.stack([state, covariance]).tobytes())
    next_chunk_columns = {"frame_seq": start_frames, "start": initial_states}
    return pa.table({name: parts[name] for name in _CHUNK_KEY} | next_chunk_columns)


def _estimate_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        paths = [
            np.frombuffer(path).reshape(-1, 2) for path in batch["path"].to_pylist()
        ]
        initial_states = b"".join(
            start or np.zeros(8).tobytes() for start in batch["start"].to_pylist()
        )
        state, covariance = (
            np.frombuffer(initial_states).reshape(-1, 2, 2, 2).swapaxes(0, 1)
        )
        starts_segment = batch["opens_piece"].to_numpy(zero_copy_only=False)
        position, velocity = _filter_chunks(
            paths, starts_segment, state, covariance
        ).estimates.transpose(1, 2, 0)

        lengths = [len(path) for path in paths]
        key_columns = {
            name: np.repeat(batch[name].to_numpy(), lengths) for name in _CHUNK_KEY
        }
        key_columns["frame_seq"] += np.concatenate(
            [np.arange(length) for length in lengths]
        )
        yield pa.record_batch(
            key_columns | dict(zip(POSITION, position)) | {"speed": np.hypot(*velocity)}
        )
