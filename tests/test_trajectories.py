"""Test track filtering, compression and repair."""

import numpy as np
import pandas as pd
import pytest

from hooptrace import settings
from hooptrace.analytics import kalman, swaps, trajectories
from hooptrace.operators.tracking import Tracking
from hooptrace.plans import trajectories as plans
from hooptrace.plans.statements import build_statement
from tests.support import (
    BALL_ID,
    assert_same_rows,
    run_sql,
    session_settings,
    make_moment_metres,
    create_tracking,
    collect_sorted,
)


def split_track_segments(positions_pdf):
    """Split tracks into segments of consecutive frames, keyed by game, player and first frame."""
    sorted_pdf = positions_pdf.sort_values(["game_id", "player_id", "frame_seq"])
    segment_ids = sorted_pdf["frame_seq"] - np.arange(len(sorted_pdf))
    return {
        (game_id, player_id, segment["frame_seq"].iloc[0]): segment[
            ["x_m", "y_m"]
        ].to_numpy()
        for (game_id, player_id, _), segment in sorted_pdf.groupby(
            ["game_id", "player_id", segment_ids]
        )
    }


def make_noisy_tracks(frames, players=(7,), seed=0):
    rng = np.random.default_rng(seed)
    return [
        make_moment_metres(
            frame,
            player,
            10 + 5 * np.sin(frame / 40) + rng.normal(0, 0.02),
            player + frame / 200,
        )
        for player in players
        for frame in frames
    ]


def reference_kalman(measurements, dt=0.04):
    transition = np.array([[1, dt], [0, 1]])
    observation = np.array([[1.0, 0.0]])
    process_noise = 25 * np.array([[dt**4 / 4, dt**3 / 2], [dt**3 / 2, dt**2]])
    state = np.array([measurements[0], [0, 0]])
    covariance = np.diag([0.01, 25])
    yield *state[0], 0
    for point in measurements[1:]:
        state = transition @ state
        covariance = transition @ covariance @ transition.T + process_noise
        gain = (
            covariance
            @ observation.T
            / (observation @ covariance @ observation.T + 0.01)
        )
        state = state + gain * (point - state[0])
        covariance = (np.eye(2) - gain @ observation) @ covariance
        yield *state[0], np.hypot(*state[1])


@pytest.mark.parametrize("block_length", [1, 100, 2048])
def test_kalman_filter_matches_single_pass_reference(spark, block_length):
    tracking = create_tracking(
        spark,
        make_noisy_tracks([*range(-30, 900), 902, *range(950, 960)], (7, 8, BALL_ID)),
    )
    with session_settings(spark, {settings.BLOCK_LENGTH.key: block_length}):
        actual = collect_sorted(kalman.apply_kalman_filter(tracking))
    expected = [
        (game_id, player_id, first_frame + offset, *estimate)
        for (game_id, player_id, first_frame), segment in split_track_segments(
            tracking.of_players().positions().toPandas()
        ).items()
        for offset, estimate in enumerate(reference_kalman(segment))
    ]
    np.testing.assert_allclose(actual, sorted(expected), rtol=0, atol=1e-10)


def max_reconstruction_error(piece, kept_indices):
    reconstructed = np.column_stack(
        [
            np.interp(np.arange(len(piece)), kept_indices, axis[kept_indices])
            for axis in piece.T
        ]
    )
    return np.hypot(*(piece - reconstructed).T).max()


def fewest_points(piece):
    """Return the minimum number of points needed to reconstruct a track segment.

    This is the shortest path from the first point to the last over all chords within tolerance.
    """
    min_points = np.arange(1, len(piece) + 1)
    for start in range(len(piece) - 1):
        displacements = piece[start + 1 :] - piece[start]
        steps = np.arange(1, len(displacements) + 1)
        reconstructed = (displacements / steps[:, None])[:, None] * steps[None, :, None]
        errors = np.tril(np.linalg.norm(reconstructed - displacements, axis=2)).max(
            axis=1
        )
        ends = start + steps[errors <= 0.1]
        min_points[ends] = np.minimum(min_points[ends], min_points[start] + 1)
    return min_points[-1]


def assert_reconstructs_tracks(summaries, originals):
    assert {(row.game_id, row.player_id, row.first_frame) for row in summaries} == set(
        originals
    )
    for row in summaries:
        segment = originals[row.game_id, row.player_id, row.first_frame]
        kept_indices = np.array(row.kept_frames) - row.first_frame
        assert (
            kept_indices[0],
            kept_indices[-1],
            row.last_frame - row.first_frame,
        ) == (0, len(segment) - 1, len(segment) - 1)
        assert row.kept == len(kept_indices) and (np.diff(kept_indices) > 0).all()
        assert row.max_error_m == pytest.approx(
            max_reconstruction_error(segment, kept_indices), abs=1e-9
        )
        assert row.max_error_m <= 0.1


def test_compression_stays_within_tolerance_using_few_points(spark, seasons, tmp_path):
    season_path = f"{seasons}/sf0.001"
    originals = split_track_segments(
        run_sql(season_path, build_statement("canonical_positions")).to_pandas()
    )
    summaries = plans.compress_tracks(spark, season_path, str(tmp_path)).collect()
    assert_reconstructs_tracks(summaries, originals)
    kept_count = sum(row.kept for row in summaries)
    assert kept_count <= 1.5 * sum(map(fewest_points, originals.values()))
    assert len(pd.read_parquet(tmp_path / "compressed_tracks")) == kept_count


def test_compressed_segments_span_block_boundaries(spark):
    tracking = create_tracking(
        spark,
        make_noisy_tracks(
            [*range(-40, 64), *range(65, 95), 96, 127, 128], (7, BALL_ID)
        ),
    )
    with session_settings(spark, {settings.BLOCK_LENGTH.key: 2}):
        summaries = trajectories.summarize_compressed_tracks(
            trajectories.compress_tracks(tracking)
        ).collect()
    assert_reconstructs_tracks(
        summaries, split_track_segments(tracking.positions().toPandas())
    )


def collect_compressed_segments(tracking):
    return trajectories.summarize_compressed_tracks(
        trajectories.compress_tracks(tracking)
    ).collect()


def test_long_stationary_segment_keeps_only_endpoints(spark):
    positions_df = spark.range(100_000).selectExpr(
        "1L AS game_id", "7L AS player_id", "id AS frame_seq", "3D AS x_m", "4D AS y_m"
    )
    (summary,) = collect_compressed_segments(Tracking.from_positions(positions_df))
    assert (summary.kept_frames, summary.max_error_m) == ([0, 99_999], 0)


def test_small_blocks_do_not_add_redundant_points(spark):
    curve = [
        make_moment_metres(frame, 7, frame / 100, (frame / 300) ** 2)
        for frame in range(-64, 385)
    ]
    corner = [make_moment_metres(frame, 8, min(frame, 5), 0) for frame in range(300)]
    tracking = create_tracking(spark, curve + corner)
    with session_settings(spark, {settings.BLOCK_LENGTH.key: 1}):
        summaries = collect_compressed_segments(tracking)
    originals = split_track_segments(tracking.positions().toPandas())
    assert_reconstructs_tracks(summaries, originals)
    assert sum(row.kept for row in summaries) <= 1.5 * sum(
        map(fewest_points, originals.values())
    )


def test_repaired_tracks_contain_measured_and_interpolated_rows(spark, tiny_tasks):
    rows = [
        make_moment_metres(0, 7, 0, 0),
        make_moment_metres(1, 7, 5, 0, y_loc=None),
        make_moment_metres(11, 7, 11, 0),
        make_moment_metres(23, 7, 0, 0),
    ]
    repaired_df = trajectories.repair_tracks(create_tracking(spark, rows))
    assert collect_sorted(repaired_df, "frame_seq", "x_m", "is_filled") == [
        *((frame, pytest.approx(frame), 0 < frame < 11) for frame in range(12)),
        (23, 0, False),
    ]


def make_parallel_tracks(frames=range(120)):
    """Build parallel tracks, three metres apart, for three teammates and an opponent."""
    return [
        make_moment_metres(frame, player, frame / 10, 3 * lane)
        for frame in frames
        for lane, player in enumerate((1, 2, 3, 101))
    ]


def swap_player_ids(rows, *intervals):
    """Swap two players' IDs within each (player_a, player_b, frames) interval, in order."""
    for player_a, player_b, frames in intervals:
        id_mapping = {player_a: player_b, player_b: player_a}
        rows = [
            (
                row | {"player_id": id_mapping.get(row["player_id"], row["player_id"])}
                if row["frame_seq"] in frames
                else row
            )
            for row in rows
        ]
    return rows


@pytest.mark.parametrize(
    "spells",
    [
        pytest.param([(1, 2, range(20, 21)), (1, 2, range(40, 70))], id="twice"),
        pytest.param([(1, 2, range(15)), (2, 3, range(100, 120))], id="at the ends"),
        pytest.param([(1, 2, range(20, 80)), (2, 3, range(30, 45))], id="nested"),
    ],
)
def test_repair_restores_swapped_player_ids(spark, spells):
    ground_truth = make_parallel_tracks(
        [frame for frame in range(120) if frame not in (39, 40)]
    )
    tracking = create_tracking(spark, swap_player_ids(ground_truth, *spells))
    with session_settings(spark, {settings.BLOCK_LENGTH.key: 50}):
        repaired_df = swaps.repair_identities(
            tracking, swaps.detect_swap_intervals(tracking)
        )
        assert_same_rows(
            repaired_df.drop("recorded_as"),
            create_tracking(spark, ground_truth).positions(),
        )
        assert_same_rows(
            swaps.get_reassigned_positions(tracking),
            repaired_df.where("player_id != recorded_as"),
        )


def test_detects_swap_intervals_of_any_length_with_correct_initial_state(spark):
    scenarios = [
        (range(1000), [range(100, 400)]),
        (range(1000), [range(300, 600)]),
        (range(120), [range(15), range(40, 50)]),
        (range(120), [range(70, 80), range(105, 120)]),
        (range(5200), [range(100, 5100)]),
        # Two runs of frames with one ID switch each. The switches must not be paired across the gap.
        ([*range(1000), *range(1100, 2000)], [range(700, 1000), range(1100, 1400)]),
    ]
    ground_truth, rows, expected = [], [], []
    for game_id, (frames, intervals) in enumerate(scenarios):
        game_rows = [row | {"game_id": game_id} for row in make_parallel_tracks(frames)]
        ground_truth += game_rows
        rows += swap_player_ids(
            game_rows, *((1, 2, interval) for interval in intervals)
        )
        expected += [
            (game_id, 1, 2, interval[0], interval[-1]) for interval in intervals
        ]

    tracking = create_tracking(spark, rows)
    intervals_df = swaps.detect_swap_intervals(tracking)
    assert collect_sorted(intervals_df.drop("team_id", "is_closed")) == expected
    repaired_df = swaps.repair_identities(tracking, intervals_df).drop("recorded_as")
    assert_same_rows(repaired_df, create_tracking(spark, ground_truth).positions())


def test_swap_interval_spans_tracking_dropout_of_both_players(spark):
    rows = [
        row
        for row in make_parallel_tracks()
        if row["player_id"] > 2 or not 50 <= row["frame_seq"] < 70
    ]
    intervals_df = swaps.detect_swap_intervals(
        create_tracking(spark, swap_player_ids(rows, (1, 2, range(10, 110))))
    )
    assert collect_sorted(intervals_df, "first_frame", "last_frame", "is_closed") == [
        (10, 109, True)
    ]


def test_other_tracking_errors_are_not_detected_as_swaps(spark):
    late_arrival = {"received_at": pd.Timestamp("2030-01-01", tz="UTC")}
    jump_to_teammate = [make_moment_metres(30, 1, 3.0, 3, **late_arrival)]
    simultaneous_jumps = [
        make_moment_metres(60, 1, 20, 0, **late_arrival),
        make_moment_metres(60, 2, 20, 3, **late_arrival),
    ]
    opponent_swap = [
        make_moment_metres(90, 3, 9.0, 9, **late_arrival),
        make_moment_metres(90, 101, 9.0, 6, **late_arrival),
    ]
    assert swaps.detect_swap_intervals(
        create_tracking(
            spark,
            make_parallel_tracks()
            + jump_to_teammate
            + simultaneous_jumps
            + opponent_swap,
        )
    ).isEmpty()


def test_resampling_stored_positions_matches_raw_feed(spark, tiny_tasks):
    raw = create_tracking(
        spark,
        make_noisy_tracks(range(60), (7, BALL_ID))
        + make_noisy_tracks(range(20, 40), seed=1),
    )
    stored = Tracking.from_positions(raw.positions())
    assert_same_rows(
        trajectories.resample_tracks(stored), trajectories.resample_tracks(raw)
    )
