"""Tests for the possession value model: outcome labels, accuracy and data leakage."""

import numpy as np
import pytest

from hooptrace.court import EventType
from hooptrace.plans.learning import possession_value_model
from hooptrace.plans.statements import build_statement
from tests.messy_season import write_season
from tests.support import (
    BALL_ID,
    assert_same_rows,
    make_event,
    run_sql,
    make_moment_metres,
    collect_sorted,
)


def touch(game_id, event_id, player_id, x, n_frames=6):
    """Build player and ball rows for a touch in the event's clip, from frame ``10 * event_id``."""
    frames = range(10 * event_id, 10 * event_id + n_frames)
    clip_key = {"game_id": game_id, "event_id": event_id}
    return [
        make_moment_metres(frame, entity_id, x, 7.62, **clip_key)
        for frame in frames
        for entity_id in (player_id, BALL_ID)
    ]


def make_made_shot_event(game_id, event_id, player_id, description=None):
    return make_event(
        event_id, EventType.MADE_SHOT, player_id, description, game_id=game_id
    )


@pytest.fixture
def values(spark, tmp_path_factory):
    def run_model(moments, events):
        tables = {"moments": moments, "play_by_play": events}
        season = write_season(tmp_path_factory.mktemp("season"), tables)
        return possession_value_model(spark, season)

    return run_model


@pytest.mark.usefixtures("tiny_tasks")
def test_outcomes_match_reference_sql(spark, messy_season):
    outcomes_df = possession_value_model(spark, messy_season).drop("expected_points")
    assert_same_rows(
        outcomes_df, run_sql(messy_season, build_statement("possession_outcomes"))
    )


def test_model_beats_mean_baseline_on_held_out_games(spark, seasons):
    season = f"{seasons}/sf0.1"
    actual = possession_value_model(spark, season).toArrow()
    expected = run_sql(season, build_statement("possession_outcomes"))
    assert_same_rows(actual.drop_columns("expected_points"), expected)
    predictions_pdf = actual.to_pandas()
    assert (
        np.isfinite(predictions_pdf["expected_points"]).all()
        and (predictions_pdf["expected_points"] >= 0).all()
    )
    held_out_pdf = predictions_pdf[predictions_pdf["held_out"]]
    train_mean = predictions_pdf["points"][~predictions_pdf["held_out"]].mean()
    mse = ((held_out_pdf["points"] - held_out_pdf["expected_points"]) ** 2).mean()
    assert mse < 0.98 * ((held_out_pdf["points"] - train_mean) ** 2).mean()


def test_points_count_until_shot_release_and_untrained_model_predicts_zero(values):
    rows = (
        touch(3, 1, 7, 9) + touch(3, 2, 8, 3) + touch(3, 3, 7, 6) + touch(3, 4, 101, 26)
    )
    events = [
        make_made_shot_event(3, 1, 7, "3PT"),
        make_made_shot_event(3, 2, 8),
        make_made_shot_event(3, 4, 101),
    ]
    predictions_df = values(
        rows, [*events, make_event(3, EventType.FREE_THROW, game_id=3)]
    )
    assert collect_sorted(predictions_df) == [
        (3, frame, possession_no, player_id, points, True, 0.0)
        for start_frame, possession_no, player_id, points in [
            (10, 1, 7, 5),
            (20, 1, 8, 2),
            (30, 1, 7, 0),
            (40, 2, 101, 2),
        ]
        for frame in range(start_frame, start_frame + 6)
    ]


def test_model_has_no_leakage_from_future_frames_or_held_out_outcomes(values):
    def predict_early_frames(n_frames, *held_out_events):
        rows = touch(1, 1, 7, 2) + touch(1, 50, 7, 9) + touch(3, 1, 7, 2, n_frames)
        predictions_df = values(
            rows, [make_made_shot_event(1, 1, 7), *held_out_events]
        ).where("held_out and frame_seq < 16")
        return [
            value
            for _, value in collect_sorted(
                predictions_df, "frame_seq", "expected_points"
            )
        ]

    made_shot_predictions = predict_early_frames(
        6, make_made_shot_event(3, 1, 7, "3PT")
    )
    assert len(made_shot_predictions) == 6 and min(made_shot_predictions) > 1.5
    assert predict_early_frames(30) == pytest.approx(made_shot_predictions)
