"""Test touch, screen and set play detection on synthetic scenarios with known results."""

import numpy as np
import pytest

from hooptrace.analytics.formations import compute_team_spacing
from hooptrace.analytics.possession import detect_passes
from hooptrace.analytics.screens import detect_screens
from hooptrace.court import CENTRE_M, EventType
from hooptrace.models import play_types
from tests.support import (
    BALL_ID,
    after_tip_off,
    make_event,
    make_moment_metres,
    table,
    create_tracking,
    collect_sorted,
)

HANDLER = 1
SCREENER = 2
DEFENDER = 101
HELPER = 102


def test_touch_keeps_initial_team_when_holder_is_mislabelled(spark, tiny_tasks):
    rows = []
    for frame in range(30):
        rows += [
            make_moment_metres(frame, player, 3 * (player - 100), 9)
            for player in range(101, 106)
        ]
        rows += [
            make_moment_metres(frame, 1, 5, 0, team_id=1 if frame < 2 else 9),
            make_moment_metres(frame, 2, 9, 0),
        ]
        rows.append(make_moment_metres(frame, BALL_ID, 5 if frame < 20 else 9, 0))
    assert collect_sorted(
        detect_passes(create_tracking(spark, rows)),
        "team_id",
        "passer_id",
        "receiver_id",
    ) == [(1, 1, 2)]

    visitor_start_rows = rows + [
        make_moment_metres(0, 1, 5, 0, team_id=2, received_at=after_tip_off(99))
    ]
    spacing_df = compute_team_spacing(create_tracking(spark, visitor_start_rows))
    assert collect_sorted(spacing_df, "team_id", "phase", "frames") == [
        (2, "defence", 10),
        (2, "offence", 19),
    ]


def make_screen_moments(game_id, defender_end, helper_end, screener_pace=0.0):
    """Build moments for a ten-frame screen at the top of the key, then the handler coming off it."""
    rows = []
    for frame in range(40):
        is_screen_set = frame < 10
        positions = {
            HANDLER: (9.0, 7.0) if is_screen_set else (8.5, 10.0),
            SCREENER: (8.0, 7.6 + screener_pace * frame / 25),
            DEFENDER: (8.0, 7.0) if is_screen_set else defender_end,
            HELPER: (6.5, 8.0) if is_screen_set else helper_end,
        }
        positions[BALL_ID] = positions[HANDLER]
        rows += [
            make_moment_metres(frame, player, *position, game_id=game_id)
            for player, position in positions.items()
            if position
        ]
    return rows


def test_detects_screens_and_classifies_defensive_coverage(spark, tiny_tasks):
    scenarios = {
        "over": ((8.8, 9.0), (5.0, 8.0)),
        "under": ((6.9, 9.0), (5.0, 8.0)),
        "switch": ((6.0, 7.0), (7.8, 10.0)),
        "trap": ((8.8, 9.0), (7.8, 10.0)),
        "unknown": (None, (5.0, 8.0)),
    }
    rows = [
        row
        for game_id, end_positions in enumerate(scenarios.values())
        for row in make_screen_moments(game_id, *end_positions)
    ]
    moving_screener_rows = make_screen_moments(
        99, *scenarios["over"], screener_pace=-3.0
    )

    screens_df = detect_screens(create_tracking(spark, rows + moving_screener_rows))

    assert collect_sorted(screens_df.drop("x_m", "y_m")) == [
        (game_id, 0, 9, HANDLER, SCREENER, DEFENDER, 1, HELPER, coverage)
        for game_id, coverage in enumerate(scenarios)
    ]


def classify_sample_attacks(spark, attack_specs):
    """Build and classify synthetic attacks.

    Each spec holds the first player ID, the start and end positions of five players and the
    ball, and whether the attack scores. Every other attack is run at the far end, and each has
    a substitution and a player missing from one frame.
    """
    rng = np.random.default_rng(2)
    rows = []
    event_rows = [make_event(999, EventType.TURNOVER, 1)]
    for event_id, (first_player, endpoints, is_scoring) in enumerate(attack_specs):
        start, end = endpoints + rng.normal(0, 0.2, (2, 6, 2))
        player_ids, overrides = [*(first_player + rng.permutation(5)), BALL_ID], {
            "game_id": event_id % 5
        }
        event_type = EventType.MADE_SHOT if is_scoring else EventType.TURNOVER
        event_rows.append(make_event(event_id, event_type, first_player, **overrides))
        for frame in range(30):
            positions = start + (end - start) * frame / 29
            positions = (
                2 * np.array(CENTRE_M) - positions if event_id % 2 else positions
            )
            player_ids[0] = first_player + 9 if frame == 15 else player_ids[0]
            rows += [
                make_moment_metres(
                    100 * event_id + frame,
                    int(player),
                    *position,
                    event_id=event_id,
                    **overrides
                )
                for player, position in zip(player_ids, positions)
            ][frame == 7 :]
    shapes = play_types.attack_shapes(
        table(spark, "play_by_play", event_rows), create_tracking(spark, rows)
    )
    return play_types.classify_attacks(shapes)


def test_detects_set_plays_among_random_attacks_regardless_of_end_or_team(spark):
    rng = np.random.default_rng(1)
    playbook = rng.uniform(1, 12, (24, 2, 6, 2))
    # Three plays recur, the fourth is too infrequent to count, and the rest occur only once.
    play_calls = (
        [(1, 0)] * 6
        + [(1, 1)] * 3
        + [(101, 1)] * 3
        + [(101, 2)] * 6
        + [(1, 3), (101, 3)]
    )
    play_calls += [(1 + 100 * (play % 2), play) for play in range(4, 24)]
    attacks_df = classify_sample_attacks(
        spark,
        [
            (first_player, playbook[play], play == 0)
            for first_player, play in play_calls
        ],
    )

    labels = [label for _, label in collect_sorted(attacks_df, "event_id", "play_type")]
    assert labels == ["0-0"] * 6 + ["0-10"] * 6 + ["0-15"] * 6 + [None] * 23
    columns = (
        "team_id",
        "play_type",
        "plays",
        "untracked",
        "scoring_rate",
        "share",
        "lift",
    )
    assert collect_sorted(play_types.team_playbooks(attacks_df), *columns) == [
        (1, None, 12, 1, 0.0, 0.55, pytest.approx(1)),
        (1, "0-0", 6, 0, 1.0, 0.3, pytest.approx(2)),
        (1, "0-10", 3, 0, 0.0, 0.15, pytest.approx(1)),
        (2, None, 11, 0, 0.0, 0.55, pytest.approx(1)),
        (2, "0-10", 3, 0, 0.0, 0.15, pytest.approx(1)),
        (2, "0-15", 6, 0, 0.0, 0.3, pytest.approx(2)),
    ]


def test_random_movement_yields_no_set_play(spark):
    movements = np.random.default_rng(3).uniform(1, 12, (150, 2, 6, 2))
    attacks_df = classify_sample_attacks(
        spark, [(1, endpoints, False) for endpoints in movements]
    )
    assert collect_sorted(
        play_types.team_playbooks(attacks_df), "play_type", "plays"
    ) == [(None, 151)]
