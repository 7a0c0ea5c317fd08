"""Tests for box scores, shot arcs, attack-oriented tracks and replay exports, using synthetic plays."""

import gzip
import json
import math
from datetime import date

import numpy as np
import pytest

from hooptrace.court import EventType
from hooptrace.plans.events import game_box_scores
from hooptrace.plans.rebounds import shot_arcs
from hooptrace.plans.trajectories import attack_oriented_tracks, play_replay_export
from tests.messy_season import write_season
from tests.support import (
    BALL_ID,
    after_tip_off,
    make_event,
    metres_to_feet,
    make_moment_metres,
    collect_sorted,
)

MADE = EventType.MADE_SHOT
MISS = EventType.MISSED_SHOT


@pytest.fixture
def season(tmp_path_factory):
    return lambda **tables: write_season(tmp_path_factory.mktemp("season"), tables)


def approx_rows(*rows):
    return [pytest.approx(row, abs=1e-3) for row in rows]


def make_shot_clip(event_num, shooter_id=7, x=5.0, **overrides):
    """Build the tracking rows for a shot released at frame ``100 * event_num``."""
    frames = range(100 * event_num - 4, 100 * event_num + 1)
    return [
        make_moment_metres(n, player, x, 7, event_id=event_num, **overrides)
        for n in frames
        for player in (shooter_id, BALL_ID)
    ]


def make_ball_flight(start_frame, heights):
    """Build the tracking rows for a ball moving horizontally at 5 m/s."""
    return [
        make_moment_metres(
            start_frame + n,
            BALL_ID,
            9 + 0.12 * n,
            0.16 * n,
            radius=height and metres_to_feet(height),
            event_id=None,
        )
        for n, height in enumerate(heights)
    ]


def make_game(game_id, home=1, visitor=2):
    teams = {"home_team_id": home, "visitor_team_id": visitor}
    return {"game_id": game_id, "game_date": date(2024, 11, 1), **teams}


def read_json_documents(folder):
    parts = (gzip.decompress(part.read_bytes()) for part in folder.glob("*/part-*"))
    lines = (line for part in parts for line in part.splitlines())
    return sorted(map(json.loads, lines), key=lambda document: document["event_id"])


def test_box_scores_deduplicate_events_and_credit_corrected_player(
    spark, season, tmp_path
):
    events = [
        make_event(1, MADE, text="25' 3PT Jump Shot", player1_team_id=2),
        make_event(1, MADE, text="25' 3PT Jump Shot", player1_team_id=2),
        make_event(2, MADE, text="3pt jump shot", player1_team_id=2),
        make_event(3, MISS, text="BLOCK", homedescription="MISS 3PT"),
        make_event(4, EventType.FREE_THROW),
        make_event(
            5, EventType.FREE_THROW, homedescription="MISS", player1_team_id=None
        ),
        make_event(6, EventType.REBOUND, player1_team_id=None),
        make_event(7, EventType.TURNOVER, player1_team_id=None),
        make_event(8, EventType.FOUL),
        make_event(
            8, EventType.FOUL, 8, player1_team_id=None, received_at=after_tip_off(99)
        ),
        make_event(9, EventType.REBOUND, 0),
        make_event(10, EventType.SUBSTITUTION, 9),
    ]
    assert collect_sorted(
        game_box_scores(spark, season(play_by_play=events), str(tmp_path))
    ) == [
        (1, 7, 1, 6, 3, 2, 2, 1, 2, 1, 1, 1, 0),
        (1, 8, None, 0, 0, 0, 0, 0, 0, 0, 0, 0, 1),
    ]
    game_box_scores(spark, season(play_by_play=events[:1]), str(tmp_path))
    assert collect_sorted(
        spark.read.parquet(f"{tmp_path}/game_box_scores"), "points"
    ) == [(3,)]


@pytest.mark.usefixtures("tiny_tasks")
def test_shot_matches_first_long_enough_flight_within_one_second(spark, season):
    times = np.arange(20) / 25
    arc_heights = list(4.3 - 4.9 * (times - 0.44) ** 2)
    rows = [row for event_num in range(1, 6) for row in make_shot_clip(event_num)]
    rows += make_ball_flight(101, [4, 4, 4, 4, None, 4]) + make_ball_flight(
        125, arc_heights
    )
    rows += make_ball_flight(226, arc_heights)
    rows += make_ball_flight(301, [3.5] * 5) + make_ball_flight(310, arc_heights)
    noisy_heights = arc_heights + np.random.default_rng(0).normal(0, 0.05, 20)
    rows += make_ball_flight(402, list(noisy_heights))
    events = [
        make_event(event_num, MADE if event_num == 1 else MISS)
        for event_num in range(1, 6)
    ]

    def compute_entry_angle(quadratic_coeff, apex):
        return math.degrees(
            math.atan(2 * math.sqrt(quadratic_coeff * (3.05 - apex)) / 5)
        )

    a, b, c = np.polyfit(times, noisy_heights, 2)
    apex = c - b * b / (4 * a)
    arcs_df = shot_arcs(spark, season(moments=rows, play_by_play=events)).drop(
        "game_id", "player_id"
    )
    assert collect_sorted(arcs_df) == approx_rows(
        (1, True, 125, 144, 4.3, compute_entry_angle(-4.9, 4.3)),
        (2, False, None, None, None, None),
        (3, False, 301, 305, None, None),
        (4, False, 402, 421, apex, compute_entry_angle(a, apex)),
        (5, False, None, None, None, None),
    )


def test_attack_direction_follows_shot_majority_and_flips_at_half_time(spark, season):
    # In game 1, two of the three shots indicate that the home team starts by attacking right.
    rows = (
        make_shot_clip(1, x=20)
        + make_shot_clip(2, 101, x=20, quarter=3)
        + make_shot_clip(3, x=5, quarter=2)
    )
    for row in rows:
        if row["player_id"] == BALL_ID:
            row["quarter"] = 1
    events = [make_event(1, MADE), make_event(2, MISS, 101), make_event(3, MADE)]
    # Game 2 has a tied vote, game 3 has the same team on both sides and game 4 is not in the games table.
    rows += make_shot_clip(2, x=20, game_id=2)
    events += [make_event(2, MADE, game_id=2)]
    for game_id in (2, 3, 4):
        rows += make_shot_clip(1, game_id=game_id) + [
            make_moment_metres(0, 7, 4, 4, game_id=game_id)
        ]
        events += [make_event(1, MADE, game_id=game_id)]
    rows += [
        make_moment_metres(0, 7, 24, 3.62, quarter=2),
        make_moment_metres(0, 8, -1.35, 3.62, quarter=5),
    ]
    rows += [
        make_moment_metres(0, 9, 4, 4, team_id=3),
        make_moment_metres(0, 101, 1.65, 8.62),
        make_moment_metres(0, BALL_ID, 0, 0),
    ]
    games = [make_game(1), make_game(2), make_game(3, visitor=1)]
    tracks_df = attack_oriented_tracks(
        spark, season(moments=rows, play_by_play=events, games=games)
    )
    assert collect_sorted(
        tracks_df.filter("frame_seq = 0").drop("frame_seq", "team_id", "quarter")
    ) == approx_rows(
        (1, 7, "right", 4.65, 11.62, 5),
        (1, 8, "left", -1.35, 3.62, 5),
        (1, 9, None, None, None, None),
        (1, 101, "left", 1.65, 8.62, 1),
        *((game_id, 7, None, None, None, None) for game_id in (2, 3, 4)),
    )


def test_replay_export_includes_shared_frames_in_each_overlapping_play(
    spark, season, tmp_path
):
    description = ' Đorđe\t"dunks"\r\n🏀 '
    rows = [
        make_moment_metres(10, BALL_ID, 3, 4),
        make_moment_metres(1, BALL_ID, 0, 0, shot_clock=None),
        make_moment_metres(2, 101, 1, 1),
        make_moment_metres(2, 9, 2, 2, event_id=None),
        make_moment_metres(10, 8, 0, 0, event_id=2, x_loc=None),
        make_moment_metres(50, 8, 0, 0, event_id=3, x_loc=None),
    ]
    corrected_event = make_event(
        1, MADE, text=description, homedescription="", received_at=after_tip_off(99)
    )
    events = [make_event(1, MADE, text="old"), corrected_event]
    index_df = play_replay_export(
        spark, season(moments=rows + rows, play_by_play=events), str(tmp_path)
    )
    assert collect_sorted(index_df) == [
        (1, 1, description, 3, 4, 1, 10, [9, 101], pytest.approx(5)),
        (1, 2, None, 1, 1, 10, 10, [], 0),
    ]
    first_play, second_play = read_json_documents(tmp_path)
    player_ids_by_frame = [
        [row["player_id"] for row in frame["positions"]]
        for frame in first_play["frames"]
    ]
    assert player_ids_by_frame == [[BALL_ID], [9, 101], [BALL_ID]]
    assert (
        first_play["description"] == description
        and first_play["frames"][0]["positions"][0]["shot_clock"] is None
    )
    assert second_play["frames"] == first_play["frames"][2:]
    assert (
        second_play["frames"][0]["positions"][0]["x_m"]
        == float(np.float32(metres_to_feet(3))) * 0.3048
    )

    index_df = play_replay_export(spark, season(moments=rows[2:3]), str(tmp_path))
    assert collect_sorted(index_df) == [(1, 1, None, 1, 1, 2, 2, [101], 0)]
    assert len(read_json_documents(tmp_path)) == 1


@pytest.mark.parametrize(
    "job", [game_box_scores, shot_arcs, attack_oriented_tracks, play_replay_export]
)
def test_empty_season_returns_no_rows(spark, season, job):
    assert job(spark, season()).collect() == []
