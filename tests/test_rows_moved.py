"""Check how many rows reach the expensive operations, using synthetic data."""

from datetime import date

import pytest

from hooptrace.analytics import events, orientation, shots
from hooptrace.court import EventType
from hooptrace.operators import plays
from hooptrace.operators.tracking import Tracking, as_positions, deduplicate_positions
from hooptrace.plans import play_steps, rebounds, reports
from hooptrace.storage import stage
from tests.messy_season import write_season
from tests.support import (
    BALL_ID,
    after_tip_off,
    make_event,
    capture_scan_row_counts,
    session_settings,
    make_moment_metres,
    table,
    create_tracking,
    collect_sorted,
)


@pytest.fixture(scope="module")
def season(tmp_path_factory):
    """Write a season with one tracked rebound, 20 untracked rebounds and 20 fouls.

    The tracked rebound has a shot clock reset in one of its 50 frames.
    """
    rows = [
        make_moment_metres(
            frame, player_id, frame / 10, 7, shot_clock=24.0 if frame == 30 else 10.0
        )
        for frame in range(50)
        for player_id in (7, BALL_ID)
    ]
    event_rows = [
        make_event(n, EventType.REBOUND, text=f"REBOUND (Off:0 Def:{n})")
        for n in range(1, 22)
    ]
    event_rows += [make_event(n, 6) for n in range(30, 50)]
    return write_season(
        tmp_path_factory.mktemp("season"), {"moments": rows, "play_by_play": event_rows}
    )


@pytest.fixture
def calls_of(monkeypatch):
    """Return a helper that spies on a function, recording each call's positional arguments."""

    def spy_on(target, name):
        calls, original = [], getattr(target, name)

        def record_call(*args, **kwargs):
            calls.append(args)
            return original(*args, **kwargs)

        monkeypatch.setattr(target, name, record_call)
        return calls

    return spy_on


@pytest.mark.parametrize(
    "query",
    [
        rebounds.farthest_rebound_location,
        play_steps.min_ball_distance,
        play_steps.mask_non_candidates,
        play_steps.game_rebound_totals,
        rebounds.rebound_hot_zones,
        reports.rebound_report,
        play_steps.season_rebound_totals,
    ],
)
def test_ball_positions_are_prefiltered_to_candidate_ticks(
    spark, season, calls_of, query
):
    join_calls = calls_of(plays, "join_ball_position")
    assert query(spark, season).collect()
    assert [ball_df.count() for _, ball_df in join_calls] == [1]


def test_tick_prefilter_matches_edge_case_clock_values(spark):
    def create_ball_moments(*clocks):
        return table(
            spark,
            "moments",
            [
                make_moment_metres(0, BALL_ID, 1, 1, game_clock=clock)
                for clock in clocks
            ],
        )

    filtered_df = plays.prefilter_by_ticks(
        create_ball_moments(0.0, 1.25, 1.5, 2.0**100),
        create_ball_moments(-0.0, 1.5, 2.0**100),
    )
    assert collect_sorted(filtered_df, "game_clock") == [(0.0,), (1.5,), (2.0**100,)]


def test_rebound_shortfall_ranks_only_rebound_event_versions(spark, season, calls_of):
    box_score_calls = calls_of(rebounds, "rebound_box_score")
    assert collect_sorted(
        rebounds.rebound_shortfall(spark, season), "logged", "reported"
    ) == [(21, 1)]
    assert [latest_df.count() for (latest_df,) in box_score_calls] == [21]


def test_event_prefilter_keeps_corrections_that_change_event_type(spark):
    rebound = EventType.REBOUND
    turnover = EventType.TURNOVER
    originals = [
        make_event(1, rebound),
        make_event(2, turnover),
        make_event(3, turnover),
    ]
    corrections = [
        make_event(1, turnover, received_at=after_tip_off(60)),
        make_event(2, rebound, received_at=after_tip_off(60)),
    ]
    versions_df = events.prefilter_event_versions(
        table(spark, "play_by_play", originals + corrections), rebound
    )
    latest_df = events.get_latest_events(versions_df)
    assert collect_sorted(latest_df, "eventnum", "eventmsgtype") == [
        (1, turnover),
        (2, rebound),
    ]


def test_rebound_audit_locates_only_tracked_rebounds(spark, season, calls_of):
    join_calls = calls_of(plays, "join_actor_and_ball")
    audit_df = rebounds.rebound_loss_audit(spark, season)
    assert collect_sorted(audit_df, "outcome", "n_rebounds") == [
        ("located", 1),
        ("no_actor_rows", 20),
    ]
    assert [events_df.count() for _, events_df in join_calls] == [21, 1]


def make_guarded_shot_clip(event_id, stolen=(), held=range(200)):
    """Build a 200-frame shot clip, followed by ten frames without an event ID.

    The ball is within the shooter's reach in the `held` frames, but a defender is closer to it
    in the `stolen` frames.
    """
    rows = []
    for n in range(210):
        x_by_player = {
            BALL_ID: 5.0,
            7: 5.5 if n in held else 9.0,
            101: 5.1 if n in stolen else 8.0,
        }
        clip_id = event_id if n < 200 else None
        rows += [
            make_moment_metres(1000 * event_id + n, player_id, x, 7, event_id=clip_id)
            for player_id, x in x_by_player.items()
        ]
    return rows


def test_starting_end_inference_processes_few_non_shooter_positions(spark, calls_of):
    rows = make_guarded_shot_clip(1)
    game = {
        "game_id": 1,
        "game_date": date(2024, 10, 31),
        "home_team_id": 1,
        "visitor_team_id": 2,
    }
    held_frames_calls = calls_of(shots, "held_frames")
    ends_df = orientation.infer_starting_ends(
        table(spark, "play_by_play", [make_event(1, EventType.MADE_SHOT)]),
        table(spark, "moments", rows),
        create_tracking(spark, rows),
        table(spark, "games", [game]),
    )
    assert collect_sorted(ends_df, "home_end") == [(-1,)]
    assert (
        0
        < sum(
            tracking.rows.filter("player_id = 101").count()
            for (tracking,) in held_frames_calls
        )
        <= 24
    )


def test_shooters_first_detects_the_same_releases(spark):
    rows = make_guarded_shot_clip(1) + make_guarded_shot_clip(2, stolen=range(50, 200))
    rows += make_guarded_shot_clip(3, stolen=[197]) + make_guarded_shot_clip(
        4, stolen=range(200)
    )
    rows += make_guarded_shot_clip(5, held=[*range(20), *range(100, 210)])
    events_df = table(
        spark,
        "play_by_play",
        [make_event(n, EventType.MISSED_SHOT) for n in range(1, 6)],
    )
    inputs = events_df, table(spark, "moments", rows), create_tracking(spark, rows)
    releases = collect_sorted(shots.detect_shot_releases(*inputs, shooters_first=True))
    assert [frame for _, _, _, frame, *_ in releases] == [1199, 2049, 3196, 5019]
    assert releases == collect_sorted(shots.detect_shot_releases(*inputs))


def create_attacking_ends(spark, *home_ends):
    """Create a DataFrame from pairs of a game ID and the end the home team attacks first.

    Team 1 is the home team and team 2 the visitor in every game.
    """
    ends_df = spark.createDataFrame(list(home_ends), "game_id bigint, home_end int")
    return ends_df.selectExpr("*", "1L AS home_team_id", "2L AS visitor_team_id")


def test_direction_normalization_scans_the_feed_once(spark):
    tracking = Tracking.from_moments(
        stage(table(spark, "moments", make_guarded_shot_clip(1)))
    )
    normalized_df = orientation.normalize_attack_direction(
        tracking, create_attacking_ends(spark, (1, 1))
    )
    assert sorted(capture_scan_row_counts(spark, lambda: normalized_df.collect())) == [
        1,
        630,
    ]


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_direction_normalization_handles_edge_cases_with_and_without_broadcast(
    spark, broadcast_limit
):
    def collect_directions(tracking, *home_ends):
        normalized_df = orientation.normalize_attack_direction(
            tracking, create_attacking_ends(spark, *home_ends)
        )
        return collect_sorted(normalized_df, "game_id", "frame_seq", "attacks")

    rows = [
        make_moment_metres(0, 7, 1, 1, game_id=game_id)
        for game_id in (1, 1, 2, 3, None)
    ]
    rows += [make_moment_metres(5000, 101, 1, 1), make_moment_metres(1, None, 1, 1)]
    rows += [make_moment_metres(0, 7, 1, 1, game_id=4, frame_seq=None)]
    raw = create_tracking(spark, rows)
    stored = Tracking.from_positions(as_positions(deduplicate_positions(raw.rows)))
    ends = [(1, 1), (2, 1), (2, -1), (4, 1), (None, 1)]
    expected = [(None, 0, None), (1, 0, "right"), (1, 5000, "left")]
    expected += [(2, 0, "left"), (2, 0, "right"), (3, 0, None)]
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}
    ):
        assert [direction for *_, direction in collect_directions(raw)] == [None] * 5
        assert collect_directions(raw, *ends) == expected
        assert collect_directions(stored, *ends) == [*expected, (4, None, None)]
