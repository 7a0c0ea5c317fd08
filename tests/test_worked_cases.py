"""Hand-computed test cases covering ties, nulls and boundary conditions for each query.

All test data is synthetic.
"""

from datetime import date

import pytest

from hooptrace.court import EventType
from hooptrace.plans.catalog import all_queries
from tests.messy_season import write_season
from tests.support import (
    BALL_ID,
    after_tip_off,
    make_event,
    minutes,
    make_moment,
    make_moment_metres,
    collect_sorted,
)

QUERIES = all_queries()
MADE = EventType.MADE_SHOT
MISS = EventType.MISSED_SHOT
REBOUND = EventType.REBOUND


@pytest.fixture
def query(spark, tmp_path_factory):
    """Return a function that runs a catalog query on a season containing only the given rows."""

    def run_query(name, **tables):
        return QUERIES[name](
            spark, write_season(tmp_path_factory.mktemp("season"), tables)
        )

    return run_query


def approx_rows(*rows):
    """Wrap expected rows in ``pytest.approx`` to tolerate rounding in stored floats."""
    return [pytest.approx(row, abs=2e-3) for row in rows]


def make_moments_at_speeds(speeds, player=7, start=0, **overrides):
    """Build moments for a player moving along the x-axis at each speed (m/s) for one frame."""
    positions = [sum(speeds[:count]) / 25 for count in range(len(speeds) + 1)]
    return [
        make_moment_metres(start + offset, player, x, 0, **overrides)
        for offset, x in enumerate(positions)
    ]


def make_possession_moments(frames, player, x=5.0, **overrides):
    """Build moments for a stationary player with the ball 0.5 m away."""
    positions = ((player, 7.62), (BALL_ID, 8.12))
    return [
        make_moment_metres(frame, entity_id, x, y, **overrides)
        for frame in frames
        for entity_id, y in positions
    ]


def make_game(game_id, day=1):
    teams = {"home_team_id": 1, "visitor_team_id": 2}
    return {"game_id": game_id, "game_date": date(2024, 11, day), **teams}


def test_live_moves_exclude_stoppages_gaps_quarter_breaks_and_jumps(query):
    rows = make_moments_at_speeds([0, 11.9, 12.1, 5, 5, 5, 5, 5])
    rows[4]["game_clock"] = rows[3]["game_clock"]
    rows[6]["x_loc"] = None
    rows[8]["quarter"] = 2
    moves_df = query(
        "live_moves", moments=rows + rows + make_moments_at_speeds([1], BALL_ID)
    )
    assert collect_sorted(moves_df, "frame_seq", "speed") == approx_rows(
        (0, 0), (1, 11.9), (4, 5)
    )


def test_quarter_pace_averages_all_moves_but_compares_per_game(query):
    rows = [
        *make_moments_at_speeds([2, 2, 2]),
        *make_moments_at_speeds([1], start=10, quarter=3),
        *make_moments_at_speeds([9], start=20, quarter=6),
        *make_moments_at_speeds([7], start=30, quarter=0),
        *make_moments_at_speeds([0], game_id=2),
        *make_moments_at_speeds([3], start=10, quarter=3, game_id=2),
    ]
    assert collect_sorted(query("quarter_pace", moments=rows)) == approx_rows(
        (7, 1.5, None, 2, None, 9, 1, 0.5)
    )


def test_acceleration_effort_requires_twenty_moves_and_lasts_while_above_threshold(
    query,
):
    rows = make_moments_at_speeds(
        [1] * 10 + [4] * 10 + [1] * 10
    ) + make_moments_at_speeds([1] * 10 + [9] * 9, player=8)
    assert collect_sorted(query("acceleration_efforts", moments=rows)) == approx_rows(
        (7, 11, 1, 1, 7.5, -7.5)
    )


def test_peak_demand_window_uses_frame_range_not_row_count(query):
    rows = [
        *make_moments_at_speeds([5]),
        *make_moments_at_speeds([10, 2.5], start=24),
        *make_moments_at_speeds([5], start=125),
        *make_moments_at_speeds([5], game_id=2),
    ]
    assert collect_sorted(query("peak_demand", moments=rows)) == approx_rows(
        (7, 1, 0.6, 0.4, 2), (7, 5, 0.7, 0.45, 2), (7, 60, 0.9, 0.55, 2)
    )


def test_rolling_load_uses_7_and_28_day_windows(query):
    day_by_game = {1: 1, 2: 7, 3: 7, 4: 8, 5: 29}
    rows = [
        row
        for game_id in (*day_by_game, 99)
        for row in make_moments_at_speeds([5] * 5, game_id=game_id)
    ]
    schedule = [make_game(*entry) for entry in day_by_game.items()]
    load_df = query(
        "rolling_player_load",
        moments=rows + make_moments_at_speeds([0], player=8),
        games=schedule,
    )
    assert [
        (row[0], row[1].day, *row[2:]) for row in collect_sorted(load_df)
    ] == approx_rows(
        (7, 1, 1, 1, 1, 4, None),
        (7, 7, 2, 3, 3, 4, 6),
        (7, 8, 1, 3, 4, 3, 1),
        (7, 29, 1, 1, 4, 1, 21),
        (8, 1, 0, 0, 0, None, None),
    )


def test_zone_rollup_handles_player_changing_teams(query):
    rows = make_moments_at_speeds([1.9, 2.1, 7.9]) + make_moments_at_speeds(
        [8.1], game_id=2, team_id=5
    )
    teams = [{"team_id": 1, "team_name": "Owls", "conference": "East"}]
    assert collect_sorted(
        query("team_zone_rollup", moments=rows, teams=teams)
    ) == approx_rows(
        ("conference", "East", None, None, 1, 1, 0.076, 0.4, 0),
        ("conference", "unknown", None, None, 1, 1, 0, 0, 0.324),
        ("league", None, None, None, 2, 1, 0.076, 0.4, 0.324),
        ("player", "East", 1, 7, 1, 1, 0.076, 0.4, 0),
        ("player", "unknown", 5, 7, 1, 1, 0, 0, 0.324),
        ("team", "East", 1, None, 1, 1, 0.076, 0.4, 0),
        ("team", "unknown", 5, None, 1, 1, 0, 0, 0.324),
    )


def test_sustained_run_requires_at_least_one_second(query):
    rows = (
        make_moments_at_speeds([5] * 34)
        + make_moments_at_speeds([5] * 33, start=100)
        + make_moments_at_speeds([9] * 9, start=200)
    )
    zones_df = query("clean_speed_zones", moments=rows)
    assert collect_sorted(zones_df) == approx_rows((7, "normal", 49 / 25, 9.8, 1, 1))


def test_speed_runs_use_smoothed_speed_and_last_run_is_not_counted(query):
    # The 10-row moving averages are 9, 8.2, 7.4 ... 2.6, then 1.8, 1 and 0.9 (the last row's speed is 0).
    runs_df = query(
        "speed_runs", moments=make_moments_at_speeds([9] * 10 + [1] * 10, quarter=None)
    )
    assert collect_sorted(runs_df.drop("game_id", "player_id")) == approx_rows(
        (None, 1, "fast", 0, 1, 2, 0.72, 9, True),
        (None, 2, "normal", 2, 8, 7, 2.52, 7.4, True),
        (None, 3, "slow", 9, 11, 3, 0.4, 1.8, False),
    )


def test_stream_speed_zones_span_out_of_order_batches(query):
    rows = make_moments_at_speeds([9] * 10 + [1] * 10) + make_moments_at_speeds(
        [1] * 11, start=50, quarter=2
    )
    late_rows = [
        row | {"received_at": after_tip_off(99 - row["frame_seq"])} for row in rows
    ]
    assert collect_sorted(
        query("stream_speed_zones", moments=late_rows)
    ) == approx_rows(
        (1, 7, "fast", 1, 0.72), (1, 7, "normal", 1, 2.52), (1, 7, "slow", 0, 0.48)
    )


def test_top_sprints_break_ties_by_game_then_quarter_nulls_last(query):
    sprints = [(2, 1, 10), (1, None, 10), (1, 4, 10), (3, 1, 11)]
    rows = [
        row
        for g, q, n in sprints
        for row in make_moments_at_speeds([10] * n, game_id=g, quarter=q)
    ]
    top_sprints_df = query(
        "top_sprints", moments=rows + make_moments_at_speeds([5] * 20, player=8)
    )
    assert collect_sorted(
        top_sprints_df, "player_id", "place", "game_id", "quarter", "seconds"
    ) == approx_rows((7, 1, 3, 1, 0.12), (7, 2, 1, 4, 0.08), (7, 3, 1, None, 0.08))


def test_touch_requires_five_low_ball_frames_and_breaks_ties_by_lowest_id(query):
    carried = [
        make_moment_metres(frame, entity_id, frame / 10, 1)
        for frame in range(5)
        for entity_id in (8, 7, BALL_ID)
    ]
    too_short = make_possession_moments([10, 11, 12, 13, 15], 7)
    too_high = make_possession_moments(range(20, 30), 7, radius=8.3)
    null_height = make_possession_moments(range(40, 50), 7, radius=None)
    touches_df = query(
        "ball_touches", moments=carried + too_short + too_high + null_height
    )
    assert collect_sorted(touches_df) == approx_rows((1, 0, 4, 7, 1, 0, 1, 0.4))


def test_possession_ends_on_opponent_touch_or_gap_over_five_seconds(query):
    touches = [(0, 1), (129, 2), (259, 2), (270, 101)]
    rows = [
        row
        for start, player in touches
        for row in make_possession_moments(range(start, start + 5), player)
    ]
    columns = (
        "possession_no",
        "team_id",
        "first_frame",
        "last_frame",
        "touches",
        "handlers",
    )
    assert collect_sorted(query("team_possessions", moments=rows), *columns) == [
        (1, 1, 0, 133, 2, 2),
        (2, 1, 259, 263, 1, 1),
        (3, 2, 270, 274, 1, 1),
    ]


def test_matchups_use_nearest_opponent_and_skip_frames_without_opponents(query):
    other_positions = [(0, 102, 7), (0, 101, 7), (1, 102, 8), (2, 102, 25), (3, 2, 6)]
    rows = make_possession_moments(range(5), 1) + [
        make_moment_metres(frame, player, x, 7.62)
        for frame, player, x in other_positions
    ]
    assert collect_sorted(query("defender_matchups", moments=rows)) == approx_rows(
        (1, 101, 1, 1, 2, 2, 1 / 3), (1, 102, 2, 1, 11.5, 3, 2 / 3)
    )


def test_shot_release_is_last_touch_ending_within_clip(query):
    rows = [
        *make_possession_moments(range(5), 7, x=9),
        # The clip contains only the last frame of this touch and the start of the next one.
        *make_possession_moments(range(44, 48), 7, event_id=0),
        *make_possession_moments([48, *range(90, 96)], 7),
        *make_possession_moments([96], 7, event_id=5),
    ]
    events = [
        make_event(1, MADE),
        make_event(1, MISS, received_at=after_tip_off(99)),
        make_event(2, MADE),
        make_event(5, MADE, 8),
    ]
    shots_df = query("shot_locations", moments=rows, play_by_play=events)
    assert collect_sorted(shots_df) == approx_rows(
        (1, 1, False, 48, 7, 1, 5, 7.62, 3.35, None)
    )


def test_shot_clock_reset_is_any_increase_between_consecutive_frames_in_quarter(query):
    clock_by_frame = {0: 3, 1: 24, 2: 24, 3: None, 4: 5, 5: 14, 7: 20}
    rows = [
        make_moment_metres(frame, BALL_ID, 0, 0, shot_clock=clock)
        for frame, clock in clock_by_frame.items()
    ]
    rows += [
        make_moment_metres(8, BALL_ID, 0, 0, shot_clock=24, quarter=2),
        make_moment_metres(1, 101, 3, 4),
        make_moment_metres(1, 9, 3, 4),
    ]
    resets_df = query("shot_clock_resets", moments=rows).drop(
        "game_id", "quarter", "game_clock"
    )
    assert collect_sorted(resets_df) == approx_rows(
        (1, 3, 24, 9, 1, 5), (5, 5, 14, None, None, None)
    )


def test_stint_spans_gaps_and_returning_lineup_starts_new_stint(query):
    extra_players_by_frame = {
        0: [10],
        1: [10],
        2: [],
        3: [10, 11],
        50: [10],
        60: [9],
        70: [10],
    }
    rows = [
        make_moment_metres(frame, player, min(frame, 1) / 10, 0)
        for frame, extra_players in extra_players_by_frame.items()
        for player in (1, 2, 3, 4, *extra_players)
    ]
    assert collect_sorted(
        query("lineup_stints", moments=rows).drop("game_id", "team_id")
    ) == approx_rows(
        (1, "1-2-3-4-10", 0, 50, 3, 0.5),
        (2, "1-2-3-4-9", 60, 60, 1, 0),
        (3, "1-2-3-4-10", 70, 70, 1, 0),
    )


def test_misses_match_only_the_next_ball_event(query):
    plays = [
        (MISS, 7),
        (EventType.FOUL, 101),
        (REBOUND, 8),
        (MADE, 9),
        (MISS, 7),
        (REBOUND, 101),
    ]
    plays += [
        (MADE, 101),
        (MISS, 7),
        (EventType.QUARTER_END, 0),
        (REBOUND, 8),
        (MISS, 7),
    ]
    events = [make_event(event_num, *play) for event_num, play in enumerate(plays)]
    events.append(make_event(20, REBOUND, 0, player1_team_id=None))
    assert collect_sorted(
        query("miss_rebound_pairs", play_by_play=events).drop("game_id")
    ) == [
        (0, 2, 8, "offensive", True),
        (4, 5, 101, "defensive", False),
        (7, None, None, "none", False),
        (10, 20, 0, "unknown", False),
    ]


def test_rebound_counters_are_compared_with_last_parsed_values(query):
    totals = [(1, 0), (2**31, 5), (1, 1), (2, 3), (2, 3), (1, 9)]
    events = [
        make_event(n, REBOUND, 7, "Off:{} Def:{}".format(*counts))
        for n, counts in enumerate(totals)
    ]
    counters_df = query(
        "rebound_counters", play_by_play=[*events, make_event(9, REBOUND, 0, "Team")]
    )
    assert collect_sorted(counters_df, "eventnum", "kind", "missing_rebounds") == [
        (0, "offensive", 0),
        (1, "unparsed", 0),
        (2, "defensive", 0),
        (3, "skipped", 2),
        (4, "inconsistent", 0),
        (5, "inconsistent", 0),
    ]


def test_contested_rebound_requires_opponent_within_range(query):
    positions_by_event = {1: {7: 3, 8: 1.49, 101: 1.51}, 2: {7: 1, 101: 1.49}}
    rows = [
        make_moment_metres(event_num, player, x, 0, event_id=event_num, shot_clock=24)
        for event_num, positions in positions_by_event.items()
        for player, x in (positions | {BALL_ID: 0}).items()
    ]
    events = [
        make_event(event_num, REBOUND, 7, "x") for event_num in positions_by_event
    ]
    assert collect_sorted(
        query("rebound_chances", moments=rows, play_by_play=events)
    ) == [
        (7, 2, 2, 1, 1.0),
        (8, 1, 0, 0, 0.0),
        (101, 1, 0, 0, 0.0),
    ]


def test_rebound_reconciliation_reports_undercounts_and_overcounts(query):
    rows = [
        *make_possession_moments([0], 7),
        *make_possession_moments([9], 8, event_id=3),
    ]
    events = [
        make_event(1, REBOUND, 7, "Off:1 Def:0"),
        make_event(2, REBOUND, 7, "Off:1 Def:3"),
        make_event(3, REBOUND, 8, "Off:0 Def:1"),
        make_event(3, EventType.FOUL, 8, "x", received_at=after_tip_off(99)),
    ]
    shortfall_df = query("rebound_shortfall", moments=rows, play_by_play=events)
    assert collect_sorted(shortfall_df) == [(7, 4, 1, 3, 0.25), (8, 0, 1, -1, None)]


def test_events_align_to_earliest_frame_within_one_second(query):
    rows = [
        make_moment(5, BALL_ID, game_clock=61, event_id=None),
        make_moment(6, BALL_ID, game_clock=59),
    ]
    clocks = ["1:00", "0:58", "0:57", "soon"]
    events = [
        make_event(event_num, MADE, pctimestring=clock)
        for event_num, clock in enumerate(clocks)
    ]
    events.append(make_event(4, MADE, pctimestring="1:00", quarter=None))
    aligned_df = query("event_frame_alignment", moments=rows, play_by_play=events)
    assert collect_sorted(
        aligned_df, "eventnum", "clock_seconds", "frame_seq", "clip_event_id"
    ) == [
        (0, 60, 5, None),
        (1, 58, 6, 1),
        (2, 57, None, None),
        (3, None, None, None),
        (4, 60, None, None),
    ]


def test_completeness_counts_rows_and_frames(query):
    complete_frame = [
        make_moment(0, player, 94, 50, received_at=after_tip_off(60))
        for player in (*range(10), BALL_ID)
    ]
    invalid_row = make_moment(
        1, 7, None, -1, shot_clock=None, received_at=after_tip_off(61)
    )
    rows = [
        *complete_frame,
        make_moment(0, event_id=None),
        invalid_row,
        invalid_row,
        make_moment(1, event_id=2),
    ]
    assert collect_sorted(
        query("frame_completeness", moments=rows, games=[make_game(2)])
    ) == [
        (1, False, 15, 1, 2, 2, 2, 2, 2, 1, 1, 1),
        (2, True, *[0] * 10),
    ]


def test_frame_rate_uses_only_consecutive_frames(query):
    frames = [(0, 0, 10), (1, 0.25, 9.75), (2, 0.5, 9.75), (9, 60, 1)]
    rows = [
        make_moment(n, captured_at=after_tip_off(seconds), game_clock=clock)
        for n, seconds, clock in frames
    ]
    frozen_clock_rows = [
        make_moment(n, game_id=2, captured_at=after_tip_off(0), game_clock=5)
        for n in (0, 1)
    ]
    audit_df = query("frame_rate_audit", moments=rows + frozen_clock_rows)
    assert collect_sorted(audit_df) == approx_rows(
        (1, 2, 4, 4, 2), (2, 1, None, None, 1)
    )


def test_tracking_gaps_stay_within_quarter_and_report_whether_others_were_tracked(
    query,
):
    rows = [
        make_moment_metres(0, 7, 0, 0),
        make_moment_metres(1, 7, 0, 0),
        make_moment_metres(26, 7, 3, 4),
        make_moment_metres(28, 7, 3, 4),
    ]
    rows += [
        make_moment_metres(40, 7, 0, 0, quarter=2),
        make_moment_metres(5, 8, 0, 0, quarter=3),
        make_moment_metres(5, BALL_ID, 0, 0),
    ]
    assert collect_sorted(query("tracking_gaps", moments=rows)) == approx_rows(
        (1, 7, 1, 1, 26, 1, 5, 1), (1, 7, 26, 1, 28, 0.08, 0, 0)
    )


def test_jump_is_flagged_as_spike_when_position_reverts_next_frame(query):
    x_by_frame = {0: 0, 1: 5, 2: 0.9, 3: 1.37, 4: 1.86, 6: 20}
    jumps_df = query(
        "position_jumps",
        moments=[make_moment_metres(n, 7, x, 0) for n, x in x_by_frame.items()],
    )
    assert collect_sorted(jumps_df, "frame_seq", "speed", "spike") == approx_rows(
        (0, 125, True), (1, 102.5, False), (3, 12.25, False)
    )


def test_stoppage_uses_min_clock_per_frame_and_ends_at_gap(query):
    rows = [make_moment(frame, game_clock=9) for frame in (0, 1, 2, 3, 5, 7)]
    rows += [
        make_moment(1, 8, game_clock=10, event_id=2),
        make_moment(2, BALL_ID, game_clock=9, event_id=None),
    ]
    rows += [make_moment(3, 9, game_clock=8), make_moment(6, game_clock=None)]
    assert collect_sorted(query("clock_stoppages", moments=rows)) == approx_rows(
        (1, 1, 0, 2, 9, 0.08, 2, 2)
    )


def test_minutes_reconciliation_has_one_second_tolerance(query):
    rows = [
        make_moment(frame, player) for player in (1, 2, 3) for frame in (*range(25), 0)
    ]
    stated_seconds = [(1, 9), (2, 2.01), (3, 0), (4, 5), (5, None)]
    minutes_rows = [minutes(sec, player=player) for player, sec in stated_seconds]
    minutes_rows += [
        minutes(sec, player=1, received_at=after_tip_off(99)) for sec in (2, 1.5, None)
    ]
    result_df = query(
        "minutes_reconciliation", moments=rows, minutes_played=minutes_rows
    )
    assert collect_sorted(
        result_df, "player_id", "clock_ticks", "stated_sec", "status"
    ) == approx_rows(
        (1, 25, 2, "match"),
        (2, 25, 2.01, "differs"),
        (3, 25, 0, "no_minutes"),
        (4, 0, 5, "untracked"),
        (5, 0, None, "unused"),
    )


def with_window_start_seconds(df):
    """Convert ``window_start`` to seconds after tip-off."""
    start_seconds = df["window_start"].cast("long") - int(after_tip_off(0).timestamp())
    return df.withColumn("window_start", start_seconds)


def test_late_row_is_counted_in_its_event_time_window(query):
    rows = [
        make_moment(0, BALL_ID, received_at=after_tip_off(60)),
        make_moment(
            1, y=None, captured_at=after_tip_off(59.5), received_at=after_tip_off(500)
        ),
        make_moment(
            2,
            shot_clock=None,
            captured_at=after_tip_off(60),
            received_at=after_tip_off(61),
        ),
    ]
    assert collect_sorted(
        with_window_start_seconds(query("stream_feed_health", moments=rows))
    ) == [
        (1, 0, 2, 1, 1, 0, 1, 440.5),
        (1, 60, 1, 0, 0, 1, 0, 1.0),
    ]


def test_team_position_assigns_each_row_to_two_sliding_windows(query):
    rows = [
        make_moment_metres(0, 7, 3.65, 7.62, received_at=after_tip_off(99)),
        make_moment_metres(125, 7, 23, 7.62),
    ]
    rows += [
        make_moment_metres(1, BALL_ID, 9, 9),
        make_moment(2, x=None),
        make_moment(3, team_id=None),
    ]
    windows_df = with_window_start_seconds(query("stream_team_position", moments=rows))
    assert collect_sorted(
        windows_df, "window_start", "n_rows", "mean_x_m", "mean_basket_m"
    ) == approx_rows((-5, 1, 3.65, 2), (0, 2, 13.325, 3), (5, 1, 23, 4))


def test_null_coordinate_contributes_zero_to_ball_distance(query):
    player_rows = [
        make_moment_metres(0, 1, 3, 4),
        make_moment_metres(0, 2, 3, 4, y_loc=None),
        make_moment(0, 3, None, None),
    ]
    ball_rows = [
        make_moment_metres(0, BALL_ID, 9, 9),
        make_moment_metres(0, BALL_ID, 0, 0, received_at=after_tip_off(99)),
    ]
    later_frame_rows = [
        make_moment_metres(1, 1, 3, 4),
        make_moment(1, BALL_ID, None, 0),
        make_moment_metres(2, 1, 3, 4),
    ]
    distances_df = query(
        "euclidean_distance", moments=player_rows + ball_rows + later_frame_rows
    )
    assert collect_sorted(
        distances_df, "frame_seq", "player_id", "ball_m"
    ) == approx_rows((0, 1, 5), (0, 2, 3), (0, 3, 0), (1, 1, 4), (2, 1, None))


def test_rebounder_rows_are_sorted_in_play_order(query):
    expected_order = [
        (1, 2, 9, 8),
        (1, 2, 5, 3),
        (1, 2, 5, 4),
        (1, 2, None, 0),
        (1, 10, 9, 1),
        (2, 1, 7, 2),
    ]
    rows = [
        make_moment(n, game_id=g, event_id=e, game_clock=clock)
        for g, e, clock, n in expected_order[::-1]
    ]
    events = [
        make_event(e, REBOUND, text="x", game_id=g) for g, e, _, _ in expected_order
    ]
    actual_rows = query("sort_rows", moments=rows, play_by_play=events).collect()
    assert [
        (row.game_id, row.event_id, row.game_clock, row.frame_seq)
        for row in actual_rows
    ] == expected_order
