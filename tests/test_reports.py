"""Tests for the distance, speed zone and rebound reports on small, hand-computed cases."""

from itertools import accumulate

import pytest

from hooptrace.analytics.distance import (
    compute_distance_per_player,
    compute_game_distance,
)
from hooptrace.analytics.profiles import build_tracking_reports
from hooptrace.analytics.rebounds import locate_rebounds, build_rebound_report
from hooptrace.analytics.speed import build_speed_zone_report
from hooptrace.court import EventType
from hooptrace.plans.statements import build_statement
from hooptrace.sources.season import read_tables
from tests.support import (
    BALL_ID,
    assert_same_rows,
    make_event,
    minutes,
    make_moment,
    run_sql,
    table,
    collect_sorted,
)

REBOUND_DESCRIPTION = "Player REBOUND (Off:1 Def:2)"


def make_walk_moments(game_id=1):
    """Build moments for three five-foot steps, with the game clock stopped during the second."""
    clocks = [720, 719.96, 719.96, 719.92]
    return [
        make_moment(n, 7, 3 * n, 4 * n, game_clock=clock, game_id=game_id)
        for n, clock in enumerate(clocks)
    ]


def test_distance_excludes_stopped_clock_steps_and_is_truncated(spark):
    report_df = compute_distance_per_player(
        table(spark, "moments", make_walk_moments()),
        table(spark, "minutes_played", [minutes(60)]),
    )
    assert collect_sorted(report_df) == [(7, 36)]


def test_season_distance_is_unweighted_mean_of_games_with_playing_time(spark):
    moments_df = table(
        spark,
        "moments",
        [row for game_id in (1, 2, 3, 4) for row in make_walk_moments(game_id)],
    )
    minutes_df = table(
        spark, "minutes_played", [minutes(60, 1), minutes(120, 2), minutes(0, 3)]
    )
    assert collect_sorted(compute_distance_per_player(moments_df, minutes_df)) == [
        (7, 27)
    ]


def test_null_coordinate_adds_no_distance_along_its_axis(spark):
    rows = [
        make_moment(0, 7, 0, 0),
        make_moment(1, 7, None, 10),
        make_moment(2, 7, 50, 10),
        make_moment(2, BALL_ID, 9, 9),
    ]
    assert collect_sorted(compute_game_distance(table(spark, "moments", rows))) == [
        (1, 7, 3, pytest.approx(3.048))
    ]


def test_rows_with_null_frame_seq_are_ordered_by_location(spark):
    clocks_and_positions = [(719, 5), (719, 1), (718, 6), (720, 0)]
    rows = [
        make_moment(0, 7, x, game_clock=clock, frame_seq=None)
        for clock, x in clocks_and_positions
    ]
    assert collect_sorted(
        compute_game_distance(table(spark, "moments", rows)), "metres"
    ) == [(pytest.approx(0.6096),)]


@pytest.mark.parametrize(
    ("steps", "slow", "normal"),
    [
        pytest.param(
            [0.1] * 29, (0, 0.61), (0, 0.0), id="the last run is never counted"
        ),
        pytest.param(
            [0.1] * 20 + [0.5] * 19, (1, 0.46), (0, 1.68), id="the mean looks ahead"
        ),
        pytest.param(
            [0.1] * 15 + [30] + [0.1] * 23, (0, 10.03), (0, 0.0), id="a jump is bridged"
        ),
    ],
)
def test_speed_zones(spark, steps, slow, normal):
    rows = [make_moment(n, 7, x) for n, x in enumerate(accumulate(steps, initial=0))]
    assert collect_sorted(build_speed_zone_report(table(spark, "moments", rows))) == [
        (7, "fast", 0, 0.0),
        (7, "normal", *normal),
        (7, "slow", *slow),
    ]


def test_track_with_fewer_than_ten_rows_has_no_speed_zones(spark):
    assert build_speed_zone_report(
        table(spark, "moments", [make_moment(n, 7, n / 10) for n in range(9)])
    ).isEmpty()


def clip(shot_clocks, ball_positions=(10, 18, 21, 25)):
    """Build four frames of moments for the ball and a player moving away from the basket."""
    return [
        make_moment(n, entity_id, x, 25, shot_clock=shot_clock)
        for n, shot_clock in enumerate(shot_clocks)
        for entity_id, x in ((7, 10 + 5 * n), (BALL_ID, ball_positions[n]))
    ]


def create_rebound_inputs(spark, rows, description=REBOUND_DESCRIPTION, **overrides):
    events = [make_event(1, EventType.REBOUND, 7, description, **overrides)]
    return table(spark, "moments", rows), table(spark, "play_by_play", events)


@pytest.mark.parametrize(
    ("rows", "farthest"),
    [
        pytest.param(
            clip([5, 24, 24, 23.9]), 4.45, id="the candidate nearest the ball wins"
        ),
        pytest.param(
            clip([10, 9, 8, 7]), None, id="counters count without a candidate"
        ),
        pytest.param(
            clip([3, 23.9, 23.8, 23.7]), 2.92, id="a peak under 24 is a candidate"
        ),
        pytest.param(
            [
                *clip([3, 23.9, 23.8, 23.7]),
                make_moment(1, BALL_ID, 18, 25),
            ],
            None,
            id="a repeat hides a peak",
        ),
        pytest.param(
            clip([5, 24, 24, 3], (0, 15, 20, 0)), 4.45, id="the farther of equals wins"
        ),
        pytest.param(
            clip([5, 24, 24, 3], (0, None, 21, 0)), 2.92, id="a lost ball is nearest"
        ),
    ],
)
def test_rebounds(spark, rows, farthest):
    assert collect_sorted(
        build_rebound_report(*create_rebound_inputs(spark, rows))
    ) == [(7, 1, 2, pytest.approx(farthest))]


def test_rebound_is_dropped_when_all_shot_clocks_are_null(spark):
    assert build_rebound_report(
        *create_rebound_inputs(spark, clip([None] * 4))
    ).isEmpty()


def test_home_description_takes_precedence_and_allows_trailing_text(spark):
    inputs = create_rebound_inputs(
        spark, clip([10, 9, 8, 7]), homedescription="(Off:3 Def:4) tipped twice"
    )
    assert collect_sorted(build_rebound_report(*inputs)) == [(7, 3, 4, None)]


def test_nearest_pair_search_is_exact_for_long_stoppage_at_full_shot_clock(spark):
    """The closest of the 9 million pairs is player frame 1234 and the ball's last frame."""
    n_frames = 3000
    stopped_clocks = {"game_clock": 100, "shot_clock": 24}
    player_rows = [
        make_moment(n, 7, 20 + n / 1024, 11 if n == 1234 else 10, **stopped_clocks)
        for n in range(n_frames)
    ]
    ball_rows = [
        make_moment(
            n,
            BALL_ID,
            20 + 1234 / 1024,
            12 + (n_frames - 1 - n) / 1024,
            **stopped_clocks
        )
        for n in range(n_frames)
    ]
    rebound = locate_rebounds(
        *create_rebound_inputs(spark, player_rows + ball_rows)
    ).first()
    assert (rebound.frame_seq, rebound.ball_m) == (1234, pytest.approx(0.3048))


def test_combined_tracking_reports_match_individual_reference_queries(
    spark, messy_season, tiny_tasks
):
    reports = build_tracking_reports(
        *read_tables(spark, messy_season, "moments", "minutes_played")
    )
    for report_df, name in zip(reports, ("distance_report", "speed_zone_report")):
        assert_same_rows(
            report_df.toArrow(), run_sql(messy_season, build_statement(name))
        )
