"""Tests for the physical plan properties that affect scalability: scans, shuffles and joins."""

import re

import pytest

from hooptrace import settings, storage
from hooptrace.analytics import profiles
from hooptrace.jobs import replays
from hooptrace.plans import (
    feeds,
    floor,
    learning,
    play_steps,
    possession,
    quality,
    rebounds,
    reports,
    speed,
    trajectories,
    workload,
)
from hooptrace.plans.inputs import read_tracking
from hooptrace.sources.season import read_table, read_tables
from tests.support import session_settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture
def plan_of(spark, seasons, capsys):
    def explain(query):
        query(spark, f"{seasons}/sf0.001").explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def all_plans_of(spark, seasons, capsys, monkeypatch):
    """Return a function that captures a query's intermediate and final plans, in simple mode."""

    def explain(query):
        plans = []
        original_write_table = storage.write_table

        def capture_plan(df):
            df.explain()
            plans.append(capsys.readouterr().out)

        def capture_plan_and_write(df, *args):
            capture_plan(df)
            return original_write_table(df, *args)

        monkeypatch.setattr(storage, "write_table", capture_plan_and_write)
        capture_plan(query(spark, f"{seasons}/sf0.001"))
        return plans

    return explain


def get_operators_above_scans(plans, table_name):
    """Return the ancestor operators of each scan of the table, ordered from scan to root."""
    chains = []
    for plan in plans:
        ancestors = []
        for indent, name, details in re.findall(
            r"^([ :+-]*)(\w+)(.*)", plan, re.MULTILINE
        ):
            ancestors = [node for node in ancestors if node[0] < len(indent)]
            if name == "FileScan" and f"{table_name}.parquet" in details:
                chains.append([operator for _, operator in reversed(ancestors)])
            ancestors.append((len(indent), name))
    return chains


def get_shuffle_keys(plan):
    """Return the key columns of each hash shuffle, ordered from scan to root."""
    keys = re.findall(r"Arguments: hashpartitioning\((.*), \d+\)", plan)
    return [re.findall(r"(\w+)#", key) for key in keys]


def get_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize("report", [reports.distance_report, reports.speed_zone_report])
def test_tracking_reports_shuffle_and_sort_moments_once(plan_of, report):
    plan = plan_of(report)
    track_shuffles = [keys for keys in get_shuffle_keys(plan) if "quarter" in keys]
    assert track_shuffles == [["player_id", "game_id", "quarter"]]
    assert get_operators(plan).count("Sort") == 1
    assert "GreaterThan(player_id,-1)" in plan
    assert not re.search("radius|shot_clock|captured_at", plan)


@pytest.mark.parametrize(
    "query",
    [
        workload.acceleration_efforts,
        workload.peak_demand,
        possession.pass_network,
        possession.defender_matchups,
        floor.court_heatmap,
    ],
)
def test_cleaning_and_analysis_share_one_scan_and_one_shuffle_of_moments(
    plan_of, query
):
    plan = plan_of(query)
    first_shuffle, *later_shuffles = get_shuffle_keys(plan)
    assert first_shuffle == ["game_id", "block"]
    assert not any({"block", "frame_seq"} & set(keys) for keys in later_shuffles)
    assert get_operators(plan).count("Scan") == 1
    assert not re.search("Join|Python|Pandas|Arrow|SinglePartition", plan)


def test_team_spacing_final_plan_does_not_rescan_moments(plan_of):
    assert not re.search(
        "moments|Cartesian|NestedLoop|Python|Arrow", plan_of(floor.team_spacing)
    )


def test_rebound_report_uses_only_equi_joins_and_no_python_udfs(plan_of):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Arrow|SinglePartition",
        plan_of(reports.rebound_report),
    )


@pytest.mark.parametrize(
    ("query", "scans"),
    [
        (rebounds.shot_locations, 2),
        (rebounds.rebound_loss_audit, 1),
        (play_steps.join_ball_position, 1),
    ],
)
def test_moments_are_filtered_to_relevant_clips_before_any_shuffle(
    all_plans_of, query, scans
):
    chains = get_operators_above_scans(all_plans_of(query), "moments")
    assert len(chains) == scans
    for operators in chains:
        assert "Exchange" not in operators[: operators.index("BroadcastHashJoin")]


def test_csv_audit_scans_small_and_large_files_once_each(all_plans_of):
    assert (
        len(get_operators_above_scans(all_plans_of(feeds.csv_file_audit), "csv_files"))
        == 2
    )


def test_joining_game_attributes_does_not_reshuffle_positions(all_plans_of, spark):
    def join_games(spark, season):
        return read_tracking(spark, season).positions_with(
            read_table(spark, season, "games")
        )

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        position_operators, _ = get_operators_above_scans(
            all_plans_of(join_games), "moments"
        )
    assert (
        position_operators.count("Exchange") == 1
        and "SortMergeJoin" in position_operators
    )


def test_possession_value_model_assembles_frames_once(all_plans_of):
    frame_operators, clip_operators = get_operators_above_scans(
        all_plans_of(learning.possession_value_model), "moments"
    )
    assert frame_operators.count("Exchange") == 1
    assert "Exchange" not in clip_operators[: clip_operators.index("BroadcastHashJoin")]


def test_tracking_reports_reuse_one_shuffle(spark, seasons, capsys, monkeypatch):
    def run_and_explain(df):
        df.collect()
        df.explain()
        return df

    monkeypatch.setattr(profiles, "stage", run_and_explain)
    profiles.build_tracking_reports(
        *read_tables(spark, f"{seasons}/sf0.001", "moments", "minutes_played")
    )
    final_plan, _ = capsys.readouterr().out.split("== Initial Plan ==")
    assert final_plan.count("FileScan") == 1 and "ReusedExchange" in final_plan


def test_delivery_ranking_prunes_body_column(all_plans_of):
    ranking_plan = all_plans_of(feeds.load_moment_files)[0]
    assert "body#" not in ranking_plan[: ranking_plan.index("Filter ((isnotnull(feed")]


def test_replay_frames_are_shuffled_only_by_block_and_by_play(all_plans_of, spark):
    def build_documents(spark, season):
        tables = read_tables(spark, season, "moments", "play_by_play")
        return replays.build_play_documents(*tables, read_tracking(spark, season))

    with session_settings(spark, NO_BROADCAST_CONF):
        position_operators, _ = get_operators_above_scans(
            all_plans_of(build_documents), "moments"
        )
    assert position_operators.count("Exchange") == 2


@pytest.mark.parametrize(
    "query",
    [
        rebounds.rebound_distance_by_shot_range,
        rebounds.farthest_rebound_location,
        play_steps.join_event_actor,
        rebounds.rebound_locations,
        play_steps.min_ball_distance,
        play_steps.mask_non_candidates,
        play_steps.join_ball_position,
        rebounds.rebound_chances,
        play_steps.game_rebound_totals,
        rebounds.rebound_hot_zones,
        reports.rebound_report,
        play_steps.season_rebound_totals,
        rebounds.rebound_shortfall,
        rebounds.rebound_loss_audit,
        play_steps.shot_clock_candidates,
    ],
)
def test_moments_are_prefiltered_when_play_by_play_is_too_large_to_broadcast(
    all_plans_of, spark, query
):
    with session_settings(spark, NO_BROADCAST_CONF):
        chains = get_operators_above_scans(all_plans_of(query), "moments")
    assert chains
    for operators in chains:
        assert "BroadcastHashJoin" in operators[: operators.index("Exchange")]


@pytest.fixture
def needed_tasks(spark, seasons):
    """Yield the sample feed's expected task count at 100 rows per task, with auto-broadcast off."""
    with session_settings(
        spark, {settings.ROWS_PER_TASK.key: 100, **NO_BROADCAST_CONF}
    ):
        yield -(-read_table(spark, f"{seasons}/sf0.001", "moments").count() // 100)


def test_frame_completeness_partition_count_scales_with_input(plan_of, needed_tasks):
    plan = plan_of(quality.frame_completeness)
    assert re.findall(r"hashpartitioning\(.*block#\w+, (\d+)\)", plan) == [
        str(needed_tasks)
    ]


def test_smoothing_windows_share_one_shuffle_without_exploding_rows(
    spark, seasons, capsys
):
    totals_df = speed.speed_zone_sensitivity(spark, f"{seasons}/sf0.001")
    totals_df.collect()
    totals_df.explain()
    final_plan, _ = capsys.readouterr().out.split("== Initial Plan ==")
    assert final_plan.count("FileScan") == 1 and final_plan.count("ReusedExchange") == 3
    assert "Generate inline" not in final_plan


def test_attack_direction_normalization_uses_one_shuffle_sized_to_input(
    plan_of, monkeypatch, needed_tasks
):
    monkeypatch.setattr(trajectories, "write_table", lambda df, *args: df)
    plan = plan_of(trajectories.attack_oriented_tracks)
    position_shuffle_pattern = (
        r"x_(?:loc|m)#.*\nArguments: hashpartitioning\(.*, (\d+)\)"
    )
    assert re.findall(position_shuffle_pattern, plan) == [str(needed_tasks)]


@pytest.mark.parametrize(
    "query", [rebounds.rebound_locations, play_steps.shot_clock_candidates]
)
def test_rebound_clips_are_shuffled_and_stored_in_feet(all_plans_of, query):
    (clips_plan,) = (plan for plan in all_plans_of(query) if "moments" in plan)
    assert "x_loc#" in clips_plan and "x_m#" not in clips_plan


def test_ball_positions_in_short_ticks_are_deduplicated_without_extra_shuffle(plan_of):
    shuffle_keys = get_shuffle_keys(plan_of(play_steps.join_ball_position))
    assert shuffle_keys and not any("point" in keys for keys in shuffle_keys)
