"""Tests for the models: held-out accuracy, data leakage and behaviour with little training data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, mode, when

from hooptrace.models import players, shots
from hooptrace.models.forecast import position_forecast
from hooptrace.models.speed_zones import learned_speed_zones
from hooptrace.plans import events, learning, rebounds
from hooptrace.plans.statements import build_statement
from hooptrace.sources.season import read_table
from hooptrace.storage import stage
from tests.support import (
    assert_same_rows,
    run_sql,
    make_moment_metres,
    table,
    create_tracking,
    collect_sorted,
)


@pytest.fixture(scope="module")
def season(seasons):
    return f"{seasons}/sf0.1"


@pytest.fixture(scope="module")
def profiles(spark, season):
    return stage(learning.movement_profiles(spark, season))


@pytest.fixture(scope="module")
def releases(spark, season):
    return stage(rebounds.shot_releases(spark, season))


@pytest.fixture(scope="module")
def misses(spark, season):
    return stage(events.miss_rebound_pairs(spark, season))


def test_movement_clusters_are_compact_and_numbered_by_lowest_player_id(profiles):
    clusters_pdf = (
        players.player_movement_clusters(profiles)
        .toPandas()
        .set_index("player_id")
        .sort_index()
    )
    labels = clusters_pdf.pop("cluster_no")
    scaled_features = (clusters_pdf - clusters_pdf.mean()) / clusters_pdf.std(ddof=0)
    squared_distances = (
        (
            scaled_features.to_numpy()[:, None]
            - scaled_features.groupby(labels).mean().to_numpy()
        )
        ** 2
    ).sum(axis=2)
    assert list(labels.unique()) == [1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) + 1 == labels).all()
    assert squared_distances.min(axis=1).sum() <= 0.4 * scaled_features.size


@pytest.mark.parametrize("count", [0, 1, 3, 4])
def test_few_players_form_singleton_clusters(profiles, count):
    clusters_df = players.player_movement_clusters(
        profiles.orderBy("player_id").limit(count)
    )
    labels = [
        label for _, label in collect_sorted(clusters_df, "player_id", "cluster_no")
    ]
    assert labels == list(range(1, count + 1))


def test_role_model_classifies_held_out_players_without_label_leakage(
    spark, season, profiles
):
    players_df = read_table(spark, season, "players")
    predictions_df = players.player_role_model(profiles, players_df)
    held_out_pdf = predictions_df.toPandas().query("held_out").dropna()
    assert len(held_out_pdf) >= 30
    assert (
        held_out_pdf["predicted_role"] == held_out_pdf["listed_role"]
    ).mean() >= 0.85

    relabelled_role = when(col("player_id") % 3 == 0, "C").otherwise(col("listed_role"))
    refit_df = players.player_role_model(
        profiles, players_df.withColumn("listed_role", relabelled_role)
    )
    assert_same_rows(refit_df.drop("listed_role"), predictions_df.drop("listed_role"))


@pytest.mark.parametrize(
    ("known", "predicted"),
    [("", {None}), ("G", {"G"}), ("CF", {"C", "F"}), ("CG", {"C", "G"})],
)
def test_role_model_predicts_only_roles_seen_in_training(
    spark, season, profiles, known, predicted
):
    players_df = read_table(spark, season, "players").where(
        col("listed_role").isin(*known)
    )
    predictions = players.player_role_model(profiles, players_df).collect()
    assert {row.predicted_role for row in predictions} == predicted


def test_shot_model_ranks_held_out_shots_without_label_leakage(releases):
    predictions_df = shots.shot_make_model(releases)
    held_out_pdf = predictions_df.toPandas().query("held_out")
    made_probs, missed_probs = (
        held_out_pdf.loc[held_out_pdf["made"] == outcome, "make_probability"].to_numpy()
        for outcome in (True, False)
    )
    assert (made_probs[:, None] > missed_probs).mean() >= 0.6
    assert held_out_pdf["make_probability"].between(0, 1, inclusive="neither").all()

    flipped_df = releases.withColumn("made", col("made") != (col("game_id") % 3 == 0))
    assert_same_rows(
        shots.shot_make_model(flipped_df).drop("made"), predictions_df.drop("made")
    )
    single_class_predictions = shots.shot_make_model(releases.where("made")).collect()
    assert {row.make_probability for row in single_class_predictions} == {0.5}


def test_rebounder_probabilities_sum_to_one_and_beat_uniform_baseline(misses, releases):
    predictions_pdf = shots.rebounder_model(misses, releases).toPandas()
    per_miss = predictions_pdf.groupby(["game_id", "eventnum"])
    np.testing.assert_allclose(
        per_miss[["probability", "got_rebound"]].sum().astype(float), 1
    )
    predictions_pdf["even"] = 1 / per_miss["player_id"].transform("size")
    log_loss = -np.log(
        predictions_pdf.query("held_out and got_rebound")[["probability", "even"]]
    ).mean()
    assert log_loss["probability"] < 0.98 * log_loss["even"]

    shooters_df = releases.select("game_id", "eventnum", "player_id")
    relabelled_rebounder = when(col("game_id") % 3 == 0, col("player_id")).otherwise(
        col("rebounder_id")
    )
    relabelled_df = misses.join(shooters_df, ["game_id", "eventnum"]).withColumn(
        "rebounder_id", relabelled_rebounder
    )
    refit_pdf = shots.rebounder_model(
        relabelled_df.drop("player_id"), releases
    ).toPandas()
    joined_pdf = predictions_pdf.merge(
        refit_pdf, on=["game_id", "eventnum", "player_id"], how="left"
    )
    np.testing.assert_allclose(
        joined_pdf["probability_x"], joined_pdf["probability_y"], rtol=1e-6
    )

    untrained_pdf = shots.rebounder_model(
        misses, releases.where("game_id % 3 = 0")
    ).toPandas()
    candidate_counts = untrained_pdf.groupby(["game_id", "eventnum"])[
        "player_id"
    ].transform("size")
    np.testing.assert_allclose(untrained_pdf["probability"], 1 / candidate_counts)


def test_rebound_impact_is_neutral_when_outcome_is_constant(misses, releases):
    impact_df = shots.adjusted_rebound_impact(
        misses.where("kind = 'defensive'"), releases
    )
    assert {row.rebound_index for row in impact_df.collect()} == {100}


@pytest.mark.parametrize(
    "one_shooter", [False, True], ids=["league", "one player always attacks"]
)
def test_rebound_impact_matches_closed_form_ridge_solution(
    misses, releases, one_shooter
):
    top_shooter_id = releases.agg(mode("player_id", deterministic=True)).first()[0]
    shots_df = (
        releases.where(col("player_id") == top_shooter_id) if one_shooter else releases
    )
    rebounded_misses = (
        shots_df.join(misses, ["game_id", "eventnum"])
        .where("kind in ('offensive', 'defensive')")
        .collect()
    )
    side_indicators = pd.DataFrame(
        [
            {
                player.player_id: 1 if player.team_id == miss.team_id else -1
                for player in miss.players
            }
            for miss in rebounded_misses
        ]
    )
    design = side_indicators.fillna(0).sort_index(axis=1)
    is_offensive = np.array(
        [miss.kind == "offensive" for miss in rebounded_misses], float
    )
    coefficients = np.linalg.solve(
        design.T @ design + 20 * np.eye(design.shape[1]),
        design.T @ (is_offensive - is_offensive.mean()),
    )
    assert np.abs(coefficients).max() > 0
    np.testing.assert_allclose(
        collect_sorted(shots.adjusted_rebound_impact(misses, shots_df)),
        np.c_[design.columns, design.abs().sum(), 100 * (1 + coefficients)],
        rtol=1e-8,
    )


def test_forecast_beats_stationary_and_constant_velocity_baselines(spark, seasons):
    season = f"{seasons}/sf0.01"
    key_cols = ["game_id", "player_id", "frame_seq"]
    positions_pdf = (
        run_sql(season, build_statement("canonical_positions"))
        .to_pandas()
        .query("player_id > -1")
    )

    def shift_positions(offset):
        return positions_pdf.assign(
            frame_seq=positions_pdf["frame_seq"] - offset
        ).set_index(key_cols)[["x_m", "y_m"]]

    samples_pdf = pd.concat(
        {
            "before": shift_positions(-5),
            "now": shift_positions(0),
            "then": shift_positions(25),
        },
        axis=1,
        join="inner",
    ).sort_index()
    forecast_pdf = (
        learning.position_forecast(spark, season)
        .toPandas()
        .set_index(key_cols)
        .sort_index()
    )
    assert forecast_pdf.index.equals(samples_pdf.index)
    np.testing.assert_array_equal(
        forecast_pdf[["actual_x_m", "actual_y_m"]], samples_pdf["then"]
    )

    def compute_mean_error(predicted):
        return np.hypot(
            *(predicted.to_numpy() - samples_pdf["then"].to_numpy())[
                forecast_pdf["held_out"]
            ].T
        ).mean()

    model_error = compute_mean_error(forecast_pdf[["predicted_x_m", "predicted_y_m"]])
    assert model_error < 0.8 * compute_mean_error(samples_pdf["now"])
    assert model_error < compute_mean_error(
        samples_pdf["now"] + 5 * (samples_pdf["now"] - samples_pdf["before"])
    )


def test_forecast_has_no_leakage_from_future_frames_or_held_out_games(
    spark, tiny_tasks
):
    def make_track(game_id, turn_at=99):
        return [
            make_moment_metres(
                frame, 7, min(frame, 2 * turn_at - frame) / 10, 1, game_id=game_id
            )
            for frame in range(60)
        ]

    def forecast_at_frame_20(rows):
        return (
            position_forecast(create_tracking(spark, rows))
            .where("held_out and frame_seq = 20")
            .first()
        )

    turn_forecast = forecast_at_frame_20(make_track(1) + make_track(3, turn_at=20))
    assert (turn_forecast.predicted_x_m, turn_forecast.actual_x_m) == pytest.approx(
        (4.5, -0.5), abs=1e-3
    )
    assert forecast_at_frame_20(make_track(3)).predicted_x_m == pytest.approx(2.0)


def assert_valid_speed_zones(zones_pdf, speeds):
    centroids = zones_pdf["centre_speed"].to_numpy()
    labels = np.abs(speeds[:, None] - centroids).argmin(axis=1)
    assert list(zones_pdf["zone_no"]) == [1, 2, 3] and (np.diff(centroids) > 0).all()
    np.testing.assert_array_equal(zones_pdf["frames"], np.bincount(labels))
    np.testing.assert_allclose(
        zones_pdf["from_speed"], [0, *(centroids[1:] + centroids[:-1]) / 2]
    )
    np.testing.assert_allclose(
        centroids, pd.Series(speeds).groupby(labels).mean(), atol=0.01
    )
    fixed_zone_means = (
        pd.Series(speeds).groupby(np.digitize(speeds, [2, 8])).transform("mean")
    )
    assert ((speeds - centroids[labels]) ** 2).sum() <= (
        (speeds - fixed_zone_means) ** 2
    ).sum() + 1e-12


def test_learned_zones_fit_better_than_fixed_zones(spark, seasons):
    season = f"{seasons}/sf0.01"
    frames_pdf = run_sql(season, build_statement("smoothed_speed_frames")).to_pandas()
    roles = frames_pdf.merge(pd.read_parquet(f"{season}/players.parquet"), how="left")[
        "listed_role"
    ].fillna("unknown")
    zones_pdf = (
        learning.learned_speed_zones(spark, season).toPandas().sort_values("zone_no")
    )
    assert set(zones_pdf["listed_role"]) == set(roles)
    for role, role_zones_pdf in zones_pdf.groupby("listed_role"):
        assert_valid_speed_zones(
            role_zones_pdf, frames_pdf.loc[roles == role, "smoothed_speed"].to_numpy()
        )


def test_learned_zones_require_three_distinct_speeds_regardless_of_spacing(spark):
    speeds_by_player = {1: [1.0, 1.0, 3.0], 2: [0.0, 1e-9, 1e-9, 11.0], 3: [2.0]}
    frames_df = spark.createDataFrame(
        [
            (player_id, speed)
            for player_id, speeds in speeds_by_player.items()
            for speed in speeds
        ],
        "player_id long, smoothed_speed double",
    )
    players_df = table(
        spark,
        "players",
        [{"player_id": 1, "listed_role": "G"}, {"player_id": 3, "listed_role": "C"}],
    )
    zones_pdf = (
        learned_speed_zones(frames_df, players_df).toPandas().sort_values("zone_no")
    )
    assert set(zones_pdf["listed_role"]) == {"unknown"}
    assert_valid_speed_zones(zones_pdf, np.array(speeds_by_player[2]))
