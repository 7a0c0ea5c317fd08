"""Queries that train models on a season and return predictions for that season."""

from pyspark.sql import DataFrame, SparkSession

from hooptrace.analytics.speed import compute_zone_frames
from hooptrace.analytics.workload import live_moves
from hooptrace.models import (
    forecast,
    play_types,
    players,
    possession_value,
    shots,
    speed_zones,
)
from hooptrace.plans.events import latest_events, miss_rebound_pairs
from hooptrace.plans.inputs import read_tracking
from hooptrace.plans.rebounds import shot_releases
from hooptrace.sources.season import read_table


def movement_profiles(spark: SparkSession, season: str) -> DataFrame:
    """Compute pace and typical court location for each player with enough tracking data."""
    return players.movement_profiles(live_moves(read_tracking(spark, season)))


def player_movement_clusters(spark: SparkSession, season: str) -> DataFrame:
    """Cluster players into four movement types."""
    return players.player_movement_clusters(movement_profiles(spark, season))


def player_role_model(spark: SparkSession, season: str) -> DataFrame:
    """Predict each player's role from their movement profile."""
    roster = read_table(spark, season, "players")
    return players.player_role_model(movement_profiles(spark, season), roster)


def learned_speed_zones(spark: SparkSession, season: str) -> DataFrame:
    """Fit three speed zones per player role."""
    frames = compute_zone_frames(read_table(spark, season, "moments"))
    return speed_zones.learned_speed_zones(frames, read_table(spark, season, "players"))


def shot_make_model(spark: SparkSession, season: str) -> DataFrame:
    """Predict the probability that each shot is made."""
    return shots.shot_make_model(shot_releases(spark, season))


def rebounder_model(spark: SparkSession, season: str) -> DataFrame:
    """Predict each player's rebound probability at shot release."""
    return shots.rebounder_model(
        miss_rebound_pairs(spark, season), shot_releases(spark, season)
    )


def adjusted_rebound_impact(spark: SparkSession, season: str) -> DataFrame:
    """Estimate each player's effect on rebounding, adjusted for teammates and opponents."""
    misses = miss_rebound_pairs(spark, season)
    return shots.adjusted_rebound_impact(misses, shot_releases(spark, season))


def possession_value_model(spark: SparkSession, season: str) -> DataFrame:
    """Predict the expected remaining points for the team in possession at each frame."""
    states = possession_value.possession_states(
        latest_events(spark, season),
        read_table(spark, season, "moments"),
        read_tracking(spark, season),
    )
    return possession_value.possession_value_model(states)


def position_forecast(spark: SparkSession, season: str) -> DataFrame:
    """Return each player's predicted and actual position one second ahead."""
    return forecast.position_forecast(read_tracking(spark, season))


def play_type_discovery(spark: SparkSession, season: str) -> DataFrame:
    """Identify each team's recurring set plays, with their frequency and efficiency."""
    attack_features = play_types.attack_shapes(
        latest_events(spark, season), read_tracking(spark, season)
    )
    return play_types.team_playbooks(play_types.classify_attacks(attack_features))
