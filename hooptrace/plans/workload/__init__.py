"""Player workload metrics computed from cleaned movement data."""

from pyspark.sql import DataFrame, SparkSession

from hooptrace.analytics import distance, workload
from hooptrace.plans.inputs import read_tracking
from hooptrace.plans.reports import distance_report
from hooptrace.sources.season import read_table
from hooptrace.storage import scratch_folder, write_table


def _moves(spark: SparkSession, season: str) -> DataFrame:
    return workload.live_moves(read_tracking(spark, season))


def live_moves(
    spark: SparkSession, season: str, output: str | None = None
) -> DataFrame:
    """Write the moves table, excluding duplicates, gaps, stoppages and position jumps."""
    moves = _moves(spark, season).drop("x_m", "y_m")
    return write_table(moves, output or scratch_folder(spark, "tables"), "live_moves")


def clean_distance_per_player(spark: SparkSession, season: str) -> DataFrame:
    """Return cleaned metres per 12 tracked minutes alongside the distance report's value."""
    return distance.compute_clean_distance_per_player(
        _moves(spark, season), distance_report(spark, season)
    )


def clean_speed_zones(spark: SparkSession, season: str) -> DataFrame:
    """Return cleaned time, metres and runs of at least one second per player and speed zone."""
    return workload.clean_speed_zones(read_tracking(spark, season))


def quarter_pace(spark: SparkSession, season: str) -> DataFrame:
    """Return each player's pace per quarter and how much of it is retained in the second half."""
    return workload.quarter_pace(_moves(spark, season))


def acceleration_efforts(spark: SparkSession, season: str) -> DataFrame:
    """Count each player's high-intensity accelerations and decelerations."""
    return workload.acceleration_efforts(read_tracking(spark, season))


def peak_demand(spark: SparkSession, season: str) -> DataFrame:
    """Return each player's maximum distance over rolling windows of 1, 5 and 60 seconds."""
    return workload.peak_demand(read_tracking(spark, season))


def rolling_player_load(spark: SparkSession, season: str) -> DataFrame:
    """Return each player's rolling 7-day and 28-day load and rest days."""
    return workload.rolling_player_load(
        _moves(spark, season), read_table(spark, season, "games")
    )


def team_zone_rollup(spark: SparkSession, season: str) -> DataFrame:
    """Roll up metres per speed zone by player, team, conference and league."""
    return workload.team_zone_rollup(
        _moves(spark, season), read_table(spark, season, "teams")
    )


def approx_speed_percentiles(spark: SparkSession, season: str) -> DataFrame:
    """Return approximate speed percentiles for each player."""
    return workload.estimate_speed_percentiles(_moves(spark, season))
