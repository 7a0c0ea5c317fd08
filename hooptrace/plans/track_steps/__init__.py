"""Intermediate steps of the distance and speed zone reports, for tracing metrics to source rows."""

from pyspark.sql import DataFrame, SparkSession

from hooptrace.analytics import distance, speed
from hooptrace.functions import units
from hooptrace.operators import ranking, tracks
from hooptrace.operators.sequences import SequenceTransform
from hooptrace.sources.season import read_table, read_tables
from hooptrace.storage import stage

_ROW_COLUMNS = ("game_id", "quarter", "player_id", "frame_seq", "game_clock")


def _transform_tracks(
    spark: SparkSession, season: str, work: SequenceTransform
) -> DataFrame:
    return tracks.transform_tracks(read_table(spark, season, "moments"), work)


def _zone_frames(spark: SparkSession, season: str) -> DataFrame:
    return speed.compute_zone_frames(read_table(spark, season, "moments"))


def filter_players(spark: SparkSession, season: str) -> DataFrame:
    """Filter the tracking feed to player rows, excluding the ball and unknown IDs."""
    return tracks.filter_players(read_table(spark, season, "moments"))


def project_columns(spark: SparkSession, season: str) -> DataFrame:
    """Select the track columns from the player rows."""
    return tracks.track_rows(read_table(spark, season, "moments"))


def feet_to_metres(spark: SparkSession, season: str) -> DataFrame:
    """Convert each tracking row's coordinates from feet to metres."""
    return read_table(spark, season, "moments").select(
        *_ROW_COLUMNS, *units.metre_columns()
    )


def step_distance(spark: SparkSession, season: str) -> DataFrame:
    """Compute the distance in metres from each track row to the next."""
    return _transform_tracks(spark, season, tracks.step_distance).select(
        *_ROW_COLUMNS, "step_m"
    )


def gate_stopped_clock(spark: SparkSession, season: str) -> DataFrame:
    """Compute step distances, set to 0 while the game clock is stopped."""
    return _transform_tracks(spark, season, tracks.live_steps).select(
        *_ROW_COLUMNS, "step_m"
    )


def game_distance(spark: SparkSession, season: str) -> DataFrame:
    """Compute the row count and distance in metres per player and game."""
    return distance.compute_game_distance(read_table(spark, season, "moments"))


def seconds_to_minutes(spark: SparkSession, season: str) -> DataFrame:
    """Convert each playing time record from seconds to minutes."""
    minutes = units.seconds_to_minutes("sec").alias("minutes")
    return read_table(spark, season, "minutes_played").select(
        *distance.PLAYER_GAME_KEY, "sec", minutes
    )


def join_minutes_played(spark: SparkSession, season: str) -> DataFrame:
    """Join each player's game distance to every matching playing time record."""
    minutes = read_table(spark, season, "minutes_played")
    return distance.join_minutes_played(game_distance(spark, season), minutes)


def normalize_per_period(spark: SparkSession, season: str) -> DataFrame:
    """Normalize each game distance to metres per 12 minutes played."""
    return distance.compute_game_rates(
        *read_tables(spark, season, "moments", "minutes_played")
    )


def instant_speed(spark: SparkSession, season: str) -> DataFrame:
    """Compute the instantaneous speed of each step in a track."""
    return _transform_tracks(spark, season, tracks.instant_speed).select(
        *_ROW_COLUMNS, "speed"
    )


def forward_moving_average(spark: SparkSession, season: str) -> DataFrame:
    """Return running-clock speeds and their ten-row forward mean, null for incomplete windows."""
    return _transform_tracks(spark, season, speed.smoothed_speeds).select(
        *_ROW_COLUMNS, "speed", "smoothed_speed"
    )


def fill_missing(spark: SparkSession, season: str) -> DataFrame:
    """Fill null raw and smoothed speeds with 0 for plotting."""
    return forward_moving_average(spark, season).fillna(
        0.0, ["speed", "smoothed_speed"]
    )


def filter_speed_outliers(spark: SparkSession, season: str) -> DataFrame:
    """Keep rows with a physically plausible smoothed speed."""
    return tracks.filter_speed_outliers(forward_moving_average(spark, season))


def classify_speed_zone(spark: SparkSession, season: str) -> DataFrame:
    """Assign a speed zone to each row with a plausible smoothed speed."""
    return _zone_frames(spark, season).select(
        *_ROW_COLUMNS, "smoothed_speed", "speed_zone"
    )


def run_end_flags(spark: SparkSession, season: str) -> DataFrame:
    """Flag the rows that end a speed zone run."""
    return _zone_frames(spark, season).select(*_ROW_COLUMNS, "speed_zone", "run_end")


def zone_run_counts(spark: SparkSession, season: str) -> DataFrame:
    """Count completed runs per player, with one column per zone."""
    return speed.count_runs_by_zone(_zone_frames(spark, season))


def unpivot_zone_runs(spark: SparkSession, season: str) -> DataFrame:
    """Unpivot completed run counts to one row per player and zone."""
    return speed.unpivot_zone_runs(zone_run_counts(spark, season))


def zone_distance(spark: SparkSession, season: str) -> DataFrame:
    """Compute the distance in metres per player and observed speed zone."""
    return speed.compute_zone_distance(_zone_frames(spark, season))


def join_zone_totals(spark: SparkSession, season: str) -> DataFrame:
    """Join run counts and unrounded distance in metres for each player and zone."""
    frames = stage(
        _zone_frames(spark, season).select(
            "player_id", "speed_zone", "run_end", "step_m"
        )
    )
    runs = speed.unpivot_zone_runs(speed.count_runs_by_zone(frames))
    return speed.join_zone_totals(runs, speed.compute_zone_distance(frames))


def round_metric(spark: SparkSession, season: str) -> DataFrame:
    """Round the zone distances to two decimal places, as in the report."""
    return zone_distance(spark, season).withColumn(
        "total_distance", units.round_metric("total_distance")
    )


def first_rows(spark: SparkSession, season: str) -> DataFrame:
    """Preview the first 20 zone distance rows in the report's sort order."""
    return ranking.first_rows(
        zone_distance(spark, season), speed.get_report_sort_order(), 20
    )
