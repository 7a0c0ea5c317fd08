"""Queries that repair, normalize, downsample, export and compare tracks."""

from pyspark.sql import DataFrame, SparkSession

from hooptrace.analytics import kalman, orientation, similarity, swaps, trajectories
from hooptrace.jobs import replays
from hooptrace.plans.events import latest_events
from hooptrace.plans.inputs import read_tracking
from hooptrace.sources.season import read_table, read_tables
from hooptrace.storage import scratch_folder, write_table


def fill_track_gaps(
    spark: SparkSession, season: str, output: str | None = None
) -> DataFrame:
    """Write the tracks with short gaps filled and return only the imputed positions."""
    repaired_tracks = trajectories.repair_tracks(read_tracking(spark, season))
    stored_tracks = write_table(
        repaired_tracks, output or scratch_folder(spark, "tables"), "repaired_tracks"
    )
    return stored_tracks.filter("is_filled").drop("is_filled")


def identity_swap_spells(spark: SparkSession, season: str) -> DataFrame:
    """Detect intervals in which the tracking system swapped two teammates' IDs."""
    return swaps.detect_swap_intervals(read_tracking(spark, season))


def identity_swap_repair(spark: SparkSession, season: str) -> DataFrame:
    """Return the positions affected by identity swaps, reassigned to the correct player."""
    return swaps.get_reassigned_positions(read_tracking(spark, season))


def resample_tracks(
    spark: SparkSession, season: str, output: str | None = None
) -> DataFrame:
    """Write all tracks resampled to 4 Hz."""
    samples = trajectories.resample_tracks(read_tracking(spark, season))
    return write_table(
        samples, output or scratch_folder(spark, "tables"), "resampled_tracks"
    )


def compress_tracks(
    spark: SparkSession, season: str, output: str | None = None
) -> DataFrame:
    """Write the tracks compressed to a 10 cm tolerance and return a summary per segment."""
    points = trajectories.compress_tracks(read_tracking(spark, season))
    stored_points = write_table(
        points, output or scratch_folder(spark, "tables"), "compressed_tracks"
    )
    return trajectories.summarize_compressed_tracks(stored_points)


def kalman_tracks(spark: SparkSession, season: str) -> DataFrame:
    """Estimate each player's position and speed from noisy frames with a causal Kalman filter."""
    return kalman.apply_kalman_filter(read_tracking(spark, season))


def similar_plays(spark: SparkSession, season: str) -> DataFrame:
    """For each play, find the five plays with the most similar ball trajectories."""
    return similarity.find_similar_plays(read_tracking(spark, season))


def attack_oriented_tracks(
    spark: SparkSession, season: str, output: str | None = None
) -> DataFrame:
    """Write player tracks normalized so that every team attacks the left basket."""
    moments, games = read_tables(spark, season, "moments", "games")
    tracking = read_tracking(spark, season)
    starting_ends = orientation.infer_starting_ends(
        latest_events(spark, season), moments, tracking, games
    )
    normalized_tracks = orientation.normalize_attack_direction(tracking, starting_ends)
    return write_table(
        normalized_tracks,
        output or scratch_folder(spark, "tables"),
        "attack_oriented_tracks",
    )


def play_replay_export(
    spark: SparkSession, season: str, output: str | None = None
) -> DataFrame:
    """Export each tracked play as a JSON document and return a summary of the documents."""
    documents = replays.build_play_documents(
        read_table(spark, season, "moments"),
        latest_events(spark, season),
        read_tracking(spark, season),
    )
    return replays.export_plays(documents, output or scratch_folder(spark, "exports"))
