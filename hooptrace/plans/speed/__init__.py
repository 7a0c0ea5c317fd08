"""Frame-level and run-level queries underlying the speed zone report."""

from pyspark.sql import DataFrame, SparkSession

from hooptrace.analytics import speed
from hooptrace.sources.season import read_table
from hooptrace.storage import scratch_folder, write_table


def smoothed_speed_frames(
    spark: SparkSession, season: str, output: str | None = None
) -> DataFrame:
    """Write the table of per-frame speeds and speed zones."""
    frames = speed.smoothed_speed_frames(read_table(spark, season, "moments"))
    return write_table(
        frames, output or scratch_folder(spark, "tables"), "smoothed_speed_frames"
    )


def speed_runs(spark: SparkSession, season: str) -> DataFrame:
    """Return each slow, normal and fast run with its duration, distance and top speed."""
    return speed.speed_runs(read_table(spark, season, "moments"))


def top_sprints(spark: SparkSession, season: str) -> DataFrame:
    """Return each player's three longest sprints."""
    return speed.top_sprints(speed_runs(spark, season))


def speed_zone_sensitivity(spark: SparkSession, season: str) -> DataFrame:
    """Compare league-wide run counts and distance per zone across smoothing window sizes."""
    return speed.compute_speed_zone_sensitivity(read_table(spark, season, "moments"))
