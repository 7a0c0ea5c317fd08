"""End-to-end jobs for the three season reports, from CSV input to a single file per report.

Each job returns the report as read back from its output file.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from hooptrace import court
from hooptrace.analytics import distance, profiles, rebounds, speed
from hooptrace.jobs.file_loads import FeedTable
from hooptrace.operators.plays import CLIP_COLUMNS
from hooptrace.operators.ranking import Order
from hooptrace.operators.tracks import TRACK_COLUMNS, track_rows
from hooptrace.sources import schemas
from hooptrace.sources.csv_folder import read_csv
from hooptrace.sources.deliveries import line_order
from hooptrace.sources.report_files import read_delimited, write_delimited
from hooptrace.storage import stage


def _publish(
    report_df: DataFrame, path: str, sort_order: Order, player_header: str
) -> DataFrame:
    write_delimited(
        report_df.withColumnRenamed("player_id", player_header), path, sort_order
    )
    return read_delimited(report_df.sparkSession, path, report_df.schema)


def publish_distance(report_df: DataFrame, path: str) -> DataFrame:
    """Write the distance report to the file at ``path``."""
    return _publish(report_df, path, ["player_id"], "player_ID")


def publish_speed_zones(report_df: DataFrame, path: str) -> DataFrame:
    """Write the speed-zone report to the file at ``path``."""
    return _publish(report_df, path, speed.get_report_sort_order(), "player_ID")


def publish_rebounds(report_df: DataFrame, path: str) -> DataFrame:
    """Write the rebound report to the file at ``path``."""
    return _publish(report_df, path, ["player_id"], "player_id")


def _read_moments(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    return read_csv(spark, path, schemas.select_fields(schemas.MOMENTS, columns))


def _read_tracks(spark: SparkSession, path: str) -> DataFrame:
    # Tracks are scanned twice, first to detect skew. Staging is cheaper than reparsing the CSV.
    return stage(track_rows(_read_moments(spark, path, TRACK_COLUMNS)))


def run_distance_report(
    spark: SparkSession, moments_path: str, minutes_path: str, report_path: str
) -> DataFrame:
    """Build and publish the distance report from a tracking CSV directory and a minutes CSV."""
    minutes_df = read_csv(spark, minutes_path, schemas.FEEDS["minutes"])
    report_df = distance.compute_distance_per_player(
        _read_tracks(spark, moments_path), minutes_df
    )
    return publish_distance(report_df, report_path)


def run_speed_zone_report(
    spark: SparkSession,
    moments_path: str,
    report_path: str,
    frames_per_second: float = court.FRAMES_PER_SECOND,
) -> DataFrame:
    """Build and publish the speed-zone report from a tracking CSV directory."""
    report_df = speed.build_speed_zone_report(
        _read_tracks(spark, moments_path), frames_per_second
    )
    return publish_speed_zones(report_df, report_path)


def run_rebound_report(
    spark: SparkSession, moments_path: str, events_path: str, report_path: str
) -> DataFrame:
    """Build and publish the rebound report from tracking and play-by-play CSV directories."""
    events_df = stage(
        rebounds.filter_rebound_events(
            read_csv(spark, events_path, schemas.FEEDS["events"])
        )
    )
    report_df = rebounds.build_rebound_report(
        _read_moments(spark, moments_path, CLIP_COLUMNS), events_df
    )
    return publish_rebounds(report_df, report_path)


def run_reports_from_deliveries(files_df: DataFrame, output_dir: str) -> DataFrame:
    """Ingest delivered CSV files, write all three reports to ``output_dir``, and join them.

    An interrupted run is safe to retry: previously loaded files are skipped, and each report is
    written atomically.
    """

    def load_feed(feed: str) -> DataFrame:
        return (
            FeedTable(files_df.sparkSession, output_dir, feed)
            .load(files_df)
            .filter(col("game_id").isNotNull())
        )

    moments_df = stage(load_feed("moments").withColumn("frame_seq", line_order()))
    distance_df, speed_zones_df = profiles.build_tracking_reports(
        moments_df, load_feed("minutes")
    )
    events_df = stage(rebounds.filter_rebound_events(load_feed("events")))
    return profiles.join_reports(
        publish_distance(distance_df, f"{output_dir}/distance_per_player.csv"),
        publish_speed_zones(speed_zones_df, f"{output_dir}/speed_zones.csv"),
        publish_rebounds(
            rebounds.build_rebound_report(moments_df, events_df),
            f"{output_dir}/rebounds.csv",
        ),
    )
