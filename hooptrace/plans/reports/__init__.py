"""Season distance, speed zone and rebound reports, and the queries derived from them."""

from pyspark.sql import DataFrame, SparkSession

from hooptrace.analytics import distance, profiles, speed
from hooptrace.analytics import rebounds as rebounding
from hooptrace.jobs.reports import run_reports_from_deliveries
from hooptrace.operators.ranking import first_rows as preview
from hooptrace.sources import report_files
from hooptrace.sources.season import read_table, read_tables
from hooptrace.storage import scratch_folder


def distance_report(spark: SparkSession, season: str) -> DataFrame:
    """Report each player's distance in metres per 12 minutes played."""
    return distance.compute_distance_per_player(
        *read_tables(spark, season, "moments", "minutes_played")
    )


def speed_zone_report(spark: SparkSession, season: str) -> DataFrame:
    """Report each player's run count and distance in metres in the slow, normal and fast zones."""
    return speed.build_speed_zone_report(read_table(spark, season, "moments"))


def rebound_report(spark: SparkSession, season: str) -> DataFrame:
    """Report each player's offensive and defensive rebounds and maximum rebound distance."""
    return rebounding.build_rebound_report(
        *read_tables(spark, season, "moments", "play_by_play")
    )


def reports_from_csv_files(
    spark: SparkSession, season: str, output: str | None = None
) -> DataFrame:
    """Write all three reports from the raw CSV files and return them joined by player."""
    files = read_table(spark, season, "csv_files")
    return run_reports_from_deliveries(
        files, output or scratch_folder(spark, "reports")
    )


def speed_zones_first_rows(spark: SparkSession, season: str) -> DataFrame:
    """Return the first 100 rows of the speed zone report, with row numbers."""
    return preview(speed_zone_report(spark, season), speed.get_report_sort_order(), 100)


def player_season_profile(spark: SparkSession, season: str) -> DataFrame:
    """Join all three reports and player names into one profile per player, ranked within role."""
    distances, zones = profiles.build_tracking_reports(
        *read_tables(spark, season, "moments", "minutes_played")
    )
    joined_reports = profiles.join_reports(
        distances, zones, rebound_report(spark, season)
    )
    return profiles.build_player_season_profiles(
        joined_reports, read_table(spark, season, "players")
    )


def distance_confidence_intervals(spark: SparkSession, season: str) -> DataFrame:
    """Bootstrap a confidence interval for each player's season distance from per-game rates."""
    rates = distance.compute_game_rates(
        *read_tables(spark, season, "moments", "minutes_played")
    )
    return distance.bootstrap_distance_confidence_intervals(rates)


def write_delimited(
    spark: SparkSession, season: str, output: str | None = None
) -> DataFrame:
    """Export the per-game rates used by the distance report as space-delimited text."""
    rates = distance.compute_game_rates(
        *read_tables(spark, season, "moments", "minutes_played")
    )
    output_dir = output or scratch_folder(spark, "export")
    path = report_files.write_delimited_parts(rates, output_dir, "game_rates")
    return report_files.read_delimited(spark, path, rates.schema)
