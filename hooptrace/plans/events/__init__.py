"""Queries on play-by-play events and their alignment with tracking data."""

from pyspark.sql import DataFrame, SparkSession

from hooptrace.analytics import box_scores, events
from hooptrace.plans.inputs import read_tracking
from hooptrace.sources.season import read_table
from hooptrace.storage import scratch_folder, write_table


def latest_events(spark: SparkSession, season: str) -> DataFrame:
    """Return the most recently received version of each event."""
    return events.get_latest_events(read_table(spark, season, "play_by_play"))


def event_clock_seconds(spark: SparkSession, season: str) -> DataFrame:
    """Parse the clock of each play-by-play row into seconds."""
    return events.parse_event_clocks(read_table(spark, season, "play_by_play"))


def rebound_counters(spark: SparkSession, season: str) -> DataFrame:
    """Return each rebound's running totals and type: offensive, defensive or inconsistent."""
    return events.rebound_counters(latest_events(spark, season))


def miss_rebound_pairs(spark: SparkSession, season: str) -> DataFrame:
    """Match each missed shot to its rebound and flag rebounds that led directly to a basket."""
    return events.miss_rebound_pairs(latest_events(spark, season))


def event_frame_alignment(spark: SparkSession, season: str) -> DataFrame:
    """Match each event to the nearest ball frame by game time."""
    return events.event_frame_alignment(
        latest_events(spark, season), read_tracking(spark, season)
    )


def overlapping_event_groups(spark: SparkSession, season: str) -> DataFrame:
    """Group events whose clips share frames into continuous sequences of play."""
    return events.group_overlapping_events(read_table(spark, season, "moments"))


def game_box_scores(
    spark: SparkSession, season: str, output: str | None = None
) -> DataFrame:
    """Write box scores per player and game, with play-by-play corrections applied."""
    box_scores_df = box_scores.compute_game_box_scores(latest_events(spark, season))
    return write_table(
        box_scores_df, output or scratch_folder(spark, "tables"), "game_box_scores"
    )
