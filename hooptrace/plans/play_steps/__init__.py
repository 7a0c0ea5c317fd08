"""Intermediate steps of the rebound report, for tracing a metric to its source rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc_nulls_last

from hooptrace.analytics import rebounds
from hooptrace.analytics.events import EVENT_KEY
from hooptrace.court import EventType
from hooptrace.functions import geometry, text
from hooptrace.functions.columns import nulls_last
from hooptrace.functions.units import metre_columns
from hooptrace.operators import plays
from hooptrace.operators.plays import PLAY_TRACK
from hooptrace.operators.tracks import filter_players
from hooptrace.sources.season import read_table, read_tables


def filter_shot_clock_present(spark: SparkSession, season: str) -> DataFrame:
    """Return tracking rows with a non-null shot clock, with coordinates in metres."""
    return plays.play_rows(read_table(spark, season, "moments"))


def select_ball(spark: SparkSession, season: str) -> DataFrame:
    """Return ball rows with a non-null shot clock."""
    return plays.select_ball(filter_shot_clock_present(spark, season))


def filter_event_type(spark: SparkSession, season: str) -> DataFrame:
    """Filter the play-by-play to rebound events."""
    return plays.filter_event_type(
        read_table(spark, season, "play_by_play"), EventType.REBOUND
    )


def merge_descriptions(spark: SparkSession, season: str) -> DataFrame:
    """Coalesce the home and away descriptions of each play-by-play row."""
    description = text.coalesce_descriptions().alias("description")
    return read_table(spark, season, "play_by_play").select(*EVENT_KEY, description)


def filter_described_events(spark: SparkSession, season: str) -> DataFrame:
    """Return rebound events that have a description."""
    described_events = plays.filter_described_events(filter_event_type(spark, season))
    return described_events.select(*EVENT_KEY, "player1_id", "description")


def parse_rebound_counters(spark: SparkSession, season: str) -> DataFrame:
    """Parse the offensive and defensive running totals from each rebound description."""
    offensive, defensive = text.parse_rebound_counters("description")
    counters = {"offensive": offensive, "defensive": defensive}
    return (
        filter_described_events(spark, season).withColumns(counters).drop("description")
    )


def join_event_actor(spark: SparkSession, season: str) -> DataFrame:
    """Join each rebound event to the rebounder's tracking rows in that event's clip."""
    rows = filter_shot_clock_present(spark, season)
    return plays.join_event_actor(rows, filter_described_events(spark, season))


def distinct_rows(spark: SparkSession, season: str) -> DataFrame:
    """Return rebounder rows, dropping duplicates from redelivered clips."""
    return join_event_actor(spark, season).distinct()


def sort_rows(spark: SparkSession, season: str) -> DataFrame:
    """Sort rebounder rows by game, event and descending game clock."""
    tie_breakers = nulls_last("frame_seq", "player_id", "shot_clock", "x_m", "y_m")
    sort_order = ["game_id", "event_id", desc_nulls_last("game_clock"), *tie_breakers]
    return join_event_actor(spark, season).orderBy(sort_order)


def join_ball_position(spark: SparkSession, season: str) -> DataFrame:
    """Left join rebounder rows to the nearest ball position with the same clip and game clock."""
    tables = read_tables(spark, season, "moments", "play_by_play")
    return plays.join_ball_position(*rebounds.extract_rebounder_and_ball_rows(*tables))


def euclidean_distance(spark: SparkSession, season: str) -> DataFrame:
    """Compute the distance to the ball for each player row. A null axis contributes 0."""
    return plays.frame_ball_distance(read_table(spark, season, "moments"))


def nearest_basket_distance(spark: SparkSession, season: str) -> DataFrame:
    """Compute the distance to the nearest basket for each player row."""
    player_rows = filter_players(read_table(spark, season, "moments"))
    positions = player_rows.select(*PLAY_TRACK, "frame_seq", *metre_columns())
    return positions.withColumn("basket_m", geometry.basket_distance())


def shot_clock_candidates(spark: SparkSession, season: str) -> DataFrame:
    """Return rebounder rows matched to a ball row, flagging catch candidates by shot clock."""
    rows, _ = rebounds.build_rebound_clips(
        *read_tables(spark, season, "moments", "play_by_play")
    )
    return rows.select(
        *PLAY_TRACK,
        "frame_seq",
        "game_clock",
        "shot_clock",
        "ball_rows",
        "is_candidate"
    )


def mask_non_candidates(spark: SparkSession, season: str) -> DataFrame:
    """Return each candidate's distance to the ball and basket.

    The non-candidate rows of each clip are collapsed into one row with null values.
    """
    candidates = rebounds.compute_candidate_distances(
        *read_tables(spark, season, "moments", "play_by_play")
    )
    return candidates.select(
        *PLAY_TRACK, "is_candidate", "frame_seq", "ball_m", "basket_m"
    )


def min_ball_distance(spark: SparkSession, season: str) -> DataFrame:
    """Return each rebounder's minimum ball distance over candidates, or null if there are none."""
    return plays.min_ball_distance(mask_non_candidates(spark, season))


def game_rebound_totals(spark: SparkSession, season: str) -> DataFrame:
    """Compute rebound totals and maximum rebound distance per player and game."""
    moments, play_by_play = read_tables(spark, season, "moments", "play_by_play")
    return rebounds.compute_game_rebound_totals(
        rebounds.locate_rebounds(moments, play_by_play), play_by_play
    )


def season_rebound_totals(spark: SparkSession, season: str) -> DataFrame:
    """Compute season rebound totals and unrounded maximum rebound distance per player."""
    return rebounds.compute_season_rebound_totals(game_rebound_totals(spark, season))
