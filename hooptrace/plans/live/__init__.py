"""Queries that rebuild the streaming tables by replaying a stored season."""

from pyspark.sql import DataFrame, SparkSession

from hooptrace.jobs.incremental import IncrementalTable
from hooptrace.sources.season import read_table
from hooptrace.storage import scratch_folder
from hooptrace.streaming import rebounds, tracks, windows
from hooptrace.streaming.runner import replay


def _replay_feeds(
    spark: SparkSession, season: str, output: str | None, kind: type[IncrementalTable]
) -> DataFrame:
    table = kind(spark, output or scratch_folder(spark, "live"))
    return replay(
        table, {feed: read_table(spark, season, feed) for feed in table.feeds}
    )


def stream_game_distance(
    spark: SparkSession, season: str, output: str | None = None
) -> DataFrame:
    """Update the distance in metres per player and game as clips arrive."""
    return _replay_feeds(spark, season, output, tracks.LiveGameDistance)


def stream_speed_zones(
    spark: SparkSession, season: str, output: str | None = None
) -> DataFrame:
    """Update run counts and distance in metres per player, game and zone as clips arrive."""
    return _replay_feeds(spark, season, output, tracks.LiveSpeedZones)


def stream_player_sessions(
    spark: SparkSession, season: str, output: str | None = None
) -> DataFrame:
    """Sessionize the tracking feed into continuous on-court intervals per player."""
    return _replay_feeds(spark, season, output, tracks.PlayerSessions)


def stream_distinct_positions(
    spark: SparkSession, season: str, output: str | None = None
) -> DataFrame:
    """Ingest the tracking feed, dropping duplicates from overlapping and redelivered clips."""
    return _replay_feeds(spark, season, output, tracks.DistinctPositions)


def stream_feed_health(
    spark: SparkSession, season: str, output: str | None = None
) -> DataFrame:
    """Report missing values and latency in the tracking feed per minute."""
    return _replay_feeds(spark, season, output, windows.FeedHealth)


def stream_team_position(
    spark: SparkSession, season: str, output: str | None = None
) -> DataFrame:
    """Compute each team's court position and depth over ten-second sliding windows."""
    return _replay_feeds(spark, season, output, windows.TeamPosition)


def stream_rebound_totals(
    spark: SparkSession, season: str, output: str | None = None
) -> DataFrame:
    """Update rebound totals from the play-by-play feed, retracting superseded events."""
    return _replay_feeds(spark, season, output, rebounds.LiveReboundTotals)


def stream_rebound_frames(
    spark: SparkSession, season: str, output: str | None = None
) -> DataFrame:
    """Join rebound events to the rebounder's frames, regardless of arrival order."""
    return rebounds.summarize_rebound_frames(
        _replay_feeds(spark, season, output, rebounds.ReboundFrames)
    )
