"""Shot and rebound location queries."""

from pyspark.sql import DataFrame, SparkSession

from hooptrace.analytics import arcs, rebounds, shots
from hooptrace.analytics.events import (
    get_latest_events,
    rebound_box_score,
    prefilter_event_versions,
)
from hooptrace.court import EventType
from hooptrace.plans.events import latest_events, miss_rebound_pairs
from hooptrace.plans.inputs import read_tracking
from hooptrace.sources.season import read_table, read_tables


def shot_releases(spark: SparkSession, season: str) -> DataFrame:
    """Return each tracked shot with all player positions at release."""
    moments = read_table(spark, season, "moments")
    return shots.detect_shot_releases(
        latest_events(spark, season), moments, read_tracking(spark, season)
    )


def shot_locations(spark: SparkSession, season: str) -> DataFrame:
    """Return shot chart data: release location, shot distance and defender distance."""
    return shot_releases(spark, season).drop("players")


def shot_arcs(spark: SparkSession, season: str) -> DataFrame:
    """Compute the peak height and rim entry angle of each tracked shot."""
    return arcs.compute_shot_arcs(
        shot_locations(spark, season), read_tracking(spark, season)
    )


def rebound_locations(spark: SparkSession, season: str) -> DataFrame:
    """Return each tracked rebound's location and its distance to the ball and basket."""
    return rebounds.locate_rebounds(
        *read_tables(spark, season, "moments", "play_by_play")
    )


def farthest_rebound_location(spark: SparkSession, season: str) -> DataFrame:
    """Return the location and play of each player's farthest rebound."""
    return rebounds.find_farthest_rebound_location(rebound_locations(spark, season))


def rebound_loss_audit(spark: SparkSession, season: str) -> DataFrame:
    """Count the rebound events that the report locates and those dropped at each stage."""
    return rebounds.audit_unlocated_rebounds(
        *read_tables(spark, season, "moments", "play_by_play")
    )


def rebound_shortfall(spark: SparkSession, season: str) -> DataFrame:
    """Reconcile each player's rebound report counts with the play-by-play."""
    moments, play_by_play = read_tables(spark, season, "moments", "play_by_play")
    box_score = rebound_box_score(
        get_latest_events(prefilter_event_versions(play_by_play, EventType.REBOUND))
    )
    return rebounds.rebound_shortfall(
        rebounds.build_rebound_report(moments, play_by_play), box_score
    )


def rebound_chances(spark: SparkSession, season: str) -> DataFrame:
    """Compute how often each player is within reach of a rebound and how often they win it."""
    return rebounds.rebound_chances(
        rebound_locations(spark, season), read_tracking(spark, season)
    )


def rebound_hot_zones(spark: SparkSession, season: str) -> DataFrame:
    """Cluster each player's rebound locations into hot zones."""
    return rebounds.cluster_rebound_locations(rebound_locations(spark, season))


def rebound_distance_by_shot_range(spark: SparkSession, season: str) -> DataFrame:
    """Aggregate rebound distance from the basket by shot range."""
    return shots.compute_rebound_distance_by_shot_range(
        miss_rebound_pairs(spark, season),
        shot_locations(spark, season),
        rebound_locations(spark, season),
    )
