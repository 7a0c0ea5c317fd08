"""Ball possession, passing and defensive matchup queries."""

from pyspark.sql import DataFrame, SparkSession

from hooptrace.analytics import possession, screens
from hooptrace.plans.inputs import read_tracking


def play_ball_distance(spark: SparkSession, season: str) -> DataFrame:
    """Compute the minimum distance to the ball per player and play."""
    return possession.compute_min_ball_distance_per_play(read_tracking(spark, season))


def shot_clock_resets(spark: SparkSession, season: str) -> DataFrame:
    """Detect shot clock resets and the player nearest the ball at each one."""
    return possession.shot_clock_resets(read_tracking(spark, season))


def ball_touches(spark: SparkSession, season: str) -> DataFrame:
    """Return each ball touch with its player, time range and distance carried."""
    return possession.ball_touches(read_tracking(spark, season))


def team_possessions(spark: SparkSession, season: str) -> DataFrame:
    """Group touches into team possessions, with ball movement metrics for each."""
    return possession.team_possessions(ball_touches(spark, season))


def pass_list(spark: SparkSession, season: str) -> DataFrame:
    """Return each pass with its release frame."""
    return possession.detect_passes(read_tracking(spark, season))


def pass_network(spark: SparkSession, season: str) -> DataFrame:
    """Aggregate pass frequency, pace and distance by passer and receiver."""
    return possession.pass_network(read_tracking(spark, season))


def pass_network_rank(spark: SparkSession, season: str) -> DataFrame:
    """Compute each player's PageRank centrality in their team's pass network."""
    return possession.compute_pass_network_pagerank(pass_network(spark, season))


def defender_matchups(spark: SparkSession, season: str) -> DataFrame:
    """Return each ball handler's defenders, with matchup duration and distance."""
    return possession.defender_matchups(read_tracking(spark, season))


def screen_detection(spark: SparkSession, season: str) -> DataFrame:
    """Detect on-ball screens and classify the defensive response to each."""
    return screens.detect_screens(read_tracking(spark, season))
