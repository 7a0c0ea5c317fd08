"""Court usage, team spacing and lineup queries."""

from pyspark.sql import DataFrame, SparkSession

from hooptrace.analytics import floor, formations
from hooptrace.plans.inputs import read_tracking
from hooptrace.sources.season import read_table


def court_heatmap(spark: SparkSession, season: str) -> DataFrame:
    """Build a heatmap of time spent by court location for each player and the ball."""
    return floor.court_heatmap(read_tracking(spark, season).positions())


def court_coverage(spark: SparkSession, season: str) -> DataFrame:
    """Count the distinct square-foot cells each player visits, per month and for the season."""
    return floor.compute_court_coverage(read_table(spark, season, "moments"))


def court_control(spark: SparkSession, season: str) -> DataFrame:
    """Compute how much of the court is closest to each player (Voronoi control)."""
    return floor.compute_court_control(read_tracking(spark, season))


def team_spacing(spark: SparkSession, season: str) -> DataFrame:
    """Compute each team's spacing in and out of possession."""
    return formations.compute_team_spacing(read_tracking(spark, season))


def lineup_stints(spark: SparkSession, season: str) -> DataFrame:
    """Return each five-player lineup stint with its time range and distance covered."""
    return formations.lineup_stints(read_tracking(spark, season))
