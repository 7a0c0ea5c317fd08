"""Data quality checks for the tracking feed and reported minutes."""

from pyspark.sql import DataFrame, SparkSession

from hooptrace.analytics import quality
from hooptrace.plans.inputs import read_tracking
from hooptrace.sources.season import read_table, read_tables


def frame_completeness(spark: SparkSession, season: str) -> DataFrame:
    """Report duplicates, missing values, incomplete frames, overlaps and late rows per game."""
    return quality.frame_completeness(*read_tables(spark, season, "moments", "games"))


def frame_rate_audit(spark: SparkSession, season: str) -> DataFrame:
    """Check each game's actual frame rate against the rate assumed in speed calculations."""
    return quality.frame_rate_audit(read_table(spark, season, "moments"))


def tracking_gaps(spark: SparkSession, season: str) -> DataFrame:
    """Detect gaps in each track and the spurious distance added by steps that span them."""
    return quality.tracking_gaps(read_tracking(spark, season))


def position_jumps(spark: SparkSession, season: str) -> DataFrame:
    """Detect physically impossible position jumps, classified as spikes or persistent shifts."""
    return quality.position_jumps(read_tracking(spark, season))


def clock_stoppages(spark: SparkSession, season: str) -> DataFrame:
    """Detect intervals in which tracking continued while the game clock was stopped."""
    return quality.clock_stoppages(read_table(spark, season, "moments"))


def minutes_reconciliation(spark: SparkSession, season: str) -> DataFrame:
    """Reconcile reported playing time with tracked time per player and game."""
    return quality.minutes_reconciliation(
        *read_tables(spark, season, "moments", "minutes_played")
    )
