"""Cleaned tracking input for the predefined queries."""

from pyspark.sql import SparkSession

from hooptrace import settings
from hooptrace.jobs.tables import CanonicalPositions
from hooptrace.operators.tracking import Tracking
from hooptrace.sources.season import read_table


def read_tracking(spark: SparkSession, season: str) -> Tracking:
    """Read stored positions if their directory is in the Spark conf, else clean the raw feed."""
    tables_dir = spark.conf.get(settings.STORED_TABLES, None)
    if tables_dir is None:
        return Tracking.from_moments(read_table(spark, season, "moments"))
    positions_table = CanonicalPositions(spark, tables_dir)
    if not positions_table.applied.value():
        raise FileNotFoundError(f"{positions_table.path} has not been filled yet")
    return Tracking.from_positions(positions_table.read())
