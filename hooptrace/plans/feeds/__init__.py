"""Ingestion of source files and incremental refresh of stored tables."""

from pyspark.sql import DataFrame, SparkSession

from hooptrace.jobs import file_loads, tables
from hooptrace.jobs.incremental import IncrementalTable, catch_up
from hooptrace.sources import deliveries, schemas
from hooptrace.sources.season import read_table
from hooptrace.storage import scratch_folder


def _load_feed(
    spark: SparkSession, season: str, output: str | None, feed: str
) -> DataFrame:
    table = file_loads.FeedTable(spark, output or scratch_folder(spark, "loads"), feed)
    return table.load(read_table(spark, season, "csv_files"))


def _refresh_table(
    spark: SparkSession, season: str, output: str | None, kind: type[IncrementalTable]
) -> DataFrame:
    table = kind(spark, output or scratch_folder(spark, "tables"))
    return catch_up(
        table, {feed: read_table(spark, season, feed) for feed in table.feeds}
    )


def load_moment_files(
    spark: SparkSession, season: str, output: str | None = None
) -> DataFrame:
    """Load the raw tracking files into a typed table."""
    return _load_feed(spark, season, output, "moments")


def load_event_files(
    spark: SparkSession, season: str, output: str | None = None
) -> DataFrame:
    """Load the raw play-by-play files into a typed table."""
    return _load_feed(spark, season, output, "events")


def load_minutes_files(
    spark: SparkSession, season: str, output: str | None = None
) -> DataFrame:
    """Load the raw minutes files and flag rows that cannot be used to normalize distance."""
    return file_loads.with_minutes_status(_load_feed(spark, season, output, "minutes"))


def cast_schema(spark: SparkSession, season: str) -> DataFrame:
    """Parse all tracking files, including superseded ones, into typed rows."""
    files = read_table(spark, season, "csv_files").filter("feed = 'moments'")
    return deliveries.parse_typed_rows(files, schemas.FEEDS["moments"]).drop(
        "file_name"
    )


def csv_file_audit(
    spark: SparkSession, season: str, output: str | None = None
) -> DataFrame:
    """Validate each source file against its feed's schema and quarantine malformed rows."""
    files = read_table(spark, season, "csv_files")
    return file_loads.audit_files(files, output or scratch_folder(spark, "audit"))


def canonical_positions(
    spark: SparkSession, season: str, output: str | None = None
) -> DataFrame:
    """Incrementally refresh the deduplicated positions: one row per frame and player or ball."""
    return _refresh_table(spark, season, output, tables.CanonicalPositions)


def current_events(
    spark: SparkSession, season: str, output: str | None = None
) -> DataFrame:
    """Incrementally refresh the table holding the latest version of each event."""
    return _refresh_table(spark, season, output, tables.CurrentEvents)


def game_distance_refresh(
    spark: SparkSession, season: str, output: str | None = None
) -> DataFrame:
    """Refresh the distance in metres per player and game, recomputing only affected games."""
    return _refresh_table(spark, season, output, tables.GameDistances)
