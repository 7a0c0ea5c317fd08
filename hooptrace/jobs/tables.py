"""Incremental tables maintained by regular batch runs of ``incremental.catch_up``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from hooptrace.analytics.distance import build_game_distance_table
from hooptrace.analytics.events import get_latest_events_with_version_counts
from hooptrace.functions.columns import floor_to
from hooptrace.jobs.incremental import DerivedTable, MergedTable
from hooptrace.operators.blocks import BLOCK, assign_blocks
from hooptrace.operators.skew import skewed_key_condition, split_skewed_groups
from hooptrace.operators.tasks import repartition_by_keys, estimate_partition_count
from hooptrace.operators.tracking import (
    as_positions,
    is_valid_position,
    rejection_reason,
    deduplicate_positions,
)
from hooptrace.operators.tracks import TRACK_COLUMNS, filter_players
from hooptrace.sources import schemas
from hooptrace.sources.batch_log import BatchLog
from hooptrace.storage import stage


class CanonicalPositions(MergedTable):
    """One position per frame for each player and the ball. Invalid tracking rows are quarantined.

    A batch is deduplicated only against the existing rows for the few seconds of play it covers.
    """

    name = "canonical_positions"
    feeds = {"moments": schemas.MOMENTS.fieldNames()}
    columns = """
        game_id bigint, event_id bigint, quarter int, frame_seq bigint, team_id bigint,
        player_id bigint, x_loc float, y_loc float, radius float, game_clock float,
        shot_clock float, received_at timestamp
    """
    unit = ("frame_seq div 256",)
    regroup = False

    def condense(self, df: DataFrame) -> DataFrame:
        return df.filter(is_valid_position()).drop("captured_at")

    def merge(self, df: DataFrame, counts_df: DataFrame | None = None) -> DataFrame:
        """Deduplicate positions in the same shuffle that partitions them for writing.

        Small games in the same partition go to one task, and therefore one file. Large games are
        distributed by block, and blocks skewed by duplicates are deduplicated first. ``counts_df``
        optionally provides a precomputed row ``count`` per block.
        """
        counts_df = stage(self._sizes(df)) if counts_df is None else counts_df
        partition_cols = {"games": floor_to("game_id", self.games_per_partition)}
        is_skewed = skewed_key_condition(counts_df, ["game_id"], "count")
        if is_skewed is not None:
            partition_cols["block"] = when(is_skewed, col("block"))
            df, skewed_df = split_skewed_groups(assign_blocks(df), BLOCK, counts_df)
            if skewed_df is not None:
                df = df.unionByName(deduplicate_positions(skewed_df))
        partitioned_df = repartition_by_keys(
            df.withColumns(partition_cols),
            list(partition_cols),
            estimate_partition_count(counts_df, "count"),
        )
        return deduplicate_positions(partitioned_df, *partition_cols).drop(
            *partition_cols
        )

    def read(self) -> DataFrame:
        return as_positions(super().read())

    def quarantined(self) -> DataFrame:
        """Return the rejected rows with their rejection ``reason`` and source ``batch_no``."""
        num_committed = self.applied.value()
        return self._quarantine(num_committed - 1).read(num_committed)

    def _take_in(self, batch_no: int, batch: Mapping[str, DataFrame]) -> None:
        rejected_df = (
            batch["moments"]
            .filter(~is_valid_position())
            .withColumn("reason", rejection_reason())
        )
        self._quarantine(batch_no).append(batch_no, rejected_df, regroup=False)
        super()._take_in(batch_no, batch)

    def _merged(self, log: BatchLog, batch_no: int, batch_df: DataFrame) -> DataFrame:
        """Merge a batch, staging only its counts for planning, as filtering barely shrinks it."""
        valid_df = self.condense(batch_df)
        counts_df = stage(self._sizes(batch_df))
        if batch_no == 0:
            return self.merge(valid_df, counts_df)
        existing_df = self._touched_rows(log, batch_no, counts_df)
        existing_counts_df = assign_blocks(existing_df).select(
            *BLOCK, lit(1).alias("count")
        )
        return self.merge(
            existing_df.unionByName(valid_df),
            existing_counts_df.unionByName(counts_df.drop("unit")),
        )

    def _sizes(self, df: DataFrame) -> DataFrame:
        """Count rows per block and unit, including invalid rows so only key columns are scanned."""
        return assign_blocks(self._with_unit(df)).groupBy(*BLOCK, "unit").count()

    def _quarantine(self, batch_no: int) -> BatchLog:
        schema = StructType([*schemas.MOMENTS]).add("reason", "string")
        return self._log("quarantine", schema, batch_no)


class CurrentEvents(DerivedTable):
    """Play-by-play events with all corrections applied and a version count per event."""

    name = "current_events"
    feeds = {"play_by_play": schemas.PLAY_BY_PLAY.fieldNames()}
    columns = """
        game_id bigint, eventnum bigint, eventmsgtype int, quarter int, pctimestring string,
        homedescription string, visitordescription string, player1_id bigint,
        player1_team_id bigint, received_at timestamp, versions bigint
    """
    unit = ("eventnum",)
    games_per_partition = 64

    def condense(self, feed: str, df: DataFrame) -> DataFrame:
        return df.distinct()

    def derive(self, history: Mapping[str, DataFrame]) -> DataFrame:
        return get_latest_events_with_version_counts(history["play_by_play"])


class GameDistances(DerivedTable):
    """Distance and playing time per player and game. A batch recomputes only affected players."""

    name = "game_distances"
    feeds = {
        "moments": TRACK_COLUMNS,
        "minutes_played": schemas.MINUTES_PLAYED.fieldNames(),
    }
    columns = """
        game_id bigint, player_id bigint, metres double, minutes_rows bigint, sec float,
        metres_per_12 double
    """
    unit = ("player_id",)

    def condense(self, feed: str, df: DataFrame) -> DataFrame:
        return filter_players(df)

    def derive(self, history: Mapping[str, DataFrame]) -> DataFrame:
        return build_game_distance_table(history["moments"], history["minutes_played"])
