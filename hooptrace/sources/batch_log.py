"""Parquet tables appended in numbered batches and compacted to limit small files.

Each batch is written as a segment, partitioned by game group. Every fourth segment is compacted
with the previous three of the same tier, until a segment spans 256 batches. A row is therefore
rewritten at most four times, and the batch count alone determines the active segments. A write
only overwrites a segment already compacted into a larger one, so an interruption never loses data.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from hooptrace import settings
from hooptrace.functions.columns import floor_to
from hooptrace.operators.sieve import matching
from hooptrace.sources.season import empty_table
from hooptrace.storage import Location, table_path

# A unit is the part of a game that is computed as a whole, such as a track, identified by a hash.
UNIT = ["game_id", "unit"]

_GAME_GROUP = "game_group"
_FAN_IN = 4
_MAX_SEGMENT_BATCHES = 256


@dataclass(frozen=True, eq=False)
class Touched:
    """The ``units`` affected by a batch, and their ``games`` (``None`` if too many to collect)."""

    units: DataFrame
    games: list[int] | None

    @classmethod
    def by(cls, df: DataFrame) -> "Touched":
        """Return the distinct units and games of the stored rows in ``df``."""
        max_keys = settings.LISTED_KEYS.of(df.sparkSession)
        game_rows = df.select("game_id").distinct().take(max_keys + 1)
        game_ids = (
            [game_id for (game_id,) in game_rows]
            if len(game_rows) <= max_keys
            else None
        )
        return cls(df.select(UNIT).distinct(), game_ids)


@dataclass(frozen=True, eq=False)
class BatchLog:
    """A table at ``path`` with the columns of ``schema`` plus each row's ``batch_no``.

    ``restatements`` invalidates the rows of a ``game_id`` written before batch ``restated_in``.
    """

    spark: SparkSession
    path: str
    schema: StructType
    games_per_partition: int
    restatements: DataFrame | None = None

    def append(
        self,
        batch_no: int,
        df: DataFrame,
        tidy: Callable[[DataFrame], DataFrame] = lambda merged: merged,
        regroup: bool = True,
    ) -> None:
        """Write the next batch, or retry the last one. ``tidy`` may drop rows during compaction.

        ``regroup`` rebalances the rows so that a small partition gets one file and a large one many.
        Rows still in arrival order are clustered well enough to skip this shuffle.
        """
        end = batch_no + 1
        df = df.select(*self.schema.names, lit(batch_no).cast("long").alias("batch_no"))
        ends_to_compact = [
            prev_end
            for prev_end in _segment_ends(batch_no)
            if prev_end > end - _segment_size(end)
        ]
        if ends_to_compact:
            df = tidy(df.unionByName(self._open(ends_to_compact)))
        df = df.withColumn(_GAME_GROUP, floor_to("game_id", self.games_per_partition))
        if regroup or ends_to_compact:
            df = df.hint("rebalance", _GAME_GROUP)
        df.sortWithinPartitions(_GAME_GROUP, "game_id").write.option(
            "partitionOverwriteMode", "static"
        ).parquet(
            table_path(self.spark, self.path, _segment_folder_name(end)),
            "overwrite",
            _GAME_GROUP,
        )

    def read(self, num_batches: int, affected: Touched | None = None) -> DataFrame:
        """Read the table as of ``num_batches`` batches, optionally only the ``affected`` units.

        When the game IDs are known, only their partitions are read, so cost scales with those games.
        """
        df = self._open(list(_segment_ends(num_batches)), affected and affected.games)
        if affected is not None:
            df = matching(df, affected.units, UNIT)
        if self.restatements is not None:
            restated = self.restatements.withColumnRenamed("game_id", "game")
            is_superseded = [
                col("game_id") == col("game"),
                col("batch_no") < col("restated_in"),
            ]
            df = df.join(restated, is_superseded, "left_anti")
        return df

    def newest(self, batch_no: int) -> DataFrame:
        """Return the rows of the batch that was just appended."""
        return self._open([batch_no + 1]).filter(col("batch_no") == batch_no)

    def _open(
        self, segment_ends: list[int], game_ids: list[int] | None = None
    ) -> DataFrame:
        stored_schema = StructType([*self.schema]).add("batch_no", "long")
        folders = [f"{self.path}/{_segment_folder_name(end)}" for end in segment_ends]
        if game_ids is not None:
            game_groups = {
                game_id - game_id % self.games_per_partition for game_id in game_ids
            }
            pattern = f"{_GAME_GROUP}={{{','.join(map(str, game_groups))}}}"
            folders = [
                partition
                for folder in folders
                for partition in Location(self.spark, folder).matching(pattern)
            ]
        if not folders:
            return empty_table(self.spark, stored_schema)
        df = self.spark.read.schema(stored_schema).parquet(
            *folders, recursiveFileLookup=True
        )
        return (
            df.filter(col("game_id").between(min(game_ids), max(game_ids)))
            if game_ids
            else df
        )


def _segment_size(end: int) -> int:
    """Return the number of batches in the segment that ends at batch ``end`` (exclusive)."""
    size = 1
    while size < _MAX_SEGMENT_BATCHES and end % (size * _FAN_IN) == 0:
        size *= _FAN_IN
    return size


def _segment_folder_name(end: int) -> str:
    """Return the segment's folder name. Segments awaiting compaction reuse a small set of names."""
    return f"segment_{end if _segment_size(end) == _MAX_SEGMENT_BATCHES else end % (_segment_size(end) * _FAN_IN)}"


def _segment_ends(num_batches: int) -> Iterator[int]:
    """Yield the end offsets of the segments covering ``num_batches`` batches, newest first."""
    while num_batches:
        yield num_batches
        num_batches -= _segment_size(num_batches)
