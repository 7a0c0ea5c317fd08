"""Incrementally maintained tables that accept arbitrarily late data.

Clips and corrections arrive days late, and one late row can change results computed long before.
A watermark would drop such rows, and streaming state without one would grow unbounded, so state is
stored in Parquet instead. Each table defines a unit of recomputation, such as a track or an event.
A batch writes new rows only for the units it affects, superseding their previous rows. Other units
are not recomputed.

A batch is committed only after all its writes succeed, and no write overwrites data still in use.
Retrying a batch after a failure at any point is therefore idempotent.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64
from pyspark.sql.types import StructType

from hooptrace.jobs.batches import BatchCheckpoint, iter_pending_batches
from hooptrace.operators.sieve import anti_join
from hooptrace.sources.batch_log import UNIT, BatchLog, Touched
from hooptrace.storage import Location, scratch_scope, stage, write_table


class IncrementalTable(ABC):
    """Base class for tables stored as ``name`` in ``base_dir`` and updated by numbered batches."""

    name: ClassVar[str]

    # Columns to read from each input table.
    feeds: ClassVar[Mapping[str, Sequence[str]]]

    # Table schema as a DDL string.
    columns: ClassVar[str]

    # SQL expressions that identify a unit within a game. If empty, the whole game is one unit.
    unit: ClassVar[Sequence[str]] = ()

    # Games with adjacent ids can share a partition to avoid small files.
    games_per_partition: ClassVar[int] = 16

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.path = f"{base_dir}/{self.name}"
        self.applied = BatchCheckpoint(spark, f"{self.path}/applied")

    def apply(
        self,
        batch_no: int,
        batch: Mapping[str, DataFrame],
        restated_df: DataFrame | None = None,
    ) -> None:
        """Apply a batch of new rows from each feed, skipping it if it is already committed.

        Batches are numbered from 0. For each ``game_id`` in ``restated_df``, the batch must contain
        all of the game's rows, which supersede the earlier ones. Inputs must be deterministic,
        returning the same rows on every read.
        """
        next_batch_no = self.applied.value()
        if batch_no > next_batch_no:
            raise ValueError(
                f"{self.path} needs batch {next_batch_no} before batch {batch_no}"
            )
        if batch_no < next_batch_no:
            return
        if restated_df is not None:
            games_df = restated_df.select(
                "game_id", lit(batch_no).cast("long").alias("restated_in")
            )
            write_table(games_df, f"{self.path}/restated", str(batch_no))
        with scratch_scope():
            inputs = {
                feed: batch[feed].select(*columns)
                for feed, columns in self.feeds.items()
            }
            self._take_in(batch_no, inputs)
        self.applied.advance()

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        num_committed = self.applied.value()
        return self._stored(self._current(num_committed - 1).read(num_committed))

    def progress_folder(self, writer: str) -> str:
        """Return the progress directory for ``writer``.

        Only one writer is allowed per table, since a second would reuse the same batch numbers.
        """
        other_writers = set(Location(self.spark, f"{self.path}/progress").names()) - {
            writer
        }
        if other_writers:
            raise ValueError(
                f"{self.path} is already fed by {other_writers.pop()}, not by {writer}"
            )
        return f"{self.path}/progress/{writer}"

    @abstractmethod
    def _take_in(self, batch_no: int, batch: Mapping[str, DataFrame]) -> None:
        """Append one batch to each of the table's logs."""

    def _with_unit(self, df: DataFrame) -> DataFrame:
        return df.withColumn("unit", xxhash64("game_id", *map(expr, self.unit)))

    def _current(self, batch_no: int) -> BatchLog:
        """Return the result log. Rows with ``is_real`` false are tombstones for empty units."""
        schema = StructType.fromDDL(f"{self.columns}, unit bigint, is_real boolean")
        return self._log("current", schema, batch_no)

    def _entries(self, df: DataFrame) -> DataFrame:
        """Convert result rows to log entries."""
        return self._with_unit(df).withColumn("is_real", lit(True))

    def _stored(self, entries: DataFrame) -> DataFrame:
        """Resolve log entries to the current result rows."""
        return self._real_rows(_resolve_current_entries(entries))

    def _real_rows(self, latest_df: DataFrame) -> DataFrame:
        return latest_df.filter("is_real").select(
            StructType.fromDDL(self.columns).names
        )

    def _log(self, subdir: str, schema: StructType, batch_no: int) -> BatchLog:
        """Open one of the table's logs, applying restatements up to and including ``batch_no``."""
        restated_dir = f"{self.path}/restated"
        batch_dirs = [
            name
            for name in Location(self.spark, restated_dir).names()
            if int(name) <= batch_no
        ]
        restated_df = None
        if batch_dirs:
            restated_df = self.spark.read.parquet(
                *(f"{restated_dir}/{name}" for name in batch_dirs)
            )
        path = f"{self.path}/{subdir}"
        return BatchLog(self.spark, path, schema, self.games_per_partition, restated_df)


class MergedTable(IncrementalTable):
    """A single-feed table that merges each batch with existing rows and needs no input history."""

    # Whether merged rows need an extra shuffle to co-locate the rows of each output partition.
    regroup: ClassVar[bool] = True

    @abstractmethod
    def condense(self, df: DataFrame) -> DataFrame:
        """Reduce an input batch to rows in the table schema."""

    @abstractmethod
    def merge(self, df: DataFrame) -> DataFrame:
        """Merge the union of existing rows and the output of :meth:`condense`."""

    def _take_in(self, batch_no: int, batch: Mapping[str, DataFrame]) -> None:
        log = self._current(batch_no)
        merged_df = self._merged(log, batch_no, *batch.values())
        log.append(
            batch_no,
            self._entries(merged_df),
            tidy=_get_latest_entries,
            regroup=self.regroup,
        )

    def _merged(self, log: BatchLog, batch_no: int, batch_df: DataFrame) -> DataFrame:
        """Return the merged rows for the units affected by a batch."""
        updates_df = stage(self._with_unit(self.condense(batch_df)))
        existing_df = self._touched_rows(log, batch_no, updates_df)
        return self.merge(existing_df.unionByName(updates_df.drop("unit")))

    def _touched_rows(
        self, log: BatchLog, batch_no: int, units_df: DataFrame
    ) -> DataFrame:
        """Return the rows for the given units as they were before ``batch_no``."""
        return stage(
            self._real_rows(
                _get_latest_entries(log.read(batch_no, Touched.by(units_df)))
            )
        )


class DerivedTable(IncrementalTable):
    """A table that recomputes each affected unit from its full input history."""

    def condense(self, feed: str, df: DataFrame) -> DataFrame:
        """Reduce a feed's batch to the data to retain as history, including unit key columns."""
        return df

    @abstractmethod
    def derive(self, history: Mapping[str, DataFrame]) -> DataFrame:
        """Compute the result rows for a set of units from their retained history in each feed."""

    def _take_in(self, batch_no: int, batch: Mapping[str, DataFrame]) -> None:
        logs = {}
        for feed, df in batch.items():
            updates_df = self._with_unit(self.condense(feed, df))
            logs[feed] = self._log(f"history/{feed}", updates_df.schema, batch_no)
            logs[feed].append(batch_no, updates_df, regroup=False)
        unit_key_dfs = (log.newest(batch_no).select(UNIT) for log in logs.values())
        affected = Touched.by(reduce(DataFrame.union, unit_key_dfs))
        history = {
            feed: log.read(batch_no + 1, affected).drop("unit", "batch_no")
            for feed, log in logs.items()
        }
        entries = self._entries(self.derive(history)).unionByName(
            affected.units.withColumn("is_real", lit(False)), allowMissingColumns=True
        )
        self._current(batch_no).append(batch_no, entries, tidy=_get_latest_entries)


def catch_up(
    table: IncrementalTable, sources: Mapping[str, DataFrame], batches: int = 3
) -> DataFrame:
    """Update the table with :func:`apply_pending_batches` and return its current snapshot."""
    apply_pending_batches(table, sources, batches)
    return table.read()


def apply_pending_batches(
    table: IncrementalTable, sources: Mapping[str, DataFrame], batches: int
) -> None:
    """Apply the rows added to ``sources`` since the last run, in batch order.

    A restart resumes after the last committed batch. Games that gained rows at or before the
    previous high-water mark are fully reprocessed, so the result always matches a full refresh.
    """
    progress_dir = table.progress_folder("batches")
    for batch in iter_pending_batches(
        sources, progress_dir, table.applied.value(), batches
    ):
        inputs = {
            feed: batch.new_rows(source_df).unionByName(batch.restated_rows(source_df))
            for feed, source_df in sources.items()
        }
        table.apply(batch.number, inputs, batch.restated)


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return each unit's entries from the latest batch that updated it."""
    latest_versions_df = entries.groupBy(UNIT).agg(F.max("batch_no").alias("batch_no"))
    return entries.join(latest_versions_df, [*UNIT, "batch_no"], "left_semi")


def _resolve_current_entries(entries: DataFrame) -> DataFrame:
    """Like :func:`_get_latest_entries` for a full log, but avoids shuffling current entries."""
    version_cols = [*UNIT, "batch_no"]
    latest_batch_no = F.max("batch_no").over(Window.partitionBy(UNIT))
    versions_df = (
        entries.select(version_cols).distinct().withColumn("last", latest_batch_no)
    )
    superseded_df = stage(
        versions_df.filter(col("batch_no") < col("last")).select(version_cols)
    )
    return anti_join(entries, superseded_df, version_cols)
