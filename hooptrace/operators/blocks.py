"""Partition games into blocks of consecutive frames, so that no game has to fit in one task.

A block is identified by its first frame number. Rows near a boundary can be replicated to adjacent
blocks, so a window can read a bounded number of frames across it. ``is_own`` distinguishes a
block's own rows from these overlap rows, and results are kept only for its own rows.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lag,
    lead,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from hooptrace import settings
from hooptrace.functions.columns import Operand, to_column, floor_to, null_as_false

BLOCK = ("game_id", "block")
_TRACK_BLOCK = ("player_id", *BLOCK)

# An aggregate such as sum, min or max, which gives the same result when applied in two stages.
MergeableAggregate = Callable[[str], Column]

ColumnArrays = dict[str, np.ndarray]


def assign_blocks(
    df: DataFrame, before: int = 0, after: int = 0, length: int | None = None
) -> DataFrame:
    """Add ``block``, replicating rows to extend each block by ``before`` and ``after`` frames."""
    length = length or settings.BLOCK_LENGTH.of(df.sparkSession)
    frame = col("frame_seq")
    if not before and not after:
        return df.withColumn("block", floor_to(frame, length))
    first_block = floor_to(frame - after, length)
    last_block = floor_to(frame + before, length)
    return df.withColumn(
        "block", explode(sequence(first_block, last_block, lit(length)))
    )


def frame_window(*extra_keys: str) -> WindowSpec:
    """Return a window partitioned by block and ``extra_keys``, ordered by frame."""
    return Window.partitionBy(*extra_keys, *BLOCK).orderBy("frame_seq")


def is_contiguous(offset: int, window: WindowSpec) -> Column:
    """Return whether all frames from the current one to ``offset`` frames away are present."""
    return null_as_false(
        lead("frame_seq", offset).over(window) == col("frame_seq") + offset
    )


def value_at_frame_offset(value: Operand, offset: int, window: WindowSpec) -> Column:
    """Return ``value`` exactly ``offset`` frames away, even across gaps, or null if missing."""
    return F.first(to_column(value)).over(window.rangeBetween(offset, offset))


def consecutive_spans(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, MergeableAggregate] | None = None,
) -> DataFrame:
    """Collapse consecutive frames into one row per span, by game and ``keys`` (gaps and islands).

    ``df`` must have a ``block`` column, no overlap rows, and no duplicate frames within a group. The
    result has ``first_frame``, ``last_frame`` and each of ``measures`` aggregated under its own name.
    """
    measures = measures or {}
    span_id = col("frame_seq") - row_number().over(frame_window(*keys))
    partial_spans = (
        df.withColumn("_span", span_id)
        .groupBy(*keys, *BLOCK, "_span")
        .agg(
            F.min("frame_seq").alias("first_frame"),
            F.max("frame_seq").alias("last_frame"),
            *(agg_func(name).alias(name) for name, agg_func in measures.items()),
        )
    )
    return _merge_adjacent_spans(partial_spans, keys, measures)


def _merge_adjacent_spans(
    partial_spans: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """Merge spans that were split at block boundaries.

    Only spans that touch a boundary, at most two per block, go to a group's shared window partition.
    """
    length = settings.BLOCK_LENGTH.of(partial_spans.sparkSession)
    first = col("first_frame")
    last = col("last_frame")
    block = col("block")
    partition_keys = ["game_id", *keys, "_lane"]
    window = Window.partitionBy(*partition_keys).orderBy("first_frame")
    is_span_start = ~null_as_false(first == lag(last).over(window) + 1)
    return (
        partial_spans.withColumn(
            "_lane", when((first > block) & (last < block + length - 1), block)
        )
        .withColumn("_opens", is_span_start.cast("long"))
        .withColumn("_span", F.sum("_opens").over(window))
        .groupBy(*partition_keys, "_span")
        .agg(
            F.min(first).alias("first_frame"),
            F.max(last).alias("last_frame"),
            *(agg_func(name).alias(name) for name, agg_func in measures.items()),
        )
        .drop("_lane", "_span")
    )


def explode_spans(spans: DataFrame) -> DataFrame:
    """Explode spans to one row per ``frame_seq``, distributing long spans in block-sized chunks."""
    length = settings.BLOCK_LENGTH.of(spans.sparkSession)
    start = col("_start")
    end = least(start + length - 1, col("last_frame"))
    chunk_starts = sequence("first_frame", "last_frame", lit(length))
    return (
        spans.withColumn("_start", explode(chunk_starts))
        .repartition("game_id", "_start")
        .withColumn("frame_seq", explode(sequence(start, end)))
        .drop("_start")
    )


def map_track_blocks(
    df: DataFrame,
    func: Callable[[ColumnArrays], ColumnArrays],
    schema: str,
    rows_at_once: int = 100_000,
) -> DataFrame:
    """Apply ``func`` to batches of tracks as NumPy columns, for logic a window cannot express.

    ``df`` must be partitioned by block, as returned by ``Tracking.tracks``, and contain no nulls.
    ``func`` receives each player's rows in a block contiguously and in frame order, plus an
    ``opens_piece`` column that is true at the start of each run of consecutive frames.
    """

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tracks in _rebatch_by_track(batches, rows_at_once):
            columns = {name: tracks[name].to_numpy() for name in tracks.column_names}
            follows_gap = np.r_[True, np.diff(columns["frame_seq"]) != 1]
            columns["opens_piece"] = _track_start_mask(tracks) | follows_gap
            yield pa.record_batch(func(columns))

    return df.sortWithinPartitions(*_TRACK_BLOCK, "frame_seq").mapInArrow(
        process_batches, schema
    )


def _track_start_mask(table: pa.Table) -> np.ndarray:
    key_changes = [np.diff(table[key].to_numpy()) != 0 for key in _TRACK_BLOCK]
    return np.r_[True, np.any(key_changes, axis=0)]


def _rebatch_by_track(
    batches: Iterator[pa.RecordBatch], rows_at_once: int
) -> Iterator[pa.Table]:
    """Rebatch sorted rows so that a player's rows in a block are never split across batches."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= rows_at_once:
            table = pa.Table.from_batches(buffer)
            last_start = np.flatnonzero(_track_start_mask(table))[-1]
            if last_start:
                yield table.slice(0, last_start)
                buffer = table.slice(last_start).to_batches()
    if sum(map(len, buffer)):
        yield pa.Table.from_batches(buffer)
