"""Batching of append-only tables by arrival time, with checkpoints to track progress."""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)

from hooptrace.storage import Location, stage, write_table

_MANIFEST_SCHEMA = "game_id bigint, n_rows bigint, until bigint"


class BatchCheckpoint:
    """A count of committed batches, stored as a marker file's name so that updates are atomic."""

    def __init__(self, spark: SparkSession, checkpoint_dir: str):
        self._spark = spark
        self._folder = checkpoint_dir

    def value(self) -> int:
        """Return the number of committed batches."""
        names = Location(self._spark, self._folder).names()
        return max((int(name) for name in names if name.isdigit()), default=0)

    def advance(self) -> None:
        """Increment the committed batch count."""
        count = self.value()
        marker = Location(self._spark, f"{self._folder}/{count}")
        marker.touch()
        marker.move_onto(f"{self._folder}/{count + 1}")


@dataclass(frozen=True, eq=False)
class Batch:
    """A batch covering the arrival interval ``(after, until]``, in epoch microseconds.

    ``restated`` lists any games with late-arriving rows timestamped before this interval.
    """

    number: int
    after: int | None
    until: int
    restated: DataFrame | None = None

    def new_rows(self, source_df: DataFrame) -> DataFrame:
        """Return the rows whose ``received_at`` falls within this batch's interval."""
        df = source_df.filter(col("received_at") <= timestamp_micros(lit(self.until)))
        if self.after is None:
            return df
        return df.filter(col("received_at") > timestamp_micros(lit(self.after)))

    def restated_rows(self, source_df: DataFrame) -> DataFrame:
        """Return all earlier rows for the restated games, including those already processed."""
        if self.restated is None:
            return source_df.limit(0)
        history_df = source_df.filter(
            col("received_at") <= timestamp_micros(lit(self.after))
        )
        return history_df.join(self.restated, "game_id", "left_semi")


def iter_pending_batches(
    sources: Mapping[str, DataFrame],
    manifest_dir: str,
    num_committed: int,
    max_batches: int,
) -> Iterator[Batch]:
    """Yield up to ``max_batches`` pending batches, numbered from ``num_committed``.

    Batches cover roughly equal numbers of distinct arrival times. Each must be committed before
    the next is requested. A manifest of cumulative row counts per game is written to
    ``manifest_dir`` for each batch. The next run uses it to detect games that gained rows at or
    before the high-water mark, so source rows may arrive in any order.
    """
    if max_batches < 1:
        raise ValueError(f"the number of batches must be positive, not {max_batches}")
    arrival_ts = col("instant")
    timestamp_dfs = (
        df.select("game_id", unix_micros("received_at").alias("instant"))
        for df in sources.values()
    )
    counts_df = stage(
        reduce(DataFrame.union, timestamp_dfs).groupBy("game_id", "instant").count()
    )

    def build_manifest(until: int) -> DataFrame:
        totals_df = (
            counts_df.filter(arrival_ts <= until).groupBy("game_id").agg(F.sum("count"))
        )
        return totals_df.toDF("game_id", "n_rows").withColumn(
            "until", lit(until).cast("long")
        )

    after = None
    restated_df = None
    pending_df = counts_df
    if num_committed:
        reader = counts_df.sparkSession.read.schema(_MANIFEST_SCHEMA)
        manifest_df = reader.parquet(
            f"{manifest_dir}/receipt_{(num_committed - 1) % 2}"
        )
        after = manifest_df.first().until
        diff_df = stage(build_manifest(after).subtract(manifest_df).select("game_id"))
        restated_df = None if diff_df.isEmpty() else diff_df
        pending_df = counts_df.filter(arrival_ts > after)

    boundaries = _compute_batch_boundaries(pending_df, max_batches) or (
        [] if restated_df is None else [after]
    )
    for batch_no, until in enumerate(boundaries, num_committed):
        # Alternate between two paths so the last committed batch's manifest is never overwritten.
        write_table(build_manifest(until), manifest_dir, f"receipt_{batch_no % 2}")
        yield Batch(batch_no, after, until, restated_df)
        after, restated_df = until, None


def _compute_batch_boundaries(arrivals_df: DataFrame, max_batches: int) -> list[int]:
    quantiles = [i / max_batches for i in range(1, max_batches + 1)]
    times_df = arrivals_df.select("instant").distinct()
    boundaries, max_ts = times_df.agg(
        percentile_approx("instant", quantiles), F.max("instant")
    ).first()
    return [] if max_ts is None else sorted({*boundaries[:-1], max_ts})
