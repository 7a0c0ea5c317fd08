"""Window functions over ordered groups of any size.

A standard window processes a whole group in one task. :class:`SequenceSpec` provides the two window
operations the library needs, lag/lead access and running totals, in a form that also works when
groups are split into blocks across tasks. Results are identical with or without blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    first,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from hooptrace import settings
from hooptrace.functions.columns import floor_to, null_as_false
from hooptrace.operators.ranking import Order
from hooptrace.operators.skew import split_skewed_groups
from hooptrace.storage import stage


@dataclass(frozen=True, eq=False)
class SequenceSpec:
    """A window specification for rows partitioned by ``keys`` and sorted by ``order``.

    If ``block`` is set, it must be non-null and non-decreasing in sort order, and ``order`` must
    have no ties. Blocks are distributed across ``tasks`` partitions, or Spark's default if unset.
    """

    keys: Sequence[str]
    order: Order
    block: Column | None = None
    tasks: int | None = None

    @classmethod
    def numbered_by(
        cls, rows: DataFrame, keys: Sequence[str], order_col: str
    ) -> SequenceSpec:
        """Build a spec ordered and split into blocks by an integer column unique in each group."""
        return cls(
            keys,
            [order_col],
            floor_to(order_col, settings.BLOCK_LENGTH.of(rows.sparkSession)),
        )

    def nearby(
        self,
        rows: DataFrame,
        build_columns: Callable[[WindowSpec], Mapping[str, Column]],
        before: int = 0,
        after: int = 0,
    ) -> DataFrame:
        """Add window columns that read up to ``before`` preceding and ``after`` following rows.

        With blocks, most rows are computed within their own block. Only rows near block boundaries
        go to one shared window partition per group, where they are next to their true neighbours.
        """
        if self.block is None:
            return rows.withColumns(dict(build_columns(self._window())))

        block_window = self._window("_block")

        def has_neighbours(preceding: int, following: int) -> Column:
            lag_block = lag("_block", preceding).over(block_window)
            lead_block = lead("_block", following).over(block_window)
            return lag_block.isNotNull() & lead_block.isNotNull()

        block_columns = [
            expr.alias(name) for name, expr in build_columns(block_window).items()
        ]
        flagged = self._spread(
            rows.withColumn("_block", self.block), "_block"
        ).withColumns(
            {
                "_inner": struct(*block_columns),
                "_settled": has_neighbours(before, after),
                "_lane": when(
                    has_neighbours(before + after, before + after), col("_block")
                ),
            }
        )
        merged_columns = {
            name: when(col("_settled"), col("_inner")[name]).otherwise(boundary_expr)
            for name, boundary_expr in build_columns(self._window("_lane")).items()
        }
        return (
            self._spread(flagged, "_lane")
            .withColumns(merged_columns)
            .drop("_block", "_inner", "_settled", "_lane")
        )

    def running_totals(self, rows: DataFrame, **values: Column) -> DataFrame:
        """Add a per-group cumulative sum of each expression in ``values``, named by its keyword."""
        return self._accumulate(rows.withColumns(values), list(values)).drop(
            "group_size"
        )

    def ranked(self, rows: DataFrame) -> DataFrame:
        """Add ``row_no``, the 1-based row number within the group, and ``group_size``."""
        return self._accumulate(rows.withColumn("row_no", lit(1)), ["row_no"])

    def number_runs(
        self,
        rows: DataFrame,
        continues_run: Callable[[WindowSpec], Column],
        run_col: str,
    ) -> DataFrame:
        """Number each group's runs from 1. ``continues_run`` compares a row to the previous one."""
        flagged = self.nearby(
            rows,
            lambda window: {run_col: ~null_as_false(continues_run(window))},
            before=1,
        )
        return self.running_totals(flagged, **{run_col: col(run_col).cast("long")})

    def _accumulate(self, rows: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Replace ``columns`` with their cumulative sums and add ``group_size``.

        With blocks, each starts with a temporary offset row holding the preceding blocks' totals.
        """

        def build_running_sums(
            window: WindowSpec, end: int = Window.currentRow
        ) -> dict[str, Column]:
            cumulative_window = window.rowsBetween(Window.unboundedPreceding, end)
            return {name: F.sum(name).over(cumulative_window) for name in columns}

        group_window = Window.partitionBy(*self.keys)
        if self.block is None:
            group_size = count("*").over(group_window)
            return rows.withColumns(
                build_running_sums(self._window()) | {"group_size": group_size}
            )

        rows = rows.withColumns({"_block": self.block, "_carried": lit(False)})
        block_offsets = (
            rows.groupBy(*self.keys, "_block")
            .agg(
                count("*").alias("group_size"),
                *(F.sum(name).alias(name) for name in columns),
            )
            .withColumns(build_running_sums(group_window.orderBy("_block"), end=-1))
            .withColumns(
                {
                    "group_size": F.sum("group_size").over(group_window),
                    "_carried": lit(True),
                }
            )
        )
        block_window = Window.partitionBy(*self.keys, "_block").orderBy(
            desc("_carried"), *self.order
        )
        return (
            self._spread(
                rows.unionByName(block_offsets, allowMissingColumns=True), "_block"
            )
            .withColumns(
                build_running_sums(block_window)
                | {"group_size": first("group_size").over(block_window)}
            )
            .filter(~col("_carried"))
            .drop("_block", "_carried")
        )

    def _spread(self, rows: DataFrame, extra_key: str) -> DataFrame:
        return (
            rows.repartition(self.tasks, *self.keys, extra_key) if self.tasks else rows
        )

    def _window(self, *extra_keys: str) -> WindowSpec:
        return Window.partitionBy(*self.keys, *extra_keys).orderBy(*self.order)


SequenceTransform = Callable[[DataFrame, SequenceSpec], DataFrame]


def transform_sequences(
    rows: DataFrame,
    keys: Sequence[str],
    order: Order,
    transform: SequenceTransform,
    thin: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Apply ``transform`` to groups with any sort order, splitting only skewed groups into blocks.

    Non-skewed groups use standard windows, which share one shuffle and one sort. Skewed groups
    first go through ``thin``, if given, which may pre-aggregate rows without changing the result.
    Groups that remain skewed are range-partitioned, sorted and split into blocks.
    ``transform`` must preserve its input columns for as long as it uses the :class:`SequenceSpec`.
    """
    non_skewed, skewed = split_skewed_groups(rows, keys)
    result = transform(non_skewed, SequenceSpec(keys, order))
    if skewed is None:
        return result
    if thin is not None:
        return result.unionByName(
            transform_sequences(stage(thin(skewed)), keys, order, transform)
        )

    row_count = skewed.count()
    num_partitions = _partition_count(row_count, rows.sparkSession)
    # The source partition ID splits up even identical rows and is stable across task retries.
    sort_keys = [*keys, *order, "_source"]
    indexed = stage(
        skewed.withColumn("_source", spark_partition_id())
        .repartitionByRange(num_partitions, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("_source")
        .withColumn("_place", monotonically_increasing_id())
    )
    # A block size near sqrt(row_count) keeps both the blocks and the boundary partition small.
    block_spec = SequenceSpec(
        keys, ["_place"], floor_to("_place", 4 * math.isqrt(row_count)), num_partitions
    )
    return result.unionByName(transform(indexed, block_spec).drop("_place"))


def _partition_count(rows: int, spark: SparkSession) -> int:
    """Derive a partition count from a row count.

    Spark sizes partitions by bytes, which underestimates highly compressible duplicate rows.
    """
    max_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return min(math.ceil(rows / settings.SKEW_THRESHOLD_ROWS.of(spark)), max_partitions)
