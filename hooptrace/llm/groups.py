"""Per-group prefix sums that tolerate heavily skewed groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright


def with_exclusive_prefix_sum(
    df: DataFrame,
    keys: Sequence[str],
    weight: Column,
    sort_hash: Column,
    tiebreakers: Sequence[str],
    priority: Sequence[str] = (),
) -> DataFrame:
    """Add ``before``: the sum of ``weight`` over the preceding rows in the same group.

    Rows are ordered by ``priority``, then the 64-bit ``sort_hash``, then ``tiebreakers``. The
    leading hash bits split each group into roughly one bucket per shuffle partition. Rows are
    sorted only within a bucket, and only bucket totals are combined across the group. The keys
    must not be null.
    """
    bucket_bits = int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    ).bit_length()
    bucketed = df.withColumns(
        {"_draw": sort_hash, "_slice": shiftright(sort_hash, 64 - bucket_bits)}
    )
    bucket_keys = [*keys, *priority, "_slice"]

    def exclusive_sum(
        value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_by).orderBy(*order_by)
        return (
            F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, 0)) - value
        )

    offsets = (
        bucketed.groupBy(bucket_keys)
        .agg(F.sum(weight).alias("_sum"))
        .select(
            *bucket_keys,
            exclusive_sum(col("_sum"), keys, [*priority, "_slice"]).alias("_offset")
        )
    )
    prefix_sum = col("_offset") + exclusive_sum(
        weight, bucket_keys, ["_draw", *tiebreakers]
    )
    result = bucketed.join(offsets, bucket_keys).withColumn("before", prefix_sum)
    return result.drop("_draw", "_slice", "_offset")
