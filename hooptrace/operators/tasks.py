"""Shuffle partition sizing that keeps task size stable as the input grows.

Spark sizes partitions by compressed bytes, up to a fixed partition count. Tracking rows take many
times that space once sorted or grouped, so their shuffles are sized by row count instead.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hooptrace import settings


def estimate_partition_count(
    df: DataFrame, weight_col: str | None = None
) -> int | None:
    """Return the number of partitions ``df`` needs, or ``None`` if one per core is enough.

    Triggers one count. If ``weight_col`` is given, its sum is used as the row count.
    """
    spark = df.sparkSession
    row_count = (
        (df.agg(F.sum(weight_col)).first()[0] or 0) if weight_col else df.count()
    )
    num_partitions = math.ceil(row_count / settings.ROWS_PER_TASK.of(spark))
    if num_partitions <= spark.sparkContext.defaultParallelism:
        return None
    # With fewer than the configured shuffle partitions, a downstream join would shuffle again.
    return max(num_partitions, int(spark.conf.get("spark.sql.shuffle.partitions")))


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None
) -> DataFrame:
    """Repartition by ``keys`` into ``num_partitions`` partitions, or Spark's default if unset."""
    return (
        df.repartition(num_partitions, *keys)
        if num_partitions
        else df.repartition(*keys)
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated size of ``df`` is within the broadcast threshold. Runs no job."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= threshold
    )
