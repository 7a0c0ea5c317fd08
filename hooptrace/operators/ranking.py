"""Top-N selection, globally or per group.

Spark applies these limits both before and after the shuffle, so a group of any size shuffles only
a few rows per input partition.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number

Order = Sequence[Column | str]


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: Order, n: int, rank_col: str = "place"
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based row number in ``rank_col``."""
    row_no = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank_col, row_no).filter(col(rank_col) <= n)


def first_per_key(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each group."""
    return top_per_key(rows, keys, order, 1, "_first").drop("_first")


def first_rows(rows: DataFrame, order: Order, n: int) -> DataFrame:
    """Return the first ``n`` rows of the whole table, with a 1-based row number in ``row_no``."""
    row_no = row_number().over(Window.orderBy(*order))
    return rows.orderBy(*order).limit(n).select(row_no.alias("row_no"), "*")
