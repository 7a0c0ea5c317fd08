"""Skew detection and salting for groups that are too large for a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, explode, lit, pmod, xxhash64

from hooptrace import settings

_SALT_BUCKETS = 1024


def skewed_key_condition(
    df: DataFrame, keys: Sequence[str], weight_col: str | None = None
) -> Column | None:
    """Return a predicate on ``keys`` that matches skewed groups, or ``None`` if there are none.

    Runs one job, which reads just the key columns and shuffles only counts. A group's size is its
    row count, or the sum of ``weight_col`` if given. If there are too many skewed keys to collect,
    all groups are treated as skewed.
    """
    spark = df.sparkSession
    max_keys = settings.LISTED_KEYS.of(spark)
    key_hash = xxhash64(*keys)
    group_size = F.sum(weight_col) if weight_col else count("*")
    skewed_groups = (
        df.groupBy(key_hash.alias("fingerprint"))
        .agg(group_size.alias("count"))
        .filter(col("count") > settings.SKEW_THRESHOLD_ROWS.of(spark))
        .take(max_keys + 1)
    )
    if not skewed_groups:
        return None
    if len(skewed_groups) > max_keys:
        return lit(True)
    return key_hash.isin([group.fingerprint for group in skewed_groups])


def split_skewed_groups(
    df: DataFrame, keys: Sequence[str], group_counts: DataFrame | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into non-skewed and skewed rows. The latter is ``None`` if there is no skew.

    This lets operators use the cheapest plan for non-skewed groups and add shuffles only where
    needed. To avoid scanning ``df``, pass ``group_counts`` with a precomputed ``count`` by
    ``keys`` or at a finer grain.
    """
    count_source, weight_col = (
        (df, None) if group_counts is None else (group_counts, "count")
    )
    is_skewed = skewed_key_condition(count_source, keys, weight_col)
    if is_skewed is None:
        return df, None
    return df.filter(~is_skewed), df.filter(is_skewed)


def salt(*columns: Column | str) -> Column:
    """Hash ``columns`` into one of a fixed number of salt buckets."""
    return pmod(F.hash(*columns), lit(_SALT_BUCKETS))


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Sequence[Column],
    spread_by: Sequence[str],
    transform_groups: Callable[[DataFrame], DataFrame] = lambda groups: groups,
    how: str = "inner",
) -> DataFrame:
    """Add each group's ``aggregates`` to its rows without moving the group into one partition.

    Rows are partially aggregated before the shuffle. Each group's aggregates are then replicated
    to the salt buckets its rows use, so the join distributes hot keys by ``spread_by`` at no extra
    cost for small groups. ``transform_groups`` may filter or extend the aggregated table before
    the join. Keys must be non-null.

    Neither side is broadcast. Spark estimates the size of exploded rows from their source file, so
    it could mistake millions of rows for a small table and collect them on the driver.
    """
    salted = df.withColumn("_salt", salt(*spread_by))
    groups = transform_groups(
        salted.groupBy(*keys).agg(*aggregates, collect_set("_salt").alias("_salt"))
    )
    salted_groups = groups.withColumn("_salt", explode("_salt"))
    return salted.join(salted_groups.hint("merge"), [*keys, "_salt"], how).drop("_salt")
