"""Exact nearest-neighbour joins that scale with the number of points, not the number of pairs.

A point is an ``array<double>`` column named ``point``. A coordinate that is null in either point
contributes zero to the distance.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_position,
    col,
    collect_list,
    get,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from hooptrace.functions.geometry import null_safe_distance
from hooptrace.operators.box_tree import BoxTree
from hooptrace.operators.ranking import top_per_key
from hooptrace.storage import stage


def planar_distance(a: Column, b: Column) -> Column:
    """Return the distance between two 2D points."""
    return null_safe_distance((a[0], a[1]), (b[0], b[1]))


def nearest_point(
    queries: DataFrame, targets: DataFrame, keys: Sequence[str], leaf_size: int = 1024
) -> DataFrame:
    """Join each 2D query point to the nearest target with the same keys.

    Adds ``nearest``, a struct of ``distance`` and ``point`` that is null if the group has no
    target. Ties go to the lowest point. Groups of up to ``leaf_size`` distinct targets are joined
    as a single array. Larger groups are searched with a :class:`BoxTree`.
    """
    keys = list(keys)
    points = targets.select(*keys, "point").dropna(subset=keys)

    def find_large_groups(df: DataFrame) -> DataFrame:
        return df.groupBy(keys).count().filter(col("count") > leaf_size)

    # If all groups are small even with duplicates, one shuffle both deduplicates and collects them.
    if find_large_groups(points).isEmpty():
        return _nearest_in_array(queries, points.repartition(*keys).distinct(), keys)

    distinct_points = stage(points.distinct())
    large_groups = stage(find_large_groups(distinct_points))
    if large_groups.isEmpty():
        return _nearest_in_array(queries, distinct_points, keys)

    queries = stage(queries)
    small_group_result = _nearest_in_array(
        queries.join(large_groups, keys, "left_anti"),
        distinct_points.join(large_groups, keys, "left_anti"),
        keys,
    )
    tree_queries = queries.join(large_groups, keys, "left_semi")
    tree = BoxTree.build(
        distinct_points.join(large_groups, keys, "left_semi"), keys, 2, leaf_size
    )
    unbounded_radius = lit(math.inf).alias("radius")
    tree_matches = (
        tree.search(tree_queries.select(*keys, "point", unbounded_radius).distinct(), 1)
        .groupBy(*keys, "point")
        .agg(F.min(struct("distance", "found.point")).alias("nearest"))
    )
    return small_group_result.unionByName(
        tree_queries.join(tree_matches, [*keys, "point"])
    )


def _nearest_in_array(
    queries: DataFrame, targets: DataFrame, keys: list[str]
) -> DataFrame:
    distances = transform(
        "_spots", lambda target: planar_distance(col("point"), target)
    )
    min_distance = array_min("_gaps")
    point = get("_spots", array_position("_gaps", min_distance).cast("int") - 1)
    nearest = when(
        min_distance.isNotNull(),
        struct(min_distance.alias("distance"), point.alias("point")),
    )
    target_arrays = targets.groupBy(keys).agg(
        sort_array(collect_list("point")).alias("_spots")
    )
    return (
        queries.join(target_arrays, keys, "left")
        .withColumn("_gaps", distances)
        .select(*queries.columns, nearest.alias("nearest"))
    )


def nearest_neighbours(
    items: DataFrame, dimensions: int, k: int, leaf_size: int = 512
) -> DataFrame:
    """Return the ``k`` nearest neighbours of each ``item`` by ``point``, excluding the item itself.

    The result has ``item``, ``place`` (1-based rank), ``neighbour`` and ``distance``. Ties go to
    the lowest neighbour. Each distinct point is queried once, however many items share it.
    """
    k_with_self = k + 1
    items = stage(items.select("item", "point"))
    eligible = top_per_key(items, ["point"], ["item"], k_with_self, "copy_no")
    tree = BoxTree.build(eligible, [], dimensions, max(leaf_size, k_with_self))
    queries = (
        tree.members_with_radius(k_with_self)
        .filter(col("copy_no") == 1)
        .select("point", "radius")
    )
    candidates = tree.search(queries, k_with_self).select(
        "point", col("found.item").alias("neighbour"), "distance"
    )

    order = ["distance", "neighbour"]
    neighbours = items.join(
        top_per_key(candidates, ["point"], order, k_with_self), "point"
    ).filter(col("item") != col("neighbour"))
    return top_per_key(neighbours, ["item"], order, k).select(
        "item", "place", "neighbour", "distance"
    )
