"""Exact density-based clustering (DBSCAN) of 2D points, without enumerating all neighbour pairs.

Points are assigned to grid cells small enough that any two points in a cell are neighbours. Points
in a dense cell are therefore core points without any distance computation, and clustering runs on
cells instead of points. This follows Gunawan, "A faster algorithm for DBSCAN" (2013).
"""

from collections.abc import Sequence
from itertools import product

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode,
    lit,
    transform,
    when,
    zip_with,
)

from hooptrace.functions.columns import floor_to
from hooptrace.operators.graphs import connected_components
from hooptrace.operators.nearest import nearest_point, planar_distance
from hooptrace.operators.ranking import first_per_key
from hooptrace.operators.sequences import transform_sequences
from hooptrace.storage import stage

# At this grid resolution, a cell's diagonal is shorter than the radius and a point's neighbours
# are at most two cells away.
_CELLS_PER_RADIUS = 1.5
_NEIGHBOUR_OFFSETS = list(product(range(-2, 3), repeat=2))
_FORWARD_OFFSETS = [offset for offset in _NEIGHBOUR_OFFSETS if offset > (0, 0)]


def density_clusters(
    points: DataFrame, keys: Sequence[str], radius: float, min_neighbours: int
) -> DataFrame:
    """Run DBSCAN per group, adding ``is_core`` and ``cluster_no``.

    ``points`` must have a ``point`` and an ``item`` that is unique within its group. A core point
    has at least ``min_neighbours`` other points within ``radius``, and a cluster is a connected
    component of core points. Border points join their nearest core neighbour's cluster, with ties
    broken by lowest item. Noise points get a null cluster. Each group's clusters are numbered from
    1 in order of their lowest core item.
    """
    cell = transform(
        "point", lambda coord: floor_to(coord * _CELLS_PER_RADIUS / radius, 1)
    )
    gridded = stage(points.withColumn("cell", cell))
    sparse_cells = (
        gridded.groupBy(*keys, "cell").count().filter(col("count") <= min_neighbours)
    )
    sparse_points = gridded.join(sparse_cells, [*keys, "cell"], "left_semi")
    neighbours = stage(_sparse_cell_neighbours(sparse_points, gridded, keys, radius))

    item_keys = [*keys, "item"]
    # The count includes the point itself, so the comparison is inclusive.
    non_core_points = (
        neighbours.groupBy(item_keys).count().filter(col("count") <= min_neighbours)
    )
    flagged = stage(
        gridded.join(non_core_points, item_keys, "left")
        .withColumn("is_core", col("count").isNull())
        .drop("count")
    )
    core_points = flagged.filter("is_core")

    core_neighbours = neighbours.join(
        core_points.select(*keys, col("item").alias("other")), [*keys, "other"]
    )
    nearest_core = first_per_key(
        core_neighbours, item_keys, ["distance", "other"]
    ).select(*item_keys, "other_cell")
    return (
        flagged.join(nearest_core, item_keys, "left")
        .withColumn(
            "cell", when(col("is_core"), col("cell")).otherwise(col("other_cell"))
        )
        .join(_label_core_cells(core_points, keys, radius), [*keys, "cell"], "left")
        .select(*points.columns, "is_core", "cluster_no")
    )


def _explode_neighbour_cells(offsets: Sequence[tuple[int, int]]) -> Column:
    """Explode to one row per cell at the given offsets from the current row's cell."""
    x_offsets, y_offsets = (lit(np.array(axis)) for axis in zip(*offsets))
    x, y = col("cell")[0], col("cell")[1]
    return explode(
        array_distinct(
            zip_with(x_offsets, y_offsets, lambda dx, dy: array(x + dx, y + dy))
        )
    )


def _sparse_cell_neighbours(
    sparse_points: DataFrame, points: DataFrame, keys: Sequence[str], radius: float
) -> DataFrame:
    """Find the neighbours within ``radius`` of each point in a sparse cell.

    Sparse cells contain few points by definition, so the join fan-out per candidate is bounded.
    """
    candidates = points.select(
        *keys, "cell", col("item").alias("other"), col("point").alias("at")
    )
    return (
        sparse_points.select(
            *keys,
            "item",
            "point",
            _explode_neighbour_cells(_NEIGHBOUR_OFFSETS).alias("cell")
        )
        .join(candidates, [*keys, "cell"])
        .withColumn("distance", planar_distance(col("point"), col("at")))
        .filter(col("distance") <= radius)
        .select(*keys, "item", "other", col("cell").alias("other_cell"), "distance")
    )


def _label_core_cells(
    core_points: DataFrame, keys: Sequence[str], radius: float
) -> DataFrame:
    """Assign a ``cluster_no`` to every cell that contains a core point."""
    cell_id = col("cell").cast("string")
    probes = (
        core_points.select(*keys, "point", "cell")
        .distinct()
        .select(
            *keys,
            "point",
            cell_id.alias("source"),
            _explode_neighbour_cells(_FORWARD_OFFSETS).alias("cell")
        )
    )
    edges = (
        nearest_point(probes, core_points, [*keys, "cell"], leaf_size=256)
        .filter(col("nearest.distance") <= radius)
        .select(*keys, "source", cell_id.alias("target"))
    )
    cells = stage(
        core_points.groupBy(*keys, "cell")
        .agg(F.min("item").alias("item"))
        .withColumn("node", cell_id)
        .join(connected_components(edges, keys), [*keys, "node"], "left")
        .withColumn("component", coalesce("component", "node"))
    )
    clusters = transform_sequences(
        cells.groupBy(*keys, "component").agg(F.min("item").alias("first_item")),
        keys,
        ["first_item"],
        lambda df, groups: groups.running_totals(df, cluster_no=lit(1)),
    )
    return cells.join(clusters, [*keys, "component"]).select(
        *keys, "cell", col("cluster_no").cast("int")
    )
