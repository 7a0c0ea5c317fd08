"""Approximate nearest-neighbour search in high dimensions, using a random projection forest.

Each tree recursively splits the points evenly by their projection onto the line through two of
them, until its leaves are small (Dasgupta and Freund, "Random Projection Trees and Low Dimensional
Manifolds", 2008). Points are compared only within a leaf, so the cost per point does not grow with
the dataset. Hashes select the projections and break ties between duplicate points, so leaf sizes
stay bounded and the result is independent of row order.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count as counting

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from hooptrace.functions.columns import array_sum, pushdown_barrier
from hooptrace.operators.ranking import top_per_key
from hooptrace.storage import stage

_TREE_BATCH_SIZE = 10

# A node too large for one task is split at quantiles estimated from a sample of its points.
_SLICES = 4
_SAMPLE_SIZE = 256

# The fraction of neighbours found by only one tree overestimates the fraction missed by all trees.
_MAX_SINGLE_HIT_RATIO = 0.08


def approximate_neighbours(
    items: DataFrame,
    count: int,
    within: float = np.inf,
    leaf_size: int = 256,
    task_size: int = 32_768,
) -> DataFrame:
    """Find up to ``count`` approximate nearest neighbours per item, at most ``within`` away.

    ``items`` must have ``item`` and ``point``. The result has ``item``, ``place`` (1-based rank),
    ``neighbour``, the exact ``distance`` and the number of ``trees`` that found the pair. Self-matches
    are excluded and ties are broken by lowest neighbour. Trees are added until few pairs are found
    by only one tree, which keeps recall above 90%. The search is exact for up to ``leaf_size`` items.
    """
    if min(leaf_size, task_size // _SLICES) < 2 * (count + 1):
        raise ValueError(f"the leaves are too small to hold {count} neighbours")
    items = stage(items.select("item", "point"))
    pairs = items.select(
        "item", col("item").alias("neighbour"), lit(0.0).alias("distance")
    )
    search = partial(_search_node, count, leaf_size)
    top_k = None
    for first_tree in counting(0, _TREE_BATCH_SIZE):
        nodes = _partition_into_nodes(
            items, range(first_tree, first_tree + _TREE_BATCH_SIZE), task_size
        )
        candidates = nodes.groupBy("node").applyInArrow(
            lambda node: search(node), pairs.schema
        )
        candidates = candidates.filter(col("distance") <= within).withColumn(
            "trees", lit(1)
        )
        if top_k is not None:
            candidates = candidates.unionByName(top_k.drop("place"))
        merged = candidates.groupBy("item", "neighbour").agg(
            F.min("distance").alias("distance"), F.sum("trees").alias("trees")
        )
        top_k = stage(top_per_key(merged, ["item"], ["distance", "neighbour"], count))
        # Pool hits across equidistant neighbours, or duplicate points would prevent convergence.
        hit_counts = top_k.groupBy("item", "distance").agg(
            F.sum("trees").alias("trees")
        )
        single_hits, total = hit_counts.agg(
            count_if(col("trees") == 1), F.count("*")
        ).first()
        if single_hits <= _MAX_SINGLE_HIT_RATIO * total:
            return top_k.select("item", "place", "neighbour", "distance", "trees")


def _partition_into_nodes(
    items: DataFrame, tree_ids: range, task_size: int
) -> DataFrame:
    """Assign each item to one ``node`` per tree, with at most ``task_size`` items per node.

    Also adds ``draw``, a hash of the node and item used as a deterministic random value.
    """
    row_hash = xxhash64("node", "item")
    root_ids = explode(lit([str(tree_id) for tree_id in tree_ids]))
    df = items.withColumn("node", root_ids).withColumn("draw", row_hash)

    def projection_key(point: Column, tiebreaker: Column) -> Column:
        projection = array_sum(zip_with(point, "line", lambda a, b: a * b))
        return struct(projection.alias("along"), tiebreaker.alias("tie"))

    sample = sort_array(
        collect_list(struct("draw", "point", F.hash("draw").alias("tie")))
    )
    endpoints = [col("sample")[index]["point"] for index in (0, 1)]
    projections = sort_array(
        transform("sample", lambda x: projection_key(x["point"], x["tie"]))
    )
    ranks = [(size("places") * i / _SLICES).cast("int") for i in range(1, _SLICES)]
    slice_index = size(F.filter("cuts", lambda boundary: boundary <= col("own")))
    while True:
        oversized_nodes = stage(
            df.groupBy("node").count().filter(col("count") > task_size)
        )
        if oversized_nodes.isEmpty():
            return df
        splits = (
            top_per_key(
                df.join(oversized_nodes, "node", "left_semi"),
                ["node"],
                ["draw"],
                _SAMPLE_SIZE,
            )
            .groupBy("node")
            .agg(sample.alias("sample"))
            .withColumn(
                "line", pushdown_barrier(zip_with(*endpoints, lambda a, b: a - b))
            )
            .withColumn("places", pushdown_barrier(projections))
            .select(
                "node",
                "line",
                array([get("places", rank) for rank in ranks]).alias("cuts"),
            )
        )
        df = stage(
            df.join(stage(splits), "node", "left")
            .withColumn(
                "own", pushdown_barrier(projection_key(col("point"), F.hash("draw")))
            )
            .select("item", "point", concat_ws(".", "node", slice_index).alias("node"))
        ).withColumn("draw", row_hash)


def _search_node(count: int, leaf_size: int, node: pa.Table) -> pa.Table:
    """Build a node's subtree and find each item's ``count`` nearest neighbours within its leaf."""
    item_ids = node.select(["item"]).flatten()
    node = node.take(
        pc.sort_indices(
            item_ids, [(name, "ascending") for name in item_ids.column_names]
        )
    )
    points = node["point"].combine_chunks().flatten().to_numpy().reshape(len(node), -1)
    rng = np.random.default_rng(node["draw"][0].as_py() % 2**64)
    matches = []
    for leaf in _split_into_leaves(points, np.arange(len(points)), leaf_size, rng):
        squared_distances = sum(
            np.subtract.outer(coords, coords) ** 2 for coords in points[leaf].T
        )
        np.fill_diagonal(squared_distances, np.inf)
        for _ in range(min(count, len(leaf) - 1)):
            nearest = np.arange(len(leaf)), squared_distances.argmin(axis=1)
            matches.append(
                (leaf, leaf[nearest[1]], np.sqrt(squared_distances[nearest]))
            )
            squared_distances[nearest] = np.inf
    empty_arrays = np.empty(0, int), np.empty(0, int), np.empty(0)
    item_idx, neighbour_idx, distance = map(np.concatenate, zip(empty_arrays, *matches))
    items = node["item"]
    return pa.table(
        {
            "item": items.take(item_idx),
            "neighbour": items.take(neighbour_idx),
            "distance": distance,
        }
    )


def _split_into_leaves(
    points: np.ndarray, indices: np.ndarray, leaf_size: int, rng: np.random.Generator
) -> Iterator[np.ndarray]:
    """Recursively split ``indices`` into leaves of nearly equal size, each sorted ascending."""
    num_leaves = -(-len(indices) // leaf_size)
    if num_leaves == 1:
        yield np.sort(indices)
        return
    point_a, point_b = points[rng.choice(indices, 2, replace=False)]
    sorted_indices = indices[
        np.argsort(points[indices] @ (point_a - point_b), kind="stable")
    ]
    for child_indices in np.split(
        sorted_indices, [len(indices) * (num_leaves // 2) // num_leaves]
    ):
        yield from _split_into_leaves(points, child_indices, leaf_size, rng)
