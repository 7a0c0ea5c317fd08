"""Spatial partitioning for nearest-neighbour joins.

Each group's points are recursively split into bounding boxes, one Spark job per level, until no
leaf exceeds the size limit. Probes (query points) are then shuffled level by level, only to boxes
that may contain one of their nearest neighbours. Nothing is broadcast or collected, and each task
compares a bounded number of probes against a bounded number of boxes or points.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    concat_ws,
    explode,
    floor,
    get,
    least,
    lit,
    pmod,
    sequence,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hooptrace.storage import stage

# An oversized box is split along its _SPLIT_AXES widest axes, into at most _SLICES slices per axis.
_SPLIT_AXES = 2
_SLICES = 4

_PROBE_BATCH_SIZE = 1024


@dataclass(frozen=True, eq=False)
class BoxTree:
    """A distributed spatial index of nested bounding boxes.

    ``levels`` holds the boxes at each depth, roots first. ``members`` maps each point to its leaf.
    """

    keys: Sequence[str]
    levels: list[DataFrame]
    members: DataFrame

    @classmethod
    def build(
        cls, points: DataFrame, keys: Sequence[str], dimensions: int, leaf_size: int
    ) -> BoxTree:
        """Build a tree on ``point``. A group may have at most ``leaf_size`` copies of any point."""
        coords = [get("point", axis) for axis in range(dimensions)]
        box_aggs = [
            F.count("*").alias("size"),
            array(*(F.min(coord) for coord in coords)).alias("low"),
            array(*(F.max(coord) for coord in coords)).alias("high"),
        ]
        # Points with the same null mask share a root, so no box mixes null and non-null on an axis.
        root_id = transform("point", lambda coord: coord.isNull().cast("int")).cast(
            "string"
        )
        pending = points.withColumns({"parent": lit(""), "node": root_id})
        levels, leaf_members = [], []
        while True:
            boxes = pending.groupBy(*keys, "parent", "node").agg(*box_aggs)
            boxes = stage(boxes.withColumn("is_leaf", col("size") <= leaf_size))
            levels.append(boxes)
            if boxes.where(~col("is_leaf")).isEmpty():
                return cls(
                    keys,
                    levels,
                    reduce(DataFrame.unionByName, leaf_members, pending.drop("parent")),
                )
            child_id = when(~col("is_leaf"), _child_box_id(leaf_size))
            assignments = stage(
                pending.drop("parent")
                .join(boxes, [*keys, "node"])
                .select(*points.columns, "node", child_id.alias("child"))
            )
            leaf_members.append(assignments.where(col("child").isNull()).drop("child"))
            pending = assignments.where(col("child").isNotNull()).select(
                *points.columns, col("node").alias("parent"), col("child").alias("node")
            )

    def members_with_radius(self, count: int) -> DataFrame:
        """Return the members with a ``radius`` that covers ``count`` points in their own leaf."""
        schema = self.members.withColumn("radius", lit(0.0)).schema

        def add_radius(leaf: pa.Table) -> pa.Table:
            points = _to_coordinate_matrix(leaf["point"])
            return leaf.append_column(
                "radius",
                pa.array(_kth_smallest(_pairwise_distances(points, points), count)),
            )

        return self.members.groupBy(*self.keys, "node").applyInArrow(add_radius, schema)

    def search(self, probes: DataFrame, count: int) -> DataFrame:
        """Join each probe to a small candidate set that includes its ``count`` nearest members.

        ``probes`` must have the key columns, a ``point``, and a possibly infinite ``radius`` known
        to cover ``count`` members. The result adds the candidate as ``found`` and its ``distance``.
        """
        active_probes = stage(probes).withColumn("parent", lit(""))
        leaf_probes = []
        for boxes in self.levels:
            schema = StructType(
                [*probes.schema, boxes.schema["node"], boxes.schema["is_leaf"]]
            )
            find_boxes = partial(_find_candidate_boxes, probes.columns, count)
            candidates = stage(
                self._meet(active_probes, boxes, "parent", find_boxes, schema)
            )
            leaf_probes.append(candidates.where("is_leaf").drop("is_leaf"))
            active_probes = candidates.where(~col("is_leaf")).select(
                *probes.columns, col("node").alias("parent")
            )

        member_struct = struct(*self.members.drop("node").columns).alias("found")
        leaves = self.members.select(*self.keys, "node", member_struct)
        schema = StructType([*probes.schema, leaves.schema["found"]]).add(
            "distance", "double"
        )
        scan = partial(_scan_leaf, probes.columns, count)
        return self._meet(
            reduce(DataFrame.unionByName, leaf_probes), leaves, "node", scan, schema
        )

    def _meet(
        self,
        probes: DataFrame,
        contents: DataFrame,
        box_col: str,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType,
    ) -> DataFrame:
        """Cogroup probes and contents by box and apply ``func``, salting hot boxes to limit skew."""
        box_keys = [*self.keys, box_col]
        num_shards = ceil(F.count("*") / _PROBE_BATCH_SIZE).alias("shards")
        shard_counts = stage(probes.groupBy(box_keys).agg(num_shards))
        probe_shard = pmod(xxhash64("point"), "shards")
        all_shards = explode(sequence(lit(0), col("shards") - 1))
        salted_probes = (
            probes.join(shard_counts, box_keys)
            .withColumn("shard", probe_shard)
            .drop("shards")
        )
        replicas = (
            contents.join(shard_counts, box_keys)
            .withColumn("shard", all_shards)
            .drop("shards")
        )
        empty_table = to_arrow_schema(schema).empty_table()
        return (
            salted_probes.groupBy(*box_keys, "shard")
            .cogroup(replicas.groupBy(*box_keys, "shard"))
            .applyInArrow(
                lambda left, right: func(left, right) if len(left) else empty_table,
                schema,
            )
        )


def _child_box_id(leaf_size: int) -> Column:
    """Return the ID of the child box that contains the row's point."""
    num_slices = least(ceil(sqrt(2 * col("size") / leaf_size)), lit(_SLICES))

    def axis_extent(value: Column, axis: Column) -> Column:
        low = get("low", axis)
        high = get("high", axis)
        return struct((high - low).alias("width"), axis, (value - low).alias("offset"))

    def slice_index(extent: Column) -> Column:
        fraction = try_divide(extent["offset"], extent["width"])
        return least(floor(fraction * num_slices), num_slices - 1).cast("string")

    widest_axes = F.slice(
        sort_array(transform("point", axis_extent), asc=False), 1, _SPLIT_AXES
    )
    return concat_ws("", "node", transform(widest_axes, slice_index))


def _to_coordinate_matrix(points: pa.ChunkedArray) -> np.ndarray:
    """Convert points to a matrix with one row per axis and NaN for missing coordinates."""
    return (
        points.combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(points), -1)
        .T
    )


def _euclidean_norm(deltas: Iterable[np.ndarray]) -> np.ndarray:
    """Compute the Euclidean norm across axes, treating NaN as zero."""
    return np.sqrt(sum(np.fmax(delta * delta, 0) for delta in deltas))


def _pairwise_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return _euclidean_norm(
        coords[:, None] - other for coords, other in zip(points, others)
    )


def _kth_smallest(distances: np.ndarray, count: int) -> np.ndarray:
    """Return each row's ``count``-th smallest value, or infinity if it has too few values."""
    if distances.shape[1] < count:
        return np.full(len(distances), np.inf)
    if count == 1:
        return distances.min(axis=1)
    return np.partition(distances, count - 1, axis=1)[:, count - 1]


def _search_radius_bound(
    offsets: list[tuple[np.ndarray, np.ndarray]], count: int
) -> np.ndarray:
    """Return an upper bound on the radius needed to cover ``count`` points of a box.

    ``offsets`` holds the offsets to the box's two faces on each axis. The distance to the farthest
    corner covers every point. Since every face touches a point, the bound for a single point
    tightens to the smallest maximum distance to any face (MINMAXDIST).
    """
    far = [np.minimum(below, above) for below, above in offsets]
    if count > 1:
        return _euclidean_norm(far)
    faces = [
        [*far[:axis], np.maximum(*pair), *far[axis + 1 :]]
        for axis, pair in enumerate(offsets)
    ]
    return np.min([_euclidean_norm(face) for face in faces], axis=0)


def _find_candidate_boxes(
    columns: list[str], count: int, probes: pa.Table, boxes: pa.Table
) -> pa.Table:
    """Pair each probe with the boxes within its search radius.

    Any box with at least ``count`` points can tighten the radius.
    """
    offsets = [
        (low - coords[:, None], coords[:, None] - high)
        for coords, low, high in zip(
            *map(_to_coordinate_matrix, (probes["point"], boxes["low"], boxes["high"]))
        )
    ]
    min_distances = _euclidean_norm(
        np.maximum(np.maximum(below, above), 0) for below, above in offsets
    )
    upper_bounds = np.where(
        boxes["size"].to_numpy() >= count, _search_radius_bound(offsets, count), np.inf
    )
    radius = np.minimum(probes["radius"].to_numpy(), upper_bounds.min(axis=1))
    probe_idx, box_idx = np.nonzero(min_distances <= radius[:, None])
    probe_cols = {name: probes[name].take(probe_idx) for name in columns} | {
        "radius": radius[probe_idx]
    }
    return pa.table(
        probe_cols | {name: boxes[name].take(box_idx) for name in ("node", "is_leaf")}
    )


def _scan_leaf(
    columns: list[str], count: int, probes: pa.Table, leaf: pa.Table
) -> pa.Table:
    """Pair each probe with its ``count`` nearest leaf members within its radius, including ties."""
    distances = _pairwise_distances(
        _to_coordinate_matrix(probes["point"]),
        _to_coordinate_matrix(leaf.flatten()["found.point"]),
    )
    radius = np.minimum(probes["radius"].to_numpy(), _kth_smallest(distances, count))
    probe_idx, member_idx = np.nonzero(distances <= radius[:, None])
    probe_cols = {name: probes[name].take(probe_idx) for name in columns}
    return pa.table(
        probe_cols
        | {
            "found": leaf["found"].take(member_idx),
            "distance": distances[probe_idx, member_idx],
        }
    )
