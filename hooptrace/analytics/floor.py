"""Spatial player metrics: court heatmaps, coverage and Voronoi-based court control."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    count,
    explode,
    floor,
    format_string,
    lit,
    size,
    year,
)

from hooptrace import court
from hooptrace.functions.units import utc_date
from hooptrace.operators.tracking import Tracking
from hooptrace.operators.tracks import filter_players

# Process frames in small batches so the intermediate arrays fit in the CPU cache.
_FRAME_BATCH_SIZE = 512


def court_heatmap(positions: DataFrame) -> DataFrame:
    """Count the frames that each player and the ball spend in each square metre of the court."""
    on_court = col("x_m").between(0, court.LENGTH_M) & col("y_m").between(
        0, court.WIDTH_M
    )
    return (
        positions.filter(on_court)
        .groupBy(
            "player_id",
            floor("x_m").cast("int").alias("cell_x"),
            floor("y_m").cast("int").alias("cell_y"),
        )
        .agg(count("*").alias("frames"))
        .withColumn(
            "share",
            col("frames") / F.sum("frames").over(Window.partitionBy("player_id")),
        )
    )


def compute_court_coverage(moments: DataFrame) -> DataFrame:
    """Count the distinct square-foot cells each player visits, per UTC month and for the season.

    Each foot-wide strip of the court is encoded as an integer bitmask. Bitmasks merge as cheaply
    as a cardinality sketch while giving an exact count.
    """
    x, y = col("x_loc"), col("y_loc")
    on_court = (x >= 0) & (x < court.LENGTH_FT) & (y >= 0) & (y < court.WIDTH_FT)
    cell_bit = call_function("shiftleft", lit(1).cast("long"), floor(y).cast("int"))
    month = format_string("%04d-%02d", year("day"), F.month("day"))
    return (
        filter_players(moments)
        .filter(on_court)
        .groupBy(
            "player_id", utc_date("captured_at").alias("day"), floor(x).alias("strip")
        )
        .agg(count("*").alias("n_rows"), bit_or(cell_bit).alias("mask"))
        .withColumn("period", explode(array(month, lit("season"))))
        .groupBy("player_id", "period", "strip")
        .agg(F.sum("n_rows").alias("n_rows"), bit_or("mask").alias("mask"))
        .groupBy("player_id", "period")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum(bit_count("mask")).alias("cells"))
    )


def compute_court_control(tracking: Tracking) -> DataFrame:
    """Compute each player's mean Voronoi cell area per game.

    Only frames with exactly ten players are included. The areas are exact.
    """
    n_players = 2 * court.TEAM_SIZE

    def compute_batch_areas(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, _FRAME_BATCH_SIZE):
                chunk = batch.slice(start, _FRAME_BATCH_SIZE)
                x, y = (
                    chunk[axis].flatten().to_numpy().reshape(-1, n_players)
                    for axis in ("x_m", "y_m")
                )
                yield pa.record_batch(
                    {
                        "game_id": np.repeat(chunk["game_id"].to_numpy(), n_players),
                        "player_id": chunk["player_id"].flatten(),
                        "area": compute_voronoi_areas(x, y).ravel(),
                    }
                )

    return (
        tracking.of_players()
        .frames()
        .filter(size("players") == n_players)
        .select("game_id", "players.player_id", "players.x_m", "players.y_m")
        .mapInArrow(compute_batch_areas, "game_id long, player_id long, area double")
        .groupBy("game_id", "player_id")
        .agg(count("*").alias("frames"), avg("area").alias("mean_area_m2"))
    )


def compute_voronoi_areas(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Compute Voronoi cell areas within the court from coordinates of shape ``(frames, players)``.

    A cell is the intersection of half-planes ``normal . point <= limit``: one per other player and
    one per court boundary. Each edge is clipped by all other half-planes, and the area is the sum
    of the signed triangles between the origin and the clipped edges. If players share a position,
    the first is assigned the entire cell.
    """
    x, y = x.T, y.T
    n_players, n_frames = x.shape
    dx = x[None] - x[:, None]
    dy = y[None] - y[:, None]
    distances = np.hypot(dx, dy)
    is_duplicate = (
        (distances == 0) & np.tri(n_players, k=-1, dtype=bool)[:, :, None]
    ).any(axis=1)
    scale = np.divide(
        1,
        distances,
        out=np.zeros_like(distances),
        where=(distances > 0) & ~is_duplicate[None],
    )
    unit_x, unit_y = dx * scale, dy * scale
    bisector_offset = (
        unit_x * (x[None] + x[:, None]) / 2 + unit_y * (y[None] + y[:, None]) / 2
    )

    def append_court_bounds(
        player_values: np.ndarray, boundary_values: list[float]
    ) -> np.ndarray:
        bounds = np.broadcast_to(
            np.array(boundary_values)[None, :, None], (n_players, 4, n_frames)
        )
        return np.concatenate([player_values, bounds], axis=1)

    normal_x = append_court_bounds(unit_x, [-1, 1, 0, 0])
    normal_y = append_court_bounds(unit_y, [0, 0, -1, 1])
    limit = append_court_bounds(bisector_offset, [0, court.LENGTH_M, 0, court.WIDTH_M])
    areas = (_compute_edge_lengths(normal_x, normal_y, limit) * limit).sum(axis=1) / 2
    return np.where(is_duplicate, 0, np.maximum(areas, 0)).T


def _compute_edge_lengths(
    normal_x: np.ndarray, normal_y: np.ndarray, limit: np.ndarray
) -> np.ndarray:
    """Compute each half-plane's edge length after clipping by the other half-planes on axis 1."""
    epsilon = 1e-9
    edge_index = np.arange(limit.shape[1])[None, :, None]
    start = np.full(limit.shape, -np.inf)
    end = np.full(limit.shape, np.inf)
    is_edge = (normal_x != 0) | (normal_y != 0)
    is_valid = is_edge.copy()
    for clip_index in range(limit.shape[1]):
        clip_x, clip_y, clip_limit = (
            values[:, clip_index : clip_index + 1]
            for values in (normal_x, normal_y, limit)
        )
        normal_dot = normal_x * clip_x + normal_y * clip_y
        slope = normal_x * clip_y - normal_y * clip_x
        slack = clip_limit - limit * normal_dot
        is_parallel = np.abs(slope) <= epsilon
        intersection = slack / np.where(is_parallel, 1, slope)
        np.minimum(end, np.where(slope > epsilon, intersection, np.inf), out=end)
        np.maximum(start, np.where(slope < -epsilon, intersection, -np.inf), out=start)
        is_duplicate = (
            (np.abs(slack) <= epsilon) & (normal_dot > 0) & (edge_index > clip_index)
        )
        is_valid &= ~(is_parallel & ((slack < -epsilon) | is_duplicate))
    return np.where(is_valid, np.maximum(end - start, 0), 0)
