"""Compare nearest neighbours, density clusters and court control with brute-force results."""

import numpy as np
import pytest

from hooptrace import court
from hooptrace.analytics.floor import compute_court_control, compute_voronoi_areas
from hooptrace.operators.density import density_clusters
from hooptrace.operators.forest import approximate_neighbours
from hooptrace.operators.nearest import nearest_neighbours, nearest_point
from tests.support import BALL_ID, make_moment_metres, create_tracking, collect_sorted


def euclidean_distance(a, b):
    return (
        sum((p - q) ** 2 for p, q in zip(a, b) if p is not None and q is not None)
        ** 0.5
    )


def generate_grid_points(rng, count, dimensions, null_rate=0.0):
    """Generate random points on an integer grid, so duplicates and distance ties are common."""
    return [
        [
            None if rng.random() < null_rate else float(rng.integers(-15, 15))
            for _ in range(dimensions)
        ]
        for _ in range(count)
    ]


@pytest.mark.parametrize("leaf_size", [8, 1024])
def test_nearest_point(spark, leaf_size):
    rng = np.random.default_rng(1)
    targets = {
        1: generate_grid_points(rng, 300, 2),
        2: generate_grid_points(rng, 60, 2, 0.05),
        3: generate_grid_points(rng, 2, 2),
    }
    query_rows = [
        (key, point)
        for key in (1, 2, 3, 4, None)
        for point in generate_grid_points(rng, 60, 2, 0.1)
    ]
    schema = "key int, point array<double>"
    target_rows = [(key, point) for key, points in targets.items() for point in points]

    actual = nearest_point(
        spark.createDataFrame(query_rows, schema),
        spark.createDataFrame(target_rows, schema),
        ["key"],
        leaf_size,
    ).collect()

    assert len(actual) == len(query_rows)
    for key, point, nearest in actual:
        if key not in targets:
            assert nearest is None
            continue
        assert nearest.point in targets[key]
        assert nearest.distance == pytest.approx(
            euclidean_distance(point, nearest.point)
        )
        assert nearest.distance == pytest.approx(
            min(euclidean_distance(point, other) for other in targets[key])
        )


@pytest.mark.parametrize("count", [1, 3, 400])
def test_nearest_neighbours(spark, count):
    points = generate_grid_points(np.random.default_rng(2), count, 3)
    points[: count // 3] = [points[0]] * (count // 3)
    items_df = spark.createDataFrame(
        list(enumerate(points)), "item int, point array<double>"
    )

    expected = []
    for item, point in enumerate(points):
        neighbours = sorted(
            (euclidean_distance(point, other), index)
            for index, other in enumerate(points)
            if index != item
        )
        expected += [
            (item, rank, index) for rank, (_, index) in enumerate(neighbours[:5], 1)
        ]
    assert (
        collect_sorted(
            nearest_neighbours(items_df, 3, 5, leaf_size=16),
            "item",
            "place",
            "neighbour",
        )
        == expected
    )


@pytest.mark.parametrize("count", [0, 1, 3, 3000])
def test_approximate_neighbours_reach_90_percent_recall(spark, count):
    points = np.random.default_rng(5).normal(size=(count, 16)) / np.arange(1, 17)
    points[: count // 3] = 0.25
    points[-1:] = 1e6
    items_df = spark.createDataFrame(
        list(enumerate(points.tolist())), "item int, point array<double>"
    )
    actual = approximate_neighbours(items_df, 5, leaf_size=96, task_size=500)
    actual = collect_sorted(actual, "item", "place", "neighbour", "distance")

    k = min(5, count - 1)
    assert [row[:2] for row in actual] == [
        (i, n + 1) for i in range(count) for n in range(k)
    ]
    hits = []
    for item, _, neighbour, distance in actual:
        distances = np.linalg.norm(points - points[item], axis=1)
        assert item != neighbour and distance == pytest.approx(distances[neighbour])
        hits.append(distances[neighbour] <= np.partition(distances, k)[k])
    distinct_point_hits = hits[len(hits) // 3 :]
    assert sum(distinct_point_hits) >= 0.9 * len(distinct_point_hits)


def reference_dbscan(points, radius, min_neighbours):
    distances = np.sqrt(((points[:, None] - points) ** 2).sum(axis=2))
    in_radius = distances <= radius
    is_core = in_radius.sum(axis=1) > min_neighbours
    labels = np.zeros(len(points), int)
    for start in np.flatnonzero(is_core):
        frontier = [] if labels[start] else [start]
        cluster_id = labels.max() + 1
        while len(frontier):
            labels[frontier] = cluster_id
            frontier = np.flatnonzero(
                in_radius[frontier].any(axis=0) & is_core & (labels == 0)
            )
    distances_to_core = np.where(in_radius & is_core, distances, np.inf)
    return [
        (core, labels[row.argmin()] if row.min() < np.inf else None)
        for core, row in zip(is_core, distances_to_core)
    ]


def test_density_clusters(spark):
    rng = np.random.default_rng(3)
    groups = {
        1: rng.integers(-24, 24, (170, 2)) / 2,
        2: np.vstack(
            [
                rng.random((400, 2)),
                rng.random((400, 2)) + [2.45, 0],
                rng.random((9, 2)) + [0, 2.6],
            ]
        ),
        3: np.array([[0.0, 0.0]] * 3 + [[1e30, -1e30]] * 2),
    }
    rows = [
        (key, item, point.tolist())
        for key, points in groups.items()
        for item, point in enumerate(points)
    ]
    clusters_df = density_clusters(
        spark.createDataFrame(rows, "key int, item int, point array<double>"),
        ["key"],
        1.5,
        2,
    )
    assert collect_sorted(clusters_df, "key", "item", "is_core", "cluster_no") == [
        (key, item, *assignment)
        for key, points in groups.items()
        for item, assignment in enumerate(reference_dbscan(points, 1.5, 2))
    ]


def estimate_voronoi_areas(x, y, grid_size=600):
    cell_centres = (np.arange(grid_size) + 0.5) / grid_size
    grid_x, grid_y = np.meshgrid(
        cell_centres * court.LENGTH_M, cell_centres * court.WIDTH_M
    )
    nearest_player = np.hypot(
        grid_x.reshape(-1, 1) - x, grid_y.reshape(-1, 1) - y
    ).argmin(axis=1)
    return (
        np.bincount(nearest_player, minlength=len(x))
        * court.LENGTH_M
        * court.WIDTH_M
        / grid_size**2
    )


def test_voronoi_areas_match_grid_approximation():
    rng = np.random.default_rng(4)
    x = rng.uniform(-4, 33, (12, 10))
    y = rng.uniform(-4, 19, (12, 10))
    x[0], y[0] = np.arange(10) * 3, 5
    x[1], y[1] = np.arange(10) // 2 * 6, np.arange(10) % 2 * 6
    x[2, 5:], y[2, 5:] = x[2, :5], y[2, :5]
    x[3], y[3] = 100, 100
    x[4, :2], y[4, :2] = (court.LENGTH_M - 1, court.LENGTH_M + 1), 7
    x[5, :2], y[5, :2] = 14, (court.WIDTH_M + 1, court.WIDTH_M - 1)
    x[6, :2], y[6, :2] = (-1, 1), 7
    x[7], y[7] = np.arange(10) * 0.7, np.arange(10) * 0.3

    areas = compute_voronoi_areas(x, y)

    np.testing.assert_allclose(areas.sum(axis=1), court.LENGTH_M * court.WIDTH_M)
    np.testing.assert_allclose(
        areas, [estimate_voronoi_areas(*frame) for frame in zip(x, y)], atol=0.75
    )


def test_court_control_uses_only_frames_with_ten_players(spark):
    strip_width = court.LENGTH_M / 10
    rows = [
        make_moment_metres(frame, player, (player + 0.5) * strip_width, 3)
        for frame, player_count in enumerate([10, 10, 9, 11])
        for player in (*range(player_count), BALL_ID)
    ]
    assert collect_sorted(
        compute_court_control(create_tracking(spark, rows + rows))
    ) == [
        (1, player, 2, pytest.approx(strip_width * court.WIDTH_M, rel=1e-5))
        for player in range(10)
    ]
