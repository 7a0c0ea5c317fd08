"""Court distance and area expressions. A point is a pair of columns, column names or numbers."""

from collections.abc import Sequence
from itertools import combinations, pairwise

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    get,
    greatest,
    lead,
    least,
    lit,
    sqrt,
    struct,
    transform,
    when,
)

from hooptrace import court
from hooptrace.functions.columns import Operand, sum_columns, to_column

Point = tuple[Operand, Operand]

POSITION: Point = ("x_m", "y_m")


def position_of(entity: Column | str) -> Point:
    """Extract a point from the ``x_m`` and ``y_m`` fields of a struct."""
    return to_column(entity)["x_m"], to_column(entity)["y_m"]


def shift_point(point: Point, offset: int, window: WindowSpec) -> Point:
    """Return the point ``offset`` rows ahead in ``window``, or behind if ``offset`` is negative."""
    x, y = (lead(to_column(coord), offset).over(window) for coord in point)
    return x, y


def _squared_differences(a: Point, b: Point) -> list[Column]:
    return [
        F.pow(to_column(coord_a) - to_column(coord_b), 2)
        for coord_a, coord_b in zip(a, b)
    ]


def distance(a: Point, b: Point) -> Column:
    """Return the Euclidean distance between two points, or null if any coordinate is null."""
    return sqrt(sum_columns(_squared_differences(a, b)))


def null_safe_distance(a: Point, b: Point) -> Column:
    """Return the Euclidean distance over axes that are non-null in both points, or 0 if none."""
    return sqrt(
        sum_columns(coalesce(square, lit(0.0)) for square in _squared_differences(a, b))
    )


def basket_distance(
    point: Point = POSITION, baskets: Sequence[Point] = court.BASKETS_M
) -> Column:
    """Return the distance to the nearest basket, ignoring null coordinates."""
    return least(*(null_safe_distance(point, basket) for basket in baskets))


def in_far_half(point: Point) -> Column:
    """Check whether a point is beyond the half-court line, relative to the origin."""
    return to_column(point[0]) > court.CENTRE_M[0]


def rotate_180(point: Point, condition: Column) -> Point:
    """Rotate the point 180 degrees about the centre of the court where ``condition`` is true."""
    x, y = (
        when(condition, 2 * centre - to_column(coord)).otherwise(to_column(coord))
        for coord, centre in zip(point, court.CENTRE_M)
    )
    return x, y


def nearest_player(players: Column | str, point: Point) -> Column:
    """Return the element of ``players`` nearest to ``point``, with its distance as ``gap_m``.

    Ties are broken by the lowest player ID. Returns null for an empty array.
    """

    def add_distance(player: Column) -> Column:
        fields = [
            player[name].alias(name) for name in ("player_id", "team_id", "x_m", "y_m")
        ]
        return struct(distance(position_of(player), point).alias("gap_m"), *fields)

    return array_min(transform(players, add_distance))


def find_player(players: Column | str, player_id: Operand) -> Column:
    """Look up ``player_id`` in a frame's ``players`` array, returning null if not found."""
    return get(
        F.filter(players, lambda player: player["player_id"] == to_column(player_id)), 0
    )


def filter_team_players(players: Column | str, team_id: Operand) -> Column:
    """Filter a frame's ``players`` array to those on team ``team_id``."""
    return F.filter(players, lambda player: player["team_id"] == to_column(team_id))


def filter_opponents(players: Column | str, team_id: Operand) -> Column:
    """Filter a frame's ``players`` array to those not on team ``team_id``."""
    return F.filter(players, lambda player: player["team_id"] != to_column(team_id))


def convex_hull_area(points: Sequence[Point]) -> Column:
    """Compute the convex hull area of three to about seven points, which must be sorted by (x, y).

    Each path from the first point to the last encloses a signed area (shoelace formula) with the
    line between them. The paths with the maximum and minimum areas are the two sides of the hull.
    """
    origin = [to_column(coord) for coord in points[0]]
    *middle, last = [
        (to_column(x) - origin[0], to_column(y) - origin[1]) for x, y in points[1:]
    ]
    doubled_areas = [
        sum_columns(
            ax * by - ay * bx for (ax, ay), (bx, by) in pairwise([*vertices, last])
        )
        for num_vertices in range(1, len(middle) + 1)
        for vertices in combinations(middle, num_vertices)
    ]
    return (greatest(lit(0.0), *doubled_areas) - least(lit(0.0), *doubled_areas)) / 2
