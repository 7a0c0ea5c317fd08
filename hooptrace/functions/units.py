"""Conversions from source feed units to reporting units."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    lit,
    try_divide,
    unix_micros,
)

from hooptrace import court
from hooptrace.functions.columns import Operand, to_column
from hooptrace.functions.geometry import Point

MICROS_PER_SECOND = 1_000_000
_MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

LOCATION_FT: Point = ("x_loc", "y_loc")


def feet_to_metres(feet: Operand) -> Column:
    """Convert feet to metres in double precision."""
    return to_column(feet).cast("double") * court.METRES_PER_FOOT


def point_to_metres(point: Point = LOCATION_FT) -> tuple[Column, Column]:
    """Convert a point from feet to metres. Defaults to the tracking feed's location columns."""
    return feet_to_metres(point[0]), feet_to_metres(point[1])


def metre_columns() -> list[Column]:
    """Return the tracking feed's location in metres, aliased as ``x_m`` and ``y_m``."""
    x, y = point_to_metres()
    return [x.alias("x_m"), y.alias("y_m")]


def seconds_to_minutes(seconds: Operand) -> Column:
    """Convert seconds to minutes, using single precision to match the playing time data."""
    return to_column(seconds).cast("float") * lit(1 / 60).cast("float")


def normalize_per_period(
    total: Operand, time_played: Operand, period_length: float = court.QUARTER_MINUTES
) -> Column:
    """Normalize ``total`` to a per-period rate, returning null if no time was played."""
    return try_divide(
        to_column(total) * period_length, to_column(time_played).cast("double")
    )


def round_metric(value: Operand, digits: int = 2) -> Column:
    """Round a report metric half-up to ``digits`` decimal places."""
    return F.round(to_column(value), digits)


def seconds_between(start: Operand, end: Operand) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return (
        unix_micros(to_column(end)) - unix_micros(to_column(start))
    ) / MICROS_PER_SECOND


def utc_date(timestamp: Operand) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_micros(to_column(timestamp)) / _MICROS_PER_DAY).cast("int")
    )
