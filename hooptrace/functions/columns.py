"""Helpers for building column expressions."""

from collections.abc import Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    when,
)

Operand = Column | str | float


def to_column(value: Operand) -> Column:
    """Convert a column name or numeric literal to a Column. Columns are returned unchanged."""
    return col(value) if isinstance(value, str) else lit(value)


def sum_columns(columns: Iterable[Column]) -> Column:
    """Return the row-wise sum of the given columns."""
    return reduce(add, columns)


def array_sum(values: Column) -> Column:
    """Return the sum of an array of doubles."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def nulls_last(*names: str) -> list[Column]:
    """Return ascending, nulls-last sort expressions for the named columns."""
    return [asc_nulls_last(name) for name in names]


def floor_to(value: Operand, step: float) -> Column:
    """Round ``value`` down to a multiple of ``step``, preserving its type."""
    return to_column(value) - pmod(to_column(value), lit(step))


def clamp(value: Operand, low: Operand, high: Operand) -> Column:
    """Clamp ``value`` to the range from ``low`` to ``high``."""
    return least(greatest(to_column(value), to_column(low)), to_column(high))


def null_as_false(condition: Column) -> Column:
    """Return ``condition`` with nulls replaced by false."""
    return coalesce(condition, lit(False))


def pushdown_barrier(value: Column, where: Column | None = None) -> Column:
    """Wrap an expensive ``value`` in a generator to block predicate pushdown.

    Spark pushes filters below the projections they reference, re-evaluating those expressions, but
    does not push them below a generator. If ``where`` is given, only matching rows are kept.
    """
    return explode(array(value) if where is None else when(where, array(value)))


def sum_where(condition: Column, value: Operand) -> Column:
    """Sum ``value`` over the rows in a group that match ``condition``, or return 0 if none do."""
    return F.sum(when(condition, to_column(value)).otherwise(0))
