"""Column functions for parsing feed text. Unparseable values return null instead of raising."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    concat,
    get,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import DataType, IntegerType, IntegralType, NumericType

from hooptrace.functions.columns import Operand, to_column

_DECIMAL = r"[+-]?[0-9]++(?:\.[0-9]++)?"
_EXPONENT = r"(?:[eE][+-]?[0-9]++)?"

# Possessive quantifiers avoid recursion in the regex engine, so fields can be arbitrarily long.
_FIELD_AFTER_COMMA = r',("(?:[^"]++|"")*+"(?=,|\z)|[^,]*+)'


def parse_as(text: Operand, data_type: DataType) -> Column:
    """Parse a string column as ``data_type``.

    Numbers may be padded with spaces or zeros. Decimals are truncated when the target type is
    integral. ``NaN``, infinities and out-of-range values return null.
    """
    value = to_column(text)
    if not isinstance(data_type, NumericType):
        return null_if_empty(value).try_cast(data_type)

    is_integral = isinstance(data_type, IntegralType)
    is_number = value.rlike(rf"\A *+{_DECIMAL}{'' if is_integral else _EXPONENT} *\z")
    if is_integral:
        return when(is_number, substring_index(value, ".", 1)).try_cast(data_type)
    # Wrap the value in an array so the infinity check does not parse it a second time.
    parsed_array = array(when(is_number, value).try_cast(data_type))
    for infinity in (math.inf, -math.inf):
        parsed_array = array_remove(parsed_array, lit(infinity).cast(data_type))
    return get(parsed_array, 0)


def null_if_empty(text: Operand) -> Column:
    """Replace empty strings with null."""
    return when(to_column(text) != "", to_column(text))


def split_fields(line: Operand) -> Column:
    """Split a CSV line into an array of unquoted fields."""

    def unquote(field: Column) -> Column:
        inner_text = field.substr(lit(2), length(field) - 2)
        is_quoted = field.startswith('"') & field.endswith('"')
        return when(is_quoted, replace(inner_text, lit('""'), lit('"'))).otherwise(
            field
        )

    text = to_column(line)
    raw_fields = regexp_extract_all(concat(lit(","), text), lit(_FIELD_AFTER_COMMA))
    unquoted_fields = transform(raw_fields, unquote)
    return when(text.contains('"'), unquoted_fields).otherwise(split(text, ","))


def clock_to_seconds(clock: Operand) -> Column:
    """Convert a play-by-play ``M:SS`` clock string to seconds.

    Minutes come from before the first colon and seconds from after the last. Both are truncated.
    """
    minutes, seconds = (
        parse_as(substring_index(to_column(clock), ":", index), IntegerType()).cast(
            "double"
        )
        for index in (1, -1)
    )
    return minutes * 60 + seconds


def coalesce_descriptions(
    home: Operand = "homedescription", visitor: Operand = "visitordescription"
) -> Column:
    """Return the first non-empty event description, preferring home over visitor."""
    return coalesce(null_if_empty(home), null_if_empty(visitor))


def parse_rebound_counters(description: Operand) -> tuple[Column, Column]:
    """Extract offensive and defensive running totals from text like ``REBOUND (Off:1 Def:4)``."""
    offensive, defensive = (
        null_if_empty(
            regexp_extract(to_column(description), f"{label}:([0-9]+)", 1)
        ).try_cast("int")
        for label in ("Off", "Def")
    )
    return offensive, defensive
