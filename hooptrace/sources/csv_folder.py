"""Read CSV files with headers whose column order may differ between files.

Spark's built-in reader takes the header from one file and applies it by position to all the others,
which silently misaligns columns. This module resolves each file's columns from its own header.
"""

import csv
import string
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    get,
    lit,
    replace,
    struct,
    translate,
)
from pyspark.sql.types import StringType, StructField, StructType

from hooptrace.functions.columns import Operand, to_column, pushdown_barrier
from hooptrace.functions.text import parse_as, split_fields
from hooptrace.storage import first_lines

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def header_names(line: Operand) -> Column:
    """Parse a header line into an array of lowercase column names."""
    return split_fields(
        translate(to_column(line), string.ascii_uppercase, string.ascii_lowercase)
    )


def column_indices(header: Operand, names: Sequence[str]) -> Column:
    """Return the first zero-based index of each name in the ``header`` array, or -1 if missing."""
    return array(
        *((array_position(to_column(header), name) - 1).cast("int") for name in names)
    )


def select_named_fields(names: Sequence[str]) -> list[Column]:
    """Extract the named columns from ``fields`` using the file's column indices in ``places``."""
    return [
        get("fields", col("places")[index]).alias(name)
        for index, name in enumerate(names)
    ]


def cast_schema(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to the types in ``schema``. Unparseable values become null."""
    typed_struct = struct(
        *(parse_as(field.name, field.dataType).alias(field.name) for field in schema)
    )
    return (
        raw_df.withColumn("_typed", pushdown_barrier(typed_struct))
        .withColumns({name: col("_typed")[name] for name in schema.fieldNames()})
        .drop("_typed")
    )


def _header_indices(line: str, names: Sequence[str]) -> tuple[int, ...]:
    """Return the first zero-based index of each name in a header line, or -1 if missing."""
    header = next(
        csv.reader([line.removeprefix(_BYTE_ORDER_MARK).translate(_LOWER_CASE)])
    )
    return tuple(header.index(name) if name in header else -1 for name in names)


def _normalize_file_uri(uri_col: str) -> Column:
    """Normalize a file URI, since Spark represents an empty host in two ways."""
    return replace(col(uri_col), lit(":///"), lit(":/")).alias("file")


def scan_csv(
    spark: SparkSession, path: str, names: Sequence[str], multi_line: bool = False
) -> DataFrame:
    """Read the columns ``names`` as strings from a CSV file with a header, or a folder of them.

    ``names`` must be lowercase; headers match case-insensitively. Missing columns and missing or
    empty fields are null. Extra columns are ignored. Header discovery reads one line per file.
    With ``multi_line``, quoted fields may contain line breaks, but files are no longer splittable
    across tasks.
    """
    files = spark.read.text(path).inputFiles()
    layouts = [_header_indices(line, names) for line in first_lines(spark, files)]
    distinct_layouts = set(layouts) or {_header_indices("", names)}
    raw_names = [
        f"_c{index}" for index in range(max(0, *map(max, distinct_layouts)) + 1)
    ]
    raw_schema = StructType(
        [StructField(raw_name, StringType()) for raw_name in raw_names]
    )
    raw_df = spark.read.csv(
        path, raw_schema, header=True, escape='"', multiLine=multi_line
    )

    if len(distinct_layouts) == 1:
        columns = [
            col(raw_names[index]) if index >= 0 else lit(None)
            for index in distinct_layouts.pop()
        ]
        return raw_df.select(
            [column.cast("string").alias(name) for column, name in zip(columns, names)]
        )
    file_layouts = pa.table(
        {"uri": files, "places": pa.array(layouts, pa.list_(pa.int32()))}
    )
    return (
        raw_df.select(
            _normalize_file_uri("_metadata.file_path"),
            array(*raw_names).alias("fields"),
        )
        .join(
            spark.createDataFrame(file_layouts).select(
                _normalize_file_uri("uri"), "places"
            ),
            "file",
            "left",
        )
        .select(select_named_fields(names))
    )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files with headers and cast them to ``schema``. Unparseable values become null.

    String columns may contain quoted line breaks. Without string columns, files stay splittable.
    """
    has_string_columns = any(isinstance(field.dataType, StringType) for field in schema)
    return cast_schema(
        scan_csv(spark, path, schema.fieldNames(), multi_line=has_string_columns),
        schema,
    )
