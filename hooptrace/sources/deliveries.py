"""Parse delivered CSV files stored as raw text in the ``csv_files`` table.

The files are dirty: headers and field counts vary, and numbers can be malformed. Fields may be
quoted but never span lines. If a file name is redelivered, the latest delivery takes precedence.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, octet_length, posexplode, size, split, struct
from pyspark.sql.types import StructType

from hooptrace import settings
from hooptrace.functions.text import split_fields
from hooptrace.operators.ranking import first_per_key
from hooptrace.sources.csv_folder import (
    select_named_fields,
    cast_schema,
    column_indices,
    header_names,
)

FILE_KEY = ("feed", "file_name")

# No string value can have this many lines, so the line ranges of different files never overlap.
_MAX_LINES_PER_FILE = 2**31


def delivery_rank() -> Column:
    """Return a sort key that orders deliveries of the same file name from oldest to newest."""
    return struct("received_at", "file_id")


def latest_files(files: DataFrame, feed: str) -> DataFrame:
    """Return the latest delivery with a non-null body for each file name in a feed."""
    readable_files = files.filter((col("feed") == feed) & col("body").isNotNull())
    return first_per_key(readable_files, ["file_name"], [delivery_rank().desc()])


def body_lines(limit: int = -1) -> Column:
    """Split ``body`` on LF or CRLF. With a ``limit``, the last element contains the remainder."""
    return split("body", "\r?\n", limit)


def with_header(files: DataFrame) -> DataFrame:
    """Add ``header``, the lowercase column names from each file's first line."""
    return files.withColumn("header", header_names(body_lines(limit=2)[0]))


def split_lines(
    files: DataFrame, field_indices: Column, *extra_cols: Column | str
) -> DataFrame:
    """Explode files into one row per ``line``, with its ``fields``, ``places`` and ``extra_cols``.

    ``field_indices`` (output as ``places``) and ``extra_cols`` may reference the file's ``header``.
    ``line_no`` starts at 1 for the header. ``is_data`` flags non-empty lines after the header, and
    ``is_ragged`` flags data lines whose field count differs from the header's. The lines of large
    files are repartitioned before parsing.
    """

    def explode_lines(files_df: DataFrame) -> DataFrame:
        layouts = with_header(files_df).select(
            *extra_cols,
            field_indices.alias("places"),
            size("header").alias("width"),
            "file_id",
            "body"
        )
        return layouts.select(
            "*", posexplode(body_lines()).alias("index", "line")
        ).drop("body")

    is_large = octet_length("body") > settings.LARGE_FILE_BYTES.of(files.sparkSession)
    large_file_lines = explode_lines(files.filter(is_large)).repartition(
        "file_id", "index"
    )
    return (
        explode_lines(files.filter(~is_large))
        .unionByName(large_file_lines)
        .withColumn("line_no", col("index").cast("long") + 1)
        .withColumn("is_data", (col("index") > 0) & (col("line") != ""))
        .withColumn("fields", split_fields("line"))
        .withColumn("is_ragged", col("is_data") & (size("fields") != col("width")))
        .drop("index", "width")
    )


def parse_typed_rows(files: DataFrame, schema: StructType) -> DataFrame:
    """Parse each non-empty data line into a row with the columns and types of ``schema``."""
    lines = split_lines(
        files, column_indices("header", schema.names), "file_name"
    ).filter("is_data")
    raw_df = lines.select(
        "file_id", "file_name", "line_no", *select_named_fields(schema.names)
    )
    return cast_schema(raw_df, schema)


def line_order() -> Column:
    """Return a numeric sort key ordering by file and then line, for files without frame numbers."""
    return col("file_id").cast("decimal(19,0)") * _MAX_LINES_PER_FILE + col("line_no")
