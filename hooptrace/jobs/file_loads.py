"""Ingestion and auditing of delivered CSV files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    lit,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import NumericType, StructType

from hooptrace.functions.columns import null_as_false
from hooptrace.functions.text import parse_as
from hooptrace.sources import deliveries, schemas
from hooptrace.sources.csv_folder import select_named_fields, column_indices
from hooptrace.sources.season import empty_table
from hooptrace.storage import Location, stage, write_table

_MANIFEST_SCHEMA = schemas.select_fields(
    schemas.CSV_FILES, ["file_id", "file_name", "received_at"]
)


class FeedTable:
    """An append-only table of typed rows from one feed's current files, stored under ``base_dir``.

    Each load appends the new rows as a few large Parquet files, a manifest entry per source file,
    and the ids of the files it supersedes. Superseded files are filtered out on read, so existing
    data is never rewritten. A load becomes visible only after its commit marker is written.
    """

    def __init__(self, spark: SparkSession, base_dir: str, feed: str):
        self._spark = spark
        self._feed = feed
        self._path = f"{base_dir}/{feed}_files"
        self._columns = StructType(
            [
                *StructType.fromDDL("file_id bigint, line_no bigint"),
                *schemas.FEEDS[feed],
            ]
        )

    def load(self, files_df: DataFrame) -> DataFrame:
        """Ingest new files and newer versions of loaded files, then return all current rows.

        Files are ranked on metadata only. Their contents are then fetched by unique ``file_id``.
        """
        rank = deliveries.delivery_rank()
        manifest_df = self._stored("receipts", _MANIFEST_SCHEMA)
        loaded_df = manifest_df.groupBy("file_name").agg(F.max(rank).alias("latest"))
        new_files_df = stage(
            deliveries.latest_files(files_df, self._feed)
            .select(_MANIFEST_SCHEMA.fieldNames())
            .join(loaded_df, "file_name", "left")
            .filter(~null_as_false(rank <= col("latest")))
        )
        min_id = new_files_df.agg(F.min("file_id")).first()[0]
        if min_id is not None:
            load_no = str(len(self._finished_loads()))
            # Predicate pushdown on file_id lets the scan skip file contents from earlier loads.
            recent_df = files_df.filter(
                (col("feed") == self._feed) & (col("file_id") >= min_id)
            )
            contents_df = recent_df.join(new_files_df, "file_id", "left_semi")
            parsed_df = deliveries.parse_typed_rows(
                contents_df, schemas.FEEDS[self._feed]
            )
            outputs = {
                "rows": parsed_df.select(self._columns.fieldNames()),
                "receipts": new_files_df.select(_MANIFEST_SCHEMA.fieldNames()),
                "replaced": new_files_df.select("latest.file_id").dropna(),
            }
            for subdir, df in outputs.items():
                write_table(df, f"{self._path}/{subdir}", load_no)
            Location(self._spark, f"{self._path}/finished/{load_no}").touch()
        return self.read()

    def read(self) -> DataFrame:
        """Return the rows of the current files, with their source ``file_id`` and ``line_no``."""
        replaced_df = self._stored(
            "replaced", schemas.select_fields(_MANIFEST_SCHEMA, ["file_id"])
        )
        return self._stored("rows", self._columns).join(
            replaced_df, "file_id", "left_anti"
        )

    def _finished_loads(self) -> list[str]:
        return Location(self._spark, f"{self._path}/finished").names()

    def _stored(self, subdir: str, schema: StructType) -> DataFrame:
        paths = [
            f"{self._path}/{subdir}/{load_no}" for load_no in self._finished_loads()
        ]
        if not paths:
            return empty_table(self._spark, schema)
        return self._spark.read.schema(schema).parquet(*paths)


def with_minutes_status(minutes_df: DataFrame) -> DataFrame:
    """Add a ``status`` column, which is ``ok`` only if the row is usable for a distance rate.

    A usable row has a unique, non-null key and a positive playing time.
    """
    join_keys = ["game_id", "player_id"]
    status = (
        when(col("game_id").isNull() | col("player_id").isNull(), "no_key")
        .when(~null_as_false(col("sec") > 0), "no_time")
        .when(col("count") > 1, "repeated")
        .otherwise("ok")
    )
    return minutes_df.join(
        minutes_df.groupBy(join_keys).count(), join_keys, "left"
    ).select(*minutes_df.columns, status.alias("status"))


def _expected_columns() -> Column:
    """Return the sorted column names for a file's feed, or an empty array for an unknown feed."""
    feeds = schemas.FEEDS.items()
    cases = (
        when(col("feed") == name, lit(sorted(schema.names))) for name, schema in feeds
    )
    return coalesce(*cases, array().cast("array<string>"))


def validate_lines(files_df: DataFrame) -> DataFrame:
    """Validate every line of every file across all feeds, splitting each line only once.

    ``line`` and ``reason`` are populated only for invalid lines. The first line of each file
    carries the file-level metadata in ``outline``.
    """
    numeric_types = {
        field.name: field.dataType
        for schema in schemas.FEEDS.values()
        for field in schema
        if isinstance(field.dataType, NumericType)
    }
    expected = _expected_columns()
    feed_cols = transform(
        "header", lambda name: when(array_contains(expected, name), name)
    )
    metadata = struct(
        *deliveries.FILE_KEY,
        when(col("is_readable"), deliveries.delivery_rank()).alias("rank"),
        concat_ws(",", array_except(expected, "header")).alias("missing_columns"),
    )
    contents_df = files_df.withColumn("is_readable", col("body").isNotNull()).fillna(
        "", "body"
    )
    lines_df = deliveries.split_lines(
        contents_df,
        column_indices(feed_cols, list(numeric_types)),
        "file_name",
        metadata.alias("outline"),
    )

    parse_failures = [
        when(
            col("is_data") & (col(name) != "") & parse_as(name, data_type).isNull(),
            name,
        )
        for name, data_type in numeric_types.items()
    ]
    has_parse_error = size("bad_columns") > 0
    is_invalid = col("is_ragged") | has_parse_error
    parse_error_message = concat(lit("bad number in "), array_join("bad_columns", ", "))
    reason = concat_ws(
        "; ",
        when(col("is_ragged"), "wrong number of fields"),
        when(has_parse_error, parse_error_message),
    )
    return (
        lines_df.select("*", *select_named_fields(list(numeric_types)))
        .withColumn("bad_columns", array_compact(array(parse_failures)))
        .withColumns(
            {
                "outline": when(col("line_no") == 1, col("outline")),
                "line": when(is_invalid, col("line")),
                "reason": when(is_invalid, reason),
            }
        )
        .drop("fields", "places", *numeric_types)
    )


def audit_files(files_df: DataFrame, output_dir: str) -> DataFrame:
    """Return an audit row per file and write invalid lines to ``quarantine`` in ``output_dir``."""
    lines_df = stage(validate_lines(files_df))
    invalid_df = lines_df.filter(col("reason").isNotNull()).select(
        "file_id", "file_name", "line_no", "line", "is_ragged", "bad_columns", "reason"
    )
    write_table(invalid_df, output_dir, "quarantine")
    aggs = {
        "data_lines": count_if("is_data"),
        "ragged_lines": count_if("is_ragged"),
        "bad_numbers": F.sum(size("bad_columns")),
    }
    totals_df = lines_df.groupBy("file_id").agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )
    metadata_df = lines_df.filter(col("line_no") == 1).select("file_id", "outline.*")
    latest_df = metadata_df.groupBy(*deliveries.FILE_KEY).agg(
        F.max("rank").alias("latest")
    )
    status = (
        when(col("rank").isNull(), "unreadable")
        .when(col("rank") < col("latest"), "replaced")
        .otherwise("current")
    )
    return (
        metadata_df.join(latest_df, list(deliveries.FILE_KEY))
        .join(totals_df, "file_id")
        .select("file_id", "feed", status.alias("status"), *aggs, "missing_columns")
    )
