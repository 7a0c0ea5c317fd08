"""Corpus table readers and column expressions shared by all corpus operators."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    row_number,
    struct,
    to_json,
    transform,
    xxhash64,
)

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the ``documents`` table from ``corpus_dir``."""
    return spark.read.parquet(f"{corpus_dir}/documents.parquet").select(
        *DOCUMENT_COLUMNS
    )


def read_labels(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read the ``labels`` table, which marks a subset of documents as toxic (1) or not (0)."""
    return spark.read.parquet(f"{corpus_dir}/labels.parquet").select("doc_id", "toxic")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text"), lit(""))


def in_fold(fold: int, folds: int) -> Column:
    """Check fold membership using the CRC-32 of ``doc_id`` as a string. Null ids match no fold."""
    return (crc32(col("doc_id").cast("string")) % folds).eqNullSafe(fold)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it in a lambda."""
    return transform(array(value), lambda x: func(x))[0]


def select_columns(names: Iterable[str], without: Iterable[str] = ()) -> list[Column]:
    """Return backtick-escaped column references for ``names``, excluding those in ``without``."""
    excluded = {name.lower() for name in without}
    escaped_names = (
        name.replace("`", "``") for name in names if name.lower() not in excluded
    )
    return [col(f"`{name}`") for name in escaped_names]


def pack_columns(docs_df: DataFrame, without: Iterable[str] = ()) -> Column:
    """Pack the input columns into a ``fields`` struct to avoid collisions with internal columns."""
    return struct(*select_columns(docs_df.columns, without)).alias("fields")


def document_key(*extra_cols: Column) -> Column:
    """Build a ``key`` struct that sorts by ``doc_id`` and disambiguates duplicate or null ids.

    Rows share a key if they have the same id, text and ``extra_cols`` values.
    """
    # Cast to the type of a key read back from storage. Joining mismatched types adds a shuffle.
    key = struct("doc_id", xxhash64(text_or_empty(), *extra_cols))
    return key.cast("struct<doc_id: bigint, content: bigint>").alias("key")


def hashable_metadata(docs_df: DataFrame) -> Column:
    """Serialize all columns except ``text`` to JSON so they can be hashed regardless of type."""
    return to_json(struct(*select_columns(docs_df.columns, without=["text"])))


def deduplicate_by_key(
    docs_df: DataFrame, key: Column, without: Iterable[str] = ()
) -> DataFrame:
    """Return one row of ``key`` and ``fields`` per key, dropping duplicates before the shuffle."""
    keyed_df = docs_df.select(
        key,
        pack_columns(docs_df, without),
        xxhash64(hashable_metadata(docs_df)).alias("tie"),
    )
    row_num = row_number().over(Window.partitionBy("key").orderBy("tie"))
    return (
        keyed_df.withColumn("place", row_num)
        .filter(col("place") == 1)
        .select("key", "fields")
    )
