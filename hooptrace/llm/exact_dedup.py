"""Exact deduplication using most-significant-digit (MSD) radix partitioning of text bytes."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    substr,
    substring,
    when,
)

from hooptrace.llm.corpus import (
    deduplicate_by_key,
    document_key,
    pack_columns,
    text_or_empty,
)
from hooptrace.operators.skew import with_group_totals
from hooptrace.storage import stage

_RESULT_COLUMNS = ("keep_id", "group_size", "kept")
_DIGIT_WIDTH_GROWTH_FACTOR = 8
_MAX_DIGIT_WIDTH = 2**20


def collapse_whitespace(text: Column) -> Column:
    """Replace each run of ASCII whitespace with a single space."""
    return regexp_replace(text, r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")


def find_exact_duplicates(docs: DataFrame, first_digit_width: int = 128) -> DataFrame:
    """Label every row with ``keep_id``, ``group_size`` and ``kept``, and drop ``text``.

    Texts are grouped by byte-for-byte equality rather than by hash. All rows start at the root of
    a radix trie, and each level splits the active nodes on the next digit of their texts. A node
    is resolved when it has one row or all its texts are fully consumed. Only active nodes pass
    their remaining bytes to the next level. The first digit is ``first_digit_width`` bytes wide,
    and the width grows eightfold per level so that long duplicates need few levels.

    ``keep_id`` is the group's smallest ``doc_id``, and ``kept`` is true for rows with that id. Null
    text is treated as empty. Duplicate rows are all counted and get the same result. A null id is
    kept only if its group has no non-null id. Existing result columns are overwritten.
    """
    if first_digit_width < 1:
        raise ValueError("a digit needs at least one byte")
    unresolved = docs.select(
        "doc_id",
        pack_columns(docs, without=["text", *_RESULT_COLUMNS]),
        lit(0).cast("long").alias("node"),
        text_or_empty().cast("binary").alias("rest"),
    )
    levels, digit_width = [], first_digit_width
    while not levels or not unresolved.isEmpty():
        levels.append(stage(_split_trie_nodes(unresolved, digit_width)))
        unresolved = levels[-1].filter(col("node").isNotNull()).drop(*_RESULT_COLUMNS)
        digit_width = min(digit_width * _DIGIT_WIDTH_GROWTH_FACTOR, _MAX_DIGIT_WIDTH)
    resolved = reduce(DataFrame.unionByName, levels).filter(col("node").isNull())
    is_kept = col("doc_id").eqNullSafe(col("keep_id"))
    return resolved.select("fields.*", "keep_id", "group_size", is_kept.alias("kept"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Keep exactly one row, with all its columns, per ``find_exact_duplicates`` group."""
    groups = find_exact_duplicates(docs.select("doc_id", "text", document_key()))
    deduped = deduplicate_by_key(docs, document_key()).join(
        groups.filter("kept"), "key", "left_semi"
    )
    return deduped.select("fields.*")


def _split_trie_nodes(df: DataFrame, digit_width: int) -> DataFrame:
    """Assign each row to the child node for its next digit; ``node`` is null once resolved."""
    with_digits = df.withColumns(
        {
            "digit": substring("rest", 1, digit_width),
            "rest": substr("rest", lit(digit_width + 1)),
        }
    )
    aggs = [
        F.min("doc_id").alias("keep_id"),
        count("*").alias("group_size"),
        bool_or(length("rest") > 0).alias("goes_on"),
    ]

    def assign_node_ids(children: DataFrame) -> DataFrame:
        # Materialize the ids so that a task retry cannot assign different ones.
        node_id = when(col("goes_on"), monotonically_increasing_id())
        return stage(
            children.filter(col("group_size") > 1).withColumn("child", node_id)
        )

    assigned = with_group_totals(
        with_digits, ["node", "digit"], aggs, ["doc_id"], assign_node_ids, "left"
    )
    return assigned.select(
        "doc_id",
        "fields",
        col("child").alias("node"),
        when(col("goes_on"), col("rest")).alias("rest"),
        coalesce("keep_id", "doc_id").alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )
