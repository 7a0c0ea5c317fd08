"""Document fingerprints: bottom-k sketches of word shingles, as column expressions.

A sketch is the sorted array of the k smallest distinct 64-bit hashes of a text's shingles (Broder,
"On the Resemblance and Containment of Documents", 1997). A sketch with fewer than k values holds
the entire set, so estimates from such sketches are exact unless noted otherwise. Sketches must be
built with the same k to be merged or compared.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_remove,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    dense_rank,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lower,
    lpad,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from hooptrace.llm.corpus import bind

SKETCH_SIZE = 128
_MAX_HASH = 2**63 - 1


def sketch(text: Column, k: int = SKETCH_SIZE, shingle_size: int = 5) -> Column:
    """Compute the bottom-k sketch of the lowercased text.

    Text with fewer than ``shingle_size`` words is one shingle. Null or blank text gives an empty
    sketch.
    """
    if k < 2 or shingle_size < 1:
        raise ValueError(
            "a sketch needs at least two values, and a shingle at least one word"
        )

    def hash_shingles(words: Column) -> Column:
        starts = sequence(lit(1), greatest(size(words) - shingle_size + 1, lit(1)))
        hashes = transform(
            starts, lambda start: xxhash64(F.slice(words, start, shingle_size))
        )
        return when(size(words) > 0, hashes).otherwise(array().cast("array<long>"))

    words = array_remove(split(lower(text), r"[\x20\x09-\x0D]"), "")
    return _bottom_k(bind(words, hash_shingles), k)


def with_sketches(
    docs: DataFrame, k: int = SKETCH_SIZE, shingle_size: int = 5
) -> DataFrame:
    """Add the ``sketch`` of each row's text and its estimated ``distinct_shingles`` count.

    Rows are processed independently without a shuffle, so ids, nulls and duplicates need no special
    handling. Existing columns with the output names are replaced.
    """
    sketched_df = docs.withColumn("sketch", sketch(col("text"), k, shingle_size))
    return sketched_df.withColumn("distinct_shingles", distinct_count(col("sketch"), k))


def merge(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingle sets.

    Merging chunks that overlap by ``shingle_size - 1`` words gives the sketch of the full text.
    """
    return _bottom_k(concat(left, right), k)


def merge_sketches(
    df: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Merge the ``sketch`` column per group, such as the chapters of a book or an entire source.

    Each task emits only its k smallest hashes per group. Null keys form their own group, and a null
    sketch is treated as empty.
    """
    hashes_df = df.select(
        struct(*keys).alias("group"), explode_outer("sketch").alias("hash")
    )
    rank = dense_rank().over(
        Window.partitionBy("group").orderBy(asc_nulls_last("hash"))
    )
    return (
        hashes_df.distinct()
        .withColumn("place", rank)
        .filter(col("place") <= k)
        .groupBy("group")
        .agg(sort_array(collect_list("hash")).alias("sketch"))
        .select("group.*", "sketch")
    )


def jaccard_similarity(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two shingle sets. Returns 1 if both are empty."""
    intersection_size = size(array_intersect(left, right))
    union_size = _count_comparable(array_union(left, right), left, right, k)
    return coalesce(try_divide(intersection_size, union_size), lit(1.0))


def containment(query: Column, reference: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of shingles in ``query`` that also occur in ``reference``.

    Returns 1 if ``query`` is empty, and null if ``reference`` is so much larger that no ``query``
    hash falls within the range its sketch covers.
    """
    intersection_size = size(array_intersect(query, reference))
    estimate = try_divide(
        intersection_size, _count_comparable(query, query, reference, k)
    )
    return when(size(query) == 0, 1.0).otherwise(estimate)


def distinct_count(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles, with a relative error of about 1 / sqrt(k)."""
    covered_fraction = get(hashes, k - 1) / 2.0**64 + 0.5
    return coalesce(
        try_divide(lit(k - 1), covered_fraction), size(hashes).cast("double")
    )


def sketch_to_hex(hashes: Column) -> Column:
    """Encode a sketch as 16 lowercase hex digits per hash."""
    return lower(array_join(transform(hashes, lambda h: lpad(F.hex(h), 16, "0")), ""))


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(sort_array(array_distinct(hashes)), 1, k)


def _count_comparable(hashes: Column, left: Column, right: Column, k: int) -> Column:
    """Count the ``hashes`` within the hash range that both sketches fully cover."""
    upper_bound = least(get(left, k - 1), get(right, k - 1), lit(_MAX_HASH))
    return bind(upper_bound, lambda bound: size(F.filter(hashes, lambda h: h <= bound)))
