"""Semi and anti joins that use a Bloom filter to avoid shuffling rows that cannot match.

The lookup table may be too large to broadcast, so a size-bounded Bloom filter is broadcast instead.
It has no false negatives. The false positive rate is under 1% at twelve million keys and rises with
more keys. False positives add shuffle volume but do not affect a subsequent exact join.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    xxhash64,
)

from hooptrace import settings

# The Bloom filter is a table of at most 2^20 words, each with three 64-bit parts. A key hashes to
# one word and sets one bit in each of its parts.
_WORD_BITS = 20
_BITS_PER_KEY = 3


def bloom_prefilter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep the rows whose integer ``keys`` are in ``lookup``, plus some false positives.

    Does not shuffle ``rows``.
    """
    return _apply_bloom_filter(rows, lookup, keys, "left_semi")


def matching(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return exactly the rows whose ``keys`` are in ``lookup``. Null keys never match."""
    return bloom_prefilter(rows, lookup, keys).join(lookup, list(keys), "left_semi")


def anti_join(rows: DataFrame, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows with no match in ``lookup``, the exact complement of :func:`matching`.

    Counts ``lookup`` first. A small lookup table is broadcast without a Bloom filter, so ``rows``
    is scanned once instead of twice.
    """
    if lookup.count() <= settings.LISTED_KEYS.of(rows.sparkSession):
        return rows.join(broadcast(lookup), list(keys), "left_anti").select(
            rows.columns
        )
    false_positives = bloom_prefilter(rows, lookup, keys).join(
        lookup, list(keys), "left_anti"
    )
    return _apply_bloom_filter(rows, lookup, keys, "left_anti").unionByName(
        false_positives
    )


def _apply_bloom_filter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    key_hash = xxhash64(*(col(key).cast("long") for key in keys))

    def build_bit_mask(index: int) -> Column:
        bit_position = (
            shiftright(key_hash, _WORD_BITS + 6 * index).bitwiseAND(63).cast("int")
        )
        return call_function("shiftleft", lit(1).cast("long"), bit_position)

    word_index = key_hash.bitwiseAND(2**_WORD_BITS - 1)
    masks = {f"_part_{index}": build_bit_mask(index) for index in range(_BITS_PER_KEY)}
    merged_masks = [bit_or(mask).alias(name) for name, mask in masks.items()]
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(*merged_masks)
    bit_checks = [mask.bitwiseAND(col(name)) != 0 for name, mask in masks.items()]
    return rows.join(
        broadcast(bloom_filter), [word_index == col("_word"), *bit_checks], how
    )
