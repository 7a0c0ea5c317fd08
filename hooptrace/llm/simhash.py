"""Near-duplicate detection with 64-bit SimHash and a similarity join on covering-code anchors.

Every point lies within the covering radius of an anchor, called its home anchor. Replicating each
point to all anchors within that radius plus the threshold therefore co-locates it with each of its
neighbors at that neighbor's home anchor (Afrati et al., "Fuzzy Joins Using MapReduce", 2012).

A code over all 64 bits would need about 10,000 replicas per fingerprint at a threshold of 3.
However, two fingerprints at Hamming distance d differ by at most d // 2 bits in one of their
halves. Each half is therefore covered separately by the perfect Hamming code of length 31, which
has radius 1. This gives 2^27 anchors and at most 32 replicas, with no false negatives.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    from_json,
    isnull,
    lit,
    lower,
    lpad,
    min_by,
    pmod,
    sequence,
    shiftright,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from hooptrace.llm.batches import map_values, split_batches, text_bytes
from hooptrace.llm.corpus import deduplicate_by_key, document_key
from hooptrace.operators.graphs import components_by_joins, label_components
from hooptrace.operators.skew import with_group_totals
from hooptrace.storage import stage

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15
_CODE_LENGTH = 31
_COVERING_RADIUS = 1
_MAX_HAMMING_DISTANCE = 5


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute a signed 64-bit SimHash. A bit is set if over half of the shingle hashes set it.

    Text is split on ASCII whitespace and A-Z are lowercased. Every occurrence of a shingle counts.
    Text with fewer than ``shingle_words`` words is one shingle; text with no words hashes to zero.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > num_shingles).view(np.int64)[0])


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for each row.

    Fingerprints within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest ID in the connected component. It is null only if all of the component's IDs are null.
    Null and blank texts share fingerprint zero. Duplicate rows get the same result. Other columns
    are ignored.
    """
    return _group_near_duplicates(docs, shingle_words, max_distance).select(
        "key.doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("first.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group in ``near_duplicate_groups``.

    The row with the smallest ID is kept, with ties broken by content hash.
    """
    groups = _group_near_duplicates(docs, shingle_words, max_distance)
    canonical_keys = stage(groups.filter(col("key") == col("first")).select("key"))
    deduped = deduplicate_by_key(docs, document_key()).join(
        canonical_keys.hint("merge"), "key", "left_semi"
    )
    return deduped.select("fields.*")


def hamming_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int = 2048
) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``max_distance``.

    The input must have a ``fingerprint`` column of distinct values; the output has ``source`` and
    ``target``. Each fingerprint is compared with all replicas at its home anchors. Skewed anchors
    are split into tiles of about ``tile_size`` by ``tile_size`` fingerprints, and each tile emits a
    spanning forest instead of all matching pairs.
    """
    if not 0 <= max_distance <= _MAX_HAMMING_DISTANCE:
        raise ValueError(f"the distance must be from 0 to {_MAX_HAMMING_DISTANCE} bits")

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            arrays = (column.to_numpy(zero_copy_only=False) for column in batch.columns)
            edges = [_find_tile_edges(*tile, max_distance) for tile in zip(*arrays)]
            yield pa.record_batch(
                list(_spanning_forest(np.hstack(edges))), ["source", "target"]
            )

    # Repartition because Spark sizes tasks by input bytes, but each row explodes into dozens.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    repartitioned = fingerprints.repartition(num_partitions, xxhash64("fingerprint"))
    tiles = _build_tiles(
        _replicate_by_anchor(repartitioned, max_distance // 2), tile_size
    )
    return tiles.mapInArrow(find_edges, "source long, target long")


def _group_near_duplicates(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint`` with its group's canonical key (``first``)."""
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def hash_batch(texts: list[bytes]) -> list[tuple]:
        return [(simhash(text, shingle_words),) for text in texts]

    keyed = docs.select(document_key(), "text")
    hashed = stage(
        map_values(keyed, text_bytes(), lambda: hash_batch, "fingerprint long", ["key"])
    )
    edges = hamming_edges(hashed.select("fingerprint").distinct(), max_distance)
    components = components_by_joins(edges).withColumnRenamed("node", "fingerprint")

    def assign_components(fingerprints: DataFrame) -> DataFrame:
        labeled = fingerprints.join(components.hint("merge"), "fingerprint", "left")
        return labeled.withColumn("component", coalesce("component", "fingerprint"))

    members = stage(
        with_group_totals(hashed, ["fingerprint"], [], ["key"], assign_components)
    )
    canonical_key = min_by("key", struct(isnull("key.doc_id"), "key")).alias("first")
    return with_group_totals(members, ["component"], [canonical_key], ["key"])


def _replicate_by_anchor(fingerprints: DataFrame, threshold: int) -> DataFrame:
    """Replicate each fingerprint to every anchor within the covering radius plus ``threshold``.

    A word's syndrome is the XOR of i + 1 over its set bits i, and anchors are the words with
    syndrome zero. A flip mask therefore maps a word to an anchor exactly when their syndromes match.
    """
    flip_masks = [[] for _ in range(_CODE_LENGTH + 1)]
    for num_flips in range(_COVERING_RADIUS + threshold + 1):
        for bits in combinations(range(_CODE_LENGTH), num_flips):
            flip_masks[reduce(xor, (bit + 1 for bit in bits), 0)].append(
                sum(1 << bit for bit in bits)
            )

    syndrome = lit(0)
    for parity_bit in (1 << power for power in range(_CODE_LENGTH.bit_length())):
        parity_mask = sum(
            1 << bit for bit in range(_CODE_LENGTH) if (bit + 1) & parity_bit
        )
        syndrome += bit_count(col("word").bitwiseAND(parity_mask)) % 2 * parity_bit

    # Tag each half with an extra high bit so that the two halves' anchors cannot collide.
    tag = 1 << _CODE_LENGTH
    halves = [
        shiftright("fingerprint", 32 * half).bitwiseAND(tag - 1) + half * tag
        for half in (0, 1)
    ]
    flip_lookup = from_json(lit(str(flip_masks)), "array<array<long>>")
    return (
        fingerprints.select("fingerprint", explode(array(halves)).alias("word"))
        .withColumn("flip", explode(flip_lookup[syndrome]))
        .select(
            "fingerprint",
            col("word").bitwiseXOR(col("flip")).alias("anchor"),
            (bit_count("flip") <= _COVERING_RADIUS).alias("at_home"),
        )
    )


def _build_tiles(replicas: DataFrame, tile_size: int) -> DataFrame:
    """Split each anchor's candidate pairs into bounded-size tiles.

    Together, an anchor's tiles cover the cross product of its home fingerprints (``residents``)
    and all fingerprints replicated to it (``visitors``).
    """
    count_aggs = [count_if("at_home").alias("homes"), count("*").alias("arrivals")]
    has_pairs = (col("homes") > 0) & (col("arrivals") > 1)
    with_counts = with_group_totals(
        replicas,
        ["anchor"],
        count_aggs,
        ["fingerprint"],
        lambda anchors: anchors.filter(has_pairs),
    )

    def explode_buckets(count_col: str, single_bucket: Column) -> Column:
        num_buckets = ceil(col(count_col) / tile_size)
        bucket = array(pmod(xxhash64("fingerprint"), num_buckets))
        return explode(
            when(single_bucket, bucket).otherwise(sequence(lit(0), num_buckets - 1))
        )

    is_home_side = col("resident")
    fingerprint = col("fingerprint")
    join_sides = when(col("at_home"), lit([True, False])).otherwise(lit([False]))
    return (
        with_counts.withColumn("resident", explode(join_sides))
        .withColumn("row", explode_buckets("homes", is_home_side))
        .withColumn("column", explode_buckets("arrivals", ~is_home_side))
        .groupBy("anchor", "row", "column")
        .agg(
            collect_list(when(is_home_side, fingerprint)).alias("residents"),
            collect_list(when(~is_home_side, fingerprint)).alias("visitors"),
        )
        .select("residents", "visitors")
    )


def _find_tile_edges(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> np.ndarray:
    """Find a tile's pairs within ``max_distance``, reducing dense results to a spanning forest."""
    distances = np.bitwise_count((left[:, None] ^ right).view(np.uint64))
    rows, columns = np.nonzero((distances > 0) & (distances <= max_distance))
    edges = np.stack([left[rows], right[columns]])
    return _spanning_forest(edges) if len(rows) > len(right) else edges


def _spanning_forest(edges: np.ndarray) -> np.ndarray:
    """Reduce a (2, n) edge array to one edge from each non-root node to its component's minimum."""
    nodes = np.unique(edges)
    roots = nodes[label_components(len(nodes), *np.searchsorted(nodes, edges))]
    return np.stack([nodes, roots])[:, nodes != roots]
