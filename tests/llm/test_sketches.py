"""Test bottom-k sketches against exact shingle sets."""

import pytest
from pyspark.sql.functions import col, lit

from hooptrace.llm import sketches
from tests.llm.support import (
    assert_native,
    corpus_with_conflicting_columns,
    corpus,
    edge_case_rows,
    random_text,
)


def shingles(text):
    words = (text or "").lower().encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def compute_resemblance_and_containment(spark, text_a, text_b, k):
    a, b = (sketches.sketch(lit(text).cast("string"), k) for text in (text_a, text_b))
    pair_df = spark.range(1).select(a.alias("a"), b.alias("b"))
    a, b = col("a"), col("b")
    return tuple(
        pair_df.select(
            sketches.jaccard_similarity(a, b, k), sketches.containment(a, b, k)
        ).first()
    )


def test_similarity_is_exact_for_small_sets(spark):
    assert compute_resemblance_and_containment(
        spark, "A b c d e f", "a b c d e f g h", 8
    ) == (0.5, 1.0)
    assert compute_resemblance_and_containment(
        spark, "a b c d e f g h", " a\tb  c d e f", 8
    ) == (0.5, 0.5)
    assert compute_resemblance_and_containment(spark, "ab c", "a bc", 8) == (0.0, 0.0)
    assert compute_resemblance_and_containment(spark, None, " ", 8) == (1.0, 1.0)
    assert compute_resemblance_and_containment(spark, "word", None, 8) == (0.0, 0.0)


def test_similarity_is_within_tolerance_for_large_sets(spark):
    words = random_text(1, 9000).split()
    text_a = " ".join(words[:4000])
    text_b = " ".join(words[1000:])
    a, b = shingles(text_a), shingles(text_b)
    expected = (len(a & b) / len(a | b), len(a & b) / len(a))
    assert compute_resemblance_and_containment(
        spark, text_a, text_b, 1024
    ) == pytest.approx(expected, abs=0.06)


def test_merged_sketches_of_overlapping_chunks_match_full_sketch(spark):
    words = random_text(2, 3000).split()
    rows = [(None, " ".join(words[start : start + 1004])) for start in (0, 1000, 2000)]
    sketches_df = sketches.with_sketches(corpus(spark, [*rows, (2, None)]))
    chunk_sketches = [sketches.sketch(lit(text)) for _, text in rows]
    full_sketch, merged_sketch = (
        spark.range(1)
        .select(
            sketches.sketch(lit(" ".join(words))).alias("whole"),
            sketches.merge(
                chunk_sketches[2], sketches.merge(chunk_sketches[0], chunk_sketches[1])
            ).alias("pairwise"),
        )
        .first()
    )
    assert merged_sketch == full_sketch
    assert dict(sketches.merge_sketches(sketches_df, ["doc_id"]).collect()) == {
        None: full_sketch,
        2: [],
    }


def test_handles_edge_case_rows(spark):
    sketches_df = sketches.with_sketches(
        corpus_with_conflicting_columns(spark, edge_case_rows())
    )
    assert_native(sketches_df)
    rows = sketches_df.withColumn(
        "hex", sketches.sketch_to_hex(col("sketch"))
    ).collect()
    assert len(rows) == len(edge_case_rows())
    for row in rows:
        count = len(shingles(row.text))
        assert (
            len(row.hex)
            == 16 * len(row.sketch)
            == 16 * min(count, sketches.SKETCH_SIZE)
        )
        tolerance = 0.25 if count >= sketches.SKETCH_SIZE else 0
        assert row.distinct_shingles == pytest.approx(count, rel=tolerance)


def test_handles_empty_corpus(spark):
    sketches_df = sketches.with_sketches(corpus(spark, []))
    assert sketches.merge_sketches(sketches_df, ["doc_id"]).isEmpty()
