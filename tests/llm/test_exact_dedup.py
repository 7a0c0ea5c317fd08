"""Test radix-partitioned exact deduplication against a reference that groups by full text."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col

from hooptrace.llm import queries
from hooptrace.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    collapse_whitespace,
)
from tests.llm.support import (
    row_multiset,
    corpus_with_conflicting_columns,
    corpus,
    edge_case_rows,
)
from tests.support import assert_same_rows, run_sql


def expected_groups(rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[text or ""].append(doc_id)
    expected = Counter()
    for ids in ids_by_text.values():
        keep_id = min((doc_id for doc_id in ids if doc_id is not None), default=None)
        expected.update(
            (doc_id, keep_id, len(ids), doc_id == keep_id) for doc_id in ids
        )
    return expected


def collect_groups(groups_df):
    return row_multiset(groups_df, "doc_id", "keep_id", "group_size", "kept")


@pytest.mark.parametrize("first_digit", [1, 128])
def test_distinguishes_texts_with_shared_prefixes_and_suffixes(spark, first_digit):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices(["a", "é", "\0", "a" * 8], k=i % 5)) for i in range(400)
    ]
    rows = [(index // 2, text) for index, text in enumerate(texts)]
    assert collect_groups(
        find_exact_duplicates(corpus(spark, rows), first_digit)
    ) == expected_groups(rows)


def test_handles_edge_case_rows_and_long_texts_differing_only_in_suffix(spark):
    long_text = edge_case_rows()[-1][1]
    rows = [
        *edge_case_rows(),
        (20, long_text),
        (21, long_text + "x"),
        (22, long_text[:-1] + "x"),
    ]
    groups_df = find_exact_duplicates(corpus_with_conflicting_columns(spark, rows))
    assert collect_groups(groups_df) == expected_groups(rows)
    assert row_multiset(groups_df, "node", "fields", "`odd.name`") == {
        ("mine",) * 3: len(rows)
    }


def test_keeps_one_row_per_distinct_text(spark):
    rows = [
        (1, "a"),
        (1, "a"),
        (2, "a"),
        (2, "b"),
        (None, "b"),
        (None, "c"),
        (3, None),
        (4, ""),
    ]
    deduped_df = drop_exact_duplicates(corpus_with_conflicting_columns(spark, rows))
    assert row_multiset(deduped_df, "doc_id", "text") == Counter(
        [(1, "a"), (2, "b"), (None, "c"), (3, None)]
    )


def test_handles_empty_corpus(spark):
    assert find_exact_duplicates(corpus(spark, [])).isEmpty()


def test_collapses_only_ascii_whitespace_without_trimming(spark):
    docs = corpus(spark, [(1, " a\t\n b\x0bc\xa0d  ")])
    assert docs.select(collapse_whitespace(col("text"))).first()[0] == " a b c\xa0d "


def test_query_matches_reference_sql(spark, seasons):
    data_dir = f"{seasons}/sf0.01"
    expected = run_sql(data_dir, queries.EXACT_DUPLICATES_SQL)
    assert_same_rows(queries.exact_duplicates(spark, data_dir), expected)
