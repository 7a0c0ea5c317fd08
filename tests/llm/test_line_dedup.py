"""Test winnowing-based line deduplication against a brute-force search of all line spans."""

import random
from collections import Counter
from itertools import pairwise

import pytest

from hooptrace.llm.line_dedup import drop_repeated_runs
from tests.llm.support import (
    assert_native,
    row_multiset,
    corpus_with_conflicting_columns,
    corpus,
    edge_case_rows,
    random_text,
)


def brute_force(rows, min_lines, min_bytes, min_documents=5):
    doc_frequency = Counter(
        line for _, text in rows for line in set(map(str.strip, text.split("\n")))
    )
    seen, cleaned = set(), {}
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        nonblank_indices = [i for i, line in enumerate(lines) if line.strip()]
        removed = set()
        for start in range(len(nonblank_indices)):
            for stop in range(start + 1, len(nonblank_indices) + 1):
                run = tuple(lines[i].strip() for i in nonblank_indices[start:stop])
                is_long = len(run) >= min_lines or len("".join(run)) >= min_bytes
                is_frequent = len(run) == 1 and doc_frequency[run[0]] >= min_documents
                if run in seen and (is_long or is_frequent):
                    removed.update(nonblank_indices[start:stop])
                seen.add(run)
        for pair in pairwise(nonblank_indices):
            if removed.issuperset(pair):
                removed.update(range(*pair))
        cleaned[doc_id] = "\n".join(
            line for i, line in enumerate(lines) if i not in removed
        )
    return cleaned


@pytest.mark.parametrize(
    "min_lines, min_bytes", [(1, 99), (2, 99), (3, 99), (3, 9), (5, 14)]
)
def test_removes_all_repeated_runs_even_with_frequent_lines(
    spark, min_lines, min_bytes
):
    rng = random.Random(min_lines + min_bytes)
    lines = ["a", " a\r", "b", "cc", "ddd", "eeeee", "a long line", "", " "]
    rows = [(i, "\n".join(rng.choices(lines, k=rng.randrange(14)))) for i in range(150)]
    deduped_df = drop_repeated_runs(corpus(spark, rows), min_lines, min_bytes)
    assert dict(deduped_df.select("doc_id", "text").collect()) == brute_force(
        rows, min_lines, min_bytes
    )
    # No line can reach this document frequency threshold, so winnowing alone must find every run.
    thresholds = (min_lines, min_bytes, len(rows) + 1)
    winnowed_df = drop_repeated_runs(corpus(spark, rows), *thresholds)
    assert dict(winnowed_df.select("doc_id", "text").collect()) == brute_force(
        rows, *thresholds
    )


def test_removes_and_reports_repeated_runs_of_two_or_more_lines(spark):
    rows = [
        (1, "a\nb\nc\nd\nx\ny\nz"),
        (2, "new\na\nb\n\nc\nd\nown\nx\ny\nz"),
        (3, "a\nb\nend"),
    ]
    deduped_df = drop_repeated_runs(corpus(spark, rows))
    assert_native(deduped_df)
    first, second, third = deduped_df.orderBy("doc_id").collect()
    assert (first.text, third.text, third.removed_runs) == (rows[0][1], "end", [(0, 1)])
    assert (second.text, second.removed_lines) == ("new\nown", 8)
    assert second.removed_runs == [(1, 5), (7, 9)]


def test_keeps_only_first_occurrence_of_frequent_short_line(spark):
    rows = [(i, f"top {i}\n Share this page \nend {i}") for i in (None, 1, 2, 3, 4)]
    deduped_df = drop_repeated_runs(corpus(spark, rows))
    expected = [(*rows[0], 0), *((i, f"top {i}\nend {i}", 1) for i, _ in rows[1:])]
    assert row_multiset(deduped_df, "doc_id", "text", "removed_lines") == Counter(
        expected
    )


def test_keeps_infrequent_short_line_despite_duplicate_rows(spark):
    rows = [(i, f"Yes.\nown {i}\nYes.") for i in range(4)] * 3
    assert row_multiset(
        drop_repeated_runs(corpus(spark, rows)), "doc_id", "text"
    ) == Counter(rows)


def test_handles_edge_case_rows(spark):
    long_id, long_text = edge_case_rows()[-1]
    rows = [*edge_case_rows(), (9, f"top\n{long_text}\nbottom")]
    fully_duplicated = {(5, random_text(5, 60)), (long_id, long_text)}
    expected_df = corpus(
        spark, [(row[0], "") if row in fully_duplicated else row for row in rows]
    )
    deduped_df = drop_repeated_runs(corpus_with_conflicting_columns(spark, rows))
    assert row_multiset(deduped_df, "doc_id", "text") == row_multiset(
        expected_df, "doc_id", "text"
    )
    assert row_multiset(deduped_df, "key", "lines", "removed") == {
        ("mine",) * 3: len(rows)
    }


def test_handles_empty_corpus(spark):
    assert drop_repeated_runs(corpus(spark, [])).isEmpty()
