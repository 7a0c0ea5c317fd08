"""Test token quotas against hand-computed values, and the document sampling that fills them."""

from collections import Counter, defaultdict
from dataclasses import replace

import pytest

from hooptrace.llm.mixing import (
    Level,
    Recipe,
    compute_leaf_quotas,
    mix,
    build_mixing_plan,
)
from hooptrace.storage import stage
from tests.llm.support import (
    assert_native,
    row_multiset,
    corpus_with_conflicting_columns,
    corpus,
    edge_case_rows,
    random_text,
)

SOURCE_SIZES = {
    "web/en/a": 10,
    "web/en/b": 500,
    "web/de/a": 500,
    "books/en/c": 1000,
    "spam/en/d": 90,
}
LEVELS = [
    Level("domain", {"spam": 0}),
    Level("lang", {("web", "en"): 3}),
    Level("source"),
]


@pytest.mark.parametrize(
    "budget, expected",
    [
        (0, [0, 0, 0, 0]),
        (32, [6, 6, 4, 16]),
        # Leftover tokens are allocated by largest remainder, with ties broken by name.
        (35, [7, 6, 4, 18]),
        # The small source's shortfall goes to its sibling; other leaves are unaffected.
        (800, [10, 290, 100, 400]),
        # web/en is exhausted, so its shortfall goes to web/de rather than to books.
        (1600, [10, 500, 290, 800]),
        # The books domain is exhausted.
        (2005, [10, 500, 495, 1000]),
        (9999, [10, 500, 500, 1000]),
    ],
)
def test_reallocates_shortfall_to_siblings_before_ancestors(spark, budget, expected):
    rows = [
        (path.split("/"), available_tokens)
        for path, available_tokens in SOURCE_SIZES.items()
    ]
    leaves_df = stage(spark.createDataFrame(rows, "path array<string>, supply long"))
    quotas_df = compute_leaf_quotas(
        leaves_df, Recipe(LEVELS, tokens=budget, max_epochs=1)
    )
    assert_native(quotas_df)
    actual = {"/".join(path): quota for path, quota in quotas_df.collect()}
    assert actual == dict(zip(SOURCE_SIZES, expected))


def test_each_leaf_samples_prefix_of_seeded_epoch_order(spark):
    rows = [(i, random_text(i, 5 + i % 7)) for i in range(220)]
    docs = corpus(spark, rows, source=["small"] * 20 + ["large"] * 200)
    recipe = Recipe([Level("source")], tokens=800, max_epochs=4)
    plan = build_mixing_plan(docs, recipe).collect()

    tokens_by_source = Counter()
    ids_by_epoch = defaultdict(list)
    for row in plan:
        tokens_by_source[row.path[0]] += row.taken_tokens
        ids_by_epoch[row.path[0], row.epoch].append(row.doc_id)
    assert tokens_by_source == {"small": 400, "large": 400}
    assert set(ids_by_epoch) == {("small", 0), ("small", 1), ("small", 2), ("large", 0)}
    assert (
        sorted(ids_by_epoch["small", 0])
        == sorted(ids_by_epoch["small", 1])
        == list(range(20))
    )
    assert sum(row.taken_tokens < row.tokens for row in plan) <= 2

    samples = Counter((row.doc_id, row.epoch) for row in plan)
    assert row_multiset(mix(docs.repartition(7), recipe), "doc_id", "epoch") == samples
    assert (
        row_multiset(
            build_mixing_plan(docs, replace(recipe, tokens=900)), "doc_id", "epoch"
        )
        > samples
    )
    assert (
        row_multiset(
            build_mixing_plan(docs, replace(recipe, seed=1)), "doc_id", "epoch"
        )
        != samples
    )


def test_handles_edge_case_rows(spark):
    docs = corpus_with_conflicting_columns(
        spark, edge_case_rows(), source=[None] * 6 + ["a"] * 6
    )
    mixed_df = mix(docs, Recipe([Level("source")], share=5.0))
    nonblank_rows = {row for row in edge_case_rows() if (row[1] or "").strip()}
    expected = {(*row, "mine", epoch): 1 for row in nonblank_rows for epoch in (0, 1)}
    assert row_multiset(mixed_df, "doc_id", "text", "path", "epoch") == expected


def test_handles_empty_corpus(spark):
    assert mix(corpus(spark, [], source=[]), Recipe([Level("source")])).isEmpty()
