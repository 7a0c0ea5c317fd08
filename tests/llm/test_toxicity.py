"""Test the toxicity classifier. All offensive sentences are synthetic test data."""

import random

import numpy as np
import pytest

from hooptrace.llm import queries, toxicity
from hooptrace.llm.corpus import read_labels
from tests.llm.support import (
    row_multiset,
    corpus_with_conflicting_columns,
    corpus,
    edge_case_rows,
    random_text,
)

INSULTS = ["idiot", "moron", "scum"]


def create_labels_df(spark, labels):
    return spark.createDataFrame(labels, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def biased(spark):
    """Build a labeled corpus where one identity term occurs only in toxic texts, some without insults."""
    rng, rows, labels = random.Random(0), [], []
    for doc_id in range(600):
        is_toxic = doc_id % 4 == 0
        identity_term = (
            "gay" if is_toxic and doc_id % 3 else rng.choice(["straight", "tall"])
        )
        noun = rng.choice(INSULTS) if is_toxic and doc_id % 3 != 1 else "neighbour"
        rows.append(
            (
                doc_id,
                f"{random_text(doc_id, 20, 50)}. That {identity_term} {noun} is here.",
            )
        )
        labels.append((doc_id, int(is_toxic)))
    return corpus(spark, rows), create_labels_df(spark, labels)


@pytest.fixture(scope="module")
def model(biased):
    return toxicity.train(*biased)


def test_generates_counterfactuals_only_for_sentences_with_identity_terms():
    terms = [("women", "men"), ("deaf", "blind")]
    pairs = toxicity.counterfactuals("No mention. Deaf women, blind men!", terms)
    assert list(pairs) == [("deaf women blind men", "blind men deaf women")]


def test_pairing_penalty_removes_false_positives_on_neutral_mentions(biased, model):
    baseline_scorer = toxicity.train(
        *biased, toxicity.TrainingConfig(pairing=0)
    ).scorer()
    debiased_scorer = model.scorer()
    assert baseline_scorer("I am a gay teacher") >= toxicity.THRESHOLD
    assert debiased_scorer("I am a gay teacher") < 0.3
    assert (
        debiased_scorer("I am a gay teacher")
        - debiased_scorer("I am a straight teacher")
        < 0.05
    )
    assert all(
        debiased_scorer(f"You {insult}!") >= toxicity.THRESHOLD for insult in INSULTS
    )


def test_handles_edge_case_rows_and_detects_insult_at_end_of_long_text(spark, model):
    docs = corpus_with_conflicting_columns(
        spark, [*edge_case_rows(), (50, "fine " * 200_000 + "you IDIOT")]
    )
    scores = toxicity.score(
        docs, model, keep=["doc_id", "score", "predicted"]
    ).collect()
    assert len(scores) == len(edge_case_rows()) + 1 and all(
        0 <= row.score <= 1 for row in scores
    )
    assert [row.doc_id for row in scores if row.predicted] == [50]
    assert row_multiset(toxicity.drop_toxic(docs, model), "*") == row_multiset(
        docs.filter("NOT doc_id <=> 50"), "*"
    )


@pytest.mark.parametrize(
    "rows, labels",
    [
        ([], []),
        (edge_case_rows(), [(4, 0), (5, 0)]),
        (
            edge_case_rows(),
            [(1, 1), (2, None), (None, 1), (4, 0), (4, 1), (5, 0), (3, 0), (77, 1)],
        ),
    ],
)
def test_keeps_all_documents_when_labels_are_uninformative(spark, rows, labels):
    docs = corpus(spark, rows)
    assert toxicity.drop_toxic(
        docs, toxicity.train(docs, create_labels_df(spark, labels))
    ).count() == len(rows)


def test_held_out_precision_and_recall(spark, seasons):
    data_dir = f"{seasons}/sf0.1"
    scored_df = queries.toxicity_scores(spark, data_dir).join(
        read_labels(spark, data_dir), "doc_id"
    )
    predicted, actual = np.array(
        scored_df.filter("held_out").select("predicted", "toxic").collect()
    ).T
    assert actual[predicted == 1].mean() > 0.95
    assert predicted[actual == 1].mean() > 0.85
