"""Test PPM code lengths against a reference coder and language ID accuracy on held-out data."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from hooptrace.llm import language, queries
from hooptrace.llm.corpus import read_documents
from tests.llm.support import (
    row_multiset,
    corpus_with_conflicting_columns,
    corpus,
    edge_case_rows,
)

TRAINING_TEXTS = {
    "abracadabra, said the cat": "en",
    "the bat sat on the hat": "en",
    "über den Dächern der Stadt": "de",
    "ignored": None,
    None: "xx",
}


def reference_bits(training_texts, text, order):
    context_counts = defaultdict(Counter)
    for training_text in training_texts:
        data = b"\xff" * order + training_text.encode()
        for i in range(order, len(data)):
            for length in range(order + 1):
                context_counts[data[i - length : i]][data[i]] += 1

    bits, data = 0.0, b"\xff" * order + text.encode()
    for i in range(order, len(data)):
        excluded = set()
        for length in range(order, -1, -1):
            counts = context_counts.get(data[i - length : i])
            if not counts:
                continue
            total = sum(n for byte, n in counts.items() if byte not in excluded) + len(
                counts
            )
            bits += math.log2(total / counts.get(data[i], len(counts)))
            if data[i] in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def train_model(spark, order=3, **options):
    docs = corpus(
        spark, list(enumerate(TRAINING_TEXTS)), lang=list(TRAINING_TEXTS.values())
    )
    return language.train(docs, order, **options)


@pytest.mark.parametrize("order", [0, 3, 6])
def test_code_lengths_match_reference_and_probabilities_sum_to_one(spark, order):
    tree = language.ContextTree(*train_model(spark, order).statistics["en"], order)
    english_texts = [text for text, lang in TRAINING_TEXTS.items() if lang == "en"]
    texts = ["the cat said abba", "", "zürich", "t"]
    bits = language.compute_text_code_lengths(
        [text.encode() for text in texts], [tree], order
    )
    assert bits[:, 0] == pytest.approx(
        [reference_bits(english_texts, text, order) for text in texts]
    )
    for context in (b"abraca", b"xxxthe", b"zzzzzz"):
        ngrams = (int.from_bytes(context) << 8) + np.arange(256)
        assert np.exp2(-tree.code_lengths(ngrams)).sum() == pytest.approx(1)


def test_chunking_preserves_code_length_of_long_text(spark):
    tree = language.ContextTree(*train_model(spark).statistics["en"], 3)
    texts = [b"the cat " * count for count in (1, 2, 400_000)]
    single_bits, double_bits, long_bits = language.compute_text_code_lengths(
        texts, [tree], 3
    )[:, 0]
    assert long_bits == pytest.approx(
        single_bits + 399_999 * (double_bits - single_bits), rel=1e-9
    )


def test_handles_edge_case_rows(spark):
    model = train_model(spark)
    assert list(model.statistics) == ["de", "en"]
    rows = [*edge_case_rows(), (30, "12 + 3"), (31, "the hat"), (32, "der Dächer")]
    predictions = language.identify(
        corpus_with_conflicting_columns(spark, rows), model, ["text", "score"]
    ).collect()
    assert len(predictions) == len(rows)
    for row in predictions:
        has_letters = any(map(str.isalpha, row.text or ""))
        assert (row.lang_pred != "und") == has_letters == (0.5 <= row.score <= 1)
    assert {("the hat", "en"), ("der Dächer", "de")} < {
        (row.text, row.lang_pred) for row in predictions
    }


def test_ngram_limit_retains_every_language(spark):
    statistics = train_model(spark, max_grams=30).statistics
    assert (
        len(statistics) == 2
        and sum(len(ngrams) for ngrams, _ in statistics.values()) == 30
    )


@pytest.mark.parametrize("order, max_grams", [(3, 30), (1, 1)])
def test_memory_limit_does_not_change_predictions(spark, order, max_grams):
    texts = [
        "the cat said abba",
        "zürich der Dächer",
        "t",
        "hat hat hat 🙂🙂",
        "12 + 3",
        "",
        None,
    ]
    rows = [*enumerate(texts), (0, texts[0]), (None, texts[1])]
    model = train_model(spark, order, max_grams=max_grams)
    predictions_df = language.identify(
        corpus_with_conflicting_columns(spark, rows),
        model,
        ["text", "odd.name", "score"],
    )
    assert predictions_df.columns == [
        "text",
        "odd.name",
        "lang_pred",
        "score",
        "code_bits",
    ]
    predictions = predictions_df.collect()
    assert Counter(row.text for row in predictions) == Counter(text for _, text in rows)
    texts_by_lang = {
        lang: [text for text in TRAINING_TEXTS if TRAINING_TEXTS[text] == lang]
        for lang in ("de", "en")
    }
    for text, _, lang_pred, *metrics in predictions:
        if any(map(str.isalpha, text or "")):
            bits = {
                lang: reference_bits(lang_texts, text, order)
                for lang, lang_texts in texts_by_lang.items()
            }
            best_lang = min(bits, key=bits.get)
            score = 1 / sum(
                2 ** (bits[best_lang] - lang_bits) for lang_bits in bits.values()
            )
            assert lang_pred == best_lang and metrics == pytest.approx(
                [score, bits[best_lang]], rel=1e-9
            )
        else:
            assert (lang_pred, *metrics) == ("und", 0, None)


def test_handles_empty_corpus(spark):
    model = language.train(corpus(spark, [], lang=[]))
    assert language.identify(corpus(spark, []), model).isEmpty()
    assert row_multiset(language.identify(corpus(spark, [(1, "a")]), model), "*") == {
        (1, "und", 0, None): 1
    }


def test_held_out_accuracy(spark, seasons):
    data_dir = f"{seasons}/sf0.01"
    predictions_df = queries.languages(spark, data_dir).join(
        read_documents(spark, data_dir), "doc_id"
    )
    rows = predictions_df.filter("held_out").select("lang", "lang_pred").collect()
    assert len(rows) > 150
    assert np.mean([lang == predicted for lang, predicted in rows]) > 0.97
