"""Test the prefix-table tokenizer against the SentencePiece library."""

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from hooptrace.llm import pieces
from tests.llm.support import corpus_with_conflicting_columns, corpus, edge_case_rows

EDGE_CASE_STRINGS = [
    " ",
    "  ",
    " " * 17,
    "▁",
    "\n",
    "\r",
    "a",
    "aa",
    "the",
    "-",
    "=",
    "*",
    "é",
    "🙂",
    "<s>",
]
many_examples = settings(
    max_examples=600, deadline=None, database=None, derandomize=True
)


@pytest.fixture(scope="module")
def vocabulary():
    return pieces.Vocabulary.load()


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return pieces.Encoder(vocabulary)


@pytest.fixture(scope="module")
def decoder(vocabulary):
    return pieces.Decoder(vocabulary)


@many_examples
@given(
    st.text() | st.lists(st.sampled_from(EDGE_CASE_STRINGS), max_size=60).map("".join)
)
def test_encode_matches_sentencepiece_on_arbitrary_text(encoder, library, text):
    assert encoder.encode(text).tolist() == library.encode(text, add_eos=True)


def test_encode_matches_sentencepiece_on_concatenated_pieces_and_long_runs(
    vocabulary, encoder, library
):
    vocab_pieces = list(vocabulary.ids)
    texts = [
        vocab_pieces[i * 7 % len(vocab_pieces)] + piece + vocab_pieces[-i]
        for i, piece in enumerate(vocab_pieces)
    ]
    texts += [
        fragment * count + "x"
        for fragment in EDGE_CASE_STRINGS
        for count in (*range(1, 70), 3001)
    ]
    assert [encoder.encode(text).tolist() for text in texts] == library.encode(
        texts, add_eos=True
    )


def test_prefix_table_stores_last_piece_of_each_prefix(vocabulary, library):
    word = "uncharacteristically"
    last_pieces = [
        library.encode(word[:end], out_type=str)[-1] for end in range(1, len(word) + 1)
    ]
    table = pieces.PrefixTable(vocabulary).last_pieces(f" {word}")
    assert table[1:] == [piece.replace("▁", " ") for piece in last_pieces]


@many_examples
@given(
    st.lists(
        st.integers(0, 31_999) | st.integers(0, 280) | st.sampled_from([0, 1, 2, 28705])
    )
)
def test_decode_matches_sentencepiece_on_arbitrary_ids(decoder, library, ids):
    assert decoder.decode(ids) == library.decode(ids)


def test_handles_edge_case_rows(spark, vocabulary, library):
    docs = corpus_with_conflicting_columns(spark, edge_case_rows())
    keep_columns = ["text", "ids", "odd.name"]
    one_pass_df = pieces.round_trip(docs, vocabulary, keep_columns)
    two_pass_df = pieces.decode(
        pieces.encode(docs, vocabulary, keep_columns), vocabulary, keep_columns
    )
    for rows in (one_pass_df.collect(), two_pass_df.collect()):
        assert len(rows) == len(edge_case_rows())
        for row in rows:
            assert row.ids == library.encode(row.text or "", add_eos=True)
            assert row.decoded == (row.text or "").replace("▁", " ")


def test_handles_null_token_ids_and_empty_corpus(spark, vocabulary):
    rows = [(1, None), (2, []), (3, [None, 2])]
    encoded_df = spark.createDataFrame(rows, "doc_id int, ids array<int>")
    assert {row.decoded for row in pieces.decode(encoded_df, vocabulary).collect()} == {
        ""
    }
    assert pieces.round_trip(corpus(spark, []), vocabulary).isEmpty()
