"""Test each stage of the corpus pipeline. All injected texts are synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from hooptrace.llm import pieces
from hooptrace.llm.corpus import DOCUMENT_COLUMNS
from hooptrace.storage import stage
from tests.llm.support import (
    corpus_with_conflicting_columns,
    edge_case_rows,
    random_text,
)


def write_corpus(spark, data_dir, rows, labels):
    langs = [("en", "de", None)[len(text or "") % 3] for _, text in rows]
    docs = corpus_with_conflicting_columns(
        spark, rows, lang=langs, source=[None] * len(rows)
    )
    docs.withColumn("n_chars", length("text").cast("long")).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    clean = [(doc_id, random_text(doc_id, 120)) for doc_id in range(100, 160)]
    toxic = [
        (doc_id, random_text(doc_id, 120) + " idiot moron")
        for doc_id in range(200, 220)
    ]
    duplicates = [
        (300, random_text(100, 120)),
        (301, random_text(101, 120, per_line=7).upper()),
        (302, random_text(302, 48) + "\n" + random_text(102, 60)),
    ]
    labels = [(doc_id, int(doc_id >= 200)) for doc_id, _ in clean + toxic[:15]]
    rows = [*edge_case_rows(), *clean, *toxic, *duplicates]
    data_dir = write_corpus(spark, tmp_path_factory.mktemp("corpus"), rows, labels)

    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    results = {"input": docs.collect()}
    for name, transform in corpus_pipeline.STAGES:
        docs = stage(transform(spark, docs, data_dir))
        results[name] = docs.collect()
    return results


def dropped_ids(before, after):
    return Counter(row.doc_id for row in before) - Counter(row.doc_id for row in after)


def test_toxicity_filter_drops_only_toxic_documents(outputs):
    assert set(dropped_ids(outputs["input"], outputs["toxicity"])) == set(
        range(200, 220)
    )


def test_line_dedup_removes_repeated_passages_and_fully_duplicated_documents(outputs):
    assert dropped_ids(outputs["toxicity"], outputs["line_dedup"]) == {300: 1, 5: 1}
    (trimmed_doc,) = (row for row in outputs["line_dedup"] if row.doc_id == 302)
    assert (trimmed_doc.text, trimmed_doc.n_chars) == (
        random_text(302, 48),
        len(random_text(302, 48)),
    )


def test_keeps_one_document_per_near_duplicate_group(outputs):
    dropped = dropped_ids(outputs["line_dedup"], outputs["simhash_near_dedup"])
    assert dropped == {301: 1, 2: 1, 3: 1, 4: 1, None: 1}


def test_tokenizer_encodes_source_mixing_output(outputs):
    assert set(outputs["source_mixing"]) < set(outputs["simhash_near_dedup"])
    decoder = pieces.Decoder(pieces.Vocabulary.load())
    decoded = Counter(
        (row.doc_id, decoder.decode(row.ids)) for row in outputs["sentencepiece"]
    )
    mixed = Counter(
        (row.doc_id, row.text.replace("▁", " ")) for row in outputs["source_mixing"]
    )
    assert decoded == mixed
    assert max(decoded.values()) == 2


def test_intermediate_stages_return_document_columns(outputs):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert tuple(outputs[name][0].asDict()) == DOCUMENT_COLUMNS


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
