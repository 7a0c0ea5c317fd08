"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables.
All stages but the last return the ``documents`` schema and drop any extra columns. Null and empty
texts are filtered like any other text, are treated as duplicates of each other, and are excluded
from the mix because they have no tokens. An empty input produces an empty result.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from hooptrace.llm import line_dedup, mixing, pieces, queries, simhash, toxicity
from hooptrace.llm.corpus import DOCUMENT_COLUMNS, WORD_PATTERN
from hooptrace.llm.runs import run_stages
from hooptrace.settings import session_builder
from hooptrace.storage import scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    model = queries.train_toxicity_model(spark, sf_dir)
    return toxicity.drop_toxic(docs.select(*DOCUMENT_COLUMNS), model)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate line runs, update ``n_chars`` and drop documents left with no words."""
    cleaned = line_dedup.drop_repeated_runs(docs.select(*DOCUMENT_COLUMNS))
    has_removed_lines = col("removed_lines") > 0
    return (
        cleaned.filter(~has_removed_lines | col("text").rlike(WORD_PATTERN))
        .withColumn(
            "n_chars", when(has_removed_lines, length("text")).otherwise(col("n_chars"))
        )
        .select(*DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the row with the smallest id per SimHash group."""
    return simhash.drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the corpus to the standard mix. A document used in two epochs appears twice."""
    mixed = mixing.mix(docs.select(*DOCUMENT_COLUMNS), queries.build_standard_recipe())
    return mixed.select(*DOCUMENT_COLUMNS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ``ids``, ``n_tokens`` and digests of its ids and decoded text."""
    encoded = pieces.round_trip(
        docs, pieces.Vocabulary.load(), keep=["doc_id", "lang", "source"]
    )
    return queries.with_token_digests(encoded)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, passing results between stages as Parquet.

    If ``output`` is given, stage tables are persisted there and an interrupted run resumes after
    the last completed stage. Otherwise they are written to a scratch directory.
    """
    results = run_stages(
        spark, STAGES, sf_dir, output or scratch_folder(spark, "corpus")
    )
    last_stage_name, _ = STAGES[-1]
    return results[last_stage_name]


def main() -> None:
    """Run or resume the pipeline from the command line and print each stage's output row count."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and encode a corpus."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the folder that gets one table per stage")
    args = parser.parse_args()
    spark = session_builder("corpus-pipeline").getOrCreate()
    for name, df in run_stages(spark, STAGES, args.corpus, args.output).items():
        print(f"{name}: {df.count()} rows")


if __name__ == "__main__":
    main()
