"""Predefined queries that run each operator on a corpus directory with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    octet_length,
    sha2,
    size,
    transform,
    unhex,
    when,
)

from hooptrace.llm import (
    exact_dedup,
    language,
    line_dedup,
    mixing,
    pieces,
    secret_scan,
    sharding,
    simhash,
    toxicity,
)
from hooptrace.llm.corpus import in_fold, read_documents, read_labels, text_or_empty
from hooptrace.storage import stage

SHARDS = 40

# Standard data mix. Unlisted sources default to the web domain.
DOMAIN_SOURCES = {
    "reference": ("src1", "src2", "src3"),
    "books": ("src4", "src5", "src6", "src7"),
    "news": ("src8", "src9", "src10", "src11"),
}
DOMAIN_WEIGHTS = {"web": 0.4, "reference": 0.2, "books": 0.25, "news": 0.15}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.2, "fr": 0.15, "es": 0.15}
OTHER_LANGUAGE_WEIGHT = 0.02

EXACT_DUPLICATES_SQL = r"""
SELECT doc_id,
       min(doc_id) OVER copies AS keep_id,
       count(*) OVER copies AS group_size,
       doc_id IS NOT DISTINCT FROM min(doc_id) OVER copies AS kept,
       sha256(spaced) AS text_sha256
FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS spaced
      FROM documents)
WINDOW copies AS (PARTITION BY spaced)
"""


def train_toxicity_model(
    spark: SparkSession, corpus_dir: str
) -> toxicity.ToxicityModel:
    """Train the toxicity classifier on two thirds of the labels, holding out the rest."""
    labels = read_labels(spark, corpus_dir).filter(~_is_toxicity_holdout())
    return toxicity.train(read_documents(spark, corpus_dir), labels)


def toxicity_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document for toxicity and flag whether it is in the holdout set."""
    scored = toxicity.score(
        read_documents(spark, corpus_dir), train_toxicity_model(spark, corpus_dir)
    )
    return scored.select(
        "doc_id", _is_toxicity_holdout().alias("held_out"), "score", "predicted"
    )


def exact_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group exact duplicates after collapsing whitespace, and flag the document to keep."""
    text = exact_dedup.collapse_whitespace(text_or_empty())
    docs = read_documents(spark, corpus_dir).select("doc_id", text.alias("text"))
    groups = exact_dedup.find_exact_duplicates(
        docs.withColumn("text_sha256", sha2("text", 256))
    )
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def balanced_shards(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing row counts and co-locating equal texts."""
    docs = stage(
        read_documents(spark, corpus_dir).select(
            "doc_id",
            (octet_length(text_or_empty()).cast("long") + 16).alias("size"),
            crc32(text_or_empty()).alias("text_crc32"),
            unhex(sha2(text_or_empty(), 256)).alias("digest"),
        )
    )
    links = sharding.build_group_links(docs, "digest")
    return sharding.assign_shards(docs.drop("digest"), links, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group near duplicates by SimHash of three-word shingles, with Hamming distance at most 3."""
    return simhash.near_duplicate_groups(read_documents(spark, corpus_dir))


def token_digests(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    encoded = pieces.round_trip(
        read_documents(spark, corpus_dir), pieces.Vocabulary.load()
    )
    return with_token_digests(encoded).drop("ids")


def with_token_digests(encoded: DataFrame) -> DataFrame:
    """Add ``n_tokens`` and ``ids_sha256``, and replace ``decoded`` with ``decoded_sha256``."""
    decimal_ids = array_join(col("ids").cast("array<string>"), " ")
    return encoded.withColumns(
        {
            "n_tokens": size("ids").cast("long"),
            "ids_sha256": sha2(decimal_ids, 256),
            "decoded_sha256": sha2("decoded", 256),
        }
    ).drop("decoded")


def build_standard_recipe() -> mixing.Recipe:
    """Build a recipe splitting the corpus word count by domain, language, then evenly by source."""
    cases = [
        when(col("source").isin(*srcs), domain)
        for domain, srcs in DOMAIN_SOURCES.items()
    ]
    levels = [
        mixing.Level(coalesce(*cases, lit("web")), DOMAIN_WEIGHTS),
        mixing.Level("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        mixing.Level("source"),
    ]
    return mixing.Recipe(levels)


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return one row per document occurrence in the standard mix, with its leaf's quota."""
    plan = mixing.build_mixing_plan(
        read_documents(spark, corpus_dir), build_standard_recipe()
    )
    level_names = ("domain", "lang", "source")
    level_cols = [
        col("path")[depth].alias(name) for depth, name in enumerate(level_names)
    ]
    return plan.select(
        "doc_id", *level_cols, "epoch", "tokens", "taken_tokens", "quota"
    )


def without_repeated_lines(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Remove previously seen runs of lines from each document and report their positions."""
    return line_dedup.drop_repeated_runs(
        read_documents(spark, corpus_dir).select("doc_id", "text")
    )


def languages(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Predict each document's language, training on 80% of the corpus and holding out the rest."""
    docs = read_documents(spark, corpus_dir)
    held_out = in_fold(0, folds=5)
    predicted = language.identify(docs, language.train(docs.filter(~held_out)))
    return predicted.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "code_bits"
    )


def secret_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return per-document secret counts, a digest of known-format spans, and all spans as text."""

    def count_spans(kind: str) -> Column:
        matching_spans = F.filter("secrets", lambda span: span["kind"] == kind)
        return size(matching_spans).cast("long").alias(f"n_{kind}")

    def serialize_spans(spans: Column | str) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    format_spans = F.filter("secrets", lambda span: span["kind"] != secret_scan.ENTROPY)
    scanner = secret_scan.Scanner(whole_matches=True)
    return secret_scan.find_secrets(read_documents(spark, corpus_dir), scanner).select(
        "doc_id",
        *(count_spans(fmt.kind) for fmt in secret_scan.FORMATS),
        sha2(serialize_spans(format_spans), 256).alias("base_sha256"),
        serialize_spans("secrets").alias("spans"),
        count_spans(secret_scan.ENTROPY),
    )


def _is_toxicity_holdout() -> Column:
    return in_fold(1, folds=3)
