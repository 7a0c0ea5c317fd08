"""A toxicity classifier regularised to be insensitive to identity terms.

The model is a sparse logistic regression over words, prefixes and suffixes. Training adds the
counterfactual logit pairing of Garg et al., "Counterfactual Fairness in Text Classification through
Robustness" (2019): identity terms in the labelled sentences are swapped, and any change in the
logit is penalised. This keeps mentions of frequently targeted groups from predicting toxicity.
"""

import random
import re
import zlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    desc,
    lit,
    log,
    when,
    xxhash64,
)

from hooptrace.llm.batches import map_values, split_batches, text_bytes
from hooptrace.llm.corpus import text_or_empty
from hooptrace.storage import stage

# Groups of interchangeable identity terms, covering gender, orientation, religion, origin, and
# age or ability.
IDENTITY_TERMS = (
    ("woman", "man", "girl", "boy"),
    ("women", "men", "girls", "boys"),
    ("female", "male", "nonbinary", "transgender", "trans", "cisgender"),
    ("gay", "lesbian", "bisexual", "queer", "homosexual", "heterosexual", "straight"),
    (
        "muslim",
        "christian",
        "jewish",
        "hindu",
        "buddhist",
        "sikh",
        "catholic",
        "atheist",
    ),
    (
        "muslims",
        "christians",
        "jews",
        "hindus",
        "buddhists",
        "sikhs",
        "catholics",
        "atheists",
    ),
    ("black", "white", "asian", "latino", "hispanic", "arab", "indigenous"),
    ("african", "european", "american", "mexican", "chinese", "indian"),
    ("immigrants", "refugees", "foreigners", "citizens"),
    ("elderly", "young", "disabled", "deaf", "blind", "autistic"),
)

THRESHOLD = 0.7

_SEPARATORS = bytes(
    byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)
)
_BLOCK = re.compile(rb".{1,262144}[^ ]*", re.DOTALL)
_SENTENCE = re.compile(r"[^.!?\n]+")
_MIN_AFFIX_LENGTH = 4
_FILTER_SIZE = 2**20
_MAX_ITERATIONS = 400
_MAX_STEP_SIZE = 0.25

# Feature counts are capped at this value so that length alone cannot make a text toxic.
_SATURATION = 3

# Critical value of the G statistic at p = 0.001.
_G_TEST_CRITICAL_VALUE = 10.83


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    Training uses at most ``max_examples`` labelled documents, sampled by a hash of their ids, and
    the ``max_features`` most informative features. Together these bound memory usage. ``sparsity``
    is the weight of the L1 penalty relative to the loss of one document. ``pairing`` is the weight
    of the mean squared logit difference between counterfactual pairs relative to the mean loss.
    """

    max_examples: int = 30_000
    max_features: int = 1_000
    sparsity: float = 0.3
    pairing: float = 1.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS
    seed: int = 0


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    """A fitted model: sorted feature hashes (``features``), their ``weights`` and a ``bias``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scorer(self) -> Callable[[str], float]:
        """Return a function that predicts the probability that a text is toxic."""
        vectorise = _make_vectoriser(self.features)

        def predict_proba(text: str) -> float:
            indices, values = vectorise(text)
            return float(_sigmoid(self.bias + self.weights[indices] @ values))

        return predict_proba


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model to the documents that ``labels`` marks as ``toxic`` (1) or not (0).

    Null ids and null labels are ignored. An id with conflicting labels is treated as toxic, and an
    id with multiple texts uses the first in sort order. A model trained without toxic examples
    classifies every text as non-toxic.
    """
    examples = stage(_sample_training_examples(docs, labels, config))
    features = _select_features(examples, config.max_features)

    def make_batch_vectoriser() -> Callable:
        vectorise = _make_vectoriser(features)
        return lambda texts: [
            vectorise(text.decode(errors="replace")) for text in texts
        ]

    schema = "columns array<int>, values array<float>"
    vectors = map_values(
        examples, text_bytes(), make_batch_vectoriser, schema, ["doc_id", "toxic"]
    )
    penalty = config.pairing * _counterfactual_penalty_matrix(
        examples, features, config
    )
    weights, bias = _fit(vectors.toArrow().sort_by("doc_id"), penalty, config.sparsity)
    return ToxicityModel(features[weights != 0], weights[weights != 0], bias)


def score(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = THRESHOLD,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Score each row's full text, returning the ``keep`` columns, ``score`` and ``predicted``.

    The score depends only on the text, so duplicate rows get the same result. Null or empty text is
    scored on the bias alone. Columns in ``keep`` with the output names are replaced.
    """

    def make_batch_scorer() -> Callable:
        predict_proba = model.scorer()
        return lambda texts: [
            (predict_proba(text.decode(errors="replace")),) for text in texts
        ]

    scored_df = map_values(docs, text_bytes(), make_batch_scorer, "score double", keep)
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop rows that score at or above ``threshold``, leaving the rest unchanged."""

    @arrow_udf("boolean")
    def is_clean(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        predict_proba = model.scorer()
        for texts in batches:
            scores = (
                predict_proba(text.as_py().decode(errors="replace")) for text in texts
            )
            yield pa.array((value < threshold for value in scores), pa.bool_())

    return docs.filter(is_clean(text_bytes()))


def text_features(text: str) -> Iterator[np.ndarray]:
    """Yield 64-bit hashes of each word and its proper prefixes and suffixes, per block of text."""
    for block in _BLOCK.findall(text.lower().encode().translate(_SEPARATORS)):
        data = np.frombuffer(b" " + block + b" ", np.uint8)
        in_word = data != 32
        boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
        word_bytes = data[in_word]
        lengths = boundaries[1::2] - boundaries[::2]
        word_hashes, prefix_hashes = _prefix_hashes(word_bytes, lengths, salt=1)
        _, suffix_hashes = _prefix_hashes(word_bytes[::-1], lengths[::-1], salt=2)
        yield np.concatenate([word_hashes, prefix_hashes, suffix_hashes])


def counterfactuals(
    text: str, identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS, seed: int = 0
) -> Iterator[tuple[str, str]]:
    """Yield a lowercased (original, swapped) pair for each sentence with an identity term."""
    term_groups = {
        term: terms for terms in identity_terms if len(terms) > 1 for term in terms
    }
    rng = random.Random(zlib.crc32(text.encode(), seed))

    def swap_term(word: str) -> str:
        return rng.choice([term for term in term_groups[word] if term != word])

    for sentence in _SENTENCE.findall(text.lower()):
        words = sentence.encode().translate(_SEPARATORS).decode().split()
        if not term_groups.keys().isdisjoint(words):
            yield " ".join(words), " ".join(
                swap_term(w) if w in term_groups else w for w in words
            )


def _prefix_hashes(
    word_bytes: np.ndarray, lengths: np.ndarray, salt: int
) -> tuple[np.ndarray, np.ndarray]:
    """Hash each of the concatenated words and its proper prefixes by summing per-byte hashes."""
    ends = np.cumsum(lengths)
    starts = np.repeat(ends - lengths, lengths)
    offsets = np.arange(len(word_bytes)) - starts
    byte_hashes = ((offsets << 10 | salt << 8) + word_bytes) * 0x2545F4914F6CDD1D
    byte_hashes = (byte_hashes ^ byte_hashes >> 29) * 0x2545F4914F6CDD1D
    prefix_sums = np.concatenate([[0], np.cumsum(byte_hashes ^ byte_hashes >> 32)])
    hashes = prefix_sums[1:] - prefix_sums[starts]
    is_proper_prefix = offsets >= _MIN_AFFIX_LENGTH - 1
    is_proper_prefix[ends - 1] = False
    return ~hashes[ends - 1], hashes[is_proper_prefix]


def _make_vectoriser(
    features: np.ndarray,
) -> Callable[[str], tuple[np.ndarray, np.ndarray]]:
    """Return a function that maps a text to known feature indices and capped, log-scaled counts."""
    prefilter = np.zeros(_FILTER_SIZE, bool)
    prefilter[features & _FILTER_SIZE - 1] = True

    def vectorise(text: str) -> tuple[np.ndarray, np.ndarray]:
        counts = np.zeros(len(features), np.int64)
        for hashes in text_features(text):
            hashes = hashes[prefilter[hashes & _FILTER_SIZE - 1]]
            candidate_indices = np.searchsorted(features[:-1], hashes)
            np.add.at(
                counts, candidate_indices[features[candidate_indices] == hashes], 1
            )
        indices = np.flatnonzero(counts).astype(np.int32)
        return indices, np.log2(
            1 + counts[indices].clip(max=_SATURATION), dtype=np.float32
        )

    return vectorise


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample (``doc_id``, ``toxic``, ``text``) rows, broadcasting only their ids and labels."""
    sampled_labels = (
        labels.filter(col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64(lit(config.seed), "doc_id"), "doc_id")
        .limit(config.max_examples)
    )
    texts = docs.select("doc_id", text_or_empty().alias("text")).join(
        broadcast(sampled_labels), "doc_id"
    )
    return texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text"))


def _select_features(examples: DataFrame, max_features: int) -> np.ndarray:
    """Select the features most overrepresented in toxic examples, ranked by the G-test."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            hashes_by_label = {
                label: [np.empty(0, np.int64)] for label in (False, True)
            }
            for label, text in zip(*batch.to_pydict().values()):
                blocks = map(
                    np.unique, text_features(text.decode(errors="replace") + " ")
                )
                hashes_by_label[label].append(np.unique(np.concatenate(list(blocks))))
            for label, hashes in hashes_by_label.items():
                features, counts = np.unique(np.concatenate(hashes), return_counts=True)
                yield pa.record_batch(
                    [features, counts * label, counts], ["feature", "bad", "all"]
                )

    num_docs, num_toxic = examples.agg(count("*"), count_if("toxic")).first()
    if num_toxic in (0, num_docs):
        return np.empty(0, np.int64)

    def log_likelihood_ratio(toxic_count: Column, doc_count: Column) -> Column:
        cells = [
            (toxic_count, num_toxic / num_docs),
            (doc_count - toxic_count, 1 - num_toxic / num_docs),
        ]
        return sum(
            when(n > 0, n * log(n / doc_count / prior)).otherwise(0)
            for n, prior in cells
        )

    toxic_count = col("bad")
    doc_count = col("all")
    selected_df = (
        examples.select("toxic", text_bytes())
        .mapInArrow(count_features, "feature long, bad long, all long")
        .groupBy("feature")
        .agg(F.sum(toxic_count).alias("bad"), F.sum(doc_count).alias("all"))
        .withColumn(
            "g",
            2
            * (
                log_likelihood_ratio(toxic_count, doc_count)
                + log_likelihood_ratio(num_toxic - toxic_count, num_docs - doc_count)
            ),
        )
        .filter(
            (toxic_count > 1)
            & (toxic_count * num_docs > doc_count * num_toxic)
            & (col("g") > _G_TEST_CRITICAL_VALUE)
        )
        .orderBy(desc("g"), "feature")
        .limit(max_features)
    )
    return np.sort(selected_df.toArrow()["feature"].to_numpy())


def _counterfactual_penalty_matrix(
    examples: DataFrame, features: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Compute P such that w'Pw is the mean squared logit difference over counterfactual pairs."""
    num_features = len(features)

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vectorise = _make_vectoriser(features)
        sums = np.zeros((num_features, num_features))
        num_pairs = 0
        texts = (
            text.as_py().decode(errors="replace")
            for batch in batches
            for text in batch[0]
        )
        for text in texts:
            for pair in counterfactuals(text, config.identity_terms, config.seed):
                delta = np.zeros(num_features)
                for sign, (indices, values) in zip((1, -1), map(vectorise, pair)):
                    delta[indices] += sign * values
                nonzero = np.flatnonzero(delta)
                sums[np.ix_(nonzero, nonzero)] += np.outer(
                    delta[nonzero], delta[nonzero]
                )
                num_pairs += 1
        # Append the pair count as an extra cell so it is aggregated along with the matrix.
        cells = np.append(sums, num_pairs)
        yield pa.record_batch(
            [np.flatnonzero(cells), cells[cells != 0]], ["cell", "sum"]
        )

    partial_sums = examples.select(text_bytes()).mapInArrow(
        sum_outer_products, "cell long, sum double"
    )
    totals = partial_sums.groupBy("cell").agg(F.sum("sum").alias("sum")).toArrow()
    cells = np.zeros(num_features * num_features + 1)
    cells[totals["cell"].to_numpy()] = totals["sum"].to_numpy()
    return cells[:-1].reshape(num_features, num_features) / max(cells[-1], 1)


def _to_sparse_columns(vectors: pa.Table) -> list[tuple[int, np.ndarray, np.ndarray]]:
    """Convert sparse rows to one (feature index, row indices, values) tuple per feature."""
    indices = vectors["columns"].combine_chunks()
    entries = vectors["values"].combine_chunks()
    order = np.argsort(indices.flatten().to_numpy(), kind="stable")
    coo_arrays = (indices.flatten(), indices.value_parent_indices(), entries.flatten())
    columns, rows, values = (array.to_numpy()[order] for array in coo_arrays)
    unique_columns, starts = np.unique(columns, return_index=True)
    return list(
        zip(unique_columns, np.split(rows, starts[1:]), np.split(values, starts[1:]))
    )


def _fit(
    vectors: pa.Table, pairing_matrix: np.ndarray, l1_penalty: float
) -> tuple[np.ndarray, float]:
    """Minimise the regularised log loss over non-negative weights using coordinate descent.

    Weights are non-negative so that padding with harmless words cannot mask a toxic passage. A
    pseudocount of half a non-toxic example keeps the bias finite.
    """
    labels = vectors["toxic"].to_numpy().astype(float)
    weights = np.zeros(len(pairing_matrix))
    sparse_columns = _to_sparse_columns(vectors)
    penalty = 2 * len(labels) * pairing_matrix
    bias = np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1))
    logits = np.full(len(labels), bias)
    for _ in range(_MAX_ITERATIONS):
        max_update = 0.0
        for column, rows, values in sparse_columns:
            probs = _sigmoid(logits[rows])
            gradient = (
                values @ (probs - labels[rows]) + penalty[column] @ weights + l1_penalty
            )
            curvature = (
                values**2 @ (probs * (1 - probs)) + penalty[column, column] + 1e-3
            )
            step = max(
                min(-gradient / curvature, _MAX_STEP_SIZE),
                -_MAX_STEP_SIZE,
                -weights[column],
            )
            weights[column] += step
            logits[rows] += step * values
            max_update = max(max_update, abs(step))
        probs = _sigmoid(logits)
        step = (labels - probs).sum() / (probs @ (1 - probs) + 1)
        bias, logits = bias + step, logits + step
        if max_update < 1e-2:
            break
    return weights, float(bias)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
