"""Language identification using prediction by partial matching (PPM).

Each language has a tree of byte contexts with next-byte counts. A byte is encoded in the longest
context in which it was observed, after an escape from each longer context (Cleary and Witten, 1984,
with escape method C and exclusions from Moffat, 1990). Counts are fixed after training, and a text
is assigned to the language that encodes it in the fewest bits.

A gram is a context and its next byte packed into one integer, with the last byte least significant.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    greatest,
    inline,
    isnull,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    sort_array,
    struct,
    when,
    zip_with,
)

from hooptrace.llm.batches import map_values, split_batches, text_bytes
from hooptrace.llm.corpus import select_columns
from hooptrace.operators.skew import with_group_totals
from hooptrace.storage import stage

UNDETERMINED = "und"

# 0xFF never occurs in UTF-8, so it is safe to use as start-of-text padding.
_PADDING = b"\xff"
_BLOCK_BYTES = 2**20
_MAX_ORDER = 6
_RESULT_COLUMNS = ("lang_pred", "score", "code_bits")


class ContextTree:
    """Static PPM statistics for one language, with a level of sorted arrays per context length."""

    def __init__(self, grams: np.ndarray, counts: np.ndarray, order: int):
        self._levels: list[_Level] = []
        for length in range(order + 1):
            lower_level = self._levels[-1] if length else None
            self._levels.append(_Level(grams, counts, length, lower_level))

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each gram's last byte given its context."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        excluded = np.zeros(len(grams))
        for level in reversed(self._levels):
            count, escapes, total, next_excluded = level.look_up(grams[pending])
            # Skipping an unseen context costs no bits.
            seen = escapes > 0
            frequency = np.where(count > 0, count, escapes)
            bits[pending[seen]] += np.log2(
                (total - excluded + escapes)[seen] / frequency[seen]
            )
            pending = pending[count == 0]
            excluded = next_excluded[count == 0]
        bits[pending] += np.log2(max(256 - len(self._levels[0].grams), 1))
        return bits


class _Level:
    """Next-byte, escape and exclusion counts for all contexts of one length."""

    def __init__(
        self,
        grams: np.ndarray,
        counts: np.ndarray,
        length: int,
        lower_level: "_Level | None",
    ):
        self.mask = 256 ** (length + 1) - 1
        self.grams, gram_indices = np.unique(grams & self.mask, return_inverse=True)
        self.counts = np.bincount(gram_indices, counts)
        self.contexts, context_indices = np.unique(self.grams >> 8, return_inverse=True)
        self.escapes = np.bincount(context_indices)
        self.totals = np.bincount(context_indices, self.counts)
        # On escape, bytes seen in this context are excluded from the next shorter context's counts.
        excluded_counts = (
            lower_level.look_up(self.grams)[0]
            if lower_level
            else np.zeros(len(context_indices))
        )
        self.excluded = np.bincount(context_indices, excluded_counts)

    def look_up(self, grams: np.ndarray) -> list[np.ndarray]:
        """Return each gram's count and its context's escapes, total and exclusions; 0 if unseen."""
        grams = grams & self.mask
        gram_indices = np.searchsorted(self.grams[:-1], grams)
        context_indices = np.searchsorted(self.contexts[:-1], grams >> 8)
        seen = self.contexts[context_indices] == grams >> 8
        context_stats = (
            table[context_indices] * seen
            for table in (self.escapes, self.totals, self.excluded)
        )
        return [
            self.counts[gram_indices] * (self.grams[gram_indices] == grams),
            *context_stats,
        ]


class _LevelTables(NamedTuple):
    """DataFrame equivalent of ``_Level``, covering all languages."""

    grams: DataFrame
    contexts: DataFrame


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Per-language counts of grams of ``order`` + 1 bytes.

    If the grams exceed the in-memory limit, ``statistics`` holds the most frequent ones and
    ``table`` holds all of them as ``lang``, ``gram`` and ``n``. The table is valid only while its
    scratch space exists.
    """

    order: int
    statistics: dict[str, tuple[np.ndarray, np.ndarray]]
    table: DataFrame | None = None


def train(docs: DataFrame, order: int = 3, max_grams: int = 1_000_000) -> LanguageModel:
    """Train a model by counting grams per ``lang`` over the full text of every document.

    Rows with a null language or no text are ignored, and duplicate rows are counted each time. No
    grams are pruned: ``max_grams`` only limits how many are held in memory and does not affect
    results.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {_MAX_ORDER}")

    def count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            for lang in batch["lang"].unique():
                texts = batch.filter(pc.equal(batch["lang"], lang))["text"].to_pylist()
                for _, grams in _iter_gram_blocks(texts, order):
                    grams, counts = pc.value_counts(grams).flatten()
                    columns = [pa.repeat(lang, len(grams)), grams, counts]
                    yield pa.record_batch(columns, ["lang", "gram", "n"])

    gram_counts = stage(
        docs.select(col("lang").cast("string"), text_bytes().alias("text"))
        .filter(col("lang").isNotNull())
        .mapInArrow(count_grams, "lang string, gram long, n long")
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    top_grams = (
        with_group_totals(gram_counts, ["lang"], [F.sum("n").alias("total")], ["gram"])
        .orderBy(desc(col("n") / col("total")), "lang", "gram")
        .limit(max_grams)
        .toArrow()
    )
    vocab_sizes = dict(gram_counts.groupBy("lang").count().collect())
    statistics = {}
    for lang in sorted(vocab_sizes):
        lang_grams = top_grams.filter(pc.equal(top_grams["lang"], lang))
        statistics[lang] = (lang_grams["gram"].to_numpy(), lang_grams["n"].to_numpy())
    return LanguageModel(
        order,
        statistics,
        gram_counts if sum(vocab_sizes.values()) > max_grams else None,
    )


def identify(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return the ``keep`` columns plus ``lang_pred``, ``score`` and ``code_bits`` for every row.

    ``code_bits`` is the code length of the full text under the predicted language, and ``score`` is
    that language's posterior probability under a uniform prior. Ties go to the first language in
    sort order. The result is ``und`` with score 0 if the text is null or has no letters, or if the
    model is empty. Predictions use only ``text``. Result columns overwrite ``keep`` columns of the
    same name.
    """
    if model.table is not None:
        return _identify_by_join(docs, model, keep)
    order = model.order
    languages = list(model.statistics)
    broadcast_stats = docs.sparkSession.sparkContext.broadcast(model.statistics)

    def predict(text: bytes, bits: np.ndarray) -> tuple:
        if not text or not languages:
            return UNDETERMINED, 0.0, None
        best_index = bits.argmin()
        return (
            languages[best_index],
            1 / np.exp2(bits[best_index] - bits).sum(),
            bits[best_index],
        )

    def build_predictor() -> Callable:
        trees = [ContextTree(*broadcast_stats.value[lang], order) for lang in languages]
        return lambda texts: map(
            predict, texts, compute_text_code_lengths(texts, trees, order)
        )

    schema = "lang_pred string, score double, code_bits double"
    return map_values(docs, _text_bytes_if_has_letters(), build_predictor, schema, keep)


def _text_bytes_if_has_letters() -> Column:
    """Return the full text as UTF-8 bytes, or empty bytes if it has no letters."""
    return when(col("text").rlike(r"\p{L}"), text_bytes()).otherwise(lit(b""))


def _identify_by_join(
    docs: DataFrame, model: LanguageModel, keep: Sequence[str]
) -> DataFrame:
    """Run ``identify`` using joins, which supports models of any size.

    Code lengths for the most frequent grams are broadcast and summed map-side. The remaining grams
    are looked up with a join. Both paths use counts from the full model table.
    """
    languages = list(model.statistics)
    levels = _build_level_tables(model.table, model.order)
    keep_columns = select_columns(keep, without=_RESULT_COLUMNS)
    aliases = [f"kept{index}" for index in range(len(keep_columns))]
    texts = docs.select(*keep_columns, "text").toDF(*aliases, "text")
    # Materialize the row ids so that they stay stable if a task is rerun.
    partial_scores = stage(
        _score_common_grams(texts, model, levels, aliases).withColumn(
            "row", monotonically_increasing_id()
        )
    )
    rare_grams = with_group_totals(
        partial_scores.select("row", inline(arrays_zip("gram", "uses"))),
        ["gram"],
        [],
        ["row"],
        lambda grams: grams.join(
            stage(_compute_gram_code_lengths(grams, levels, languages)), "gram"
        ),
    )
    bit_sums = [
        F.sum(col("uses") * col("bits")[lang_index])
        for lang_index in range(len(languages))
    ]
    rare_bits = rare_grams.groupBy("row").agg(array(bit_sums).alias("rare"))
    bits = coalesce(zip_with("common", "rare", lambda x, y: x + y), "common")
    totals = partial_scores.join(rare_bits, "row", "left").select(
        *aliases, bits.alias("bits"), array_min(bits).alias("least")
    )
    best_lang = get(
        lit(languages), (array_position("bits", col("least")) - 1).cast("int")
    )
    normalizer = aggregate(
        "bits", lit(0.0), lambda acc, x: acc + F.pow(2.0, col("least") - x)
    )
    predictions = [
        coalesce(best_lang, lit(UNDETERMINED)),
        coalesce(1 / normalizer, lit(0.0)),
        "least",
    ]
    return totals.select(*aliases, *predictions).toDF(
        *docs.select(*keep_columns).columns, *_RESULT_COLUMNS
    )


def _score_common_grams(
    docs: DataFrame,
    model: LanguageModel,
    levels: list[_LevelTables],
    keep: Sequence[str],
) -> DataFrame:
    """For each text, sum common-gram bits by language (``common``) and count the rest (``uses``)."""
    spark = docs.sparkSession
    order = model.order
    languages = list(model.statistics)
    # Each gram needs a code length per language, so take a fraction to keep memory use the same.
    top_grams = [
        grams[: len(grams) // len(languages)] for grams, _ in model.statistics.values()
    ]
    grams_df = spark.createDataFrame(
        pa.table({"gram": np.unique(np.concatenate(top_grams))})
    )
    lookup = _compute_gram_code_lengths(grams_df, levels, languages).toArrow()
    code_lengths = (
        pc.list_flatten(lookup["bits"]).to_numpy().reshape(-1, len(languages))
    )
    broadcast_lookup = spark.sparkContext.broadcast(
        (lookup["gram"].to_numpy(), code_lengths)
    )

    def score_batch(texts: list[bytes]) -> Iterator[tuple]:
        common_grams, common_bits = broadcast_lookup.value
        bits = np.zeros((len(texts), len(languages)))
        rare_counts = [Counter() for _ in texts]
        for text_indices, grams in _iter_gram_blocks(texts, order):
            gram_indices = (
                pc.index_in(grams, pa.array(common_grams)).fill_null(-1).to_numpy()
            )
            found = gram_indices >= 0
            for lang_index, lang_bits in enumerate(common_bits.T):
                bits[:, lang_index] += np.bincount(
                    text_indices[found], lang_bits[gram_indices[found]], len(texts)
                )
            for text_index, gram in zip(
                text_indices[~found].tolist(), grams[~found].tolist()
            ):
                rare_counts[text_index][gram] += 1
        for text, lang_bits, counts in zip(texts, bits, rare_counts):
            yield lang_bits if text else None, list(counts), list(counts.values())

    schema = "common array<double>, gram array<long>, uses array<long>"
    return map_values(
        docs, _text_bytes_if_has_letters(), lambda: score_batch, schema, keep
    )


def _suffix(gram_column: str, length: int) -> Column:
    """Return a gram's last byte together with the ``length`` context bytes before it."""
    return col(gram_column).bitwiseAND(256 ** (length + 1) - 1)


def _build_level_tables(gram_counts: DataFrame, order: int) -> list[_LevelTables]:
    """Build the context tree levels for all languages, from shortest to longest context."""
    levels = []
    for length in range(order + 1):
        suffix = _suffix("gram", length).alias("suffix")
        grams = stage(gram_counts.groupBy("lang", suffix).agg(F.sum("n").alias("n")))
        successors = grams.withColumn("context", shiftright("suffix", 8))
        if length:
            lower_level_grams = levels[-1].grams.withColumnRenamed("n", "ruled_out")
            successors = successors.withColumn("suffix", _suffix("suffix", length - 1))
            successors = successors.join(lower_level_grams, ["lang", "suffix"])
        contexts = successors.groupBy("lang", "context").agg(
            F.count("*").alias("escapes"),
            F.sum("n").alias("total"),
            F.sum("ruled_out" if length else lit(0)).alias("ruled_out"),
        )
        levels.append(_LevelTables(grams, stage(contexts)))
    return levels


def _compute_gram_code_lengths(
    grams: DataFrame, levels: list[_LevelTables], languages: list[str]
) -> DataFrame:
    """Compute per-language ``bits`` for distinct grams, mirroring ``ContextTree.code_lengths``."""
    scored = grams.select("gram", posexplode(lit(languages)).alias("place", "lang"))
    scored = scored.withColumns(
        {"bits": lit(0.0), "excluded": lit(0), "waiting": lit(True)}
    )
    for length, level in reversed(list(enumerate(levels))):
        suffix = _suffix("gram", length)
        escapes = col("escapes")
        level_bits = log2(
            (col("total") - col("excluded") + escapes) / coalesce("n", escapes)
        )
        if not length:
            level_bits += when(
                isnull("n"), log2(greatest(256 - escapes, lit(1)))
            ).otherwise(0)
        added_bits = when(col("waiting") & escapes.isNotNull(), level_bits).otherwise(0)
        scored = (
            scored.withColumns({"suffix": suffix, "context": shiftright(suffix, 8)})
            .join(level.grams, ["lang", "suffix"], "left")
            .join(level.contexts, ["lang", "context"], "left")
            .select(
                "gram",
                "place",
                "lang",
                (col("bits") + added_bits).alias("bits"),
                coalesce("ruled_out", lit(0)).alias("excluded"),
                isnull("n").alias("waiting"),
            )
        )
    sorted_by_lang = sort_array(collect_list(struct("place", "bits")))
    return scored.groupBy("gram").agg(sorted_by_lang["bits"].alias("bits"))


def compute_text_code_lengths(
    texts: list[bytes], trees: list[ContextTree], order: int
) -> np.ndarray:
    """Return a matrix of code lengths in bits, with one row per text and one column per tree."""
    bits = np.zeros((len(texts), len(trees)))
    for text_indices, grams in _iter_gram_blocks(texts, order):
        encoded = pc.dictionary_encode(grams)
        distinct_grams = encoded.dictionary.to_numpy()
        gram_indices = encoded.indices.to_numpy().astype(np.intp)
        text_starts = np.flatnonzero(np.diff(text_indices, prepend=-1))
        for lang_index, tree in enumerate(trees):
            code_lengths = tree.code_lengths(distinct_grams)[gram_indices]
            bits[text_indices[text_starts], lang_index] += np.add.reduceat(
                code_lengths, text_starts
            )
    return bits


def _iter_gram_blocks(
    texts: list[bytes], order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded-size blocks with each byte's text index and the gram ending at that byte."""
    padded = [_PADDING * order + text for text in texts]
    data = np.frombuffer(b"".join(padded), np.uint8)
    offsets = np.cumsum([0, *map(len, padded)])
    for start in range(order, len(data), _BLOCK_BYTES):
        stop = min(start + _BLOCK_BYTES, len(data))
        grams = np.zeros(stop - start, np.int64)
        for lag in range(order, -1, -1):
            grams <<= 8
            grams |= data[start - lag : stop - lag]
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(offsets.clip(start, stop))
        )
        is_text_byte = data[start:stop] != _PADDING[0]
        yield text_indices[is_text_byte], grams[is_text_byte]
