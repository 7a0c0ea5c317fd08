"""Corpus mixing to target weights using hierarchical token budget allocation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    element_at,
    explode,
    expr,
    floor,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    size,
    to_json,
    when,
    xxhash64,
)

from hooptrace.functions.columns import to_column
from hooptrace.llm.corpus import (
    WORD_PATTERN,
    deduplicate_by_key,
    document_key,
    text_or_empty,
)
from hooptrace.llm.groups import with_exclusive_prefix_sum
from hooptrace.operators.skew import with_group_totals
from hooptrace.storage import stage


@dataclass(frozen=True)
class Level:
    """One level of the mixing tree: a column assigning documents to branches, and relative weights.

    Weights are looked up by full branch path, such as ``("web", "de")``, then by branch name.
    Unlisted branches, including the null branch, use ``default``. A weight of 0 excludes a branch.
    """

    branch: Column | str
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default: float = 1.0

    def weight_of(self, path: Column) -> Column:
        """Return the weight of the branch at ``path``."""
        if min([self.default, *self.weights.values()]) < 0:
            raise ValueError("weights must not be negative")
        by_path, by_name = [], []
        for key, weight in self.weights.items():
            if isinstance(key, tuple):
                by_path.append(when(path == lit(list(key)), float(weight)))
            else:
                by_name.append(when(element_at(path, -1) == key, float(weight)))
        return coalesce(*by_path, *by_name, lit(float(self.default)))


@dataclass(frozen=True)
class Recipe:
    """Mixing configuration, with ``levels`` listed top down, such as domain, language and source.

    The budget is ``tokens`` if set, otherwise ``share`` times the corpus token count. Each document
    is sampled at most ``max_epochs`` times. ``length`` names a token count column; if it is unset,
    word counts are used.
    """

    levels: Sequence[Level]
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 2
    length: str | None = None
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not self.levels
            or self.max_epochs < 1
            or min(self.share, self.tokens or 0) < 0
        ):
            raise ValueError(
                "a recipe needs a level, an epoch and a budget that is not negative"
            )

    def path(self) -> Column:
        """Return a document's branch names from root to leaf."""
        return array([to_column(level.branch).cast("string") for level in self.levels])

    def token_count(self) -> Column:
        """Return a document's token count."""
        count = (
            col(self.length)
            if self.length
            else regexp_count(text_or_empty(), lit(WORD_PATTERN))
        )
        return count.cast("long")

    def key(self) -> Column:
        """Return the key used to identify and deduplicate documents."""
        return document_key(
            to_json(self.path()), *([col(self.length)] if self.length else [])
        )


def build_mixing_plan(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """Build a sampling plan with one row per selected document and epoch.

    The columns are ``doc_id``, ``path``, ``epoch``, ``tokens``, ``taken_tokens`` and ``quota``.
    Each leaf's documents form a stream, reshuffled every epoch using the seed, and the first
    ``quota`` tokens are selected (see ``compute_leaf_quotas``). ``taken_tokens`` is less than
    ``tokens`` only for the one document per leaf that crosses the quota boundary.

    Documents with no tokens are never selected. Rows with the same id, text and branches are
    treated as one document. Null ids and null branches are treated as ordinary values. Other
    columns are ignored.
    """
    return _sample_documents_by_epoch(docs, recipe).select(
        "key.doc_id", "path", "epoch", "tokens", "taken_tokens", "quota"
    )


def mix(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """Return the full documents selected by ``build_mixing_plan``, once per sampled ``epoch``.

    An existing ``epoch`` column is overwritten.
    """
    samples = stage(_sample_documents_by_epoch(docs, recipe).select("key", "epoch"))
    deduped = deduplicate_by_key(docs, recipe.key(), without=["epoch"])
    return deduped.join(samples, "key").select("fields.*", "epoch")


def compute_leaf_quotas(leaves: DataFrame, recipe: Recipe) -> DataFrame:
    """Compute each leaf's token ``quota`` from its ``path`` and available tokens (``supply``).

    Each node splits its quota among its children by weight. Any allocation above a child's
    capacity is redistributed to its siblings, also by weight. Only the excess over the children's
    combined capacity goes to the node's own siblings. Quotas sum exactly to the budget if the
    corpus has enough capacity. Leaves under a zero-weight branch are excluded.
    """
    path = col("path")
    eligible_leaves = leaves
    for depth, level in enumerate(recipe.levels, 1):
        eligible_leaves = eligible_leaves.filter(
            level.weight_of(F.slice(path, 1, depth)) > 0
        )
    ancestors = array(
        [F.slice(path, 1, depth) for depth in range(len(recipe.levels) + 1)]
    )
    nodes = stage(
        eligible_leaves.select(explode(ancestors).alias("path"), "supply")
        .groupBy("path")
        .agg((F.sum("supply") * recipe.max_epochs).alias("capacity"))
    )

    budget = (
        floor(F.sum("supply") * recipe.share)
        if recipe.tokens is None
        else recipe.tokens
    )
    root = leaves.groupBy(F.slice(path, 1, 0).alias("path"))
    quotas = root.agg(lit(budget).cast("long").alias("quota"))
    for depth, level in enumerate(recipe.levels, 1):
        children = nodes.filter(size(path) == depth).withColumns(
            {"parent": F.slice(path, 1, depth - 1), "weight": level.weight_of(path)}
        )
        quotas = _allocate_budget(
            children.join(quotas.toDF("parent", "budget"), "parent")
        )
    return quotas


def _allocate_budget(children: DataFrame) -> DataFrame:
    """Allocate the budget by water-filling: each child gets min(capacity, weight * water level)."""
    capacity = col("capacity")
    weight = col("weight")
    budget = col("budget")
    sibling_window = Window.partitionBy("parent")

    # Each candidate level assumes that only the preceding siblings, ordered by capacity / weight,
    # are saturated. The actual water level is the largest candidate.
    saturation_order = [capacity / weight, col("path")]
    saturated_capacity = (
        F.sum(capacity).over(sibling_window.orderBy(saturation_order)) - capacity
    )
    remaining_weight = F.sum(weight).over(
        sibling_window.orderBy([key.desc() for key in saturation_order])
    )
    candidates = children.withColumn(
        "level", (budget - saturated_capacity) / remaining_weight
    )
    water_level = F.max("level").over(sibling_window)
    allocations = candidates.withColumn("exact", least(capacity, weight * water_level))

    # Distribute the tokens left after rounding down using the largest remainder method.
    base_quota = floor("exact")
    remainder_window = sibling_window.orderBy(
        base_quota == capacity, base_quota - col("exact"), "path"
    )
    rank = row_number().over(remainder_window)
    extra_token = (rank <= budget - F.sum(base_quota).over(sibling_window)).cast("long")
    return allocations.select(
        "path", least(capacity, base_quota + extra_token).alias("quota")
    )


def _sample_documents_by_epoch(docs: DataFrame, recipe: Recipe) -> DataFrame:
    """Return one row per sampled ``key`` and epoch. Only a leaf's last epoch needs sorting."""
    tokens = col("tokens")
    token_counts = docs.select(
        recipe.key(), recipe.path().alias("path"), recipe.token_count().alias("tokens")
    )
    nonempty_docs = stage(token_counts.distinct()).filter(tokens > 0)

    def add_quotas(leaves: DataFrame) -> DataFrame:
        leaves = stage(leaves)
        return leaves.join(compute_leaf_quotas(leaves, recipe), "path")

    with_quotas = with_group_totals(
        nonempty_docs, ["path"], [F.sum(tokens).alias("supply")], ["key"], add_quotas
    )
    last_epoch = expr("quota div supply").cast("int")
    sort_hash = xxhash64(lit(recipe.seed), last_epoch, "key")
    with_offsets = with_exclusive_prefix_sum(
        stage(with_quotas), ["path"], tokens, sort_hash, ["key"]
    )
    remaining_quota = col("quota") - col("epoch") * col("supply") - col("before")
    return (
        with_offsets.withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .filter(remaining_quota > 0)
        .withColumn("taken_tokens", least(tokens, remaining_quota))
    )
