"""Connected components and PageRank over many independent graphs.

Edges have ``source`` and ``target`` columns, and the ``keys`` columns identify their graph.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, greatest, least, lit

from hooptrace.operators.skew import split_skewed_groups, with_group_totals
from hooptrace.storage import stage

# Each iteration reads the previous result only once, so several can share a plan per checkpoint.
_CHECKPOINT_INTERVAL = 6


def connected_components(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node ID in that component.

    Small graphs are each processed in a single task, and oversized graphs with distributed joins.
    Nodes that have only self-loops are omitted.
    """
    oriented_edges = stage(_orient_edges(edges, keys))
    regular_edges, skewed_edges = split_skewed_groups(oriented_edges, keys)
    label_cols = [*keys, col("source").alias("node"), col("target").alias("component")]

    def label_graph(key: tuple, graph: pd.DataFrame) -> pd.DataFrame:
        nodes, sources, targets = _index_graph(graph)
        roots = label_components(len(nodes), sources, targets)
        return pd.DataFrame(
            {**dict(zip(keys, key)), "node": nodes, "component": nodes[roots]}
        )

    labels = regular_edges.groupBy(*keys).applyInPandas(
        label_graph, oriented_edges.select(label_cols).schema
    )
    if skewed_edges is None:
        return labels
    return labels.unionByName(components_by_joins(skewed_edges, keys))


def components_by_joins(edges: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``connected_components`` with distributed joins, so no graph must fit in one task."""
    stars = _contract_to_stars(stage(_orient_edges(edges, keys)), keys)
    roots = stars.withColumn("source", col("target")).distinct()
    return stars.unionByName(roots).withColumnsRenamed(
        {"source": "node", "target": "component"}
    )


def page_rank(
    edges: DataFrame,
    keys: Sequence[str],
    damping: float = 0.85,
    tolerance: float = 1e-12,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from edges with a ``weight`` column.

    Scores sum to 1 per graph, and dangling nodes redistribute theirs evenly across all nodes. Small
    graphs are each processed in a single task, and oversized graphs with distributed joins.
    """

    def rank_graph(key: tuple, graph: pd.DataFrame) -> pd.DataFrame:
        nodes, sources, targets = _index_graph(graph)
        num_nodes = len(nodes)
        out_weights = np.bincount(sources, graph["weight"], num_nodes)
        transition_probs = graph["weight"].to_numpy() / out_weights[sources]
        scores = np.full(num_nodes, 1 / num_nodes)
        delta = np.inf
        while delta > tolerance:
            inflow = np.bincount(targets, scores[sources] * transition_probs, num_nodes)
            dangling_mass = scores[out_weights == 0].sum()
            new_scores = (1 - damping) / num_nodes + damping * (
                inflow + dangling_mass / num_nodes
            )
            scores, delta = new_scores, np.abs(new_scores - scores).sum()
        return pd.DataFrame({**dict(zip(keys, key)), "node": nodes, "score": scores})

    merged = stage(
        edges.groupBy(*keys, "source", "target").agg(F.sum("weight").alias("weight"))
    )
    regular_edges, skewed_edges = split_skewed_groups(merged, keys)
    schema = merged.select(
        *keys, col("source").alias("node"), lit(0.0).alias("score")
    ).schema
    ranked = regular_edges.groupBy(*keys).applyInPandas(rank_graph, schema)
    if skewed_edges is None:
        return ranked
    return ranked.unionByName(
        _page_rank_by_joins(skewed_edges, list(keys), damping, tolerance)
    )


def _page_rank_by_joins(
    edges: DataFrame, keys: list[str], damping: float, tolerance: float
) -> DataFrame:
    """Compute PageRank as the expected visit counts of damped random walks from every node.

    Walks terminate at dangling nodes. Normalizing the final counts to sum to 1 is equivalent to
    redistributing the dangling nodes' scores in every iteration.
    """
    node_keys = [*keys, "node"]
    out_weights = edges.groupBy(*keys, "source").agg(F.sum("weight").alias("outgoing"))
    transitions = stage(
        edges.join(out_weights, [*keys, "source"])
        .withColumn("share", damping * col("weight") / col("outgoing"))
        .withColumnRenamed("source", "node")
    )
    endpoints = explode(array("source", "target")).alias("node")
    visits = initial_visits = stage(
        edges.select(*keys, endpoints, lit(1.0).alias("visits")).distinct()
    )
    for iterations_left in reversed(range(math.ceil(math.log(tolerance, damping)))):
        contributions = visits.join(transitions, node_keys).select(
            *keys,
            col("target").alias("node"),
            (col("visits") * col("share")).alias("visits")
        )
        visits = (
            initial_visits.unionByName(contributions)
            .groupBy(node_keys)
            .agg(F.sum("visits").alias("visits"))
        )
        if iterations_left % _CHECKPOINT_INTERVAL == 0:
            visits = stage(visits)
    totals = visits.groupBy(keys).agg(F.sum("visits").alias("total"))
    return visits.join(totals, keys).select(
        *node_keys, (col("visits") / col("total")).alias("score")
    )


def _index_graph(graph: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted node IDs, and the edge sources and targets as indices into that array."""
    nodes, indices = np.unique(
        np.concatenate([graph["source"], graph["target"]]), return_inverse=True
    )
    return nodes, indices[: len(graph)], indices[len(graph) :]


def label_components(
    num_nodes: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Label each node with its component's smallest index, using hooking and pointer jumping."""
    roots = np.arange(num_nodes)
    while (roots[sources] != roots[targets]).any():
        edge_roots = np.sort([roots[sources], roots[targets]], axis=0)
        np.minimum.at(roots, edge_roots[1], edge_roots[0])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def _orient_edges(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Orient edges from the larger node ID to the smaller, dropping self-loops and duplicates."""
    endpoints = ("source", "target")
    return (
        edges.where(col("source") != col("target"))
        .select(
            *keys,
            greatest(*endpoints).alias("source"),
            least(*endpoints).alias("target")
        )
        .distinct()
    )


def _contract_to_stars(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rewire oriented edges until every node points directly to its component's smallest node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which converges in few iterations even for a long chain.
    """
    source = col("source")
    target = col("target")
    min_node = col("lowest")
    node_keys = [*keys, "source"]

    def add_reverse_edges(df: DataFrame) -> DataFrame:
        return df.unionByName(df.withColumns({"source": target, "target": source}))

    def with_min_node(df: DataFrame) -> DataFrame:
        min_node_agg = F.min(least(source, target)).alias("lowest")
        return with_group_totals(df, node_keys, [min_node_agg], spread_by=["target"])

    while True:
        large_star = with_min_node(add_reverse_edges(edges)).where(target > source)
        edges = stage(_orient_edges(large_star.withColumn("source", min_node), keys))
        small_star = with_min_node(edges).withColumn(
            "source", explode(array(source, target))
        )
        edges = stage(_orient_edges(small_star.withColumn("target", min_node), keys))
        degrees = (
            add_reverse_edges(edges)
            .groupBy(node_keys)
            .agg(count("*").alias("n"), F.min(target).alias("lowest"))
        )
        if degrees.where((col("n") > 1) & (min_node < source)).isEmpty():
            return edges
