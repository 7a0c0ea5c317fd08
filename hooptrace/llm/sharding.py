"""Evenly sized shards that co-locate linked documents, using balanced label propagation.

Based on Ugander and Backstrom, "Balanced Label Propagation for Partitioning Massive Graphs" (2013),
with move quotas derived from swaps and spare capacity instead of their linear program.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from hooptrace.llm.corpus import (
    hashable_metadata,
    deduplicate_by_key,
    document_key,
    pack_columns,
)
from hooptrace.llm.groups import with_exclusive_prefix_sum
from hooptrace.operators.skew import salt, with_group_totals
from hooptrace.storage import stage

_UNLINKED = -1


def build_group_links(docs: DataFrame, group_col: str) -> DataFrame:
    """Link each document to the smallest ``doc_id`` with the same non-null ``group_col`` value."""
    members = docs.select(
        col("doc_id").alias("source"), col(group_col).alias("group")
    ).dropna()
    links = with_group_totals(
        members, ["group"], [F.min("source").alias("target")], ["source"]
    )
    return links.filter(col("source") != col("target")).select("source", "target")


def assign_shards(
    docs: DataFrame,
    links: DataFrame,
    num_shards: int,
    max_passes: int = 8,
    seed: int = 0,
) -> DataFrame:
    """Assign each row of ``docs`` a ``shard`` and a contiguous, zero-based ``slot`` within it.

    Shard row counts differ by at most one, and few ``links`` (undirected ``source``/``target`` ID
    pairs) cross shards. Linked documents are initially assigned round-robin. Each pass proposes
    moving them to the shard with most of their neighbors and applies the highest-gain moves within
    the quotas. Unlinked documents then fill the remaining slots. All columns of ``docs`` are
    shuffled, so use ``write_shards`` for wide columns.

    Duplicate links count once; self-loops and links to unknown or null IDs are ignored. Rows with a
    null ID are treated as unlinked, as are all but one of the rows sharing an ID. Ties are broken
    by a hash seeded with ``seed``. Existing ``shard`` and ``slot`` columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    fields = pack_columns(docs, without=["shard", "slot"])
    row_id = struct(
        xxhash64(to_json(fields)).alias("content"), monotonically_increasing_id()
    )
    rows = stage(docs.select("doc_id", fields, row_id.alias("row")))
    num_rows = rows.count()
    capacities = rows.sparkSession.range(num_shards, numPartitions=1).select(
        col("id").alias("shard"),
        (
            num_rows // num_shards + (col("id") < num_rows % num_shards).cast("long")
        ).alias("capacity"),
    )
    assignments = _propagate_labels(
        stage(_build_salted_edges(links, rows)),
        capacities,
        num_shards,
        max_passes,
        seed,
    )

    linked_rows = (
        rows.groupBy("doc_id")
        .agg(F.min("row").alias("row"))
        .join(assignments, "doc_id")
    )
    queues = linked_rows.select("row", col("shard").alias("queue"))
    queued = stage(rows.join(queues, "row", "left").fillna(_UNLINKED, ["queue"]))
    ranked = with_exclusive_prefix_sum(
        queued, ["queue"], lit(1), _seeded_hash(seed, "row.content"), ["row"]
    )
    slots = _shard_slots(
        _shard_occupancy(assignments, capacities), num_rows, num_shards
    )
    return ranked.join(slots, ["queue", "before"]).select(
        "fields.*", col("shard").cast("int"), "slot"
    )


def write_shards(
    docs: DataFrame, links: DataFrame, num_shards: int, path: str
) -> DataFrame:
    """Shard ``docs`` with ``assign_shards``, write a new Parquet table at ``path``, and return it.

    The table is partitioned by shard. Text is joined in only after slots are assigned, and large
    shards are written by multiple tasks.
    """
    key = document_key(hashable_metadata(docs))
    assignments = assign_shards(docs.select("doc_id", key), links, num_shards)
    rows = deduplicate_by_key(docs, key, without=["shard", "slot"]).join(
        stage(assignments), "key"
    )
    rows = rows.select("fields.*", "slot", "shard").hint("rebalance", "shard")
    rows.sortWithinPartitions("shard", "slot").write.parquet(path, partitionBy="shard")
    return docs.sparkSession.read.schema(rows.schema).parquet(path)


def _seeded_hash(seed: int, column: str = "doc_id") -> Column:
    return xxhash64(lit(seed), column)


def _build_salted_edges(links: DataFrame, docs: DataFrame) -> DataFrame:
    """Build bidirectional edges between known documents, salted to reduce skew from hub nodes."""
    edge_pair = array(
        struct(col("source").alias("doc_id"), col("target").alias("neighbour")),
        struct(col("target").alias("doc_id"), col("source").alias("neighbour")),
    )
    valid_links = links.select("source", "target").filter(
        col("source") != col("target")
    )
    for side in ("source", "target"):
        valid_links = valid_links.join(
            docs.select(col("doc_id").alias(side)), side, "left_semi"
        )
    return (
        valid_links.select(inline(edge_pair))
        .distinct()
        .withColumn("salt", salt("doc_id"))
    )


def _propagate_labels(
    edges: DataFrame, capacities: DataFrame, num_shards: int, max_passes: int, seed: int
) -> DataFrame:
    """Assign a ``shard`` to each linked ``doc_id`` without ever exceeding shard capacity."""
    nodes = edges.groupBy(col("neighbour").alias("doc_id")).agg(
        collect_set("salt").alias("salts")
    )
    ranked = with_exclusive_prefix_sum(
        nodes, [], lit(1), _seeded_hash(seed), ["doc_id"]
    )
    assignments = stage(
        ranked.select("doc_id", "salts", (col("before") % num_shards).alias("shard"))
    )
    stalled = False
    for iteration in range(max_passes):
        candidates = stage(
            _candidate_moves(edges, assignments, follow_lower=iteration % 2 == 0)
        )
        if candidates.isEmpty():
            break
        moves = stage(
            _select_moves_within_quota(
                candidates.filter("led"),
                _shard_occupancy(assignments, capacities),
                seed + iteration,
            )
        )
        if not moves.isEmpty():
            with_moves = assignments.join(moves, "doc_id", "left")
            assignments = stage(
                with_moves.withColumn("shard", coalesce("to", "shard")).drop("to")
            )
            stalled = False
        elif stalled:
            break
        else:
            stalled = True
    return assignments


def _candidate_moves(
    edges: DataFrame, assignments: DataFrame, follow_lower: bool
) -> DataFrame:
    """Find documents with more neighbors in another shard (``to``) than in their current one.

    Two neighbors moving at once would just swap shards. To prevent this, a move is eligible
    (``led``) only if the target shard has a neighbor with a lower ID, or a higher ID when
    ``follow_lower`` is false. The caller alternates the direction on each pass.
    """
    neighbors = assignments.select(
        col("doc_id").alias("neighbour"),
        explode("salts").alias("salt"),
        col("shard").alias("to"),
    )
    is_eligible = (col("neighbour") < col("doc_id")) == follow_lower
    neighbor_counts = (
        edges.join(neighbors, ["neighbour", "salt"])
        .groupBy("doc_id", "to")
        .agg(count("*").alias("votes"), bool_or(is_eligible).alias("led"))
        .join(assignments.drop("salts"), "doc_id")
    )
    best_targets = neighbor_counts.groupBy("doc_id", "shard").agg(
        F.max(when(col("to") == col("shard"), col("votes")).otherwise(0)).alias(
            "at_home"
        ),
        F.max(struct("votes", "led", F.hash("doc_id", "to"), "to")).alias("best"),
    )
    cut_change = col("at_home") - col("best.votes")
    return best_targets.filter(cut_change < 0).select(
        "doc_id", "shard", "best.to", "best.led", cut_change.alias("cut_change")
    )


def _select_moves_within_quota(
    candidates: DataFrame, occupancy: DataFrame, seed: int
) -> DataFrame:
    """Select the best moves within each shard pair's quota: swaps plus a share of free capacity."""
    move_counts = candidates.groupBy("shard", "to").agg(count("*").alias("wanted"))
    reverse_counts = move_counts.toDF("to", "shard", "returning")
    spare_capacity = occupancy.select(col("shard").alias("to"), "room")
    swaps = least("wanted", coalesce("returning", lit(0)))
    unmatched = col("wanted") - swaps
    reserved = (
        F.sum(unmatched).over(Window.partitionBy("to").orderBy("shard")) - unmatched
    )
    quota = swaps + greatest(col("room") - reserved, lit(0))
    quotas = (
        move_counts.join(reverse_counts, ["shard", "to"], "left")
        .join(spare_capacity, "to")
        .select("shard", "to", quota.alias("quota"))
    )
    ranked = with_exclusive_prefix_sum(
        candidates,
        ["shard", "to"],
        lit(1),
        _seeded_hash(seed),
        ["doc_id"],
        priority=["cut_change"],
    )
    within_quota = col("before") < col("quota")
    return (
        ranked.join(quotas, ["shard", "to"]).filter(within_quota).select("doc_id", "to")
    )


def _shard_occupancy(assignments: DataFrame, capacities: DataFrame) -> DataFrame:
    """Return each shard's linked document count (``load``) and spare capacity (``room``)."""
    loads = assignments.groupBy("shard").agg(count("*").alias("load"))
    occupancy = capacities.join(loads, "shard", "left").fillna(0, ["load"])
    return occupancy.select(
        "shard", "load", (col("capacity") - col("load")).alias("room")
    )


def _shard_slots(occupancy: DataFrame, num_rows: int, num_shards: int) -> DataFrame:
    """List every shard slot with the ``queue`` and rank (``before``) of the row that fills it.

    Linked documents fill a shard's first slots, and unlinked documents fill the rest.
    """
    unlinked_start = F.sum("room").over(Window.orderBy("shard")) - col("room")
    slots = occupancy.sparkSession.range(num_rows).select(
        (col("id") % num_shards).alias("shard"),
        expr(f"id div {num_shards}").alias("slot"),
    )
    offset = col("slot") - col("load")
    # Occupancy has only one row per shard, so it is small enough to broadcast.
    return slots.join(
        broadcast(occupancy.withColumn("start", unlinked_start)), "shard"
    ).select(
        "shard",
        "slot",
        when(offset < 0, col("shard")).otherwise(_UNLINKED).alias("queue"),
        when(offset < 0, col("slot")).otherwise(col("start") + offset).alias("before"),
    )
