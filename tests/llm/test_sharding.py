"""Test that sharding co-locates linked documents while keeping shard sizes balanced."""

from collections import Counter, defaultdict
from itertools import combinations

from hooptrace.llm import queries
from hooptrace.llm.sharding import assign_shards, build_group_links, write_shards
from tests.llm.support import (
    assert_native,
    corpus_with_conflicting_columns,
    corpus,
    edge_case_rows,
)


def create_links_df(spark, edges):
    return spark.createDataFrame(edges, "source long, target long")


def assert_balanced_and_contiguous(rows, num_shards):
    slots_by_shard = defaultdict(list)
    for row in rows:
        slots_by_shard[row.shard].append(row.slot)
    assert set(slots_by_shard) <= set(range(num_shards))
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    sizes = [len(slots_by_shard[shard]) for shard in range(num_shards)]
    assert max(sizes) - min(sizes) <= 1


def count_cross_shard_edges(rows, edges):
    shard_by_doc = {row.doc_id: row.shard for row in rows}
    return sum(shard_by_doc[a] != shard_by_doc[b] for a, b in edges)


def test_swaps_reduce_edge_cut_when_all_shards_are_full(spark):
    edges = [
        pair
        for start in range(0, 120, 6)
        for pair in combinations(range(start, start + 6), 2)
    ]
    docs = corpus(spark, [(i, "") for i in range(120)])
    links_df = create_links_df(spark, edges)
    initial = assign_shards(docs, links_df, 4, max_passes=0).collect()
    refined = assign_shards(docs, links_df, 4, max_passes=5).collect()
    assert_balanced_and_contiguous(refined, 4)
    assert (
        count_cross_shard_edges(refined, edges)
        < count_cross_shard_edges(initial, edges) / 2
    )


def test_oversized_group_fills_shard_without_exceeding_capacity(spark, tmp_path):
    docs = corpus(spark, [(i, "same" if i % 3 == 0 else str(i)) for i in range(102)])
    rows = write_shards(
        docs, build_group_links(docs, "text"), 5, f"{tmp_path}/out"
    ).collect()
    assert len(rows) == 102 and len(list(tmp_path.glob("out/shard=*"))) == 5
    assert_balanced_and_contiguous(rows, 5)
    assert max(Counter(row.shard for row in rows if row.text == "same").values()) >= 20


def test_handles_edge_case_rows_and_links(spark):
    edges = [(1, 2), (2, 1), (1, 2), (3, 3), (4, 99), (None, 5), (4, 5)]
    docs = corpus_with_conflicting_columns(spark, edge_case_rows())
    links_df = create_links_df(spark, edges)
    rows = assign_shards(docs, links_df, 3).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(edge_case_rows())
    assert_balanced_and_contiguous(rows, 3)
    assert count_cross_shard_edges(rows, [(1, 2)]) == 0
    assert Counter(
        assign_shards(docs.repartition(5), links_df, 3).collect()
    ) == Counter(rows)


def test_handles_empty_corpus(spark):
    assert assign_shards(
        corpus(spark, []), create_links_df(spark, [(1, 2)]), 3
    ).isEmpty()


def test_query_colocates_identical_texts(spark, seasons):
    result_df = queries.balanced_shards(spark, f"{seasons}/sf0.01")
    assert_native(result_df)
    rows = result_df.collect()
    assert len({row.doc_id for row in rows}) == len(rows) == 1000
    assert_balanced_and_contiguous(rows, queries.SHARDS)
    text_keys = {(row.size, row.text_crc32) for row in rows}
    assert len({(row.size, row.text_crc32, row.shard) for row in rows}) == len(
        text_keys
    )
