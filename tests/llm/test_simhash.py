"""Test SimHash near-duplicate groups against a brute-force pairwise comparison."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from hooptrace import storage
from hooptrace.llm import simhash
from tests.llm.support import (
    row_multiset,
    corpus_with_conflicting_columns,
    corpus,
    edge_case_rows,
    random_text,
)


def reference_simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [f"{xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles]
    bits = ("01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes))
    return int("0" + "".join(bits), 2)


def classes(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return {frozenset(component) for component in components.values()}


def pairs_within_hamming_distance(fingerprints, max_distance):
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def make_sample_rows():
    rng = random.Random(3)
    rows = []
    for seed in range(6):
        words = random_text(seed, 400).split()
        for _ in range(12):
            words[rng.randrange(400)] = "Edit"
            rows.append((100 + len(rows), " ".join(words)))
    return [
        *edge_case_rows(),
        *rows,
        (10, "ONE"),
        (11, "one\n"),
        (12, "one two"),
        (13, "É"),
        (14, "é"),
    ]


@pytest.mark.parametrize(
    "distance, tile_size", [(0, 99), (1, 99), (3, 99), (3, 2), (5, 99)]
)
def test_hamming_edges_preserve_connected_components(spark, distance, tile_size):
    rng, fingerprints = random.Random(distance), set()
    for _ in range(150):
        base_fingerprint = rng.getrandbits(64)
        for _ in range(rng.choice([2, 2, 2, 9])):
            flipped_bits = rng.sample(range(64), rng.randint(0, distance + 1))
            fingerprints.add(
                (base_fingerprint ^ sum(1 << bit for bit in flipped_bits)) - 2**63
            )
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint long"
    )
    edges = simhash.hamming_edges(fingerprints_df, distance, tile_size).collect()
    assert classes(fingerprints, edges) == classes(
        fingerprints, pairs_within_hamming_distance(fingerprints, distance)
    )


def test_groups_match_reference_for_near_duplicates_and_edge_case_rows(spark):
    rows = [(doc_id, reference_simhash(text)) for doc_id, text in make_sample_rows()]
    fingerprints = {fingerprint for _, fingerprint in rows}
    groups = classes(fingerprints, pairs_within_hamming_distance(fingerprints, 3))
    assert max(map(len, groups)) > 3
    expected_groups = Counter()
    expected_deduped = Counter()
    for group in groups:
        members = [
            (doc_id, fingerprint)
            for doc_id, fingerprint in rows
            if fingerprint in group
        ]
        keep_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected_groups.update(
            (doc_id, f"{fingerprint:016x}", keep_id) for doc_id, fingerprint in members
        )
        expected_deduped[keep_id, "mine"] += 1

    docs = corpus_with_conflicting_columns(spark, make_sample_rows())
    assert row_multiset(simhash.near_duplicate_groups(docs), "*") == expected_groups
    deduped_df = simhash.drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert row_multiset(deduped_df, "doc_id", "key") == expected_deduped


def test_handles_empty_corpus(spark):
    assert simhash.drop_near_duplicates(corpus(spark, [])).isEmpty()


@pytest.mark.parametrize(
    "operator", [simhash.near_duplicate_groups, simhash.drop_near_duplicates]
)
def test_does_not_broadcast_tables_that_scale_with_corpus_size(
    spark, capsys, monkeypatch, operator
):
    write_table = storage.write_table

    def explain_and_write(df, *args):
        df.explain()
        return write_table(df, *args)

    monkeypatch.setattr(storage, "write_table", explain_and_write)
    operator(
        corpus(spark, [(doc_id, random_text(doc_id, 20)) for doc_id in range(9)])
    ).explain()
    plans = capsys.readouterr().out
    assert "SortMergeJoin [anchor" in plans and "Broadcast" not in plans
