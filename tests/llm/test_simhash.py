"""Test SimHash fingerprints, similarity edges and clusters against brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
import xxhash

from tablewright.llm.components import connected_components
from tablewright.llm.queries import simhash_classes
from tablewright.llm.simhash import (
    drop_near_duplicates,
    build_similarity_edges,
    cluster_near_duplicates,
)
from tests.llm.support import (
    make_corpus_df,
    make_edge_case_documents,
    generate_text,
    read_stored_rows,
)
from tests.support import assert_same_rows


def simhash(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def find_component_roots(nodes, edges):
    parent = {node: node for node in nodes}

    def find(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for edge in edges:
        low, high = sorted(map(find, edge))
        parent[high] = low
    return {node: find(node) for node in nodes}


def cluster_by_hamming_distance(fingerprints, max_distance=3):
    ids = [node for node, _ in fingerprints]
    values = np.array([value for _, value in fingerprints], np.uint64)
    similar_pairs = np.argwhere(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    )
    return find_component_roots(
        ids, [(ids[a], ids[b]) for a, b in similar_pairs if a < b]
    )


def test_simhash_classes_matches_brute_force(spark, small_tables):
    fingerprints = [
        (doc_id, simhash(text))
        for doc_id, text in read_stored_rows(
            small_tables, "documents", "doc_id", "text"
        )
    ]
    clusters = cluster_by_hamming_distance(fingerprints)
    assert len(set(clusters.values())) < len(clusters)
    expected = [
        (doc_id, f"{value:016x}", clusters[doc_id]) for doc_id, value in fingerprints
    ]
    assert_same_rows(simhash_classes(spark, small_tables).collect(), expected)


def test_clusters_edge_case_documents_without_broadcast_joins(spark, no_broadcast):
    documents = [
        *make_edge_case_documents(),
        (30, "Two WORDS"),
        (31, "two\x0bwords "),
        (32, "two\xa0words"),
        (33, "É"),
    ]
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in documents]
    clusters = cluster_by_hamming_distance(
        [(doc_id, value) for doc_id, value in fingerprints if doc_id is not None]
    )
    expected = [
        (doc_id, to_signed_int64(value), clusters.get(doc_id))
        for doc_id, value in fingerprints
    ]
    assert_same_rows(
        cluster_near_duplicates(make_corpus_df(spark, documents)).collect(), expected
    )


@pytest.mark.parametrize(
    ("distance", "tile_size"), [(3, 256), (3, 5), (1, 16), (6, 16)]
)
def test_similarity_edges_yield_same_components_as_all_pairs(
    spark, distance, tile_size
):
    rng, values = random.Random(distance), []
    for flippable_bits in (range(64), range(32), range(24, 40), range(52, 64)):
        centre = rng.getrandbits(64)
        values += [
            centre
            ^ sum(1 << bit for bit in rng.sample(flippable_bits, rng.randint(0, 6)))
            for _ in range(300)
        ]
    fingerprints = list(enumerate(values))
    nodes_df = make_corpus_df(
        spark,
        [(node, to_signed_int64(value)) for node, value in fingerprints],
        "node bigint, fingerprint bigint",
    )
    edges = build_similarity_edges(nodes_df, distance, tile_size).collect()
    assert find_component_roots(
        range(len(values)), edges
    ) == cluster_by_hamming_distance(fingerprints, distance)
    assert len(edges) < 8 * len(values)


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *((500, spoke) for spoke in range(200, 800)),
        (7, 7),
        (900, 900),
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(170)
    ]
    roots = find_component_roots({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        make_corpus_df(spark, edges, "node bigint, other bigint")
    ).collect()
    assert_same_rows(
        actual, [(node, root) for node, root in roots.items() if node != root]
    )


def test_drop_near_duplicates_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text_a = generate_text(1, 900)
    text_b = generate_text(2, 900)
    schema = "key int, doc_id bigint, text string, row string, component_id int"
    rows = [
        (0, 5, text_a),
        (1, 3, text_a + " more"),
        (2, 7, text_b),
        (2, 7, text_b),
        (3, 8, text_b),
        (4, None, text_a),
    ]
    rows = [(*row, "r", 9) for row in rows]
    assert_same_rows(
        drop_near_duplicates(make_corpus_df(spark, rows, schema)).collect(),
        [rows[1], rows[2], rows[5]],
    )


def test_empty_corpus_returns_no_rows(spark):
    assert cluster_near_duplicates(make_corpus_df(spark, [])).collect() == []
