"""Tests for SimHash clustering against a brute-force all-pairs reference."""

import random
from itertools import combinations

import pytest
import xxhash

from shelfcast.llm import queries, simhash
from shelfcast.llm.components import connected_components
from shelfcast.sources.tables import read_table
from tests.llm.corpus import (
    index_documents_by_id,
    make_edge_case_rows,
    table,
    with_clashing_columns,
    split_words,
)


def reference_fingerprint(text):
    words = [word.encode().lower() for word in split_words(text)]
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def reference_clusters(fingerprints, radius):
    clusters = {doc_id: doc_id for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= radius and clusters[
            a
        ] != clusters[b]:
            low, high = sorted((clusters[a], clusters[b]))
            clusters = {
                doc_id: low if cluster_id == high else cluster_id
                for doc_id, cluster_id in clusters.items()
            }
    return clusters


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def test_simhash_query_matches_brute_force(spark, small_tables):
    rows = (
        read_table(spark, small_tables, "documents").select("doc_id", "text").collect()
    )
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    clusters = reference_clusters(fingerprints, 2)
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", clusters[doc_id])
        for doc_id in sorted(fingerprints)
    ]
    assert sorted(queries.simhash_classes(spark, small_tables).collect()) == expected
    assert len(set(clusters.values())) < len(clusters)


def test_clusters_and_deduplicates_edge_case_rows(spark):
    fingerprints = {
        doc_id: reference_fingerprint(text)
        for doc_id, text in index_documents_by_id(make_edge_case_rows()).items()
    }
    clusters = reference_clusters(fingerprints, 2)
    documents = with_clashing_columns(table(spark, make_edge_case_rows()))
    expected = [
        (doc_id, to_signed_int64(fingerprints[doc_id]), clusters[doc_id])
        for doc_id in fingerprints
    ]
    assert sorted(simhash.cluster_near_duplicates(documents).collect()) == expected
    deduplicated_df = simhash.drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        set(clusters.values())
    )


def test_handles_empty_input(spark):
    assert simhash.cluster_near_duplicates(table(spark, [])).collect() == []


@pytest.mark.parametrize("radius", [0, 3])
def test_clustering_handles_skewed_buckets_and_transitive_matches(
    spark, as_if_large, radius
):
    rng, fingerprints = random.Random(radius), {}
    for doc_id in rng.sample(range(10_000), 400):
        is_near_duplicate = fingerprints and rng.random() < 0.9
        base_fingerprint = (
            rng.choice(list(fingerprints.values()))
            if is_near_duplicate
            else rng.getrandbits(64)
        )
        fingerprints[doc_id] = base_fingerprint ^ sum(
            1 << b for b in rng.sample(range(64), rng.randrange(5))
        )
    fingerprints_df = table(
        spark,
        [(i, to_signed_int64(fp)) for i, fp in fingerprints.items()],
        "doc_id long, fingerprint long",
    )
    actual = simhash.cluster_fingerprints(
        fingerprints_df, radius, tile_rows=4
    ).collect()
    assert {row.doc_id: row.component_id for row in actual} == reference_clusters(
        fingerprints, radius
    )


def test_prunes_tile_pairs_with_popcount_difference_above_radius(spark):
    fingerprints_df = table(
        spark, [(2**n - 1, n) for n in range(20)], "fingerprint long, node long"
    )
    pairs = simhash.candidate_tile_pairs(
        fingerprints_df, radius=2, tile_rows=100
    ).collect()
    assert {row.right[0].node - row.left[0].node for row in pairs} == {0, 1, 2}


def test_connected_components_resolves_long_chain_across_partitions(spark):
    nodes = random.Random(0).sample(range(60), 60)
    edges = table(
        spark, list(zip(nodes, nodes[1:])), "node long, parent long"
    ).repartition(6)
    actual = connected_components(edges, links_per_task=10).collect()
    assert sorted(actual) == [(node, 0) for node in range(1, 60)]
